"""Record analytics: strict bounds, NaN ages, mode ties and empty cohorts."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from fathom.operators import records
from fathom.plans import students

SCHEMA = "student_id long, first_name string, last_name string, age double, grade int, is_current boolean"


def _frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_failed_count_bounds_are_strict_and_nan_is_not_older(spark):
    df = _frame(
        spark,
        [
            (1, "a", "x", 20.0, 64, False),
            (2, "a", "x", 21.0, 65, False),
            (3, "a", "x", 21.0, 64, False),
            (4, "a", "x", float("nan"), 1, False),
            (5, "a", "x", 30.0, 10, None),
        ],
    )
    out = records.filtered_count(df, students._failed_older_than_20(), "n").collect()
    assert out[0]["n"] == 1


def test_most_common_breaks_ties_by_smallest_value(spark):
    df = _frame(spark, [(i, n, "x", 1.0, 1, False) for i, n in enumerate(["b", "a", "b", "a", " a"])])
    row = records.most_common_value(df, "first_name", ~F.col("is_current"), "n").collect()[0]
    assert (row["first_name"], row["n"]) == ("a", 2)


def test_most_common_of_empty_cohort_is_null_and_zero(spark):
    df = _frame(spark, [(1, "a", "x", 1.0, 1, True)])
    row = records.most_common_value(df, "first_name", ~F.col("is_current"), "n").collect()[0]
    assert row["first_name"] is None and row["n"] == 0


def test_filtered_mean_of_empty_cohort_is_one_null_row(spark):
    df = _frame(spark, [(1, "a", "x", 1.0, 1, False)])
    out = records.filtered_mean(df, "age", F.col("is_current"), "m").collect()
    assert len(out) == 1 and out[0]["m"] is None


def test_quarantine_reason_is_first_failing_field(spark):
    df = _frame(
        spark,
        [
            (1, None, None, None, None, None),
            (2, "a", None, float("nan"), None, True),
            (3, "a", "b", float("nan"), 3, True),
            (4, "a", "b", 1.0, None, None),
            (5, "", " b ", 1.0, 2, False),
        ],
    )
    got = {r["student_id"]: r["reason"] for r in students.with_reason(df).collect()}
    assert got == {1: "first_name", 2: "last_name", 3: "age", 4: "grade", 5: None}


def test_report_matches_a_python_model_on_odd_rows(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/students.parquet").dropDuplicates(["student_id"])
    rows = raw.collect()

    def ok(r):
        return (
            r["first_name"] is not None
            and r["last_name"] is not None
            and r["age"] is not None
            and not math.isnan(r["age"])
            and r["grade"] is not None
            and r["is_current"] is not None
        )

    valid = [r for r in rows if ok(r)]
    ages = [r["age"] for r in valid if r["is_current"]]
    failed = sum(1 for r in valid if not r["is_current"] and r["age"] > 20 and r["grade"] < 65)
    counts: dict[str, int] = {}
    for r in valid:
        if not r["is_current"]:
            counts[r["first_name"]] = counts.get(r["first_name"], 0) + 1
    best = min(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[0] if counts else None
    got = students.report(students.with_reason(raw)).collect()[0]
    assert got["n_valid"] == len(valid)
    assert got["n_quarantined"] == len(rows) - len(valid)
    assert math.isclose(got["mean_age_current"], sum(ages) / len(ages), rel_tol=1e-12)
    assert got["n_failed_older_than_20"] == failed
    assert got["most_common_inactive_first_name"] == best
