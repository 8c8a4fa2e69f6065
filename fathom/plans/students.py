"""Student record jobs: cohort figures over de-duplicated, validated records.

Each function takes the session and the folder holding the ``students`` table. Rows sharing a
``student_id`` are copies and count once. Age comparisons exclude NaN explicitly, because
Spark orders NaN above every number (``NaN > 20`` is true in Spark SQL).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.operators import records
from fathom.session import work_dir
from fathom.sources.tables import read_table

FIELDS = ("first_name", "last_name", "age", "grade", "is_current")


def _records(spark: SparkSession, data_dir: str, where=None) -> DataFrame:
    """Distinct records, optionally only those meeting ``where``.

    Rows sharing a ``student_id`` are identical, so filtering before de-duplication gives the
    same records while the predicate reaches the Parquet scan and the shuffle carries less.
    """
    df = read_table(spark, data_dir, "students")
    if where is not None:
        df = df.where(where)
    return records.dedupe(df, ["student_id"])


def _validity_checks():
    return [
        ("first_name", F.col("first_name").isNotNull()),
        ("last_name", F.col("last_name").isNotNull()),
        ("age", records.is_number("age")),
        ("grade", F.col("grade").isNotNull()),
        ("is_current", F.col("is_current").isNotNull()),
    ]


def with_reason(df: DataFrame) -> DataFrame:
    """Add ``reason``: the first invalid field in the order of ``FIELDS``, or null."""
    return df.withColumn("reason", records.first_failing_field(_validity_checks()))


def _inactive():
    return F.col("is_current") == F.lit(False)


def _failed_older_than_20():
    return _inactive() & records.is_number("age") & (F.col("age") > 20) & (F.col("grade") < 65)


def student_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid records, one per ``student_id``, with the first field that fails."""
    return with_reason(_records(spark, data_dir)).where(F.col("reason").isNotNull()).select(
        "student_id", "reason"
    )


def mean_age_current_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean age of currently enrolled students with a numeric age; one row."""
    cohort = (F.col("is_current") == F.lit(True)) & records.is_number("age")
    return records.filtered_mean(_records(spark, data_dir, cohort), "age", cohort, "mean_age")


def count_failed_older_than_20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students not enrolled, older than 20, grade below 65 (both strict); one row."""
    cohort = _failed_older_than_20()
    return records.filtered_count(_records(spark, data_dir, cohort), cohort, "n")


def inactive_first_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each first name, compared exactly as stored, among inactive students."""
    return records.value_counts(_records(spark, data_dir, _inactive()), "first_name", _inactive(), "n")


def most_common_inactive_first_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commonest first name among inactive students; ties to the smallest name."""
    return records.most_common_value(
        _records(spark, data_dir, _inactive()), "first_name", _inactive(), "n"
    )


def current_student_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrolled students with their identifying and scoring fields, unchanged."""
    current = F.col("is_current") == F.lit(True)
    return records.select_cohort(
        _records(spark, data_dir, current),
        current,
        ["student_id", "first_name", "last_name", "age", "grade"],
    )


def mean_age_current_by_last_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per last name: enrolled students with a numeric age, their number and mean age."""
    cohort = (
        (F.col("is_current") == F.lit(True))
        & F.col("last_name").isNotNull()
        & records.is_number("age")
    )
    df = _records(spark, data_dir, cohort)
    return df.groupBy("last_name").agg(
        F.count("*").alias("n"), F.avg("age").alias("mean_age")
    )


def report(df: DataFrame) -> DataFrame:
    """The cohort summary row over de-duplicated records carrying ``reason``."""
    # One pass: conditional counts per first name (a handful of groups after the partial
    # aggregate), then one global aggregate that also picks the commonest inactive name.
    valid = F.col("reason").isNull()
    current_age = F.when(valid & F.col("is_current"), F.col("age"))
    per_name = df.groupBy("first_name").agg(
        F.count_if(valid).alias("nv"),
        F.count_if(~valid).alias("nq"),
        F.sum(current_age).alias("age_sum"),
        F.count(current_age).alias("age_n"),
        F.count_if(valid & _failed_older_than_20()).alias("nf"),
        F.count_if(valid & _inactive()).alias("ni"),
    )
    best = F.min(
        F.when(F.col("ni") > 0, F.struct((-F.col("ni")).alias("neg_n"), F.col("first_name")))
    )
    return per_name.agg(
        F.coalesce(F.sum("nv"), F.lit(0)).cast("bigint").alias("n_valid"),
        F.coalesce(F.sum("nq"), F.lit(0)).cast("bigint").alias("n_quarantined"),
        (F.sum("age_sum") / F.sum("age_n")).alias("mean_age_current"),
        F.coalesce(F.sum("nf"), F.lit(0)).cast("bigint").alias("n_failed_older_than_20"),
        best.getField("first_name").alias("most_common_inactive_first_name"),
    )


def student_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole record job: de-duplicate, quarantine invalid records, write the summary row.

    Writes ``quarantine`` (student_id, reason) and ``summary`` below ``out_dir`` and returns
    the summary as read back from storage.
    """
    out = out_dir or work_dir(spark, "student_report")
    df = with_reason(_records(spark, data_dir)).persist()
    try:
        df.where(F.col("reason").isNotNull()).select("student_id", "reason").write.mode(
            "overwrite"
        ).parquet(f"{out}/quarantine")
        report(df).coalesce(1).write.mode("overwrite").parquet(f"{out}/summary")
    finally:
        df.unpersist()
    return spark.read.parquet(f"{out}/summary")


_DISTINCT = "(SELECT DISTINCT * FROM students)"
# NaN test by text: DuckDB prunes Parquet row groups by min/max statistics, which leave NaN
# out, so a pushed-down ``isnan(age)`` can miss NaN ages.
_NAN = "lower(age::VARCHAR) IN ('nan', '-nan')"

MEAN_AGE_CURRENT_SQL = f"""
SELECT avg(age) AS mean_age FROM {_DISTINCT}
WHERE is_current AND age IS NOT NULL AND NOT {_NAN}
"""

COUNT_FAILED_OLDER_THAN_20_SQL = f"""
SELECT count(*)::BIGINT AS n FROM {_DISTINCT}
WHERE is_current = false AND age IS NOT NULL AND NOT {_NAN} AND age > 20 AND grade < 65
"""

INACTIVE_FIRST_NAME_COUNTS_SQL = f"""
SELECT first_name, count(*)::BIGINT AS n FROM {_DISTINCT}
WHERE is_current = false AND first_name IS NOT NULL GROUP BY first_name
"""

MOST_COMMON_INACTIVE_FIRST_NAME_SQL = f"""
WITH c AS ({INACTIVE_FIRST_NAME_COUNTS_SQL}),
best AS (SELECT first_name, n FROM c ORDER BY n DESC, first_name::BLOB ASC LIMIT 1)
SELECT best.first_name, coalesce(best.n, 0)::BIGINT AS n
FROM (SELECT 1 AS one) o LEFT JOIN best ON true
"""

CURRENT_STUDENT_ROSTER_SQL = f"""
SELECT student_id, first_name, last_name, age, grade FROM {_DISTINCT} WHERE is_current
"""

MEAN_AGE_CURRENT_BY_LAST_NAME_SQL = f"""
SELECT last_name, count(*)::BIGINT AS n, avg(age) AS mean_age FROM {_DISTINCT}
WHERE is_current AND last_name IS NOT NULL AND age IS NOT NULL AND NOT {_NAN}
GROUP BY last_name
"""

_REASON = f"""
CASE WHEN first_name IS NULL THEN 'first_name'
     WHEN last_name IS NULL THEN 'last_name'
     WHEN age IS NULL OR {_NAN} THEN 'age'
     WHEN grade IS NULL THEN 'grade'
     WHEN is_current IS NULL THEN 'is_current' END
"""

STUDENT_QUARANTINE_SQL = f"""
SELECT student_id, reason FROM (SELECT student_id, {_REASON} AS reason FROM {_DISTINCT})
WHERE reason IS NOT NULL
"""

STUDENT_REPORT_SQL = f"""
WITH r AS (SELECT *, {_REASON} AS reason FROM {_DISTINCT}),
v AS (SELECT * FROM r WHERE reason IS NULL),
names AS (SELECT first_name, count(*) AS n FROM v WHERE NOT is_current GROUP BY first_name),
best AS (SELECT first_name FROM names ORDER BY n DESC, first_name::BLOB LIMIT 1)
SELECT
  (SELECT count(*) FROM v)::BIGINT AS n_valid,
  (SELECT count(*) FROM r WHERE reason IS NOT NULL)::BIGINT AS n_quarantined,
  (SELECT avg(age) FROM v WHERE is_current) AS mean_age_current,
  (SELECT count(*) FROM v WHERE NOT is_current AND age > 20 AND grade < 65)::BIGINT
    AS n_failed_older_than_20,
  (SELECT first_name FROM best) AS most_common_inactive_first_name
"""
