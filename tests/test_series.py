"""Series operators: reciprocal sums, neighbour averaging and late-row checks."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fathom.functions.numeric import reciprocal
from fathom.operators import series


def _recip_sum(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value double")
    return df.agg(F.coalesce(F.sum(reciprocal("value")), F.lit(0.0)).alias("s")).collect()[0]["s"]


def test_reciprocal_sum_edge_cases(spark):
    assert _recip_sum(spark, [1.0, 2.0, 4.0]) == 1.75
    assert _recip_sum(spark, []) == 0.0
    assert _recip_sum(spark, [0.0, 1.0]) == math.inf
    assert _recip_sum(spark, [-0.0, 1.0]) == -math.inf


def _points(spark, arrays):
    rows = [(sid, i, float(v)) for sid, arr in arrays.items() for i, v in enumerate(arr)]
    return spark.createDataFrame(rows, "series_id long, idx long, value double")


def _numpy_smooth(arr, steps):
    v = np.array(arr, dtype=np.float64)
    for _ in range(steps):
        v[1:-1] = (v[:-2] + v[2:]) / 2.0
    return v


def test_averaging_small_cases(spark):
    df = _points(spark, {1: [0, 0, 0, 1]})
    one = [r["value"] for r in series.smooth(df, 1).orderBy("idx").collect()]
    two = [r["value"] for r in series.smooth(df, 2).orderBy("idx").collect()]
    assert one == [0, 0, 0.5, 1]
    assert two == [0, 0.25, 0.5, 1]
    zero = [r["value"] for r in series.smooth(df, 0).orderBy("idx").collect()]
    assert zero == [0, 0, 0, 1]


@pytest.mark.parametrize(
    "steps,block_size,steps_per_round",
    [(3, 5, 1024), (8, 7, 1024), (40, 64, 1024), (40, 80, 15), (25, 4, 6)],
)
def test_averaging_matches_numpy_for_any_block_size(spark, steps, block_size, steps_per_round):
    rng = random.Random(steps * 31 + block_size)
    arrays = {s: [rng.randint(0, 99) for _ in range(rng.randint(3, 200))] for s in range(5)}
    arrays[9] = [0.0] * 150 + [1.0]
    out = series.smooth(
        _points(spark, arrays), steps, block_size=block_size, steps_per_round=steps_per_round
    ).collect()
    got: dict[int, dict[int, float]] = {}
    for r in out:
        got.setdefault(r["series_id"], {})[r["idx"]] = r["value"]
    for sid, arr in arrays.items():
        want = _numpy_smooth(arr, steps)
        have = np.array([got[sid][i] for i in range(len(arr))])
        assert np.allclose(have, want, rtol=0, atol=1e-12), sid


def test_series_stats_flags_gaps_nulls_and_short_series(spark):
    rows = [
        (1, 0, 1.0), (1, 1, 2.0), (1, 2, 3.0), (1, 2, 3.0),
        (2, 0, 1.0), (2, 2, 2.0), (2, 3, 3.0),
        (3, 0, 1.0), (3, 1, None), (3, 2, 1.0),
        (4, 0, 1.0), (4, 1, 1.0),
    ]
    df = spark.createDataFrame(rows, "series_id long, idx long, value double")
    got = {r["series_id"]: (r["n_points"], r["n_repeated"], r["n_null"], r["valid"]) for r in series.series_stats(df).collect()}
    assert got == {1: (3, 1, 0, True), 2: (3, 0, 0, False), 3: (3, 0, 1, False), 4: (2, 0, 0, False)}


@pytest.mark.parametrize("ranges", [None, 1, 2, 9, 150])
def test_lagged_violations_cross_ranges(spark, ranges):
    rng = random.Random(5)
    seqs = [s for s in range(0, 300, 3) if not 60 <= s < 130] + [10**15 + s * 10**12 for s in range(40)]
    times = [rng.randint(0, 50) for _ in seqs]
    rows = [(s, t) for s, t in zip(seqs, times)] + [(seqs[4], times[4])]
    df = spark.createDataFrame(rows, "seq long, t long")
    got = sorted(tuple(r) for r in series.lagged_violations(df, "seq", "t", ranges).collect())
    want = [(seqs[i], times[i], times[i - 1]) for i in range(1, len(seqs)) if times[i] <= times[i - 1]]
    assert got == want
