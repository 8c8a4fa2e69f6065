"""Numeric column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def reciprocal(col: Column | str) -> Column:
    """``1 / x`` with IEEE results at zero: 0.0 gives +inf and -0.0 gives -inf.

    ANSI division raises on a zero divisor, so zero takes ``pow(x, -1)``, which keeps the sign
    of the zero; every other value uses exact division.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == 0, F.pow(c, F.lit(-1.0))).otherwise(F.lit(1.0) / c)


def unit_hash(seed: Column | int, *cols: Column | str) -> Column:
    """A repeatable value in [0, 1) from a seed and columns: the top 53 bits of xxhash64."""
    s = F.lit(seed) if isinstance(seed, int) else seed
    h = F.xxhash64(s, *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))
