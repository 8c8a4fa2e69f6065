"""String column expressions: normalising raw text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Operation names a set-call log may carry, after trimming and lower-casing.
SET_OPS = ("add", "remove", "contains")


def normalized_op(col: Column | str) -> Column:
    """Trim white space at both ends and lower-case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
