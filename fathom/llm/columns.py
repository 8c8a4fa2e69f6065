"""Python column functions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type


def text_function(
    evaluate: Callable[[list[str]], Iterable[dict]], result: pa.StructType
) -> Callable[[Column], Column]:
    """A column function from a text column to a struct, evaluated in Arrow batches.

    ``evaluate`` gets the whole texts of a batch (null as the empty string) and yields one
    dict for each. As a column function it leaves all other columns of a row alone, so nulls,
    repeated ids and extra columns need no handling in the operators built on it.
    """

    @F.arrow_udf(from_arrow_type(result))
    def apply(texts: pa.Array) -> pa.Array:
        rows = evaluate([t or "" for t in texts.to_pylist()])
        return pa.array(list(rows), type=result)

    return apply


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """True for the rows kept out of training: the CRC-32 of the id as text picks the fold."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))
