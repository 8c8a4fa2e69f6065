"""A corpus from raw documents to a training mixture, stage by stage.

``STAGES`` lists the stages in order. Each is a function of (spark, docs, data_dir) that works on
all the stage before it kept, and returns a DataFrame; ``run`` writes each result as a table and
reads it back for the next, so a lost executor never costs a finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm.decontaminate import benchmark_hits
from fathom.llm.mixture import mixture_texts
from fathom.llm.near_copies import keep_one_copy
from fathom.llm.secrets import redact_secrets
from fathom.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity
from fathom.session import ScratchTables
from fathom.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents scored below the toxicity threshold, by a model of the labelled ones."""
    model = train_toxicity(docs, read_table(spark, data_dir, "labels"))
    scored = score_toxicity(docs, model)
    return scored.where(F.col("toxicity.score") < THRESHOLD).drop("toxicity")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are linked by at most 4 differing bits."""
    return keep_one_copy(spark, docs, shingle=4, distance=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark, whatever its numbers and names."""
    hits = benchmark_hits(docs, read_table(spark, data_dir, "benchmark"))
    return hits.where(F.size("benchmark_items") == 0).drop("benchmark_items")


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with credentials in their texts replaced by a mark."""
    return redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mixture: blocks of text in shards, each source near its target share."""
    return mixture_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; the result is read from a written table."""
    docs, tables = read_table(spark, data_dir, "documents"), ScratchTables(spark, "corpus")
    for _, stage in STAGES:
        docs = tables.cut(stage(spark, docs, data_dir))
    return docs
