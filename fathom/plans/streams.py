"""Streaming jobs: set-log replay, request serving and transfer settlement over file streams.

Each job reads its log table as a stream of Parquet files, processes everything available in
micro-batches (``maxFilesPerTrigger`` bounds a batch), writes through a checkpoint below its
output folder and returns the written result as a table. Running a job again with the same
``out_dir`` resumes from the checkpoint and only processes files added since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fathom.operators import files as file_ops
from fathom.session import work_dir
from fathom.sources.tables import read_table, stream_table
from fathom.streaming import ledger as ledger_stream
from fathom.streaming import ordering as ordering_stream
from fathom.streaming import requests as request_stream
from fathom.streaming import sets as set_stream
from fathom.streaming.common import newest, run_available, use_rocksdb_state


def _replayed(
    spark: SparkSession, data_dir: str, out: str, max_files: int | None
) -> set_stream.BatchReplayer:
    """Replay what the set-call log holds now; returns the tables below ``out``."""
    tables = set_stream.BatchReplayer(out)
    calls = stream_table(spark, data_dir, "set_ops", max_files)
    run_available(calls.writeStream.foreachBatch(tables), f"{out}/_checkpoints/replay")
    return tables


def stream_set_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Replay the set-call log as a stream; every valid call's result, written to a table."""
    out = out_dir or work_dir(spark, "stream_set_replay")
    results = _replayed(spark, data_dir, out, max_files).results.read(spark)
    return newest(results, "seq", ["set_name", "key", "op", "result"])


def stream_set_outcome_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Running true and false counts per op over the replayed stream, kept in a table."""
    out = out_dir or work_dir(spark, "stream_set_outcome_counts")
    return _replayed(spark, data_dir, out, max_files).counts.last(spark)


def _answered(spark: SparkSession, data_dir: str, out: str, max_files: int | None) -> request_stream.BatchAnswerer:
    """Answer what the request log holds now; returns the tables below ``out``."""
    use_rocksdb_state(spark)
    catalog = file_ops.catalog(file_ops.check_paths(read_table(spark, data_dir, "static_files")))
    tables = request_stream.BatchAnswerer(catalog, out)
    requests = request_stream.distinct_requests(stream_table(spark, data_dir, "request_lines", max_files))
    run_available(requests.writeStream.foreachBatch(tables), f"{out}/_checkpoints/responses")
    return tables


def stream_resolve_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Answer the request log as a stream; each distinct request answered once, in a table."""
    out = out_dir or work_dir(spark, "stream_resolve_requests")
    return _answered(spark, data_dir, out, max_files).responses.read(spark).drop("batch_id")


def stream_request_status_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Running number of distinct requests per status, kept in a table."""
    out = out_dir or work_dir(spark, "stream_request_status_counts")
    return _answered(spark, data_dir, out, max_files).counts.last(spark)


def _settled(spark: SparkSession, data_dir: str, out: str, max_files: int | None) -> ledger_stream.BatchSettler:
    """Settle what the transfer log holds now; returns the tables below ``out``."""
    settler = ledger_stream.BatchSettler(read_table(spark, data_dir, "accounts"), out)
    transfers = stream_table(spark, data_dir, "transfers", max_files)
    run_available(transfers.writeStream.foreachBatch(settler), f"{out}/_checkpoints/settle")
    return settler


def stream_settle_transfers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Settle the transfer log as a stream, carrying balances between micro-batches."""
    out = out_dir or work_dir(spark, "stream_settle_transfers")
    return _settled(spark, data_dir, out, max_files).settled_outcomes(spark)


def stream_transfer_balances(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Settle the transfer log as a stream and return the balance of every account."""
    out = out_dir or work_dir(spark, "stream_transfer_balances")
    return _settled(spark, data_dir, out, max_files).current_balances(spark)


def stream_late_set_ops(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Set calls issued no later than the call before them in seq order, found batch by batch."""
    out = out_dir or work_dir(spark, "stream_late_set_ops")
    checker = ordering_stream.LateRowChecker("seq", "issued_at", out)
    calls = stream_table(spark, data_dir, "set_ops", max_files)
    run_available(calls.writeStream.foreachBatch(checker), f"{out}/_checkpoints/late")
    return checker.late_rows(spark)
