"""Streaming jobs equal their batch forms, whatever the micro-batches and restarts.

Each test splits a log table into several Parquet files, in ``seq`` order, in reverse or
interleaved, and adds a file of repeated deliveries. The files arrive in two lots: the job stops
after the first and resumes from its checkpoint for the second.
"""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fathom.operators import sets as set_ops
from fathom.plans import files as file_jobs
from fathom.plans import ledger as ledger_jobs
from fathom.plans import ordering as ordering_jobs
from fathom.plans import sets as set_jobs
from fathom.plans import streams
from fathom.streaming.common import BatchTable, StateTable


def _split(src_dir, name, order, dst_dir, parts, arrival="sorted"):
    """Cut table ``name`` into ``parts`` pieces, plus a piece of repeats.

    Returns a function that writes pieces ``lo`` to ``hi`` as new files of the streamed folder.
    """
    table = pq.read_table(f"{src_dir}/{name}.parquet").sort_by(order)
    folder = f"{dst_dir}/{name}.parquet"
    os.makedirs(folder)
    n = table.num_rows
    if arrival == "interleaved":
        pieces = [table.take(list(range(k, n, parts))) for k in range(parts)]
    else:
        cuts = [k * n // parts for k in range(parts + 1)]
        pieces = [table.slice(a, b - a) for a, b in zip(cuts, cuts[1:])]
    if arrival == "reversed":
        pieces.reverse()
    pieces.append(table.take(list(range(3, n, 7))))

    def arrive(lo, hi):
        for k in range(lo, hi):
            pq.write_table(pieces[k], f"{folder}/part-{k:03d}.parquet")

    return arrive


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("arrival", ["sorted", "reversed", "interleaved"])
def test_set_streams_equal_batch(spark, small_dir, scratch, arrival):
    data = f"{scratch}/data"
    arrive = _split(small_dir, "set_ops", "seq", data, 3, arrival)
    jobs = [
        (streams.stream_set_replay, set_jobs.set_replay),
        (streams.stream_set_outcome_counts, set_jobs.set_outcome_counts),
        (streams.stream_late_set_ops, ordering_jobs.late_set_ops),
    ]
    arrive(0, 2)
    for k, (stream, _) in enumerate(jobs):
        stream(spark, data, out_dir=f"{scratch}/{k}", max_files=1)
    arrive(2, 4)
    for k, (stream, batch) in enumerate(jobs):
        got = stream(spark, data, out_dir=f"{scratch}/{k}", max_files=1)
        assert _rows(got) == _rows(batch(spark, small_dir))
    invalid = set_ops.clean_calls(spark.read.parquet(f"{small_dir}/set_ops.parquet"))[1]
    assert spark.read.parquet(f"{scratch}/0/quarantine").count() == invalid.count()


@pytest.mark.parametrize("arrival", ["sorted", "reversed", "interleaved"])
def test_transfer_stream_equals_batch(spark, small_dir, scratch, arrival):
    data, out = f"{scratch}/data", f"{scratch}/out"
    arrive = _split(small_dir, "transfers", "seq", data, 2, arrival)
    shutil.copy(f"{small_dir}/accounts.parquet", f"{data}/accounts.parquet")
    arrive(0, 1)
    streams.stream_settle_transfers(spark, data, out_dir=out, max_files=1)
    arrive(1, 3)
    got = streams.stream_settle_transfers(spark, data, out_dir=out, max_files=1)
    want = ledger_jobs.settle_transfers(spark, small_dir, out_dir=f"{scratch}/batch")
    assert _rows(got) == _rows(want)
    current = streams.stream_transfer_balances(spark, data, out_dir=out, max_files=1)
    closing = spark.read.parquet(f"{scratch}/batch/balances").select("account_id", "closing_balance")
    assert _rows(current) == _rows(closing)
    invalid = spark.read.parquet(f"{scratch}/batch/quarantine")
    assert _rows(spark.read.parquet(f"{out}/quarantine").drop("batch_id")) == _rows(invalid)


def test_request_stream_equals_batch(spark, small_dir, scratch):
    data = f"{scratch}/data"
    arrive = _split(small_dir, "request_lines", "request_id", data, 3)
    shutil.copy(f"{small_dir}/static_files.parquet", f"{data}/static_files.parquet")
    out = f"{scratch}/out"
    arrive(0, 2)
    streams.stream_resolve_requests(spark, data, out_dir=out, max_files=1)
    arrive(2, 4)
    got = streams.stream_resolve_requests(spark, data, out_dir=out, max_files=1)
    assert _rows(got) == _rows(file_jobs.resolve_requests(spark, small_dir))
    counts = streams.stream_request_status_counts(spark, data, out_dir=f"{scratch}/counts", max_files=1)
    assert _rows(counts) == _rows(file_jobs.request_status_counts(spark, small_dir))


def test_states_are_written_as_changes_only(spark, scratch, monkeypatch):
    monkeypatch.setattr(StateTable, "WHOLE_EVERY", 3)
    table, expected = StateTable(scratch, "states", ["k"], "k long, v long"), {}
    for batch_id in range(8):
        changes = {k: 100 * batch_id + k for k in (batch_id, batch_id // 2, 50)}
        expected |= changes
        for _ in range(2):  # a micro-batch may be tried again
            table.write(spark.createDataFrame([*changes.items()], "k long, v long"), batch_id)
        assert table.changes.at(spark, batch_id).count() == len(changes)
        assert dict(map(tuple, table.after(spark, batch_id).collect())) == expected
        some = spark.createDataFrame([(50,), (99,)], "k long")
        assert _rows(table.after(spark, batch_id, some)) == [(50, expected[50])]
    assert table.after(spark, -1).count() == 0


def test_long_rows_after_short_ones_do_not_swell_a_row_group(spark, scratch):
    digits = F.transform(F.sequence(F.lit(1), F.lit(160)), lambda k: F.sha2(F.concat_ws(":", "id", k), 256))
    body = F.when(F.col("id") >= 12_000, F.array_join(digits, "")).otherwise("")
    spark.conf.set("parquet.block.size", 1 << 20)
    try:
        BatchTable(scratch, "answers", "id long, body string").write(
            spark.range(0, 13_000, 1, 1).withColumn("body", body), 0
        )
    finally:
        spark.conf.unset("parquet.block.size")
    (name,) = (f for f in os.listdir(f"{scratch}/answers/batch_id=0") if f.endswith(".parquet"))
    found = pq.ParquetFile(f"{scratch}/answers/batch_id=0/{name}").metadata
    assert found.num_rows == 13_000
    assert max(found.row_group(k).total_byte_size for k in range(found.num_row_groups)) < 3 << 20
