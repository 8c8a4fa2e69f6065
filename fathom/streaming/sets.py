"""Set-call logs replayed as a stream, with membership carried between micro-batches.

Calls may arrive in any order. A key whose new calls all follow its earlier ones is replayed from
its carried state, one row per set and key. A key that gets a call from before that point is
replayed from its logged calls, and every result that changes is written again; the newest row of
a ``seq`` counts. So the tables end up the same however the log is cut into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathom.operators import sets
from fathom.streaming.common import BatchTable, StateTable, newest

KEYS = list(sets.KEYS)


class BatchReplayer:
    """``foreachBatch`` function replaying one micro-batch of raw set calls.

    Each batch adds to the tables ``results`` (``replaced`` is the result that a row corrects),
    ``quarantine``, ``states`` (per key that it touched: its latest add or remove, and its latest
    seq) and ``counts`` (running outcomes per op) below ``out``.
    """

    def __init__(self, out: str) -> None:
        call = "seq long, set_name string, key long, op string"
        self.results = BatchTable(out, "results", f"{call}, result boolean, replaced boolean")
        self.quarantine = BatchTable(out, "quarantine", f"{call}, issued_at timestamp, reason string")
        self.states = StateTable(out, "states", KEYS, "set_name string, key long, op string, seq long")
        self.counts = BatchTable(out, "counts", "op string, n_true long, n_false long")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        valid, invalid = sets.clean_calls(batch)
        known = self.quarantine.before(spark, batch_id).select("seq")
        self.quarantine.write(invalid.join(known, "seq", "left_anti"), batch_id)

        calls = valid.select("seq", *KEYS, "op").persist()
        first = calls.groupBy(*KEYS).agg(F.min("seq").alias("first_seq"))
        touched = self.states.after(spark, batch_id - 1, first).join(first, KEYS)
        late = touched.where(F.col("first_seq") <= F.col("seq")).select(*KEYS)
        carried = touched.where((F.col("first_seq") > F.col("seq")) & F.col("op").isNotNull())
        logged = newest(
            self.results.before(spark, batch_id).join(late, KEYS, "left_semi"),
            "seq",
            [*KEYS, "op", "result"],
        ).withColumnRenamed("result", "replaced")
        fresh = calls.join(logged.select("seq"), "seq", "left_anti")
        known_calls = fresh.withColumn("replaced", F.lit(None).cast("boolean")).unionByName(logged)
        history = known_calls.drop("replaced").unionByName(carried.select("seq", *KEYS, "op"))
        # The join leaves out the carried rows, which only stand for earlier calls.
        results = sets.replay(history).join(known_calls.select("seq", "replaced"), "seq")
        self.results.write(results.where(~F.col("result").eqNullSafe(F.col("replaced"))), batch_id)

        self.states.write(sets.latest_states(history), batch_id)
        change = self.results.at(spark, batch_id).groupBy("op").agg(
            (F.count_if("result") - F.count_if("replaced")).alias("n_true"),
            (F.count_if(~F.col("result")) - F.count_if(~F.col("replaced"))).alias("n_false"),
        )
        running = self.counts.at(spark, batch_id - 1).unionByName(change).groupBy("op")
        self.counts.write(
            running.agg(F.sum("n_true").alias("n_true"), F.sum("n_false").alias("n_false")), batch_id
        )
        calls.unpersist()
