"""Transfers settled as a stream, with balances carried between micro-batches.

Transfers may arrive in any order. Every micro-batch leaves the balances that it changed. The next
one continues from the newest balances that hold no transfer later than its own, and settles all
known transfers after that point again, with the batch ledger operators. The newest outcome of a
``seq`` counts, so the result is that of one serial run, however the log is cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.operators import ledger
from fathom.streaming.common import BatchTable, StateTable, newest

TRANSFER = ["src", "dst", "amount"]


class BatchSettler:
    """``foreachBatch`` function settling one micro-batch of transfers.

    Each batch adds to the tables ``outcomes``, ``quarantine``, ``balances`` (those it changed) and
    ``progress`` (its first new seq, and the last seq settled so far) below ``out``.
    """

    def __init__(self, accounts: DataFrame, out: str) -> None:
        self.accounts = accounts.select("account_id", "balance")
        self.outcomes = BatchTable(
            out, "outcomes", "seq long, src long, dst long, amount long, accepted boolean"
        )
        self.quarantine = BatchTable(out, "quarantine", "seq long, reason string")
        self.balances = StateTable(out, "balances", ["account_id"], "account_id long, balance long")
        self.progress = BatchTable(out, "progress", "first_seq long, last_seq long")

    def balances_after(self, spark: SparkSession, batch_id: int | None) -> DataFrame:
        """The balance of every account after a micro-batch; the opening ones without any."""
        if batch_id is None or batch_id < 0:
            return self.accounts
        changed = self.balances.after(spark, batch_id).withColumnRenamed("balance", "_changed")
        balance = F.coalesce("_changed", "balance").alias("balance")
        return self.accounts.join(changed, "account_id", "left").select("account_id", balance)

    def _settled_before(self, spark: SparkSession, batch_id: int, seq: int | None):
        """The newest batch that left no transfer from ``seq`` on in the balances, and its last seq."""
        # One row per micro-batch.
        done = self.progress.before(spark, batch_id).orderBy(F.desc("batch_id")).collect()
        for row in done:
            if seq is None or row["last_seq"] is None or row["last_seq"] < seq:
                return row["batch_id"], row["last_seq"]
            seq = seq if row["first_seq"] is None else min(seq, row["first_seq"])
        return None, None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = ledger.distinct_transfers(batch.select("seq", *TRANSFER))
        lowest = rows.agg(F.min("seq")).first()[0]
        log = self.outcomes.before(spark, batch_id)
        # Only logged rows from the lowest new seq on can be repeated here.
        fresh = rows.join(log.where(F.col("seq") >= F.lit(lowest)), "seq", "left_anti").persist()
        first, last = fresh.agg(F.min("seq"), F.max("seq")).first()
        start, settled_to = self._settled_before(spark, batch_id, first)
        opening = self.balances_after(spark, start)
        if settled_to is not None:
            log = log.where(F.col("seq") > settled_to)
        checked = ledger.validate(fresh.unionByName(newest(log, "seq", TRANSFER)), self.accounts)
        valid = checked.where(F.col("reason").isNull()).select("seq", *TRANSFER)
        settled, _ = ledger.settle(valid, opening)
        self.outcomes.write(ledger.outcomes(checked, settled), batch_id)
        invalid = ledger.validate(fresh, self.accounts).where(F.col("reason").isNotNull())
        self.quarantine.write(invalid, batch_id)
        closing = ledger.account_totals(opening, settled).select("account_id", "closing_balance")
        changed = self.balances_after(spark, batch_id - 1).join(closing, "account_id")
        changed = changed.where(F.col("balance") != F.col("closing_balance"))
        self.balances.write(changed.select("account_id", F.col("closing_balance").alias("balance")), batch_id)
        top = self.progress.before(spark, batch_id).agg(F.max("last_seq")).first()[0]
        top = max((s for s in (top, last) if s is not None), default=None)
        span = [F.lit(first).cast("long").alias("first_seq"), F.lit(top).cast("long").alias("last_seq")]
        self.progress.write(spark.range(1).select(*span), batch_id)
        fresh.unpersist()

    def current_balances(self, spark: SparkSession) -> DataFrame:
        """The balance of every account after the last micro-batch."""
        return self.balances_after(spark, self.progress.read(spark).agg(F.max("batch_id")).first()[0])

    def settled_outcomes(self, spark: SparkSession) -> DataFrame:
        """The outcome of every transfer that has arrived."""
        return newest(self.outcomes.read(spark), "seq", [*TRANSFER, "accepted"])
