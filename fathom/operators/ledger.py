"""Account ledgers: validation, deposits, withdrawals, serial settlement and statements.

Accounts are ``(account_id, balance)`` with opening balances in minor units; transfers are
``(seq, src, dst, amount)`` with a unique ``seq``. Settlement must equal applying valid
transfers one at a time in ascending ``seq``: a transfer is accepted when its amount is
strictly below the source's current balance (an account is never emptied), and a rejected
transfer changes nothing.

Settlement narrows balances down. A round folds every account's transfers in ``seq`` order and keeps
the least and the greatest balance that it can have, whatever becomes of the transfers still open.
An amount below the least balance is accepted for good, one that reaches the greatest is rejected
for good, and what is decided no longer widens the bounds. Only open transfers, and those accepted in
the round before, go to the next round, with the known part of their source's balance.

Open transfers wait for each other in chains, which rounds alone would follow link by link. So once
few enough are left, or a round hardly settles any, the first ``REPLAY_TRANSFERS`` of them are
applied one after the other in one task. The number of rounds thus depends on how many transfers
are in doubt, not on how many an account has.

An account with very many transfers is cut into chunks by ``seq``, folded side by side. A chunk
starts from what is known of those before it; sums per chunk are enough for that.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from fathom.session import ScratchTables, work_dir

#: An account's transfers are cut into chunks of about this many.
CHUNK_LEGS = 1 << 18
#: Transfers that one task applies one after the other.
REPLAY_TRANSFERS = 1 << 18
#: A round that leaves more than this share of the open transfers open is followed by a replay.
SLOW_ROUND = 0.9

#: Start rows of chunks come before all their transfers.
FIRST_SEQ = -(1 << 63)
START, CREDIT, DEBIT = 0, 1, 2

#: Transfers under settlement. ``known`` is the decided part of the source's balance before the
#: transfer, as of the last round; a null ``accepted`` is open, a null chunk an account of one.
OPEN = (
    "seq long, src long, dst long, amount long, src_chunk long, dst_chunk long, known long, "
    "accepted boolean"
)


def distinct_transfers(transfers: DataFrame) -> DataFrame:
    """One row per ``seq``; rows sharing a ``seq`` are copies."""
    return transfers.dropDuplicates(["seq"])


def validate(transfers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every transfer with ``reason``: the first failed check, or null when it may settle.

    Checks in order: ``missing_field`` (src, dst or amount null), ``non_positive_amount``,
    ``unknown_account`` (src or dst is not an account).
    """
    ids = accounts.select("account_id").distinct()
    known_src = ids.select(F.col("account_id").alias("src"), F.lit(True).alias("_src_ok"))
    known_dst = ids.select(F.col("account_id").alias("dst"), F.lit(True).alias("_dst_ok"))
    t = transfers.join(known_src, "src", "left").join(known_dst, "dst", "left")
    reason = (
        F.when(
            F.col("src").isNull() | F.col("dst").isNull() | F.col("amount").isNull(),
            F.lit("missing_field"),
        )
        .when(F.col("amount") <= 0, F.lit("non_positive_amount"))
        .when(F.col("_src_ok").isNull() | F.col("_dst_ok").isNull(), F.lit("unknown_account"))
    )
    return t.withColumn("reason", reason).drop("_src_ok", "_dst_ok")


def _chunk_spans(stats: DataFrame, chunk_legs: int) -> DataFrame:
    """Accounts with more legs than one chunk takes: first seq and seqs per chunk."""
    span = F.ceil((F.col("hi") - F.col("lo") + 1) * F.lit(chunk_legs) / F.col("n")).cast("long")
    return stats.where(F.col("n") > chunk_legs).select("account", "lo", span.alias("span"))


def busy_accounts(valid: DataFrame, chunk_legs: int = CHUNK_LEGS) -> DataFrame:
    """The spans of chunks for accounts that send and receive very many transfers."""
    stats = _legs(valid.select("seq", "src", "dst")).groupBy("account").agg(
        F.count("*").alias("n"), F.min("seq").alias("lo"), F.max("seq").alias("hi")
    )
    return _chunk_spans(stats, chunk_legs)


def _with_chunk(df: DataFrame, busy: DataFrame, account: str) -> DataFrame:
    """Add ``<account>_chunk``: the chunk in which a transfer falls, null where there is only one."""
    spans = busy.select(F.col("account").alias(account), "lo", "span")
    chunk = F.floor((F.col("seq") - F.col("lo")) / F.col("span"))
    return df.join(spans, account, "left").withColumn(f"{account}_chunk", chunk).drop("lo", "span")


def _with_chunks(transfers: DataFrame, busy: DataFrame) -> DataFrame:
    """Add the chunks in which a transfer falls for its source and for its destination."""
    return _with_chunk(_with_chunk(transfers, busy, "src"), busy, "dst")


def _legs(transfers: DataFrame) -> DataFrame:
    """Each transfer as seen by its source and, where another account receives it, by that one.

    Adds ``kind`` and ``account``. Both sides come from one pass over ``transfers``.
    """
    ends = F.stack(F.lit(2), F.lit(DEBIT), F.col("src"), F.lit(CREDIT), F.col("dst"))
    legs = transfers.select(ends.alias("kind", "account"), "*")
    return legs.where((F.col("kind") == DEBIT) | (F.col("src") != F.col("dst")))


def _chunked_legs(transfers: DataFrame) -> DataFrame:
    """``_legs`` with ``chunk``, the one in which a leg falls for its account."""
    chunk = F.when(F.col("kind") == DEBIT, F.col("src_chunk")).otherwise(F.col("dst_chunk"))
    return _legs(transfers).withColumn("chunk", chunk)


def _in_chunks(transfers: DataFrame) -> DataFrame:
    """Transfers of accounts that are cut into chunks; Parquet skips blocks without any."""
    return transfers.where(F.col("src_chunk").isNotNull() | F.col("dst_chunk").isNotNull())


def _chunk_starts(legs: DataFrame) -> DataFrame:
    """For every chunk, what earlier chunks change: newly known, at the least and at the most."""
    moves = (F.col("kind") == CREDIT) | F.col("dst").isNull() | (F.col("dst") != F.col("account"))
    signed = F.when(F.col("kind") == CREDIT, F.col("amount")).otherwise(-F.col("amount"))
    known = F.when(F.col("accepted"), signed).otherwise(0)
    unsure = F.when(F.col("accepted").isNull(), signed).otherwise(0)
    sums = legs.where(moves & F.col("chunk").isNotNull()).groupBy("account", "chunk")
    sums = sums.agg(
        F.sum(known).alias("known"),
        F.sum(known + F.least(unsure, F.lit(0))).alias("least"),
        F.sum(known + F.greatest(unsure, F.lit(0))).alias("most"),
    )
    before = Window.partitionBy("account").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    return sums.select(
        "account",
        "chunk",
        F.lit(START).alias("kind"),
        F.lit(FIRST_SEQ).alias("seq"),
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("known", "least", "most")],
    )


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    """Rows in the form of ``OPEN``."""
    fields = [c.split() for c in OPEN.split(", ")]
    columns = zip(*rows, strict=True) if rows else [()] * len(fields)
    types = {"long": pa.int64(), "boolean": pa.bool_()}
    arrays = [pa.array(v, types[t]) for v, (_, t) in zip(columns, fields, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, [name for name, _ in fields])


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Rows of a batch as plain values; NumPy lists columns without nulls much faster."""
    columns = (c.to_pylist() if c.null_count else c.to_numpy(zero_copy_only=False).tolist() for c in batch.columns)
    return zip(*columns, strict=True)


def _narrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold sorted legs with bounds on the balance; returns the transfers that were open."""
    group, known, least, most = None, 0, 0, 0
    for batch in batches:
        out = []
        for row in _rows(batch):
            account, chunk, kind, seq, amount, dst, dst_chunk, before, accepted, low, high = row
            if (account, chunk) != group:
                group, known, least, most = (account, chunk), 0, 0, 0
            if kind == START:
                known, least, most = before, low, high
            elif kind == CREDIT:
                most += amount
                if accepted:
                    known += amount
                    least += amount
            else:
                low, high, flag = before + least, before + most, accepted
                if accepted is None:
                    if amount <= 0 or amount >= high:
                        flag = False
                    elif amount < low:
                        flag = True
                    out.append((seq, account, dst, amount, chunk, dst_chunk, before + known, flag))
                if dst == account or flag is False:
                    continue
                if flag:
                    low, high = max(low - amount, 1), high - amount
                    if accepted:
                        known -= amount
                else:
                    # Accepted, it leaves at least 1; rejected, the balance was no more than it.
                    low, high = min(low, 1) if low <= amount else low - amount, max(high - amount, amount)
                least, most = low - before, high - before
        yield _batch(out)


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply transfers one after the other; returns those that were open, decided."""
    change: dict[int, int] = {}
    for batch in batches:
        out = []
        for row in _rows(batch):
            seq, src, dst, amount, src_chunk, dst_chunk, known, accepted = row
            flag = accepted
            if accepted is None:
                flag = 0 < amount < known + change.get(src, 0)
                out.append((seq, src, dst, amount, src_chunk, dst_chunk, known, flag))
            if flag:
                change[src] = change.get(src, 0) - amount
                change[dst] = change.get(dst, 0) + amount
        yield _batch(out)


def settle(
    valid: DataFrame,
    accounts: DataFrame,
    chunk_legs: int = CHUNK_LEGS,
    replay_transfers: int = REPLAY_TRANSFERS,
    stored: bool = False,
) -> tuple[DataFrame, int]:
    """``valid`` transfers with ``accepted``, in a written table, and the number of rounds.

    The table also tells the chunks of busy accounts. A null ``dst`` makes a transfer a plain
    withdrawal. Every ``src`` must be an account. ``valid`` is read more than once, so it is
    written first, unless it is ``stored`` already.
    """
    spark = valid.sparkSession
    steps = ScratchTables(spark, "settle")
    try:
        valid = valid.select("seq", "src", "dst", "amount")
        if not stored:
            valid = steps.cut(valid)
        busy, n_busy = steps.cut_counted(busy_accounts(valid, chunk_legs))
        opening = accounts.select(F.col("account_id").alias("src"), F.col("balance").cast("long").alias("known"))
        chunked = _with_chunks(valid, busy).join(opening, "src")
        names = [c.split()[0] for c in OPEN.split(", ")]
        left = chunked.withColumn("accepted", F.lit(None).cast("boolean")).select(*names)
        tables, rounds, n_before = [], 0, None
        while True:
            rounds += 1
            unset = F.lit(None).cast("long")
            legs = _chunked_legs(left).withColumns({"least": unset, "most": unset})
            if n_busy:
                starts = _chunk_starts(_chunked_legs(_in_chunks(left)))
                legs = legs.unionByName(starts, allowMissingColumns=True)
            legs = legs.select(
                "account", "chunk", "kind", "seq", "amount", "dst", "dst_chunk", "known", "accepted", "least", "most"
            )
            legs = legs.repartition("account", "chunk").sortWithinPartitions("account", "chunk", "seq")
            counts = Observation()
            rejected = F.coalesce(~F.col("accepted"), F.lit(False))
            folded = legs.mapInArrow(_narrow, OPEN).observe(
                counts, F.count_if(F.col("accepted").isNull()).alias("open"), F.count_if(~rejected).alias("rows")
            )
            left = steps.cut(folded).where(~rejected)
            tables.append(steps.newest)
            n_open, n_rows = counts.get["open"], counts.get["rows"]
            if not n_open:
                break
            if n_rows > replay_transfers and (n_before is None or n_open < SLOW_ROUND * n_before):
                n_before = n_open
                continue
            first = left
            if n_rows > replay_transfers:
                share = replay_transfers / n_rows
                last = left.approxQuantile("seq", [share / 2], share / 4)[0]
                first, rest = left.where(F.col("seq") <= last), left.where(F.col("seq") > last)
            replayed = first.repartition(1).sortWithinPartitions("seq").mapInArrow(_replay, OPEN)
            decided = steps.cut(replayed)
            tables.append(steps.newest)
            if first is left:
                break
            left = rest.unionByName(first.where("accepted")).unionByName(decided.where("accepted"))
            n_before = None
        settled = work_dir(spark, "settled-transfers")
        log = spark.read.schema(OPEN).parquet(*tables).where("accepted IS NOT NULL")
        log.select("seq", "src", "dst", "amount", "src_chunk", "dst_chunk", "accepted").write.parquet(settled)
        return spark.read.parquet(settled), rounds
    finally:
        steps.close()


def outcomes(transfers: DataFrame, settled: DataFrame) -> DataFrame:
    """Every distinct transfer with ``accepted``; transfers that were never valid are rejected."""
    return transfers.join(settled.select("seq", "accepted"), "seq", "left").select(
        "seq", "src", "dst", "amount", F.coalesce("accepted", F.lit(False)).alias("accepted")
    )


def account_totals(accounts: DataFrame, settled: DataFrame) -> DataFrame:
    """Per account: opening and closing balance, accepted debits, money in and out."""
    accepted = settled.where("accepted")
    moved = F.when(F.col("src") != F.col("dst"), F.col("amount")).otherwise(0)
    paid = accepted.groupBy(F.col("src").alias("account_id")).agg(
        F.sum(moved).alias("total_out"), F.count("*").alias("n_debits")
    )
    received = accepted.groupBy(F.col("dst").alias("account_id")).agg(F.sum(moved).alias("total_in"))
    totals = accounts.select("account_id", F.col("balance").alias("opening_balance"))
    totals = totals.join(paid, "account_id", "left").join(received, "account_id", "left")
    totals = totals.fillna(0, ["total_in", "total_out", "n_debits"])
    closing = F.col("opening_balance") + F.col("total_in") - F.col("total_out")
    return totals.withColumn("closing_balance", closing)


def running_balances(changes: DataFrame, in_chunks: DataFrame, accounts: DataFrame) -> DataFrame:
    """``changes`` (``account_id``, ``chunk``, ``seq``, ``change``) with ``balance_after`` each of them.

    ``in_chunks`` are the changes whose ``chunk`` is not null: those of accounts with very many.
    Their chunks are summed up side by side, each from the total of those before it.
    """
    sums = in_chunks.groupBy("account_id", "chunk").agg(F.sum("change").alias("total"))
    before = Window.partitionBy("account_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = sums.select("account_id", "chunk", F.sum("total").over(before).alias("carried"))
    # Other accounts have one chunk, numbered 0 as the first of a busy account.
    number = F.coalesce("chunk", F.lit(0)).alias("chunk")
    start = (F.col("balance") + F.coalesce("carried", F.lit(0))).alias("start")
    starts = accounts.join(carried, "account_id", "left").select("account_id", number, start)
    rows = changes.withColumn("chunk", number).join(starts, ["account_id", "chunk"])
    so_far = Window.partitionBy("account_id", "chunk").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    balance = F.col("start") + F.sum("change").over(so_far)
    return rows.withColumn("balance_after", balance).drop("chunk", "start")


def _changes(accepted: DataFrame) -> DataFrame:
    """What each accepted transfer changes on the accounts at its ends."""
    sent = F.col("kind") == DEBIT
    change = F.when(F.col("src") == F.col("dst"), F.lit(0)).when(sent, -F.col("amount")).otherwise(F.col("amount"))
    return _chunked_legs(accepted).select(
        F.col("account").alias("account_id"),
        "chunk",
        "seq",
        F.when(sent, F.col("dst")).otherwise(F.col("src")).alias("other_account"),
        change.alias("change"),
    )


def statements(settled: DataFrame, accounts: DataFrame, chunk_legs: int = CHUNK_LEGS) -> DataFrame:
    """Each accepted transfer on the statement of both its accounts, with the balance it left.

    A transfer within one account appears once, with no change. Transfers from ``settle`` keep
    the chunks that they have; others are cut by ``chunk_legs``.
    """
    accepted = settled.where("accepted")
    if "src_chunk" not in settled.columns:
        accepted = _with_chunks(accepted, busy_accounts(accepted, chunk_legs))
    in_chunks = _changes(_in_chunks(accepted)).where("chunk IS NOT NULL")
    return running_balances(_changes(accepted), in_chunks, accounts)


def withdrawals(
    transfers: DataFrame, accounts: DataFrame, chunk_legs: int = CHUNK_LEGS
) -> DataFrame:
    """Each transfer as a withdrawal from ``src`` only, in ``seq`` order per account.

    Rows whose ``src`` is an account and whose amount is non-null are considered; one is
    accepted when ``0 < amount < balance`` and then lowers the balance. Returns ``seq, src,
    amount, accepted, balance_after``. Busy senders are folded in chunks like settlement.
    """
    ids = accounts.select(F.col("account_id").alias("src"))
    considered = (
        transfers.where(F.col("amount").isNotNull())
        .join(ids, "src", "left_semi")
        .select("seq", "src", F.lit(None).cast("long").alias("dst"), "amount")
    )
    settled, _ = settle(considered, accounts, chunk_legs)
    change = F.when(F.col("accepted"), -F.col("amount")).otherwise(0)
    rows = settled.select(
        F.col("src").alias("account_id"),
        F.col("src_chunk").alias("chunk"),
        "seq",
        "amount",
        "accepted",
        change.alias("change"),
    )
    return running_balances(rows, rows.where("chunk IS NOT NULL"), accounts).select(
        "seq", F.col("account_id").alias("src"), "amount", "accepted", "balance_after"
    )


def deposits(transfers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each transfer as a deposit into ``dst`` only; non-positive amounts are rejected."""
    ok = transfers.where(F.col("amount").isNotNull() & (F.col("amount") > 0) & F.col("dst").isNotNull())
    per_account = ok.groupBy(F.col("dst").alias("account_id")).agg(
        F.sum("amount").alias("_in"), F.count("*").alias("_n")
    )
    return accounts.join(per_account, "account_id", "left").select(
        "account_id",
        (F.col("balance") + F.coalesce("_in", F.lit(0))).cast("bigint").alias("balance"),
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("n_deposits"),
    )
