"""Named integer sets maintained by a log of add, remove and contains calls.

A call log is ``(seq, set_name, key, op)`` with a unique ``seq``. Replaying it one call at a
time gives each call a boolean: add is true when the key was absent, remove and contains when
it was present. Whether a key is present before a call depends only on the latest add or
remove of that key before it, so replay is a "last non-null value before me" scan per
``(set_name, key)``.

The scan is segmented so that a hot key never lands in one task: calls are cut into chunks
of ``chunk_size`` consecutive ``seq`` values (so a chunk holds at most that many calls of one
key), the scan runs inside each chunk, and a small per-chunk summary supplies the state a key
carries into each chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fathom.functions.text import SET_OPS, normalized_op
from fathom.session import broadcast_if_small

KEYS = ("set_name", "key")

#: Keys fall into this many groups, whose calls are counted to find keys with very many.
KEY_GROUPS = 1 << 14


def classify_calls(raw: DataFrame) -> DataFrame:
    """Every call with the normalised op (``norm_op``) and ``reason``, null for a valid call.

    ``op`` is trimmed and lower-cased; a call is valid when the result is add, remove or
    contains and ``key`` is not null. Works on tables and streams alike (no state).
    """
    calls = raw.withColumn("norm_op", normalized_op("op"))
    reason = (
        F.when(F.col("op").isNull(), F.lit("missing_op"))
        .when(~F.col("norm_op").isin(*SET_OPS), F.lit("unknown_op"))
        .when(F.col("key").isNull(), F.lit("missing_key"))
    )
    return calls.withColumn("reason", reason)


def valid_of(classified: DataFrame) -> DataFrame:
    """Valid calls of a classified log, carrying the normalised op."""
    return classified.where(F.col("reason").isNull()).select(
        "seq", "set_name", "key", F.col("norm_op").alias("op"), "issued_at"
    )


def quarantine_of(classified: DataFrame) -> DataFrame:
    """Invalid calls of a classified log, with their raw op and the reason."""
    return classified.where(F.col("reason").isNotNull()).select(
        "seq", "set_name", "key", "op", "issued_at", "reason"
    )


def clean_calls(raw: DataFrame, dedupe: bool = True) -> tuple[DataFrame, DataFrame]:
    """Split a raw call log into valid calls and quarantined ones.

    Copies of a ``seq`` are identical, so each side is de-duplicated after the split and the
    shuffle only carries its own rows. ``dedupe=False`` skips that for consumers that are
    indifferent to copies (the last add or remove per key, distinct keys). Valid rows carry the
    normalised op; quarantined rows keep the raw op with a reason.
    """
    calls = classify_calls(raw)
    valid, quarantine = valid_of(calls), quarantine_of(calls)
    if dedupe:
        valid, quarantine = valid.dropDuplicates(["seq"]), quarantine.dropDuplicates(["seq"])
    return valid, quarantine


def _state_op() -> Column:
    return F.when(F.col("op").isin("add", "remove"), F.col("op"))


def _latest_state() -> Column:
    """Aggregate: the op of the latest add or remove by ``seq`` (null when none)."""
    return F.max(F.when(_state_op().isNotNull(), F.struct("seq", _state_op().alias("op")))).getField(
        "op"
    )


def _key_group() -> Column:
    return F.pmod(F.hash(*KEYS), F.lit(KEY_GROUPS))


def busy_groups(calls: DataFrame, chunk_size: int) -> list[int]:
    """Groups of keys with more calls than one chunk takes: every key with so many is in one."""
    counts = calls.groupBy(_key_group().alias("key_group")).agg(F.count("*").alias("n"))
    return [r["key_group"] for r in counts.where(F.col("n") > chunk_size).collect()]


def replay(calls: DataFrame, chunk_size: int = 1 << 20, busy: list[int] | None = None) -> DataFrame:
    """Each valid call with ``result``, the boolean it returns when calls apply in ``seq`` order.

    With ``busy``, from ``busy_groups``, only keys of these groups are cut into chunks, which
    saves the others the summary. Each call then also has its ``_chunk`` and ``_removed_later``,
    the first remove of its key in a later chunk.
    """
    state = _state_op()
    chunk = F.floor(F.col("seq") / F.lit(chunk_size)).cast("bigint")
    if busy is not None:
        chunk = F.when(_key_group().isin(busy), chunk).otherwise(F.lit(0))
    chunked = calls.withColumn("_chunk", chunk)
    inside = (
        Window.partitionBy(*KEYS, "_chunk")
        .orderBy("seq")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunked = chunked.withColumn("_local", F.last(state, ignorenulls=True).over(inside))
    if busy == []:
        none = {"_carry": F.lit(None).cast("string"), "_removed_later": F.lit(None).cast("bigint")}
        joined = chunked.withColumns(none)
    else:
        cut = chunked if busy is None else chunked.where(_key_group().isin(busy))
        removed = F.min(F.when(F.col("op") == "remove", F.col("seq")))
        summary = cut.groupBy(*KEYS, "_chunk").agg(_latest_state().alias("_last"), removed.alias("_removed"))
        by_key = Window.partitionBy(*KEYS)
        before = by_key.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
        later = by_key.orderBy(F.desc("_chunk")).rowsBetween(Window.unboundedPreceding, -1)
        carry = summary.select(
            *KEYS,
            "_chunk",
            F.last("_last", ignorenulls=True).over(before).alias("_carry"),
            F.last("_removed", ignorenulls=True).over(later).alias("_removed_later"),
        )
        joined = chunked.join(carry, [*KEYS, "_chunk"], "left")
    present = F.coalesce(F.coalesce("_local", "_carry") == F.lit("add"), F.lit(False))
    result = F.when(F.col("op") == "add", ~present).otherwise(present)
    given = [] if busy is None else ["_chunk", "_removed_later"]
    return joined.select("seq", *KEYS, "op", result.alias("result"), *given)


def outcome_counts(results: DataFrame) -> DataFrame:
    """Per op: calls that returned true and calls that returned false."""
    return results.groupBy("op").agg(
        F.count_if(F.col("result")).alias("n_true"),
        F.count_if(~F.col("result")).alias("n_false"),
    )


def key_states(calls: DataFrame) -> DataFrame:
    """Per ``(set_name, key)`` named by a call: ``member``, true when its last add/remove is an add."""
    return calls.groupBy(*KEYS).agg(
        F.coalesce(_latest_state() == F.lit("add"), F.lit(False)).alias("member")
    )


def latest_states(calls: DataFrame) -> DataFrame:
    """Per ``(set_name, key)``: the latest add or remove (``op``, null when none), and the last ``seq``."""
    return calls.groupBy(*KEYS).agg(_latest_state().alias("op"), F.max("seq").alias("seq"))


def membership_periods(calls: DataFrame, chunk_size: int = 1 << 20) -> DataFrame:
    """Each period of a key in a set: the add that began it and the remove that ended it, if any.

    Calls that changed a set alternate between add and remove for each key, so a period ends at
    the next such call. Copies of a call change nothing and may stay in. Chunks of ``seq`` keep a
    hot key out of a single task, as in ``replay``; a period still open at the end of a chunk ends
    at the first remove in a later one.
    """
    calls = calls.dropna(subset=list(KEYS)).where(_state_op().isNotNull())
    busy = busy_groups(calls, chunk_size)
    changes = replay(calls, chunk_size, busy).where("result")
    inside = Window.partitionBy(*KEYS, "_chunk").orderBy("seq")
    ended = F.coalesce(F.lead("seq").over(inside), F.col("_removed_later"))
    periods = changes.withColumn("to_seq", ended).where(F.col("op") == "add")
    return periods.select(*KEYS, F.col("seq").alias("from_seq"), "to_seq")


def final_members(calls: DataFrame) -> DataFrame:
    """Members of every set after the whole log applies."""
    return key_states(calls).where("member").select(*KEYS)


def set_sizes(calls: DataFrame) -> DataFrame:
    """Final size of every set named by a valid call; a set that ends empty has size 0."""
    return key_states(calls).groupBy("set_name").agg(F.count_if("member").alias("size"))


def bulk_add(calls: DataFrame) -> DataFrame:
    """Distinct keys named by an add call, per set; order ignored."""
    return calls.where(F.col("op") == "add").select(*KEYS).distinct()


def bulk_remove(calls: DataFrame) -> DataFrame:
    """Keys added to a set and never removed from it, ignoring order."""
    removed = calls.where(F.col("op") == "remove").select(*KEYS).distinct()
    return bulk_add(calls).join(removed, list(KEYS), "left_anti")


def probe(calls: DataFrame, members: DataFrame) -> DataFrame:
    """Every contains call with ``present``: its key is in ``members`` for its set."""
    marked = members.select(*KEYS, F.lit(True).alias("_hit"))
    probes = calls.where(F.col("op") == "contains").select("seq", *KEYS)
    return probes.join(marked, list(KEYS), "left").select(
        "seq", *KEYS, F.coalesce("_hit", F.lit(False)).alias("present")
    )


def intersect_with(members: DataFrame, reference: str, max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Members of every other set that are also members of set ``reference``."""
    ref = members.where(F.col("set_name") == F.lit(reference)).select("key")
    ref = broadcast_if_small(ref, max_broadcast_rows)
    return members.where(F.col("set_name") != F.lit(reference)).join(ref, "key", "left_semi").select(
        *KEYS
    )


def ordered(members: DataFrame, bucket_size: int = 1 << 16) -> DataFrame:
    """Each member with its 1-based position in ascending key order within its set.

    Keys are bucketed; a per-bucket count gives each bucket its offset within the set, and
    ``row_number`` runs inside buckets, so one very large set spreads over many tasks.
    """
    b = F.floor(F.col("key") / F.lit(bucket_size)).cast("bigint")
    bucketed = members.select(*KEYS).withColumn("_bucket", b)
    counts = bucketed.groupBy("set_name", "_bucket").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "set_name",
        "_bucket",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy("set_name")
                .orderBy("_bucket")
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    inner = F.row_number().over(Window.partitionBy("set_name", "_bucket").orderBy("key"))
    return (
        bucketed.withColumn("_rank", inner)
        .join(offsets, ["set_name", "_bucket"])
        .select(*KEYS, (F.col("_offset") + F.col("_rank")).cast("bigint").alias("position"))
    )
