"""Set-log jobs over the ``set_ops`` table: cleaning, replay, final content and probes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fathom.operators import sets
from fathom.session import work_dir
from fathom.sources.tables import read_table


def valid_calls(spark: SparkSession, data_dir: str, dedupe: bool = True) -> DataFrame:
    """Valid calls; ``dedupe=False`` keeps copies for consumers that ignore them."""
    return sets.clean_calls(read_table(spark, data_dir, "set_ops"), dedupe)[0]


def set_ops_cleaning(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Normalise ops, drop repeated deliveries, write the quarantine and the cleaned log."""
    out = out_dir or work_dir(spark, "set_ops_cleaning")
    valid, quarantine = sets.clean_calls(read_table(spark, data_dir, "set_ops"))
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    valid.write.mode("overwrite").parquet(f"{out}/calls")
    return spark.read.parquet(f"{out}/calls")


def set_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid call with the boolean it returns under serial replay in ``seq`` order."""
    return sets.replay(valid_calls(spark, data_dir))


def membership_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every period in which a key was in a set, with the calls that began and ended it."""
    return sets.membership_periods(valid_calls(spark, data_dir, dedupe=False))


def set_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful and failed calls of each kind under serial replay."""
    return sets.outcome_counts(sets.replay(valid_calls(spark, data_dir)))


def final_set_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return sets.final_members(valid_calls(spark, data_dir, dedupe=False))


def set_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return sets.set_sizes(valid_calls(spark, data_dir, dedupe=False))


def set_bulk_add(spark: SparkSession, data_dir: str) -> DataFrame:
    return sets.bulk_add(valid_calls(spark, data_dir, dedupe=False))


def set_bulk_remove(spark: SparkSession, data_dir: str) -> DataFrame:
    return sets.bulk_remove(valid_calls(spark, data_dir, dedupe=False))


def probe_final_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every contains call answered against the final content of its set."""
    calls = valid_calls(spark, data_dir)
    return sets.probe(calls, sets.final_members(calls))


def members_in_reference_set(
    spark: SparkSession, data_dir: str, reference: str = "global-watchlist"
) -> DataFrame:
    """Final members of every other set that are also final members of ``reference``."""
    return sets.intersect_with(sets.final_members(valid_calls(spark, data_dir, dedupe=False)), reference)


def ordered_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final members with their position in ascending key order within the set."""
    return sets.ordered(sets.final_members(valid_calls(spark, data_dir, dedupe=False)))


VALID_CALLS_SQL = r"""
SELECT seq, set_name, key, op, issued_at FROM (
  SELECT seq, set_name, key, lower(regexp_replace(op, '^\s+|\s+$', '', 'g')) AS op, issued_at
  FROM (SELECT DISTINCT * FROM set_ops))
WHERE op IN ('add', 'remove', 'contains') AND key IS NOT NULL
"""

SET_REPLAY_SQL = f"""
WITH v AS ({VALID_CALLS_SQL}),
r AS (SELECT *, last_value(CASE WHEN op IN ('add', 'remove') THEN op END IGNORE NULLS) OVER (
        PARTITION BY set_name, key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
      FROM v)
SELECT seq, set_name, key, op,
       CASE WHEN op = 'add' THEN coalesce(prev, '') <> 'add' ELSE coalesce(prev, '') = 'add' END AS result
FROM r
"""

MEMBERSHIP_HISTORY_SQL = f"""
SELECT set_name, key, seq AS from_seq, next_seq AS to_seq
FROM (SELECT *, lead(seq) OVER (PARTITION BY set_name, key ORDER BY seq) AS next_seq
      FROM ({SET_REPLAY_SQL}) WHERE result AND op <> 'contains')
WHERE op = 'add'
"""

SET_OUTCOME_COUNTS_SQL = f"""
SELECT op, count(*) FILTER (WHERE result)::BIGINT AS n_true, count(*) FILTER (WHERE NOT result)::BIGINT AS n_false
FROM ({SET_REPLAY_SQL}) GROUP BY op
"""

_KEY_STATES = f"""
SELECT set_name, key,
       coalesce(arg_max(op, seq) FILTER (WHERE op IN ('add', 'remove')) = 'add', false) AS member
FROM ({VALID_CALLS_SQL}) GROUP BY set_name, key
"""

FINAL_SET_MEMBERS_SQL = f"SELECT set_name, key FROM ({_KEY_STATES}) WHERE member"

SET_SIZES_SQL = f"""
SELECT set_name, count(*) FILTER (WHERE member)::BIGINT AS size FROM ({_KEY_STATES}) GROUP BY set_name
"""

SET_BULK_ADD_SQL = f"SELECT DISTINCT set_name, key FROM ({VALID_CALLS_SQL}) WHERE op = 'add'"

SET_BULK_REMOVE_SQL = f"""
SELECT set_name, key FROM ({SET_BULK_ADD_SQL})
EXCEPT SELECT set_name, key FROM ({VALID_CALLS_SQL}) WHERE op = 'remove'
"""

PROBE_FINAL_MEMBERS_SQL = f"""
SELECT c.seq, c.set_name, c.key, (m.key IS NOT NULL) AS present
FROM ({VALID_CALLS_SQL}) c LEFT JOIN ({FINAL_SET_MEMBERS_SQL}) m USING (set_name, key)
WHERE c.op = 'contains'
"""

MEMBERS_IN_REFERENCE_SET_SQL = f"""
WITH m AS ({FINAL_SET_MEMBERS_SQL})
SELECT set_name, key FROM m
WHERE set_name <> 'global-watchlist'
  AND key IN (SELECT key FROM m WHERE set_name = 'global-watchlist')
"""

ORDERED_MEMBERS_SQL = f"""
SELECT set_name, key, row_number() OVER (PARTITION BY set_name ORDER BY key)::BIGINT AS position
FROM ({FINAL_SET_MEMBERS_SQL})
"""

SET_OPS_CLEANING_SQL = VALID_CALLS_SQL
