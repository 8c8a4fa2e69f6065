"""Ledger jobs over ``accounts`` and ``transfers``: validation, settlement and audits.

Transfers sharing a ``seq`` are copies and count once. Settlement equals applying valid
transfers serially in ascending ``seq`` (see ``fathom.operators.ledger``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.operators import ledger
from fathom.session import work_dir
from fathom.sources.tables import read_table


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    transfers = ledger.distinct_transfers(read_table(spark, data_dir, "transfers"))
    accounts = read_table(spark, data_dir, "accounts").select("account_id", "balance")
    return transfers, accounts


def settle(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Validated transfers (checked once and written), settled valid ones and the accounts."""
    transfers, accounts = _inputs(spark, data_dir)
    path = work_dir(spark, "checked-transfers")
    ledger.validate(transfers, accounts).write.parquet(path)
    checked = spark.read.parquet(path)
    valid = checked.where(F.col("reason").isNull()).select("seq", "src", "dst", "amount")
    settled, _ = ledger.settle(valid, accounts, stored=True)
    return checked, settled, accounts


def transfer_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers that can never settle, with the first failed check."""
    transfers, accounts = _inputs(spark, data_dir)
    return ledger.validate(transfers, accounts).where(F.col("reason").isNotNull()).select(
        "seq", "reason"
    )


def audit(accounts: DataFrame, totals: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One row: total balance before and after, accepted transfers, and whether totals match."""
    before = accounts.agg(F.sum("balance").cast("bigint").alias("total_before"))
    after = totals.agg(F.sum("closing_balance").cast("bigint").alias("total_after"))
    n = outcomes.agg(F.count_if("accepted").alias("n_accepted"))
    # Three one-row aggregates side by side.
    row = before.join(after, how="cross").join(n, how="cross")
    return row.withColumn("matches", F.col("total_before") == F.col("total_after"))


def settle_transfers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole ledger job: quarantine, serial settlement, outcomes, closing balances, audit.

    Raises when the audit finds that settlement created or destroyed money.
    """
    out = out_dir or work_dir(spark, "settle_transfers")
    checked, settled, accounts = settle(spark, data_dir)
    checked.where(F.col("reason").isNotNull()).select("seq", "reason").write.mode(
        "overwrite"
    ).parquet(f"{out}/quarantine")
    ledger.outcomes(checked, settled).write.mode("overwrite").parquet(f"{out}/outcomes")
    ledger.account_totals(accounts, settled).select(
        "account_id", "opening_balance", "closing_balance", "n_debits"
    ).write.mode("overwrite").parquet(f"{out}/balances")
    outcomes = spark.read.parquet(f"{out}/outcomes")
    balances = spark.read.parquet(f"{out}/balances")
    check = audit(accounts, balances, outcomes).collect()[0]
    if not check["matches"]:
        raise RuntimeError(
            f"settlement changed the total balance: {check['total_before']} -> {check['total_after']}"
        )
    return outcomes


def closing_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    _, settled, accounts = settle(spark, data_dir)
    return ledger.account_totals(accounts, settled).select(
        "account_id", "opening_balance", "closing_balance", "n_debits"
    )


def balance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    checked, settled, accounts = settle(spark, data_dir)
    return audit(accounts, ledger.account_totals(accounts, settled), ledger.outcomes(checked, settled))


def account_flow_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    _, settled, accounts = settle(spark, data_dir)
    return ledger.account_totals(accounts, settled).select("account_id", "total_in", "total_out")


def account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted transfer on the statements of its accounts, with the balance it left."""
    _, settled, accounts = settle(spark, data_dir)
    return ledger.statements(settled, accounts)


def apply_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    transfers, accounts = _inputs(spark, data_dir)
    return ledger.deposits(transfers, accounts)


def apply_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    transfers, accounts = _inputs(spark, data_dir)
    return ledger.withdrawals(transfers, accounts)


_T = "(SELECT DISTINCT seq, src, dst, amount FROM transfers)"

TRANSFER_VALIDATION_SQL = f"""
SELECT seq, reason FROM (
  SELECT seq, CASE
    WHEN src IS NULL OR dst IS NULL OR amount IS NULL THEN 'missing_field'
    WHEN amount <= 0 THEN 'non_positive_amount'
    WHEN src NOT IN (SELECT account_id FROM accounts) OR dst NOT IN (SELECT account_id FROM accounts)
      THEN 'unknown_account' END AS reason
  FROM {_T}) WHERE reason IS NOT NULL
"""

APPLY_DEPOSITS_SQL = f"""
SELECT a.account_id, (a.balance + coalesce(d.s, 0))::BIGINT AS balance, coalesce(d.n, 0)::BIGINT AS n_deposits
FROM accounts a LEFT JOIN (
  SELECT dst, sum(amount) AS s, count(*) AS n FROM {_T} WHERE amount > 0 GROUP BY dst) d
ON d.dst = a.account_id
"""

# Serial replay, one transfer per recursion step, carrying every balance in a list.
_SERIAL = f"""
WITH RECURSIVE
acc AS (SELECT account_id, balance, row_number() OVER (ORDER BY account_id) AS pos FROM accounts),
v AS (SELECT t.seq, t.src, t.dst, t.amount, s.pos AS sp, d.pos AS dp,
             row_number() OVER (ORDER BY t.seq) AS rn
      FROM {_T} t JOIN acc s ON s.account_id = t.src JOIN acc d ON d.account_id = t.dst
      WHERE t.amount > 0),
run(rn, bals, accepted) AS (
  SELECT 0::BIGINT, (SELECT list(balance ORDER BY pos) FROM acc), NULL::BOOLEAN
  UNION ALL
  SELECT v.rn,
         CASE WHEN v.amount < run.bals[v.sp]
              THEN list_transform(run.bals, lambda b, i: b
                     - CASE WHEN i = v.sp THEN v.amount ELSE 0 END
                     + CASE WHEN i = v.dp THEN v.amount ELSE 0 END)
              ELSE run.bals END,
         v.amount < run.bals[v.sp]
  FROM run JOIN v ON v.rn = run.rn + 1),
decided AS (SELECT v.seq, run.accepted FROM run JOIN v USING (rn)),
final AS (SELECT bals FROM run ORDER BY rn DESC LIMIT 1)
"""

SETTLE_TRANSFERS_SQL = (
    _SERIAL
    + f"""
SELECT t.seq, t.src, t.dst, t.amount, coalesce(d.accepted, false) AS accepted
FROM {_T} t LEFT JOIN decided d USING (seq)
"""
)

_DEBITS = f"""
SELECT v.src AS account_id, count(*) AS n FROM v JOIN decided d USING (seq)
WHERE d.accepted GROUP BY v.src
"""

CLOSING_BALANCES_SQL = (
    _SERIAL
    + f"""
SELECT acc.account_id, acc.balance AS opening_balance, (SELECT bals FROM final)[acc.pos] AS closing_balance,
       coalesce(x.n, 0)::BIGINT AS n_debits
FROM acc LEFT JOIN ({_DEBITS}) x USING (account_id)
"""
)

BALANCE_AUDIT_SQL = (
    _SERIAL
    + """
SELECT (SELECT sum(balance) FROM accounts)::BIGINT AS total_before,
       (SELECT list_sum(bals) FROM final)::BIGINT AS total_after,
       (SELECT count(*) FROM decided WHERE accepted)::BIGINT AS n_accepted,
       (SELECT sum(balance) FROM accounts) = (SELECT list_sum(bals) FROM final) AS matches
"""
)

ACCOUNT_FLOW_SUMMARY_SQL = (
    _SERIAL
    + """,
moved AS (SELECT v.src, v.dst, v.amount FROM v JOIN decided d USING (seq) WHERE d.accepted AND v.src <> v.dst)
SELECT acc.account_id,
       coalesce((SELECT sum(amount) FROM moved WHERE dst = acc.account_id), 0)::BIGINT AS total_in,
       coalesce((SELECT sum(amount) FROM moved WHERE src = acc.account_id), 0)::BIGINT AS total_out
FROM acc
"""
)

ACCOUNT_STATEMENTS_SQL = (
    _SERIAL
    + """,
legs AS (
  SELECT v.src AS account_id, v.seq, v.dst AS other_account, CASE WHEN v.src = v.dst THEN 0 ELSE -v.amount END AS change
  FROM v JOIN decided d USING (seq) WHERE d.accepted
  UNION ALL
  SELECT v.dst, v.seq, v.src, v.amount FROM v JOIN decided d USING (seq) WHERE d.accepted AND v.src <> v.dst)
SELECT account_id, seq, other_account, change::BIGINT AS change,
       (acc.balance + sum(change) OVER (PARTITION BY account_id ORDER BY seq))::BIGINT AS balance_after
FROM legs JOIN acc USING (account_id)
"""
)

APPLY_WITHDRAWALS_SQL = f"""
WITH RECURSIVE
c AS (SELECT t.seq, t.src, t.amount, a.balance,
             row_number() OVER (PARTITION BY t.src ORDER BY t.seq) AS rn
      FROM {_T} t JOIN accounts a ON a.account_id = t.src WHERE t.amount IS NOT NULL),
run(src, rn, bal, accepted, seq, amount) AS (
  SELECT account_id, 0::BIGINT, balance, NULL::BOOLEAN, NULL::BIGINT, NULL::BIGINT FROM accounts
  UNION ALL
  SELECT c.src, c.rn,
         CASE WHEN c.amount > 0 AND c.amount < run.bal THEN run.bal - c.amount ELSE run.bal END,
         c.amount > 0 AND c.amount < run.bal, c.seq, c.amount
  FROM run JOIN c ON c.src = run.src AND c.rn = run.rn + 1)
SELECT seq, src, amount, accepted, bal AS balance_after FROM run WHERE rn > 0
"""

CURRENT_BALANCES_SQL = (
    _SERIAL
    + """
SELECT acc.account_id, (SELECT bals FROM final)[acc.pos] AS balance FROM acc
"""
)
