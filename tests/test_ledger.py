"""Settlement by narrowing bounds and replays, checked against a serial Python ledger."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from fathom.operators import ledger

ACCOUNTS = "account_id long, balance long"
TRANSFERS = "seq long, src long, dst long, amount long"


def _settle(spark, accounts, transfers, **chunking):
    acc = spark.createDataFrame(accounts, ACCOUNTS)
    tr = spark.createDataFrame(transfers, TRANSFERS)
    checked = ledger.validate(tr, acc)
    valid = checked.where(F.col("reason").isNull()).select("seq", "src", "dst", "amount")
    settled, rounds = ledger.settle(valid, acc, **chunking)
    flags = {r["seq"]: r["accepted"] for r in ledger.outcomes(checked, settled).collect()}
    balances = {r["account_id"]: r["closing_balance"] for r in ledger.account_totals(acc, settled).collect()}
    return flags, balances, rounds


def _serial(accounts, transfers):
    bal = dict(accounts)
    flags = {}
    for seq, src, dst, amount in sorted(transfers, key=lambda t: t[0]):
        ok = (
            None not in (src, dst, amount)
            and amount > 0
            and src in bal
            and dst in bal
            and amount < bal[src]
        )
        flags[seq] = ok
        if ok:
            bal[src] -= amount
            bal[dst] += amount
    return flags, bal


def test_rejected_debit_blocks_the_chain(spark):
    flags, _, _ = _settle(spark, [(1, 10), (2, 1), (3, 1)], [(1, 1, 2, 10), (2, 2, 3, 5)])
    assert flags == {1: False, 2: False}


def test_accepted_credit_enables_a_later_debit(spark):
    flags, bal, _ = _settle(spark, [(1, 10), (2, 1), (3, 1)], [(1, 1, 2, 9), (2, 2, 3, 5)])
    assert flags == {1: True, 2: True}
    assert bal == {1: 1, 2: 5, 3: 6}


def test_withdrawals_strict_guard(spark):
    acc = spark.createDataFrame([(1, 100)], ACCOUNTS)
    tr = spark.createDataFrame([(i, 1, 2, a) for i, a in enumerate([100, 0, 60, 50, 39])], TRANSFERS)
    rows = ledger.withdrawals(tr, acc).orderBy("seq").collect()
    assert [r["accepted"] for r in rows] == [False, False, True, False, True]
    assert rows[-1]["balance_after"] == 1


@pytest.mark.parametrize("seed,opening,replay", [(1, 50, 1 << 18), (2, 200, 20), (3, 20, 60), (4, 200, 0)])
def test_settlement_equals_serial_replay(spark, seed, opening, replay):
    rng = random.Random(seed)
    accounts = [(a, opening if a else 5000) for a in range(12)]
    transfers = []
    for seq in rng.sample(range(10_000), 400):
        src = rng.choice([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 99, None])
        dst = rng.choice([11, 11, 11, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 0, None])
        amount = rng.choice([rng.randint(1, 60), rng.randint(1, 60), 0, -5, 10**9, None])
        transfers.append((seq, src, dst, amount))
    want_flags, want_bal = _serial(accounts, transfers)
    flags, bal, _ = _settle(spark, accounts, transfers, replay_transfers=replay)
    assert flags == want_flags
    assert bal == want_bal
    assert sum(bal.values()) == sum(b for _, b in accounts)


@pytest.mark.parametrize("seed,opening,hub", [(4, 30, 100), (5, 80, 5), (6, 15, 40)])
def test_hot_accounts_folded_in_chunks_equal_serial_replay(spark, seed, opening, hub):
    # Account 0 receives and pays most transfers, so it is cut into chunks of a few legs;
    # small balances make guards fail inside chunks, so chunk start balances must settle.
    rng = random.Random(seed)
    accounts = [(a, hub if a == 0 else opening) for a in range(8)]
    transfers = []
    for seq in rng.sample(range(5000), 300):
        if rng.random() < 0.6:
            src, dst = (0, rng.randint(1, 7)) if rng.random() < 0.5 else (rng.randint(1, 7), 0)
        else:
            src, dst = rng.randint(0, 7), rng.randint(0, 7)
        transfers.append((seq, src, dst, rng.randint(1, 40)))
    want_flags, want_bal = _serial(accounts, transfers)
    flags, bal, _ = _settle(spark, accounts, transfers, chunk_legs=9, replay_transfers=50)
    assert flags == want_flags
    assert bal == want_bal


def test_large_balances_stay_exact_across_chunks(spark):
    # Amounts above 2**53, where floats would round; account 0 is cut into chunks of a few legs.
    rng, unit = random.Random(8), 2**53 + 1
    accounts = [(0, 3 * unit), (1, 2 * unit), (2, unit), (3, 5)]
    amounts = [unit, unit - 1, unit + 1, 2 * unit, 1, 2]
    transfers = []
    for seq in rng.sample(range(1000), 120):
        src, dst = rng.choice([(0, rng.randint(1, 3)), (rng.randint(1, 3), 0)])
        transfers.append((seq, src, dst, rng.choice(amounts)))
    want_flags, want_bal = _serial(accounts, transfers)
    flags, bal, _ = _settle(spark, accounts, transfers, chunk_legs=7)
    assert flags == want_flags
    assert bal == want_bal


def test_rounds_do_not_grow_with_the_transfers_of_an_account(spark):
    # Six nearly empty accounts, so that almost every transfer hangs on those before it.
    rounds = []
    for n in (200, 2000, 20_000):
        rng = random.Random(9)
        accounts = [(a, 30) for a in range(6)]
        transfers = [(seq, rng.randrange(6), rng.randrange(6), rng.randint(1, 40)) for seq in range(n)]
        flags, bal, count = _settle(spark, accounts, transfers)
        assert (flags, bal) == _serial(accounts, transfers)
        rounds.append(count)
    assert rounds == [1, 1, 1]


@pytest.mark.parametrize("chunk_legs", [10**9, 4])
def test_statements_carry_the_balance_of_each_account(spark, chunk_legs):
    rng = random.Random(10)
    accounts = [(0, 500), (1, 20), (2, 0), (3, 7)]
    transfers = [(seq, rng.choice([0, 0, 1, 2]), rng.randrange(3), rng.randint(1, 60)) for seq in rng.sample(range(900), 80)]
    flags, _ = _serial(accounts, transfers)
    balances, want = dict(accounts), {}
    for seq, src, dst, amount in sorted(transfers):
        if flags[seq]:
            for account, other, change in ((src, dst, -amount), (dst, src, amount)):
                change = 0 if src == dst else change
                balances[account] += change
                want[account, seq] = (other, change, balances[account])
    settled = spark.createDataFrame([(*t, flags[t[0]]) for t in transfers], f"{TRANSFERS}, accepted boolean")
    rows = ledger.statements(settled, spark.createDataFrame(accounts, ACCOUNTS), chunk_legs).collect()
    assert len(rows) == len(want)
    assert {(r.account_id, r.seq): (r.other_account, r.change, r.balance_after) for r in rows} == want


@pytest.mark.parametrize("chunk_legs", [10**9, 5])
def test_statements_of_settled_transfers_end_at_the_closing_balances(spark, chunk_legs):
    rng = random.Random(11)
    accounts = [(a, 60) for a in range(6)]
    transfers = [(seq, rng.choice([0, 0, 1, 2, 3]), rng.choice([0, 0, 3, 4]), rng.randint(1, 50)) for seq in range(120)]
    acc, tr = spark.createDataFrame(accounts, ACCOUNTS), spark.createDataFrame(transfers, TRANSFERS)
    settled, _ = ledger.settle(tr, acc, chunk_legs)
    flags, closing = _serial(accounts, transfers)
    rows = sorted(ledger.statements(settled, acc).collect(), key=lambda r: r.seq)
    assert {r.seq for r in rows} == {seq for seq, ok in flags.items() if ok}
    balances = dict(accounts)
    for r in rows:
        balances[r.account_id] += r.change
        assert r.balance_after == balances[r.account_id]
    assert balances == closing


def test_statements_leave_out_ends_that_are_no_account(spark):
    acc = spark.createDataFrame([(1, 10), (2, 20)], ACCOUNTS)
    moved = [(1, 1, None, 3, True), (2, None, 2, 4, True), (3, 9, 2, 5, True), (4, 2, 2, 6, True), (5, 1, 2, 7, None)]
    settled = spark.createDataFrame(moved, f"{TRANSFERS}, accepted boolean")
    rows = sorted(tuple(r) for r in ledger.statements(settled, acc).collect())
    assert rows == [(1, 1, None, -3, 7), (2, 3, 9, 5, 25), (2, 4, 2, 0, 25)]


def test_statements_read_settled_transfers_once(spark):
    acc = spark.createDataFrame([(1, 10), (2, 20)], ACCOUNTS)
    settled, _ = ledger.settle(spark.createDataFrame([(1, 1, 2, 5), (2, 2, 1, 9)], TRANSFERS), acc)
    plan = ledger.statements(settled, acc)._jdf.queryExecution().optimizedPlan().toString()
    # The second scan takes only accounts in chunks, of which Parquet's statistics show none.
    assert plan.count("parquet") == 2
    assert plan.count("isnotnull(src_chunk") == 1


@pytest.mark.parametrize("chunk_legs", [10**9, 6])
def test_withdrawals_equal_serial_guarded_debits(spark, chunk_legs):
    rng = random.Random(chunk_legs % 97)
    accounts = [(0, 900), (1, 50), (2, 0)]
    transfers = [
        (seq, rng.choice([0, 0, 0, 1, 2, 7]), 5, rng.choice([rng.randint(1, 80), 0, -3, None]))
        for seq in rng.sample(range(2000), 200)
    ]
    bal = dict(accounts)
    want = {}
    for seq, src, _, amount in sorted(transfers):
        if src in bal and amount is not None:
            ok = 0 < amount < bal[src]
            if ok:
                bal[src] -= amount
            want[seq] = (ok, bal[src])
    acc = spark.createDataFrame(accounts, ACCOUNTS)
    tr = spark.createDataFrame(transfers, TRANSFERS)
    got = {r["seq"]: (r["accepted"], r["balance_after"]) for r in ledger.withdrawals(tr, acc, chunk_legs).collect()}
    assert got == want
