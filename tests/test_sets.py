"""Set-log replay against a Python set, on logs with hot keys and chunk boundaries."""

from __future__ import annotations

import random

import pytest

from fathom.operators import sets

SCHEMA = "seq long, set_name string, key long, op string, issued_at timestamp"


def _calls(spark, rows):
    return spark.createDataFrame([(s, n, k, o, None) for s, n, k, o in rows], SCHEMA)


def _model(rows):
    state: dict[tuple, bool] = {}
    out = {}
    for seq, name, key, op in sorted(rows):
        present = state.get((name, key), False)
        if op == "add":
            out[seq] = not present
            state[(name, key)] = True
        elif op == "remove":
            out[seq] = present
            state[(name, key)] = False
        else:
            out[seq] = present
    return out, {k for k, v in state.items() if v}


def test_one_key_sequence(spark):
    ops = ["add", "add", "contains", "remove", "remove", "contains"]
    df = _calls(spark, [(i, "s", 7, op) for i, op in enumerate(ops)])
    got = [r["result"] for r in sets.replay(df).orderBy("seq").collect()]
    assert got == [True, False, True, True, False, False]


@pytest.mark.parametrize("chunk_size", [1 << 20, 16, 3])
def test_replay_matches_python_set(spark, chunk_size):
    rng = random.Random(chunk_size)
    rows = []
    for seq in rng.sample(range(5000), 1500):
        name = rng.choice(["hot", "hot", "hot", "a", "b"])
        key = rng.randint(0, 5) if name == "hot" else rng.randint(0, 40)
        rows.append((seq, name, key, rng.choice(["add", "remove", "contains"])))
    want, members = _model(rows)
    df = _calls(spark, rows)
    got = {r["seq"]: r["result"] for r in sets.replay(df, chunk_size=chunk_size).collect()}
    assert got == want
    assert {(r["set_name"], r["key"]) for r in sets.final_members(df).collect()} == members


@pytest.mark.parametrize("chunk_size", [1 << 20, 150, 3])
def test_membership_periods_match_python_set(spark, chunk_size):
    # At 150 only the one hot key is cut into chunks, at 3 nearly all are. Some calls come twice.
    rng = random.Random(chunk_size)
    rows = []
    for seq in rng.sample(range(5000), 900):
        name, key = ("hot", 1) if rng.random() < 0.4 else (rng.choice("ab"), rng.randint(0, 40))
        rows.append((seq, name, key, rng.choice(["add", "remove", "contains"])))
    open_since, want = {}, set()
    for seq, name, key, op in sorted(rows):
        if op == "add":
            open_since.setdefault((name, key), seq)
        elif op == "remove" and (name, key) in open_since:
            want.add((name, key, open_since.pop((name, key)), seq))
    want |= {(*k, seq, None) for k, seq in open_since.items()}
    odd = [(6000, None, 1, "add"), (6001, "a", None, "add"), (6002, "a", 99, None)]
    got = sets.membership_periods(_calls(spark, rows + rows[::7] + odd), chunk_size).collect()
    assert len(got) == len(want)
    assert {tuple(r) for r in got} == want
    assert sets.membership_periods(_calls(spark, odd), chunk_size).collect() == []


def test_membership_periods_shuffle_calls_once(spark):
    df = _calls(spark, [(1, "s", 7, "add"), (2, "s", 7, "remove"), (3, "t", 7, "add")])
    plan = sets.membership_periods(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_cleaning_normalises_and_quarantines(spark):
    # Made-up raw log rows: odd case, padding, unknown and missing ops or keys, a repeat.
    rows = [(1, "s", 1, " ADD "), (2, "s", 1, "Remove"), (3, "s", None, "add"), (4, "s", 2, "clear"),
            (5, "s", 3, None), (1, "s", 1, " ADD "), (6, "s", 2, "\tcontains")]
    valid, quarantine = sets.clean_calls(_calls(spark, rows))
    assert sorted((r["seq"], r["op"]) for r in valid.collect()) == [(1, "add"), (2, "remove"), (6, "contains")]
    assert {r["seq"]: r["reason"] for r in quarantine.collect()} == {3: "missing_key", 4: "unknown_op", 5: "missing_op"}


def test_bulk_operations_probe_intersection_and_order(spark):
    rows = [(1, "r", 5, "add"), (2, "r", 6, "add"), (3, "x", 5, "add"), (4, "x", 6, "add"),
            (5, "x", 6, "remove"), (6, "x", 9, "remove"), (7, "x", 6, "contains"), (8, "x", 5, "contains"),
            (9, "x", 7, "add"), (10, "x", 5, "add")]
    df = _calls(spark, rows)
    assert {tuple(r) for r in sets.bulk_add(df).collect()} == {("r", 5), ("r", 6), ("x", 5), ("x", 6), ("x", 7)}
    assert {tuple(r) for r in sets.bulk_remove(df).collect()} == {("r", 5), ("r", 6), ("x", 5), ("x", 7)}
    members = sets.final_members(df)
    assert {r["seq"]: r["present"] for r in sets.probe(df, members).collect()} == {7: False, 8: True}
    assert {tuple(r) for r in sets.intersect_with(members, "r").collect()} == {("x", 5)}
    ordered = sorted(tuple(r) for r in sets.ordered(members, bucket_size=2).collect())
    assert ordered == [("r", 5, 1), ("r", 6, 2), ("x", 5, 1), ("x", 7, 2)]
    assert {r["set_name"]: r["size"] for r in sets.set_sizes(df).collect()} == {"r": 2, "x": 2}
