"""Near copies, repeated passages and benchmark leaks, against brute force."""

from __future__ import annotations

import hashlib
import random
import re
import time

import numpy as np
import pytest
import xxhash

from fathom.llm import decontaminate, near_copies, repeats
from fathom.llm.components import connected_components


def plain_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints():
    for text in ("", " \n", "One", "Élan a B\x0bc\xa0d e", "a b c d a b c d e f"):
        assert near_copies.fingerprint(text, 4) == plain_fingerprint(text)


@pytest.mark.parametrize("distance", [1, 4, 6])
def test_groups_of_close_fingerprints(spark, distance):
    rng = random.Random(distance)
    prints = {0}
    for _ in range(25):
        centre = rng.getrandbits(64)
        for _ in range(60):
            prints.add(centre)
            flips = rng.sample(range(64), rng.randint(0, distance + 1))
            prints.add(centre ^ sum(1 << b for b in flips))
    values = np.array(sorted(prints), np.uint64)
    rows = [(int(v),) for v in values.view(np.int64)]
    links = near_copies.close_fingerprints(spark.createDataFrame(rows, "p long"), distance)
    root = {r.node: r.root for r in connected_components(links).collect()}
    group = [root.get(v, v) for (v,) in rows]
    expected = np.full(len(values), -1)
    for i in range(len(values)):
        if expected[i] < 0:
            reached, expected[i] = [i], i
            while reached:
                near = np.bitwise_count(values ^ values[reached.pop()]) <= distance
                new = np.flatnonzero(near & (expected < 0))
                expected[new] = i
                reached += new.tolist()
    assert len(set(group)) == len(set(expected)) == len(set(zip(group, expected.tolist())))


def test_one_copy_stays(spark):
    text = " ".join(f"w{i}" for i in range(400))
    rows = [(5, text), (3, text + " end"), (3, text + " end"), (None, text), (8, "other words"), (9, None), (7, "")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, `group` int")
    kept = near_copies.keep_one_copy(spark, docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 7, 8]
    assert near_copies.keep_one_copy(spark, docs.limit(0)).count() == 0


def test_difference_cover():
    cover = repeats.COVER
    assert {(a - b) % repeats.PERIOD for a in cover for b in cover} == set(range(repeats.PERIOD))


def test_strings_that_share_a_name_are_kept_apart():
    names = np.array([7, 7, 3, 7, 7, 3], np.uint64)
    checks = np.array([2, 1, 5, 2, 1, 5], np.uint32)
    order, starts = repeats.equal_groups(names, checks)
    groups = [sorted(g.tolist()) for g in np.split(order, starts[1:])]
    assert groups == [[2, 5], [1, 4], [0, 3]]


def test_strings_are_hashed_only_where_asked_for(monkeypatch):
    data = np.random.default_rng(4).integers(0, 256, 50_000).astype(np.uint8)
    data[40_000:40_100] = data[100:200]
    hashed, mixed = [], repeats._mixed
    monkeypatch.setattr(repeats, "_mixed", lambda values: hashed.append(len(values)) or mixed(values))
    piece = repeats.Slice({"data": data, "ends": np.array([30_000, 50_000]), "ids": [1, 2]}, 0)
    near = np.zeros(len(data), bool)
    near[[100, 101, 5000, 29_990, 40_000, 40_001]] = True
    groups = [np.split(s.places, np.cumsum(s.sizes)[:-1]) for s in piece.suffixes(near) if len(s.places)]
    assert sorted(sorted(g.tolist()) for some in groups for g in some) == [[100, 40_000], [101, 40_001], [5000]]
    assert sum(hashed) < 100


@pytest.mark.parametrize("block_bytes", [700, 3000])
def test_repeats_equal_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 3000)
    rng = random.Random(2)
    passages = ["".join(rng.choices("abcdeé \n", k=rng.randint(30, 160))) for _ in range(12)]
    docs = [(i, "".join(rng.choices(passages + ["x", "y" * 60, ""], k=rng.randint(0, 6)))) for i in range(120)]
    docs += [(200, None), (201, docs[5][1]), (202, "z" * 20_000), (203, "z" * 70)]
    # A text longer than a block, and an id with more rows than a block holds.
    docs += [(204, "".join(map(str, range(3000)))), (205, "".join(map(str, range(1500, 2500))))]
    docs += [(206, docs[k][1] + "end" * 100) for k in range(20)] + [(None, docs[3][1])] * 2
    rng.shuffle(docs)
    first: dict[bytes, int] = {}
    expected = []
    for i, text in sorted((-1 if i is None else i, text) for i, text in docs if text is not None) + [(200, "")]:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 49):
            if first.setdefault(data[k : k + 50], i) < i:
                gone[k : k + 50] = True
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        spans = sum(1 for _ in re.finditer("1+", "".join("01"[int(g)] for g in gone)))
        expected.append((i, len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    table = spark.createDataFrame(docs, "doc_id long, text string")
    rows = repeats.remove_repeats(table).collect()
    found = [(-1 if r[0] is None else r[0], *r[1:5]) for r in rows]
    assert sorted(found) == sorted(expected)
    assert repeats.remove_repeats(table.limit(0)).count() == 0


def test_benchmark_items_with_other_values(spark):
    item = "If Tom has 3 red apples and buys 4 green pears at the market how many pieces of fruit does Tom carry home"
    bench = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "tiny one")], "item_id long, text string")
    docs = {
        1: f"Intro words here. {item} and more text follows.",
        2: "x " + item.replace("Tom", "Anna").replace("3", "17").replace("4", "25"),
        3: item.replace("Tom", "Anna", 1),  # one name stands for two
        4: "He buys 4 green pears at the market every day of the week without fail",
        5: None,
        6: "",
        7: "tiny one",
        8: "a tiny one among others in the text",
        9: "9 " * 5000,
    }
    table = spark.createDataFrame([*docs.items()], "doc_id long, text string")
    hits = decontaminate.benchmark_hits(table, bench)
    found = {r.doc_id: [h.item_id for h in r.benchmark_items] for r in hits.collect()}
    assert found[1] == [1] and found[2] == [1] and found[7] == found[8] == [4]
    assert not any(found[i] for i in (4, 5, 6, 9))
    assert decontaminate.benchmark_hits(table, bench.limit(0)).count() == 9


def test_items_of_parallel_phrases_are_found_anywhere():
    people = zip(["Tom", "Ann", "Bob", "Eve", "Max", "Lea"], range(3, 9))
    item = " ".join(f"{name} has {n} red apples." for name, n in people)
    index = decontaminate.BenchmarkIndex([(1, item)])
    for before in range(400):
        text = "word " * before + item + " and more text follows"
        assert index.find(text) == [{"item_id": 1, "share": 1.0}], before
    words = item.split()
    assert index.find(" ".join([*words[:15], "well", *words[15:]]))


def test_items_in_another_case_or_with_attached_units_are_found():
    item = "If Tom cuts 12cm off a rope of 6m and solves 2x+3=7 what length does Tom tell Ann in Oslo"
    index = decontaminate.BenchmarkIndex([(1, item)])
    changed = item.replace("12cm", "15 cm").replace("6m", "8m").replace("2x+3=7", "5x + 4 = 19")
    for text in (changed, item.lower(), item.upper(), item.title(), changed.lower()):
        assert index.find(f"some words before, {text} and after") == [{"item_id": 1, "share": 1.0}]
    assert decontaminate.BenchmarkIndex([(1, item.lower())]).find(item)
    assert decontaminate.split_text("(-5kg), 3rd $4.50 x=-2 a-b 1,000 7%") == (
        ["-5", "kg", "3rd", "$4.50", "x", "=", "-2", "a-b", "1,000", "7%"]
    )


def plain_share(item: str, text: str) -> float:
    """Windows of an item present at the best place of a text that keeps its word order throughout."""
    slot = re.compile(r"[A-Z]\w*|\d+")
    own, words = item.split(), text.split()
    best = 0
    for offset in range(len(words) - len(own) + 1):
        here = words[offset : offset + len(own)]
        kinds = [[slot.fullmatch(w) and ("n" if w.isdigit() else "N") or w for w in ws] for ws in (own, here)]
        pairs = [(a, b) for a, b, k in zip(own, here, kinds[0]) if k in ("n", "N")]
        one_to_one = len({a for a, _ in pairs}) == len({b for _, b in pairs}) == len({*pairs})
        best = max(best, one_to_one and kinds[0] == kinds[1])
    return float(best)


def test_whole_items_equal_brute_force():
    rng = random.Random(4)
    words = ["apples", "red", "walks", "Zora", "Yuri", "Xena", "3", "4", "5", "buys"]
    items = [(i, " ".join(rng.choices(words, k=12))) for i in range(8)]
    items = [(i, t) for i, t in items if any(w.islower() for w in t.split())]
    swap = {"Zora": "Yuri", "Yuri": "Quin", "3": "5", "5": "88", "4": "3"}
    index = decontaminate.BenchmarkIndex(items)
    for _ in range(300):
        _, item = rng.choice(items)
        new = [swap.get(w, w) if rng.random() < 0.9 else w for w in item.split()]
        text = " ".join(rng.choices(words, k=rng.randint(0, 9)) + new + rng.choices(words, k=5))
        whole = {h["item_id"] for h in index.find(text) if h["share"] == 1}
        assert whole >= {i for i, t in items if plain_share(t, text)}, text


def test_different_values_must_stand_for_different_values():
    people = zip(["Tom", "Ann", "Bob", "Eve"], range(3, 7))
    item = " ".join(f"{name} has {n} red apples and" for name, n in people)
    index = decontaminate.BenchmarkIndex([(1, item)])
    assert index.find(item.replace("Tom", "Kim").replace("3", "8"))
    assert not index.find("Jim has 9 red apples and " * 4)


def test_long_texts_of_numbers_take_time_in_proportion():
    item = " ".join(str(7 * i % 90) for i in range(40))
    index = decontaminate.BenchmarkIndex([(1, item), (2, f"add {item}")])
    text = " ".join(str(i * i % 97) for i in range(4000))
    started = time.process_time()
    assert index.find(text) == [] and time.process_time() - started < 30
    assert [h["item_id"] for h in index.find(f"{text} add {item}")] == [1, 2]
