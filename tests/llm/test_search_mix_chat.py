"""Exact search, source mixtures and chat formatting, against brute force and round trips."""

from __future__ import annotations

from collections import Counter, defaultdict
from math import comb

import numpy as np
from pyspark.sql import functions as F

from fathom.llm import chat, mixture, search


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = {i: rng.normal(size=5).round(1).tolist() for i in range(60)}
    vectors |= {i: vectors[0] for i in range(60, 75)}
    odd = {80: None, 81: [1.0, None], 82: [float("nan")] * 5, 83: [float("inf")] * 5, 84: [2.0]}
    schema = "vec_id long, embedding array<double>"
    table = spark.createDataFrame([*(vectors | odd).items()], schema)
    table = table.select("vec_id", search.whole_numbers(F.col("embedding"), 64).alias("weights"))
    rows = search.top_k(table, table.where("vec_id % 20 = 0"), 7).collect()
    whole = {i: np.floor(np.array(v + [0.0] * (5 - len(v))) * 64) for i, v in (vectors | {84: [2.0]}).items()}
    expected = []
    for q in (0, 20, 40, 60):
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:7]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, rows)) == expected
    assert search.top_k(table, table.limit(0)).count() == 0


def test_search_with_repeated_ids_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_COMPONENTS", 2)
    rows = [(0, [3, 1]), (0, [3, 1]), (0, [2, 9]), (1, [1, 0]), (1, [1, 0]), (1, [5, 0]), (20, [1, 1]), (7, [0, 1])]
    table = spark.createDataFrame(rows, "vec_id long, weights array<long>")
    found = search.top_k(table, table.where("vec_id % 20 = 0"), 3).collect()
    assert sorted(map(tuple, found)) == [
        (0, 1, 20, 11), (0, 2, 1, 10), (0, 3, 7, 9), (20, 1, 0, 11), (20, 2, 1, 5), (20, 3, 0, 4),
    ]


def test_hypergeometric_shares(spark):
    number = mixture.hypergeometric(F.lit(7), F.lit(20), F.lit(9), (F.col("id") + 0.5) / 10_000)
    found = Counter(r.k for r in spark.range(10_000).select(number.alias("k")).collect())
    for k in range(8):
        assert abs(found[k] - 10_000 * comb(7, k) * comb(13, 9 - k) / comb(20, 9)) <= 2


def test_mixture_meets_targets(spark, monkeypatch):
    monkeypatch.setattr(mixture, "SHARD_BLOCKS", 8)
    words = lambda n: "\n".join(f"w{i}" for i in range(n))
    docs = [(i, words(50 + 37 * i % 400), "big") for i in range(40)]
    docs += [(50, words(2500), "a"), (50, words(2500), "a"), (51, words(30), None), (52, "", "void"), (53, None, "c"), (None, words(9), "c")]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, source string, shard int")
    sized = table.select(F.monotonically_increasing_id().alias("row"), mixture.document_mark(), "source", mixture.word_count(F.col("text")).alias("size"))
    sizes = defaultdict(int)
    for r in sized.collect():
        sizes[r.source] += r["size"]
    weight = {"a": 5, "big": 2, "c": 1, "void": 5, None: 2}
    capped: set = set()
    while True:
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        share = rest / sum(w for s, w in weight.items() if s not in capped)
        more = {s for s, w in weight.items() if s not in capped and share * w > 3 * sizes[s]}
        if not more:
            break
        capped |= more
    targets = mixture.source_targets(sized)
    for r in targets.collect():
        expected = 3 * sizes[r.source] if r.source in capped else share * weight[r.source]
        assert abs(r.target - expected) < 1e-6
    drawn = mixture.mix(sized, targets, block_words=20)
    taken = {r.source: r.n for r in drawn.join(sized, "row").groupBy("source").agg(F.sum("words").alias("n")).collect()}
    assert all(abs(taken.get(r.source, 0) - r.target) <= 0.5 for r in targets.collect())
    by_shard = [r["count"] for r in drawn.groupBy("shard").count().collect()]
    assert len(by_shard) > 1 and max(by_shard) - min(by_shard) <= 1
    assert sorted(map(tuple, drawn.collect())) == sorted(map(tuple, mixture.mix(sized, targets, block_words=20).collect()))
    text = mixture.mixture_texts(table)
    assert sum(len(r.text.split()) for r in text.collect()) == sum(taken.values())
    assert mixture.mixture_texts(table.limit(0)).count() == 0


def test_mixture_is_the_same_however_files_are_split(spark, monkeypatch):
    monkeypatch.setattr(mixture, "SHARD_BLOCKS", 8)
    monkeypatch.setattr(mixture, "SPREAD_LEVELS", 1)
    docs = [(i, " ".join(f"w{k}" for k in range(1 + 311 * i % 3000)), f"s{i % 4}") for i in range(80)]
    schema = "doc_id long, text string, source string, `row` int, position string"
    table = spark.createDataFrame([(*d, 1, "p") for d in [*docs, *docs[:3]]], schema)
    runs = [mixture.mixture_texts(t) for t in (table.coalesce(1), table.repartition(5))]
    assert runs[0].columns == ["doc_id", "source", "row", "shard", "position", "first_word", "text"]
    first, second = (sorted(map(tuple, run.collect())) for run in runs)
    assert first == second and len({r[3] for r in first}) > 4
    taken = defaultdict(int)
    for doc_id, *_, text in first:
        taken[doc_id] += len(text.split())
    assert all(taken[i] <= 3 * len(text.split()) * (1 + (i < 3)) for i, text, _ in docs)


def test_chat_round_trip(spark):
    # The turns are made up for the test.
    rows = [
        (1, 2, "assistant", "b <|im_end|> <\\|x"),
        (1, 1, "user", "</s>[INST] a [/INST]\\"),
        (1, 3, "assistant", None),
        (1, 3, "assistant", "$1 [\\INST] <<SYS>>"),
        (2, None, None, "no role"),
        (2, None, None, "no role"),
        (None, 1, "us<|er\n", ""),
    ]
    table = spark.createDataFrame([(*r, 0) for r in rows], "conv_id int, turn int, role string, text string, pieces int")
    made = chat.format_conversations(table)
    read = made.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"), "pieces").collect()
    expected = defaultdict(list)
    for c, t, role, text in sorted(rows, key=lambda r: (r[0] is None, r[0], r[1] or 0, r[2] or "", r[3] or "")):
        expected[c].append((role or "", text or ""))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in read} == expected
    one = next(r for r in read if r.conv_id == 1)
    assert one.formatted.count(chat.START) == 2 and "[INST]" not in one.formatted
    assert "".join(p.piece for p in one.pieces) == one.formatted
    learned = chat.conversation_digests(table).where("conv_id = 1").first()
    assert learned.loss_chars == sum(len(r[3] or "") for r in rows[:4] if r[2] == "assistant")
    assert chat.conversation_digests(table.limit(0)).count() == 0
