"""Credentials, token counts, toxicity and quality, against plain versions and held-out labels."""

from __future__ import annotations

import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from fathom.llm import quality, secrets, tokens, toxicity

SCHEMA = "doc_id long, text string, toxicity string, found string, n_tokens int, n_chars long"


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty, repeated and long texts, with columns named like those the operators add."""
    rows = [(1, None), (2, ""), (3, "a b"), (3, "a b"), (None, "x" * 200_000), (4, " \n\t ")]
    return spark.createDataFrame([(i, t, "t", "f", 0, 9) for i, t in rows], SCHEMA)


def plain_spans(text: str) -> list[tuple[int, str, int]]:
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [
        (m.start(), "assign", m.end())
        for m in re.finditer(assign, text, re.I | re.A)
        if len(m[2]) >= 8
    ]
    found += [(m.start(), "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if m.end() - m.start() >= 16]
    found += [(m.start(), "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if m.end() - m.start() >= 32]
    return sorted(found, key=lambda s: (s[0], secrets.KINDS.index(s[1])))


def test_spans_equal_a_plain_pattern_search():
    # All credentials here are made up for the test.
    parts = ["token", "Secret", "api_key", "APIKEY", "passwd", '"', " ", "=", ": ", "abcd1234", "é"]
    parts += ["AKIA", "ABCDEFGH12345", "0123456789abcdef" * 2, "f", "\n", "İ", "ſecret", "-", "x"]
    rng = random.Random(3)
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        assert secrets.find_spans(text) == plain_spans(text), text


def test_checksum_decides_over_checked_tokens():
    body = "a1B2c3D4e5F6g7H8i9J0k1L2m3N4o5"  # made up for the test
    good = f"ghp_{body}{secrets.base_62(zlib.crc32(body.encode()), 6)}"
    assert [s[1] for s in secrets.find_spans(f"use {good}.")] == ["github"]
    assert secrets.find_spans(f"use ghp_{body}000000.") == []


def test_redaction_keeps_rows_and_columns(spark, odd_docs):
    # The credential is made up for the test.
    more = spark.createDataFrame([(9, "token=abcdefgh12 end", "t", "f", 0, 20)], SCHEMA)
    out = secrets.redact_secrets(odd_docs.union(more))
    assert out.columns == odd_docs.columns and out.count() == 7
    row = out.where("doc_id = 9").first()
    assert (row.text, row.n_chars) == ("[secret] end", 12)


def test_token_counts_equal_the_tokenizer(spark, odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    parts = ["word", "b'", "'s", " ", "\n", "\t", "é", "9", "!", ",", ".", "\x85", "<|endoftext|>", "語"]
    rng = random.Random(5)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 15))) for _ in range(5000)]
    counter = tokens.TokenCounter(tokens._read_tokenizer(path), {" word": 1})
    expected = [len(tokenizer.encode(t, add_special_tokens=False).ids) for t in texts]
    assert counter.count(texts) == expected
    counted = {r.doc_id: r.n_tokens for r in tokens.count_tokens(odd_docs, path).collect()}
    assert counted[1] == counted[2] == 0 and counted[3] == 2 and counted[None] > 1000
    assert tokens.count_tokens(odd_docs.limit(0), path).count() == 0


def test_toxic_sentences_are_learned_from_documents():
    rng = random.Random(1)
    clean = ["the", "river", "runs", "over", "old", "stones", "and", "under", "bridges"]
    def sentence():
        return " ".join(rng.choices(clean, k=6))
    texts, labels = [], []
    for i in range(300):
        parts = [sentence() for _ in range(8)]
        if i % 5 == 0:
            parts[rng.randrange(8)] += " you vile" + rng.choice(["ness", "st", "r"])  # made up
        texts.append(f"{i}. " + ". ".join(parts))
        labels.append(int(i % 5 == 0))
    model = toxicity.fit_sentences(texts, labels)
    assert all((model.document(t) >= 0.3) == bool(y) for t, y in zip(texts, labels))
    bad = "The river runs. You vilely runs. And stones."
    found = model.sentences(bad, 0.3)
    assert [bad[s["start"] : s["end"]].strip() for s in found] == ["You vilely runs"]


def test_long_clean_documents_are_not_toxic():
    rng = random.Random(2)
    clean = ["the", "river", "runs", "over", "old", "stones", "and", "under", "bridges"]
    texts = [". ".join(" ".join(rng.choices(clean, k=6)) for _ in range(8)) for _ in range(600)]
    labels = [int(i % 20 == 0) for i in range(600)]  # made up: no word explains the odd ones
    for i in range(0, 600, 10):
        texts[i + 1] += ". you vileness"
        labels[i + 1] = 1
    model = toxicity.fit_sentences(texts, labels)
    assert model.document(". ".join(texts[2::10] * 100)) < 0.01
    assert model.document(". ".join([*texts[2::10] * 100, "you vileness"])) >= 0.3



def test_sentences_count_alike_wherever_they_stand():
    hints = toxicity.SentenceModel({"vile": 5.0}, -8.0)
    close, apart = "a vile day. " * 20, ("a vile day. " + "the river runs. " * 150) * 20
    assert hints.document(close) == pytest.approx(hints.document(apart), abs=0.002)
    plain = 1.0
    for _ in range(20):
        plain *= (1 + math.exp(-8.0)) / (1 + math.exp(-3.0))
    assert hints.document(close) == pytest.approx(1 - plain, abs=0.002)


def test_faint_hints_of_long_clean_documents_are_unlearned():
    rng = random.Random(6)
    plain = ["the river runs", "old stones lie here", "under the bridges"]
    texts = [". ".join(rng.choices(plain, k=8) + [f"page {i}"]) for i in range(400)]
    labels = [int(i % 8 == 0) for i in range(400)]
    for i in range(0, 400, 8):
        texts[i] += ". a harsh day, you vileness"  # made up
    texts += [". ".join(rng.choices([*plain, "a harsh day"], k=900)) for _ in range(20)]
    model = toxicity.fit_sentences(texts, labels + [0] * 20)
    assert model.document(". ".join(rng.choices([*plain, "a harsh day"], k=900))) < 0.1
    assert model.document("the river runs. you vileness") >= 0.3


def test_the_fit_does_not_depend_on_the_order_of_rows():
    texts = [f"{i} you vile thing" if i % 3 else f"{i} fine day" for i in range(60)] * 2
    labels = [int(i % 3 > 0) for i in range(60)] + [0] * 60
    rows = [*zip(texts, labels)]
    models = [toxicity.fit_sentences(*map(list, zip(*order))) for order in (rows, rows[::-1])]
    assert models[0] == models[1] and models[0].document("vile") >= 0.3


@pytest.mark.parametrize(
    ("job", "label", "least"),
    [(toxicity.toxicity_scores, "toxic", 0.95), (quality.quality_scores, "quality", 0.97)],
)
def test_held_out_accuracy(spark, data_root, job, label, least):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = job(spark, folder).join(labels, "doc_id").where("held_out").select("predicted", label)
    rows = rows.collect()
    assert sum(a == b for a, b in rows) >= least * len(rows)


def test_scores_of_odd_rows_and_without_labels(spark, odd_docs):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    model = toxicity.train_toxicity(odd_docs, none)
    out = toxicity.score_toxicity(odd_docs, model)
    assert out.count() == 6 and out.where("toxicity.score between 0 and 0.1").count() == 6
    stats = odd_docs.select(quality.statistics("text").alias("stats"))
    flat = quality.train_quality(stats.selectExpr("stats", "1.0D as y"))
    assert quality.score_quality(stats, flat).where("score between 0.5 and 1").count() == 6


def test_calibration_equals_plain_isotonic_shares_and_never_falls():
    rng = np.random.default_rng(3)
    for _ in range(50):
        counts = rng.choice([1, 1, 2, 30, 1000], 12)
        positives = rng.binomial(counts, np.linspace(0, 1, 12))
        steps = quality.isotonic(counts, positives)
        share = lambda a, b: positives[a : b + 1].sum() / counts[a : b + 1].sum()
        plain = [max(min(share(a, b) for b in range(i, 12)) for a in range(i + 1)) for i in range(12)]
        assert steps == pytest.approx(plain)
        at, chances = quality.calibration(np.linspace(-0.5, 1.5, 13), np.full(12, True), steps)
        assert (np.diff(at) > 0).all() and (np.diff(chances) > 0).all()
        assert 0 <= chances[0] and chances[-1] <= 1
