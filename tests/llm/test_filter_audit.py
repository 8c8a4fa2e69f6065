"""The filter audit against a plain replay of every order on small documents."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import permutations

from fathom.llm import filter_audit


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "words": len(words),
        "distinct_words": len(set(words)),
        "capitals": len(re.findall("[A-Z]", text)),
        "symbols": len(re.findall(r"[#$%&*|]", text)),
        "code_points": len(text),
    }


def test_measures_equal_a_plain_count_whatever_the_slices():
    texts = ["", " ", "a", "Été  ÀB c 😀😀 x", "one\ttwo\x0bone\x00 # $%&*|", "ab ab\x85ab \n", "A" * 50 + " b" * 50]
    for text in texts:
        for slice_bytes in (1, 2, 3, 7, 1 << 20):
            assert filter_audit.measure(text, slice_bytes) == plain_measures(text)


def replay(docs, labels):
    """Every order applied to the documents one filter after the other."""
    fails, ids_of = {}, defaultdict(list)
    for doc_id, text, _ in docs:
        ids_of[text or ""].append(doc_id)
    for doc_id, text, _ in docs:
        m = plain_measures(text or "")
        tests = {
            "A": m["words"] < 200,
            "B": 100 * m["distinct_words"] < 50 * m["words"],
            "C": 100 * m["capitals"] > 3 * m["code_points"],
            "D": m["symbols"] > 0,
            "E": min(ids_of[text or ""]) < doc_id,
        }
        fails[doc_id] = {k for k, v in tests.items() if v}
    rows, removals = {}, defaultdict(int)
    for part in {lang or "" for _, _, lang in docs}:
        members = [d for d, _, lang in docs if (lang or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = set(members)
            for step, letter in enumerate(order, 1):
                failing = {d for d in members if letter in fails[d]}
                removed = failing & left
                redundant = len(failing - left)
                left -= removed
                removals[part, letter] += len(removed)
                rows[part, order, step] = [
                    len(left), len(removed), redundant,
                    sum(fails[d] == {letter} for d in members),
                    sum(labels.get(d, (0, 0))[0] == 1 for d in removed),
                    sum(labels.get(d, (0, 0))[1] == 1 for d in removed),
                ]
    return {k: (*v, removals[k[0], k[1][k[2] - 1]]) for k, v in rows.items()}


def test_audit_equals_a_replay_of_every_order(spark):
    long = " ".join(f"word{i}" for i in range(250))
    texts = [long, long, long, "short", "short", "", None, "BIG LETTERS " + long, "x " * 300, long + " #", "LOUD $"]
    langs = ["en", "fr", None, "", "en"]
    docs = [(100 - i, texts[i % len(texts)], langs[i % len(langs)]) for i in range(44)]
    labels = {100 - i: (i % 2, int(i % 3 == 0)) for i in range(0, 44, 2)}
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, lang string, measures int")
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(None, 1, 1), (3, None, None)], "doc_id long, quality int, toxic int")
    found = filter_audit.order_effects(filter_audit.failure_counts(table, marks), "ABCDE")
    columns = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    rows = {(r.part, r.filter_order, r.step): tuple(r[c] for c in columns) for r in found.collect()}
    assert rows == replay(docs, labels)


def test_repeated_rows_are_copies_and_an_empty_table_gives_no_rows(spark):
    table = spark.createDataFrame([(1, "a", "en"), (1, "a", "en"), (None, "a", "fr")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    counts = {(r.part, r.fails): r.docs for r in filter_audit.failure_counts(table, labels).collect()}
    assert counts == {("fr", "A"): 1, ("en", "AE"): 2}
    assert filter_audit.order_effects(filter_audit.failure_counts(table.limit(0), labels), "ABCDE").count() == 0
