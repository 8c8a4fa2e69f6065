"""Score documents for toxicity by their worst sentences.

Only whole documents are labelled, yet a single sentence makes one toxic. So each document is a
bag of sentences: every sentence gets a probability from its words, and a noisy-or combines them
into the document's. Fitting the document labels through the noisy-or teaches the sentence
scores, which then point at the offending sentences. Toxic labels that no word explains are put down
to a constant share of documents, which is learned too but is no part of a score. A sentence counts
by what its words add to a plain sentence's chance, so plain ones add nothing, however many there are.
Long clean documents are learned from as well, which leaves little weight to hints that they hold too.

Documents without a telling word differ by their length alone, by less than ``LENGTH_SHARE``: more
text has more room for what no known word tells.

A word counts by itself and by its beginnings, so forms of a word unseen in training still tell.
Null and empty texts have no sentence and score 0. Texts are read whole.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm.columns import held_out, text_function
from fathom.sources.tables import read_table

#: Labelled documents to learn from, chosen by a hash of their id; the fit runs in one task.
TRAINING_DOCS = 8_000
#: Characters of all texts learned from; a text that would exceed them is left out as a whole.
TRAINING_CHARS = 64_000_000
#: Likelihood-ratio statistic from which a feature is used, and the ridge penalty on its weight.
LEAST_GAIN = 10.0
SHRINKAGE = 0.1
#: Score from which a document, or a sentence, counts as toxic.
THRESHOLD = 0.3
#: What the length of a document can add to its score.
LENGTH_SHARE = 0.001

_SENTENCE = re.compile(r"[^.!?\n]+")
_BREAK = re.compile(r"[.!?\n]+")
_PREFIXES = range(3, 8)
_EDGES = string.punctuation + "«»„“”¿¡"


def word_features(word: str) -> list[str]:
    """The bare word, and its beginnings marked with a hyphen."""
    word = word.strip(_EDGES)
    return [word, *(f"{word[:n]}-" for n in _PREFIXES if n < len(word))] if word else []


class _WordScores(dict):
    """Sum of the weights of a word's features, worked out when the word is first met."""

    def __init__(self, weights: dict[str, float]) -> None:
        super().__init__()
        self.weights = weights
        self.starts = {f[: _PREFIXES[0]] for f in weights}

    def __missing__(self, word: str) -> float:
        score = 0.0
        if word.strip(_EDGES)[: _PREFIXES[0]] in self.starts:
            score = sum(self.weights.get(f, 0.0) for f in word_features(word))
        if len(self) < 500_000:
            self[word] = score
        return score


def _softplus(z: float) -> float:
    return z + math.log1p(math.exp(-z)) if z > 0 else math.log1p(math.exp(z))


@dataclass
class SentenceModel:
    """Weights of word features, and the log-odds they are added to in a sentence that has any."""

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = -8.0

    def __post_init__(self) -> None:
        self.words = _WordScores(self.weights)

    def __reduce__(self):
        return SentenceModel, (self.weights, self.bias)

    def log_odds(self, sentence: str) -> float:
        score = sum(map(self.words.__getitem__, sentence.lower().split()))
        return self.bias + score if score > 0 else -math.inf

    def document(self, text: str) -> float:
        """Noisy-or of the probabilities that the words of each sentence add."""
        get, plain = self.words.__getitem__, _softplus(self.bias)
        total, number = 0.0, 0
        for number, sentence in enumerate(_BREAK.split(text.lower()), 1):
            if (score := sum(map(get, sentence.split()))) > 0:
                total += _softplus(self.bias + score) - plain
        length = number / (number + 100) if text else 0.0
        return -math.expm1(-total) * (1 - LENGTH_SHARE) + LENGTH_SHARE * length

    def sentences(self, text: str, threshold: float) -> list[dict]:
        """Start, end and score of each sentence at or above ``threshold``."""
        found = []
        for match in _SENTENCE.finditer(text):
            score = 1 / (1 + math.exp(-min(max(self.log_odds(match[0]), -500), 500)))
            if score >= threshold:
                found.append({"start": match.start(), "end": match.end(), "score": score})
        return found


def _telling_features(docs: list[set[str]], toxic: np.ndarray, most: int = 20_000) -> list[str]:
    """Features that toxic documents hold clearly more often, by the likelihood-ratio statistic.

    ``docs`` holds the distinct words of each document.
    """
    known: dict[str, list[str]] = {}

    def features(words: set[str]) -> set[str]:
        return {f for w in words for f in known.get(w) or known.setdefault(w, word_features(w))}

    bad: Counter[str] = Counter()
    for words in (d for d, y in zip(docs, toxic, strict=True) if y):
        bad.update(features(words))
    bad = Counter({f: n for f, n in bad.items() if n > 1})
    known = {w: [f for f in word_features(w) if f in bad] for w in set().union(*docs)}
    good: Counter[str] = Counter()
    for words in (d for d, y in zip(docs, toxic, strict=True) if not y):
        good.update({f for w in words for f in known[w]})
    n_bad, n_good = float(toxic.sum()), float((1 - toxic).sum())
    found = []
    for feature, a in bad.items():
        b = good[feature]
        share = (a + b) / (n_bad + n_good)
        if a / n_bad > 2 * b / n_good:
            gain = 2 * a * math.log(a / (share * n_bad))
            gain += 2 * b * math.log(b / (share * n_good)) if b else 0
            if gain > LEAST_GAIN:
                found.append((-gain, feature))
    return [f for _, f in sorted(found)[:most]]


def fit_sentences(texts: list[str], labels: list[int], steps: int = 400) -> SentenceModel:
    """Fit sentence scores to document labels through the noisy-or, by gradient ascent.

    Copies of a text count once, else words of a much copied one would seem telling; they are toxic
    if one of them is. The order of the texts makes no difference.
    """
    once = dict(sorted(zip(texts, labels, strict=True)))
    texts, toxic = list(once), np.asarray(list(once.values()), dtype=float)
    if not len(toxic) or not 0 < toxic.sum() < len(toxic):
        return SentenceModel()
    docs = [set(_BREAK.sub(" ", text.lower()).split()) for text in texts]
    names = _telling_features(docs, toxic)
    number = {f: i for i, f in enumerate(names)}
    telling = {w: [number[f] for f in word_features(w) if f in number] for w in set().union(*docs)}
    doc_of, rows, columns = [], [], []
    for i, text in enumerate(texts):
        for sentence in _BREAK.split(text.lower()):
            if active := [f for w in sentence.split() for f in telling[w]]:
                rows += [len(doc_of)] * len(active)
                columns += active
                doc_of.append(i)
    doc_of, rows, columns = (np.asarray(x, dtype=np.int64) for x in (doc_of, rows, columns))
    # The last two are the log-odds of a sentence and of a label that no sentence explains.
    theta = np.append(np.full(len(names), 0.5), [-6.0, -4.0])
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        weights, bias, leak = theta[:-2], theta[-2], theta[-1]
        z = bias + np.bincount(rows, weights[columns], len(doc_of))
        sigma, base = 1 / (1 + np.exp(-np.maximum(z, -500))), 1 / (1 + math.exp(-bias))
        total = np.bincount(doc_of, np.logaddexp(0, z) - _softplus(bias), len(texts)) + _softplus(leak)
        pull = np.where(toxic == 1, 1 / np.expm1(np.clip(total, 1e-9, 500)), -1.0)
        by_sentence = pull[doc_of] * sigma
        gradient = np.append(
            np.bincount(columns, by_sentence[rows], len(names)) - SHRINKAGE * weights,
            [by_sentence.sum() - pull[doc_of].sum() * base, pull.sum() / (1 + math.exp(-leak))],
        )
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        rate = 0.1 * min(1.0, 2 * (1 - step / (steps + 1)))
        theta += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        np.maximum(theta[:-2], 0, out=theta[:-2])
    return SentenceModel(dict(zip(names, theta[:-2].tolist(), strict=True)), float(theta[-2]))


def _fit_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts, labels, room = [], [], TRAINING_CHARS
    for batch in batches:
        for text, label in zip(*batch.columns, strict=True):
            text = text.as_py() or ""
            if len(text) <= room:
                texts.append(text)
                labels.append(label.as_py())
                room -= len(text)
    model = fit_sentences(texts, labels)
    names = ["", *model.weights]
    yield pa.RecordBatch.from_pydict(
        {"feature": names, "weight": [model.bias, *model.weights.values()]}
    )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS
) -> SentenceModel:
    """Fit a model to ``labels`` (doc_id, toxic 0 or 1) of ``docs`` (doc_id, text).

    Rows without an id or label are left out. Every fourth id, by its CRC-32, is never learned
    from, which leaves labelled documents to measure the model on. Of the others, at most
    ``training_docs`` with ``TRAINING_CHARS`` in all are used, so the fit is bounded.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
        .where(~held_out(F.col("doc_id"), 4, 2))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(training_docs)
    )
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .repartition(1)
        .sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", F.xxhash64("text"))
        .select("text", "toxic")
        .mapInArrow(_fit_in_task, "feature string, weight double")
        .collect()
    )
    weights = {row.feature: row.weight for row in rows}
    return SentenceModel(bias=weights.pop("", SentenceModel.bias), weights=weights)


_RESULT = pa.struct(
    [
        ("score", pa.float64()),
        (
            "sentences",
            pa.list_(
                pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
            ),
        ),
    ]
)


def score_toxicity(docs: DataFrame, model: SentenceModel, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct column ``toxicity``: the score, and the offending sentences.

    Sentences are listed as code point ranges, for documents at or above the threshold.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def evaluate(texts: list[str]) -> Iterator[dict]:
        model = shared.value
        for text in texts:
            score = model.document(text)
            found = model.sentences(text, THRESHOLD) if score >= THRESHOLD else []
            yield {"score": score, "sentences": found}

    return docs.withColumn("toxicity", text_function(evaluate, _RESULT)(F.col(text_col)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of those not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_toxicity(docs, read_table(spark, data_dir, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out(F.col("doc_id"), 4, 2).alias("held_out"),
        F.col("toxicity.score").alias("score"),
        (F.col("toxicity.score") >= THRESHOLD).cast("int").alias("predicted"),
        F.col("toxicity.sentences").alias("sentences"),
    )
