"""Score documents for quality from statistics of their text.

Each document becomes a short vector of statistics (lengths and shares of characters, words and
lines). Random Fourier features turn that vector into one whose inner products approximate a
Gaussian kernel, so ridge regression on them fits curved borders. The normal equations are sums
over documents: every task adds up its own, and only the sums meet. An isotonic step then turns
the fitted values into probabilities, from counts in narrow bins.

Null texts count as empty; both have a vector of zeros, and so a score like any other document.
Texts are read whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from fathom.llm.columns import held_out
from fathom.session import ScratchTables
from fathom.sources.tables import read_table

THRESHOLD = 0.3
FEATURES = 256
#: Width of the kernel in standard deviations of the statistics, and the ridge penalty.
WIDTH = 4.0
RIDGE = 1.0
BINS = 1000

STATISTICS = (
    "words",
    "word_length",
    "capitals",
    "digits",
    "commas_and_stops",
    "other_marks",
    "line_breaks",
    "outside_ascii",
    "distinct_words",
    "repeated_neighbours",
    "distinct_lines",
    "commonest_mark",
)

_BYTES = np.arange(256)
_GROUPS = {
    "capitals": (_BYTES >= 65) & (_BYTES <= 90),
    "small": (_BYTES >= 97) & (_BYTES <= 122),
    "digits": (_BYTES >= 48) & (_BYTES <= 57),
    "stops": np.isin(_BYTES, [44, 46]),
    "space": np.isin(_BYTES, [9, 10, 11, 12, 13, 32]),
    "wide": _BYTES >= 128,
}
_MARKS = (_BYTES > 32) & (_BYTES < 127) & ~np.logical_or.reduce(
    [_GROUPS[g] for g in ("capitals", "small", "digits", "stops")]
)


def text_statistics(text: str) -> list[float]:
    """The values named by ``STATISTICS``; zeros for an empty text."""
    data = text.encode("utf-8", "surrogatepass")
    if not data:
        return [0.0] * len(STATISTICS)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    n = {name: int(counts[group].sum()) for name, group in _GROUPS.items()}
    words, lines = text.split(), text.split("\n")
    marks = counts[_MARKS]
    size = len(data)
    return [
        float(np.log1p(len(words))),
        (size - n["space"]) / max(1, len(words)),
        n["capitals"] / max(1, n["capitals"] + n["small"]),
        n["digits"] / size,
        n["stops"] / size,
        int(marks.sum()) / size,
        int(counts[10]) / size,
        n["wide"] / size,
        len(set(words)) / max(1, len(words)),
        sum(map(eq, words, words[1:])) / max(1, len(words)),
        len(set(lines)) / len(lines),
        int(marks.max()) / size,
    ]


@F.arrow_udf(ArrayType(DoubleType()))
def statistics(texts: pa.Array) -> pa.Array:
    return pa.array([text_statistics(t or "") for t in texts.to_pylist()], pa.list_(pa.float64()))


@dataclass
class QualityModel:
    """Scaling of the statistics, random waves, fitted weights and calibration steps."""

    centre: np.ndarray
    spread: np.ndarray
    seed: int = 7
    weights: np.ndarray | None = None
    edges: np.ndarray | None = None
    chances: np.ndarray | None = None

    def features(self, values: np.ndarray) -> np.ndarray:
        """Random Fourier features of statistics, and the scaled statistics with a constant."""
        random = np.random.default_rng(self.seed)
        waves = random.normal(size=(values.shape[1], FEATURES)) / WIDTH
        shifts = random.uniform(0, 2 * np.pi, FEATURES)
        scaled = np.clip((values - self.centre) / self.spread, -10, 10)
        cosines = np.cos(scaled @ waves + shifts)
        return np.hstack([cosines, scaled / 10, np.ones((len(values), 1))])

    def fitted(self, values: np.ndarray) -> np.ndarray:
        return self.features(values) @ self.weights

    def score(self, values: np.ndarray) -> np.ndarray:
        """Calibrated probabilities, drawn out between the steps so that they keep the order."""
        return np.interp(self.fitted(values), self.edges, self.chances)


def isotonic(counts: np.ndarray, positives: np.ndarray) -> np.ndarray:
    """Rising shares closest to ``positives / counts``, by pooling neighbours out of order."""
    pools: list[list[float]] = []
    for n, k in zip(counts, positives, strict=True):
        pools.append([n, k, 1])
        while len(pools) > 1 and pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0]:
            n2, k2, w2 = pools.pop()
            pools[-1] = [pools[-1][0] + n2, pools[-1][1] + k2, pools[-1][2] + w2]
    return np.concatenate([np.full(w, k / n) for n, k, w in pools])


def calibration(edges: np.ndarray, full: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fitted values and the chances they stand for, from the ``shares`` of the ``full`` bins.

    A slight slope keeps the order of documents on the same step.
    """
    middle = ((edges[:-1] + edges[1:]) / 2)[full]
    at = np.array([edges[0], *middle, edges[-1]])
    slope = (at - edges[0]) / (edges[-1] - edges[0])
    return at, 0.999 * np.array([shares[0], *shares, shares[-1]]) + 0.001 * slope


def _columns(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    values = np.array(batch.column("stats").to_pylist(), dtype=float)
    return values.reshape(batch.num_rows, len(STATISTICS)), np.array(batch.column("y"), dtype=float)


def _sum_in_tasks(rows: DataFrame, part) -> np.ndarray:
    """Sum of ``part(batch)``, an array of fixed shape, over all batches; one row for each task."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(batch) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            flat = total.ravel()
            yield pa.RecordBatch.from_pydict({"i": np.arange(len(flat)), "v": flat})

    sums = rows.mapInArrow(add_up, "i long, v double").groupBy("i").agg(F.sum("v").alias("v"))
    got = sums.toPandas().sort_values("i")
    return got["v"].to_numpy()


def train_quality(rows: DataFrame) -> QualityModel:
    """Fit a model to ``rows`` (stats, y 0 or 1); all of them count, none are gathered.

    Without rows of both labels the model scores every document alike.
    """
    width = len(STATISTICS)

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        values, y = _columns(batch)
        return np.hstack([[len(y), y.sum()], values.sum(0), (values**2).sum(0)])

    sums = _sum_in_tasks(rows, moments)
    if not len(sums) or not 0 < sums[1] < sums[0]:
        share = (sums[1] + 0.5) / (sums[0] + 1) if len(sums) else 0.5
        flat = QualityModel(np.zeros(width), np.ones(width))
        flat.weights = np.zeros(FEATURES + width + 1)
        flat.edges, flat.chances = np.zeros(1), np.full(1, share)
        return flat
    centre = sums[2 : 2 + width] / sums[0]
    spread = np.sqrt(np.maximum(sums[2 + width :] / sums[0] - centre**2, 1e-12))
    model = QualityModel(centre, np.maximum(spread, 1e-4))

    def equations(batch: pa.RecordBatch) -> np.ndarray:
        values, y = _columns(batch)
        x = model.features(values)
        return np.vstack([x.T @ x, x.T @ y])

    both = _sum_in_tasks(rows, equations).reshape(-1, FEATURES + width + 1)
    model.weights = np.linalg.solve(both[:-1] + RIDGE * np.eye(both.shape[1]), both[-1])
    edges = np.linspace(-0.5, 1.5, BINS + 1)

    def tallies(batch: pa.RecordBatch) -> np.ndarray:
        values, y = _columns(batch)
        bins = np.clip(np.searchsorted(edges, model.fitted(values)) - 1, 0, BINS - 1)
        return np.vstack([np.bincount(bins, minlength=BINS), np.bincount(bins, y, BINS)])

    counts, positives = _sum_in_tasks(rows, tallies).reshape(2, BINS)
    full = counts > 0
    model.edges, model.chances = calibration(edges, full, isotonic(counts[full], positives[full]))
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs``, which has the column ``stats``, with a column ``score`` from 0 to 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(stats: pa.Array) -> pa.Array:
        values = np.array(stats.to_pylist(), dtype=float).reshape(-1, len(STATISTICS))
        return pa.array(shared.value.score(values), pa.float64())

    return docs.withColumn("score", score("stats"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of those not held out.

    The texts are read once, for their statistics; those are kept as a table for the fit.
    """
    docs = read_table(spark, data_dir, "documents")
    scratch = ScratchTables(spark, "quality")
    stats = scratch.cut(docs.select("doc_id", statistics("text").alias("stats")))
    labels = (
        read_table(spark, data_dir, "labels")
        .where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"), 5, 0))
        .groupBy("doc_id")
        .agg(F.max("quality").cast("double").alias("y"))
    )
    model = train_quality(stats.join(labels, "doc_id").select("stats", "y"))
    return score_quality(stats, model).select(
        "doc_id",
        held_out(F.col("doc_id"), 5, 0).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
