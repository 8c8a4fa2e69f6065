"""Group near copies of documents by SimHash fingerprints.

A fingerprint has a bit set where over half the hashes of a text's word shingles have it. Two
documents are linked when their fingerprints differ in few bits, and linked documents form groups.

Links are found by pigeonring filtering. Cut into one segment more than bits may differ and
arranged in a ring, two close fingerprints have a segment from which every chain of consecutive
segments stays within its proportional share of the differences: none in the first, one in the
first two, and so on. So they agree in that segment and in half of the next. These parts are the
key under which fingerprints meet; the longer chains are checked next, and the whole distance
last.

Equal fingerprints are one from the start, and each task passes on a spanning forest of the links
it finds, so large groups of copies cost no more than their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from fathom.llm.components import connected_components
from fathom.session import ScratchTables
from fathom.sources.tables import read_table

#: Runs of fingerprints under one key up to this size are compared pair by pair.
SMALL_RUN = 32


def fingerprint(text: str, shingle: int) -> int:
    """SimHash of ``text``: A-Z in lower case, words split at ASCII white space, XXH64 seed 42.

    A text shorter than a shingle counts as one; without words the fingerprint is zero.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words])
    starts = np.append(0, ends[:-1]).tolist()
    stops = (ends[min(shingle, len(words)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], 42) for i, j in zip(starts, stops)], np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    over_half = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(over_half, bitorder="little").view(np.uint64)[0])


def simhash(text: Column, shingle: int = 4) -> Column:
    """Fingerprint of a text column as a long; null texts count as empty."""

    @F.arrow_udf(LongType())
    def apply(texts: pa.Array) -> pa.Array:
        prints = np.array([fingerprint(t or "", shingle) for t in texts.to_pylist()], np.uint64)
        return pa.array(prints.view(np.int64))

    return apply(text)


class Ring:
    """The segments of a fingerprint for links of at most ``distance`` bits."""

    def __init__(self, distance: int) -> None:
        self.distance, self.count = distance, distance + 1
        edges = [64 * i // self.count for i in range(self.count + 1)]
        self.segments = list(zip(edges, edges[1:], strict=False))

    def keys(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Keys of each fingerprint: a segment with either half of the next, and its position."""
        keys = []
        for i, (low, high) in enumerate(self.segments):
            start, stop = self.segments[(i + 1) % self.count]
            middle = (start + stop) // 2
            for half, (s, e) in enumerate(((start, middle), (middle, stop))):
                first = (prints >> np.uint64(low)) & np.uint64((1 << (high - low)) - 1)
                second = (prints >> np.uint64(s)) & np.uint64((1 << (e - s)) - 1)
                part = (first << np.uint64(e - s)) | second
                keys.append((part << np.uint64(8)) | np.uint64(2 * i + half))
        return np.array(keys, np.uint64)

    def close(self, key: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Positions of pairs whose chains from the key's segment all keep their budget."""
        left, differ, start = np.arange(len(a)), a ^ b, (key & np.uint64(255)).astype(np.int64) // 2
        spent = np.zeros(len(a), np.int64)
        masks = np.array([((1 << (h - s)) - 1) << s for s, h in self.segments], np.uint64)
        for length in range(1, self.count + 1):
            segment = masks[(start[left] + length - 1) % self.count]
            spent = spent + np.bitwise_count(differ[left] & segment)
            good = spent * self.count <= length * self.distance
            left, spent = left[good], spent[good]
        return left


class _Forest:
    """Groups of linked fingerprints, each kept as links to one of its members."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def root(self, x: int) -> int:
        while (up := self.parent.get(x, x)) != x:
            self.parent[x] = x = self.parent.get(up, up)
        return x

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        for x, y in zip(a.tolist(), b.tolist(), strict=True):
            x, y = self.root(x), self.root(y)
            if x != y:
                self.parent[max(x, y)] = min(x, y)


def _link_runs(ring: Ring, forest: _Forest, keys: np.ndarray, prints: np.ndarray) -> None:
    """Link close fingerprints among those with equal keys; ``keys`` is sorted."""
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    sizes = np.diff(np.append(starts, len(keys)))
    small = np.repeat(sizes <= SMALL_RUN, sizes)
    for step in range(1, min(SMALL_RUN, int(sizes.max(initial=0)))):
        i = np.flatnonzero((keys[:-step] == keys[step:]) & small[step:])
        near = i[ring.close(keys[i], prints[i], prints[i + step])]
        forest.link(prints[near], prints[near + step])
    for start, size in zip(starts[sizes > SMALL_RUN], sizes[sizes > SMALL_RUN], strict=True):
        # Walk through each group: what is linked once needs no further comparison.
        key, rest, reached = keys[start], prints[start : start + size], []
        while len(rest):
            if not reached:
                reached, rest = [rest[0]], rest[1:]
            one = reached.pop()
            near = ring.close(np.full(len(rest), key), np.full(len(rest), one), rest)
            forest.link(np.full(len(near), one), rest[near])
            reached += list(rest[near])
            rest = np.delete(rest, near)


def close_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most ``distance`` bits apart.

    ``prints`` has one column of distinct longs. Not every link has a row, but whatever links
    connect is connected by the rows.
    """
    ring = Ring(distance)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy()
            keys = ring.keys(own.view(np.uint64))
            yield pa.RecordBatch.from_pydict(
                {"key": keys.view(np.int64).ravel(), "print": np.tile(own, len(keys))}
            )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = _Forest()
        keys = prints = np.zeros(0, np.uint64)
        for batch in batches:
            keys = np.append(keys, batch.column(0).to_numpy().view(np.uint64))
            prints = np.append(prints, batch.column(1).to_numpy().view(np.uint64))
            whole = int(np.searchsorted(keys.view(np.int64), keys.view(np.int64)[-1])) if len(keys) else 0
            _link_runs(ring, forest, keys[:whole], prints[:whole])
            keys, prints = keys[whole:], prints[whole:]
        _link_runs(ring, forest, keys, prints)
        a = np.array(list(forest.parent), np.uint64)
        b = np.array(list(forest.parent.values()), np.uint64)
        yield pa.RecordBatch.from_pydict({"a": a.view(np.int64), "b": b.view(np.int64)})

    if not distance:
        return prints.select(*[F.lit(0).cast("long").alias(c) for c in "ab"]).limit(0)
    return (
        prints.mapInArrow(keyed, "key long, print long")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(link, "a long, b long")
    )


def near_copy_groups(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` (an id column first, then text) with their fingerprint and group.

    Returns the id, ``print`` (long) and ``group``, the least id reachable over links. Documents
    without an id are grouped too but never name a group, unless all of it lacks one.
    """
    key, text = docs.columns
    tables = ScratchTables(docs.sparkSession, "near-copies")
    prints = tables.cut(docs.select(key, simhash(F.col(text), shingle).alias("print")))
    distinct = tables.cut(prints.groupBy("print").agg(F.min(key).alias("least")))
    roots = connected_components(close_fingerprints(distinct.select("print"), distance))
    rooted = distinct.join(roots, distinct["print"] == roots["node"], "left").select(
        "print", "least", F.coalesce("root", "print").alias("root")
    )
    groups = rooted.groupBy("root").agg(F.min("least").alias("group"))
    named = tables.cut(rooted.join(groups, "root").select("print", "group"))
    return prints.join(named, "print").select(key, "print", "group")


def keep_one_copy(
    spark: SparkSession, docs: DataFrame, shingle: int = 4, distance: int = 4
) -> DataFrame:
    """``docs`` (with columns doc_id and text) with one document of each group of near copies.

    The one with the least id stays. Rows are told apart by a number of their own, so repeated
    rows are copies like others; documents without an id stay only where no other has one.
    """
    row = F.struct(F.col("doc_id").isNull(), "doc_id", F.monotonically_increasing_id())
    numbered = ScratchTables(spark, "one-copy").cut(docs.withColumn("__row", row))
    groups = near_copy_groups(numbered.select("__row", "text"), shingle, distance)
    kept = groups.select(F.col("group").alias("__row")).distinct()
    return numbered.join(kept, "__row", "left_semi").drop("__row")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the least id among its near copies, itself included."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return near_copy_groups(docs).select(
        "doc_id",
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("group").alias("component_id"),
    )
