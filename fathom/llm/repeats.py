"""Remove passages that repeat an earlier document, byte by byte.

Every string of ``SPAN`` bytes that also starts in a document with a smaller id is removed; the
strings are judged on the input, so overlapping ones all count.

This is blockwise suffix sorting, cut off at the depth that matters. Documents lie end to end, by
id, in blocks of a few megabytes. A difference cover picks six of every 31 positions so that any
two equal strings of ``SPAN`` bytes have a picked position at the same distance from their starts.
First, the short strings at the picked positions are compared over all blocks. A suffix around
which none of them occurs in another document ties with no other to the full depth, and is left
out of the sort. The remaining suffixes are then sorted one bucket at a time, and ties in a bucket
show which document holds a string first. Blocks get the answers as one bit for each string they
asked about.

Strings are told apart by 96 bits of two hashes, which also decide their order. A block asks for a
repeated string once, so thousands of copies add a line each to a bucket, not pairs. Memory is
bounded by a slice of a block and by a bucket. A document longer than a block is worked on in
slices too; only its bytes themselves are held whole.

Null texts count as empty. Documents without an id come before all others. Documents with equal
ids never repeat each other.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.session import ScratchTables
from fathom.sources.tables import read_table

SPAN = 50
#: Every distance occurs between two members of the cover, modulo the period.
PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)
SAMPLE = SPAN - PERIOD + 1

#: Bytes of a block, and of a slice of a longer document.
BLOCK_BYTES = 2_000_000
#: Input bytes whose strings share a bucket.
BUCKET_BYTES = 2_000_000
#: Parts of the order of strings that are sorted one after the other, as a power of two.
TURN_BITS = 2
TURNS = 1 << TURN_BITS
_TURN_SHIFT = np.uint64(64 - TURN_BITS)

_LETTERS = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_AT_A_TIME = 1 << 15


def _powers(base: int) -> np.ndarray:
    factors = np.full(_AT_A_TIME + SPAN, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


_POWERS, _INVERSES = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


class Names:
    """Hashes of the strings that start in a stretch of bytes, each worked out only where asked for.

    The hash of a string is a difference of two running sums, so its length costs nothing.
    """

    def __init__(self, data: np.ndarray) -> None:
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_LETTERS[data] * _INVERSES[: len(data)], out=self.sums[1:])

    def _hash(self, places: np.ndarray, length: int) -> np.ndarray:
        ends = places + length
        return (self.sums[ends] - self.sums[places]) * _POWERS[ends - 1]

    def names(self, places: np.ndarray, length: int) -> np.ndarray:
        """64 bits for the string of ``length`` bytes at each of ``places``."""
        return _mixed(self._hash(places, length))

    def checks(self, places: np.ndarray, length: int) -> np.ndarray:
        """32 bits more, from two shorter strings that cover this one from both ends."""
        width = 1 << (length.bit_length() - 1)
        ends = self._hash(places, width), self._hash(places + (length - width), width)
        check = _mixed(ends[0]) + _mixed(ends[1] + np.uint64(1))
        return (_mixed(check) >> np.uint64(32)).astype(np.uint32)


def equal_groups(names: np.ndarray, checks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by name in which equal strings are neighbours, and where each of them starts."""
    order = np.argsort(names)
    for _ in range(2):
        name, check = names[order], checks[order]
        same = name[1:] == name[:-1]
        alike = same & (check[1:] == check[:-1])
        if alike.sum() == same.sum():
            break
        # Different strings share a name.
        order = np.lexsort((checks, names))
    return order, np.flatnonzero(np.append(True, ~alike)[: len(order)])


class Strings:
    """The strings of one length at some places, with equal ones together, by name."""

    def __init__(self, places: np.ndarray, names: np.ndarray, checks: np.ndarray, source: Slice):
        self._order, self._starts = equal_groups(names, checks)
        firsts = self._order[self._starts]
        self.names, self.checks = names[firsts], checks[firsts]
        self._places, self._source = places, source

    @cached_property
    def places(self) -> np.ndarray:
        return self._places[self._order]

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.diff(np.append(self._starts, len(self._order)))

    @cached_property
    def documents(self) -> np.ndarray:
        return self._source.documents[self.places]

    @property
    def first(self) -> np.ndarray:
        """The first document with each string."""
        return np.minimum.reduceat(self.documents, self._starts) if len(self._starts) else self._starts

    @property
    def last(self) -> np.ndarray:
        return np.maximum.reduceat(self.documents, self._starts) if len(self._starts) else self._starts


class Slice:
    """The strings that start in up to ``BLOCK_BYTES`` bytes of a block, and some bytes more."""

    def __init__(self, row: dict, start: int) -> None:
        data, self._ids = row["data"], row["ids"]
        stop = min(start + BLOCK_BYTES, len(data))
        self.start, self.own = start, stop - start
        self.data = data[start : stop + SPAN - 1]
        self._ends = np.clip(row["ends"] - start, 0, len(self.data))

    @cached_property
    def documents(self) -> np.ndarray:
        """A number for the document of every byte; documents with equal ids share one."""
        ids = self._ids
        new = [k > 0 and a != b for k, (a, b) in enumerate(zip(ids, ids[:1] + ids))]
        return np.repeat(np.cumsum(new, dtype=np.int32), np.diff(self._ends, prepend=0))

    def strings(self, wanted: np.ndarray, length: int, turns: range) -> Iterator[Strings]:
        """The strings at the ``wanted`` places, one part of their order after the other.

        Places too close to the end of their document are taken out of ``wanted``.
        """
        for short in range(1, length):
            wanted[self._ends[np.searchsorted(self._ends, short) :] - short] = False
        found = []
        for start in range(0, len(wanted), _AT_A_TIME):
            at = np.flatnonzero(wanted[start : start + _AT_A_TIME])
            if len(at):
                hashes = Names(self.data[start : start + _AT_A_TIME + length - 1])
                names = hashes.names(at, length)
                if len(turns) < TURNS:
                    turn = names >> _TURN_SHIFT
                    now = (turn >= turns.start) & (turn < turns.stop)
                    at, names = at[now], names[now]
                found.append(((at + start).astype(np.int32), names, hashes.checks(at, length)))
        if not found:
            found = [(np.zeros(0, np.int32), np.zeros(0, np.uint64), np.zeros(0, np.uint32))]
        places, names, checks = (np.concatenate(column) for column in zip(*found, strict=True))
        del found
        turn = (names >> _TURN_SHIFT).astype(np.uint8)
        for number in turns:
            now = turn == number if len(turns) > 1 else slice(None)
            yield Strings(places[now], names[now], checks[now], self)

    def samples(self, turns: range = range(TURNS)) -> Iterator[Strings]:
        picked = np.zeros(PERIOD, bool)
        picked[list(COVER)] = True
        wanted = np.tile(picked, len(self.data) // PERIOD + 1)[: len(self.data)]
        return self.strings(wanted, SAMPLE, turns)

    def suffixes(self, near: np.ndarray, turns: range = range(TURNS)) -> Iterator[Strings]:
        wanted = np.zeros(len(self.data), bool)
        wanted[: self.own] = near[self.start : self.start + self.own]
        return self.strings(wanted, SPAN, turns)


def _covered(places: list[np.ndarray], before: int, after: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie up to ``before`` ahead of one of ``places`` or less than ``after`` behind."""
    change = np.zeros(before + size + after, np.int32)
    for some in places:
        change[some] += 1
        change[some + before + after] -= 1
    np.cumsum(change, out=change)
    return change[before : before + size] > 0


_BLOCK = "ids array<bigint>, ends array<bigint>, data binary, back int"


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lay sorted documents end to end, in blocks.

    A block beyond the usual size holds one id only. Where the texts of an id fill several blocks,
    these hold nothing else, and ``back`` counts those before.
    """
    ids, texts, back = [], [], 0

    def block(count: int) -> pa.RecordBatch:
        ends = np.cumsum([len(t) for t in texts[:count]])
        values = ids[:count], ends, b"".join(texts[:count]), back
        types = pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.int32()
        columns = [pa.array([v], t) for v, t in zip(values, types, strict=True)]
        return pa.RecordBatch.from_arrays(columns, ["ids", "ends", "data", "back"])

    size = 0
    for batch in batches:
        for i, text in zip(*batch.columns, strict=True):
            i, text = i.as_py(), text.as_py()
            if size and size + len(text) > BLOCK_BYTES:
                others = len(ids) if i != ids[-1] else ids.index(i)
                done = others or len(ids)
                yield block(done)
                back = 0 if others else back + 1
                ids, texts = ids[done:], texts[done:]
                size = sum(map(len, texts))
            ids.append(i)
            texts.append(text)
            size += len(text)
    if ids:
        yield block(len(ids))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, range]]:
    """Rows of a block table, with the starts of their slices."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            row |= {name: row[name].as_py() for name in ("ids", "block", "back")}
            row["batch"] = batch.slice(i, 1)
            row["data"] = np.frombuffer(row["data"].as_buffer() or b"", np.uint8)
            row["ends"] = row["ends"].values.to_numpy()
            yield row, range(0, len(row["data"]), BLOCK_BYTES)


def _near(row: dict) -> np.ndarray:
    return np.unpackbits(np.frombuffer(row["near"].as_buffer(), np.uint8), count=len(row["data"])).astype(bool)


def _ask(buckets: int, turn: int, samples: bool) -> Callable:
    """Send the names of each slice's strings to their buckets, one row for each bucket."""
    shift = np.uint64(64 - (buckets.bit_length() - 1))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, starts in _slices(batches):
            turns = range(turn, turn + 1)
            for start in starts:
                piece = Slice(row, start)
                (found,) = piece.samples(turns) if samples else piece.suffixes(_near(row), turns)
                bucket = found.names >> shift
                cuts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])[: len(bucket)])
                spans = list(zip(cuts, [*cuts[1:], len(bucket)], strict=True))
                columns = {
                    "bucket": pa.array(bucket[cuts].astype(np.int64)),
                    "owner": pa.array([row["block"] - row["back"]] * len(cuts), pa.int64()),
                    "block": pa.array([row["block"]] * len(cuts), pa.int64()),
                    "start": pa.array([start] * len(cuts), pa.int64()),
                    "names": pa.array([found.names[a:b].tobytes() for a, b in spans], pa.binary()),
                    "checks": pa.array([found.checks[a:b].tobytes() for a, b in spans], pa.binary()),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return ask


_ASKED = "bucket long, owner long, block long, start long, names binary, checks binary"
_ANSWER = "block long, start long, bucket long, n int, bits binary"


def _answer(only_earlier: bool) -> Callable:
    """Tell each slice which of its strings other documents' blocks hold, or those before its own."""

    def one_bucket(rows: list[dict]) -> pa.RecordBatch:
        names = np.concatenate([np.frombuffer(r["names"], np.uint64) for r in rows])
        checks = np.concatenate([np.frombuffer(r["checks"], np.uint32) for r in rows])
        counts = [len(r["names"]) // 8 for r in rows]
        owners = np.repeat(np.array([r["owner"] for r in rows]), counts)
        order, starts = equal_groups(names, checks)
        sizes = np.diff(np.append(starts, len(order)))
        held = np.empty(len(order), bool)
        sorted_owners = owners[order]
        first = np.minimum.reduceat(sorted_owners, starts)
        if only_earlier:
            held[order] = np.repeat(first, sizes) != sorted_owners
        else:
            held[order] = np.repeat(first != np.maximum.reduceat(sorted_owners, starts), sizes)
        bits = [np.packbits(part).tobytes() for part in np.split(held, np.cumsum(counts)[:-1])]
        columns = {name: pa.array([r[name] for r in rows], pa.int64()) for name in ("block", "start", "bucket")}
        return pa.RecordBatch.from_pydict(columns | {"n": pa.array(counts, pa.int32()), "bits": pa.array(bits)})

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asking: list[dict] = []
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                if asking and row["bucket"] != asking[0]["bucket"]:
                    yield one_bucket(asking)
                    asking = []
                asking.append(row)
        if asking:
            yield one_bucket(asking)

    return answer


def _answers(blocks: DataFrame, tables: ScratchTables, buckets: int, samples: bool) -> DataFrame:
    """``blocks`` with the answers to the names they ask about."""
    parts = []
    for turn in range(TURNS):
        asked = blocks.mapInArrow(_ask(buckets, turn, samples), _ASKED)
        sorted_names = asked.repartition("bucket").sortWithinPartitions("bucket")
        parts.append(tables.cut(sorted_names.mapInArrow(_answer(not samples), _ANSWER)))
    answers = reduce(DataFrame.union, parts).groupBy("block")
    answers = answers.agg(F.collect_list(F.struct("start", "bucket", "n", "bits")).alias("answers"))
    return blocks.join(answers, "block", "left")


def _read_answers(row: dict) -> Callable[[int, Strings], np.ndarray]:
    """What buckets said about the strings of the slice that starts at a place."""
    found: dict[int, list[dict]] = {}
    for part in sorted(row["answers"].as_py() or [], key=lambda a: a["bucket"]):
        found.setdefault(part["start"], []).append(part)

    def read(start: int, strings: Strings) -> np.ndarray:
        bits, count = [np.zeros(0, np.uint8)], 0
        while count < len(strings.names):
            part = found[start].pop(0)
            bits.append(np.unpackbits(np.frombuffer(part["bits"], np.uint8), count=part["n"]))
            count += part["n"]
        return np.concatenate(bits).astype(bool)

    return read


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark the places near a sample that is found in another document."""
    for row, starts in _slices(batches):
        read, near = _read_answers(row), np.zeros(len(row["data"]), bool)
        for start in starts:
            piece, shared = Slice(row, start), []
            for strings in piece.samples():
                again = read(start, strings) | (strings.first != strings.last)
                shared.append(strings.places[np.repeat(again, strings.sizes)])
            near[start : start + piece.own] = _covered(shared, PERIOD - 1, 1, len(piece.data))[: piece.own]
        marks = pa.array([np.packbits(near).tobytes()], pa.binary())
        yield row["batch"].drop_columns(["answers"]).append_column("near", marks)


_RESULT = (
    "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row, starts in _slices(batches):
        read, gone = _read_answers(row), np.zeros(len(row["data"]), bool)
        near = _near(row)
        for start in starts:
            piece, repeated = Slice(row, start), []
            for strings in piece.suffixes(near):
                again = np.repeat(read(start, strings), strings.sizes)
                again |= np.repeat(strings.first, strings.sizes) != strings.documents
                repeated.append(strings.places[again])
            gone[start : start + len(piece.data)] |= _covered(repeated, 0, SPAN, len(piece.data))
        out = {c.split()[0]: [] for c in _RESULT.split(", ")}
        start = 0
        for doc, end in zip(row["ids"], row["ends"].tolist(), strict=True):
            cut = gone[start:end]
            kept = row["data"][start:end][~cut].tobytes()
            out["doc_id"].append(doc)
            out["n_bytes"].append(end - start)
            out["n_removed"].append(int(cut.sum()))
            out["n_spans"].append(int((cut[1:] & ~cut[:-1]).sum() + cut[:1].sum()))
            out["kept_sha256"].append(hashlib.sha256(kept).hexdigest())
            out["kept"].append(kept)
            start = end
        types = {"doc_id": pa.int64(), "kept": pa.binary()}
        yield pa.RecordBatch.from_pydict({k: pa.array(v, types.get(k)) for k, v in out.items()})


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What is left of each document's bytes once strings of earlier documents are removed.

    ``docs`` has the columns doc_id (long) and text. Returns doc_id, n_bytes, n_removed, n_spans
    (runs of removed bytes), kept_sha256 and kept, the remaining bytes.
    """
    tables = ScratchTables(docs.sparkSession, "repeats")
    data = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = docs.select(F.col("doc_id").cast("long"), data.alias("data"))
    packed = (
        rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(_pack, _BLOCK)
    )
    # Numbers rise with the partitions, and so with the ids.
    blocks = tables.cut(packed.withColumn("block", F.monotonically_increasing_id()))
    size = blocks.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    buckets = 1 << max(TURN_BITS, math.ceil(math.log2(max(1, size) / BUCKET_BYTES)))
    asked = _answers(blocks, tables, buckets, samples=True).select(*blocks.columns, "answers")
    blocks = tables.cut(asked.mapInArrow(_mark, f"{_BLOCK}, block long, near binary"))
    tables.keep_newest()
    return _answers(blocks, tables, buckets, samples=False).mapInArrow(_remove, _RESULT)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes, removed bytes and spans of every document, with the digest of what is left."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).drop("kept")
