"""Find documents that hold benchmark items, also with other numbers, names or units.

Words become templates: numbers, units of measure and capitalised words turn into typed
placeholders, other words into their lower-case form. Numbers are split from units, letters and
operators attached to them. Windows of five template words are hashed, and the windows of a document
are looked up among those of the benchmark. A second form of the windows keeps names, in lower case,
so copies in another letter case are found; names that are both replaced and written in lower case
are not recognised. An item counts as
present when at least 80% of its windows occur close together with consistent slots: each value of
the item stands for one value in the document throughout, and no two for the same. So a question with
new numbers is found, while chance hits and short quotations are not. As rows of numbers or names are
alike everywhere, 80% of the windows that hold a word must be there too, and items without any are
compared by their values. Where phrases of an item resemble each other, the aligned ones are compared.

The benchmark is taken in blocks of bounded size, each sent to all tasks; documents are never
shuffled. Null and empty texts hold nothing, and items without words are found nowhere. An item of
fewer than five words says too little as a template, so it is found where its very words occur, in
any letter case. Repeated items are all reported.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm.columns import text_function
from fathom.session import ScratchTables
from fathom.sources.tables import read_table

WINDOW = 5
SHARE = 0.8
#: Characters of benchmark text sent to the tasks at a time.
BLOCK_CHARS = 16_000_000

_EDGES = "\"'`.,;:!?()[]{}<>«»„“”‘’¿¡*_|"
_NUMBER = re.compile(r"[+\-−$€£]?\d[\d.,:/]*(?:%|st|nd|rd|th)?", re.IGNORECASE)
#: Parts of a word with digits: numbers with their sign, currency and ending, letters, operators.
_PARTS = re.compile(
    r"(?:(?<![\w)\]%])[+\-−])?[$€£]?\d+(?:[.,:/]\d+)*(?:%|(?:st|nd|rd|th)(?![^\W_]))?"
    r"|[^\W\d_]+|[+\-−*/=<>^×÷·%$€£]",
    re.IGNORECASE,
)
_DIGIT = re.compile(r"\d")
_UNITS = frozenset(
    "mm cm m km in ft yd mi mile miles inch inches foot feet yard yards meter meters metre metres "
    "mg g kg lb lbs oz ton tons gram grams pound pounds ounce ounces ml l liter liters litre litres "
    "s sec second seconds min minute minutes h hour hours day days week weeks month months year "
    "years mph kmh dollar dollars cent cents euro euros percent degree degrees".split()
)
#: Capitalised words that open sentences rather than name something.
_OPENERS = frozenset(
    "a an the if in on at of to for from by with and or but as is are was were be it its this that "
    "these those there here he she they we you i his her their our your what which who whom whose "
    "when where why how do does did can could will would should has have had not no each every all "
    "some any after before during while given find calculate suppose let".split()
)
_NUMBER_SLOT, _UNIT_SLOT, _NAME_SLOT = "\0number", "\0unit", "\0name"
_STEP = np.uint64(0x9E3779B97F4A7C15)


def split_word(word: str) -> list[str]:
    """The word itself, or its parts if it holds a number among other things."""
    bare = word.strip(_EDGES)
    if not _DIGIT.search(bare) or _NUMBER.fullmatch(bare):
        return [word]
    return _PARTS.findall(bare)


def split_text(text: str) -> list[str]:
    """All words of ``text``, numbers apart from what is attached to them."""
    return [part for word in text.split() for part in split_word(word)]


def template_word(word: str) -> str:
    """The typed placeholder that stands for ``word``, or the word itself in lower case."""
    bare = word.strip(_EDGES) or word
    if _NUMBER.fullmatch(bare):
        return _NUMBER_SLOT
    lower = bare.lower()
    if lower in _UNITS:
        return _UNIT_SLOT
    if bare[0].isupper() and lower not in _OPENERS:
        return _NAME_SLOT
    return lower


class _Codes(dict):
    """For each part of a word, 64-bit codes of its template and of the form that keeps names.

    The codes are joined as bytes; those of the commonest words are kept.
    """

    def __missing__(self, word: str) -> bytes:
        code = b""
        for part in split_word(word):
            for form in (template_word(part), template_word(part.casefold())):
                code += xxhash.xxh64_digest(form.encode("utf-8", "surrogatepass"))
        if len(self) < 500_000:
            self[word] = code
        return code


_CODES = _Codes()


def _plain(word: str) -> str:
    return word.strip(_EDGES).casefold()


def window_codes(text: str) -> np.ndarray:
    """Hashes of all windows of ``text``; of the whole text if it is shorter.

    The first row has the windows as templates, the second those that keep names.
    """
    joined = b"".join(map(_CODES.__getitem__, text.split()))
    codes = np.ascontiguousarray(np.frombuffer(joined, np.uint64).reshape(-1, 2).T)
    size = min(WINDOW, codes.shape[1])
    count = codes.shape[1] - size + 1 if size else 0
    total = np.full((2, count), size, np.uint64)
    for i in range(size):
        total = total * _STEP + codes[:, i : i + count]
    return total ^ (total >> np.uint64(29))


def _both_forms(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of all windows, the second form only where it differs."""
    named = np.flatnonzero(codes[0] != codes[1])
    places = np.concatenate([np.arange(codes.shape[1]), named])
    return np.concatenate([codes[0], codes[1, named]]), places


class BenchmarkIndex:
    """Windows of a block of benchmark items, sorted by hash behind a small filter."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        #: Ids of the items of fewer words than a window, by their number of words and the words.
        self.short: dict[int, dict[tuple[str, ...], list[int]]] = {}
        long = []
        for i, text in items:
            words = split_text(text)
            if 0 < len(words) < WINDOW:
                ids = self.short.setdefault(len(words), {})
                ids.setdefault(tuple(map(_plain, words)), []).append(i)
            else:
                long.append((i, text))
        items = long
        self.ids = [i for i, _ in items]
        self.words = [split_text(text) for _, text in items]
        self.is_slot = [[template_word(w)[0] == "\0" for w in words] for words in self.words]
        #: Windows of each item that hold more than slots.
        self.telling = [
            {at for at in range(len(slots) - WINDOW + 1) if not all(slots[at : at + WINDOW])}
            for slots in self.is_slot
        ]
        codes = [window_codes(text) for _, text in items]
        self.windows = [c.shape[1] for c in codes]
        forms = [_both_forms(c) for c in codes]
        every = np.concatenate([*(c for c, _ in forms), np.zeros(0, np.uint64)])
        order = np.argsort(every, kind="stable")
        self.codes = every[order]
        self.item = np.repeat(np.arange(len(items)), [len(c) for c, _ in forms])[order]
        self.at = np.concatenate([*(at for _, at in forms), np.zeros(0, np.int64)])[order]
        self.filter = np.zeros(1 << 22, bool)
        self.filter[self.codes >> np.uint64(42)] = True

    def _slots(self, item: int, words: list[str], hits: np.ndarray) -> dict[int, dict[int, list]]:
        """Pairs of the item's and the document's values in each hit, by offset and place in the item."""
        is_slot, own = self.is_slot[item], [*map(_plain, self.words[item])]
        found: dict[int, dict[int, list]] = defaultdict(dict)
        for offset, at in hits.tolist():
            pairs = [
                (own[i], _plain(words[offset + i])) for i in range(at, at + WINDOW) if is_slot[i]
            ]
            # Of an item that is all slots, only the very words tell anything.
            if self.telling[item] or all(mine == other for mine, other in pairs):
                found[offset][at] = pairs
        return found

    @staticmethod
    def _agreeing(near: dict[int, dict[int, list]], offset: int) -> set[int]:
        """Windows of an item whose slots fit the values they have in the document.

        Values come from the hits at ``offset``. Hits elsewhere, which parallel phrases of the item
        cause too, only give values for windows without a hit there, the longest runs first.
        """
        value: dict[str, str | None] = {}
        owner: dict[str, str] = {}
        runs, run = {o: set(hits) for o, hits in near.items()}, offset
        while runs:
            seen = defaultdict(Counter)
            covered = runs.pop(run)
            for at in sorted(covered):
                for mine, other in near[run][at]:
                    seen[mine][other] += 1
            for mine, others in seen.items():
                if mine not in value:
                    free = (o for o, _ in others.most_common() if owner.setdefault(o, mine) == mine)
                    value[mine] = next(free, None)
            runs = {o: left for o, ats in runs.items() if (left := ats - covered)}
            run = max(runs, key=lambda o: (len(runs[o]), -abs(o - offset)), default=offset)
        hits = (hit for diagonal in near.values() for hit in diagonal.items())
        return {at for at, pairs in hits if all(value[m] == o for m, o in pairs)}

    def _windows_present(self, item: int, words: list[str], hits: np.ndarray) -> int:
        """Most windows of an item that agree in one place of a document; 0 if too few do.

        An occurrence keeps the distance between places in the item and in the text, give or take a
        quarter of the item. So a band of such offsets moves over the hits, sorted by theirs.
        """
        slots = self._slots(item, words, hits)
        offsets, slack = sorted(slots), self.windows[item] // 4 + 1
        telling, inside = self.telling[item], Counter()
        bands, low, high = [], 0, 0
        for offset in offsets:
            while high < len(offsets) and offsets[high] <= offset + slack:
                inside.update(slots[offsets[high]].keys())
                high += 1
            while offsets[low] < offset - slack:
                for at in slots[offsets[low]]:
                    inside[at] -= 1
                    if not inside[at]:
                        del inside[at]
                low += 1
            if len(telling & inside.keys()) >= SHARE * len(telling):
                bands.append((len(slots[offset]), len(inside), offset, low, high))
        best, least = 0, SHARE * self.windows[item]
        for _, most, offset, low, high in sorted(bands, key=lambda b: -b[0]):
            if most >= max(least, best + 1):
                near = {o: slots[o] for o in offsets[low:high]}
                present = self._agreeing(near, offset)
                if len(present & telling) >= SHARE * len(telling):
                    best = max(best, len(present))
            if best == self.windows[item]:
                break
        return best if best >= least else 0

    def _short_items(self, text: str) -> list[dict]:
        words = [*map(_plain, split_text(text))] if self.short else []
        ids = set()
        for size, known in self.short.items():
            for window in zip(*(words[i:] for i in range(size)), strict=False):
                if window in known:
                    ids.add(window)
        return [{"item_id": i, "share": 1.0} for w in ids for i in self.short[len(w)][w]]

    def find(self, text: str) -> list[dict]:
        """Items present in ``text``, each with its share of windows found."""
        found = self._short_items(text)
        codes, places = _both_forms(window_codes(text))
        known = np.flatnonzero(self.filter[codes >> np.uint64(42)])
        codes, places = codes[known], places[known]
        first = np.searchsorted(self.codes, codes, "left")
        counts = np.searchsorted(self.codes, codes, "right") - first
        # Numbers of all equal entries of the index, one run for each window of the text.
        entry = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        hits = np.stack([self.item[entry], np.repeat(places, counts) - self.at[entry], self.at[entry]], 1)
        hits = np.unique(hits, axis=0)
        items, starts = np.unique(hits[:, 0], return_index=True)
        words: list[str] = []
        for item, own in zip(items.tolist(), np.split(hits[:, 1:], starts[1:]), strict=len(items) > 0):
            if len(np.unique(own[:, 1])) >= SHARE * self.windows[item]:
                words = words or split_text(text)
                if count := self._windows_present(item, words, own):
                    found.append({"item_id": self.ids[item], "share": count / self.windows[item]})
        return sorted(found, key=lambda x: (x["item_id"] is None, x["item_id"]))


_HITS = pa.struct(
    [("items", pa.list_(pa.struct([("item_id", pa.int64()), ("share", pa.float64())])))]
)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with an array column ``benchmark_items``: id and share of each item present.

    ``benchmark`` has the columns item_id and text.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    items = benchmark.select(F.col("item_id").cast("long"), text.alias("t"))
    chars = items.agg(F.sum(F.length("t"))).first()[0] or 0
    blocks = max(1, math.ceil(chars / BLOCK_CHARS))
    none = F.array().cast("array<struct<item_id:bigint,share:double>>")
    found = docs.withColumn("benchmark_items", none)
    tables = ScratchTables(spark, "benchmark-hits")
    for block in range(blocks):
        if block:
            found = tables.cut(found)
        rows = items.where(F.pmod(F.xxhash64("t", "item_id"), F.lit(blocks)) == block).collect()
        index = spark.sparkContext.broadcast(BenchmarkIndex([(r.item_id, r.t) for r in rows]))

        def evaluate(texts: list[str], index=index) -> Iterator[dict]:
            return ({"items": index.value.find(text)} for text in texts)

        hits = text_function(evaluate, _HITS)(F.col(text_col))
        found = found.withColumn("benchmark_items", F.concat("benchmark_items", hits["items"]))
    return found


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each document and benchmark item found in it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    hits = benchmark_hits(docs, read_table(spark, data_dir, "benchmark"))
    return hits.select("doc_id", F.inline("benchmark_items"))
