"""Count the tokens of whole texts without writing the tokens out.

Byte-level BPE never merges across a break between a character and white space after it, so the
count of a text is the sum over its pieces cut there. Pieces are looked up in two tiers: a
compact table of the corpus's frequent pieces, which every task gets with its code, then a cache
that each Python worker fills with the pieces it meets. Only a piece in neither is encoded. No
piece is ever shuffled; finding the frequent ones moves a short list for each task.

Null texts count as empty and have no tokens. Texts that hold one of the tokenizer's added
tokens are encoded whole, as the tokenizer splits them first.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fathom.sources.tables import read_table

#: Entries of the shared table, and of the list that each task adds to its making.
SHARED_PIECES = 32_768
PIECES_OF_A_TASK = 4_096
#: Entries of a worker's own cache; when full, further pieces are encoded each time.
CACHED_PIECES = 1_000_000

#: White space other than spaces and line breaks. Texts that hold any, or runs, are cut by pattern.
_RARE_SPACE = [c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"]
_CUT = re.compile(r"(?<=\S)(?=[ \n])")

#: How byte-level BPE splits a text before merging.
_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def _byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write bytes with: printable ones as themselves."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _piece_encoding(data: str) -> tiktoken.Encoding:
    """The vocabulary of a tokenizer file as merge ranks, which encode single pieces faster."""
    letters, file = _byte_letters(), json.loads(data)
    special = {t["content"] for t in file["added_tokens"]}
    ranks = {
        bytes(letters[c] for c in token): i
        for token, i in file["model"]["vocab"].items()
        if token not in special
    }
    merges = [m if isinstance(m, str) else " ".join(m) for m in file["model"]["merges"]]
    made = [ranks[bytes(letters[c] for c in m if c != " ")] for m in merges]
    level = file["pre_tokenizer"]
    if made != sorted(made) or level["type"] != "ByteLevel" or level["add_prefix_space"]:
        raise ValueError("not a byte-level BPE file whose merges are in the order of their ids")
    return tiktoken.Encoding("pieces", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=2)
def _tokenizer(data: str) -> tuple[Tokenizer, tiktoken.Encoding, tuple[str, ...]]:
    tokenizer = Tokenizer.from_str(data)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added = tuple(t.content for t in tokenizer.get_added_tokens_decoder().values())
    return tokenizer, _piece_encoding(data), added


def pieces(text: str) -> list[str]:
    """Cut ``text`` before its spaces and line breaks, which stay at the start of their piece."""
    parts = text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")
    runs = " " in parts or "\n" in parts
    if runs or "\0" in text or any(c in text for c in _RARE_SPACE):
        return _CUT.split(text)
    return parts


class _Lengths(dict):
    """Token counts of pieces; those in ``passing`` are known but not kept."""

    passing: dict[str, int] = {}

    def __missing__(self, piece: str) -> int:
        return self.passing[piece]


class TokenCounter:
    """Counts tokens with a shared table of piece lengths and a cache of its own."""

    def __init__(self, data: str, shared: dict[str, int] | None = None) -> None:
        self.tokenizer, self.encoding, self.added = _tokenizer(data)
        self.known = _Lengths(shared or {})

    def encode_pieces(self, new: Iterable[str]) -> dict[str, int]:
        """Token counts of pieces; a closing full stop or comma is a token of its own."""
        encode, counts = self.encoding.encode_ordinary, {}
        for piece in new:
            word = piece[:-1]
            if piece[-1:] in (".", ",") and word[-1:].isalnum():
                size = self.known.get(word) or counts.get(word)
                if size is None:
                    size = counts[word] = len(encode(word))
                counts[piece] = size + 1
            elif piece not in counts:
                counts[piece] = len(encode(piece))
        return counts

    def count(self, texts: list[str]) -> list[int]:
        out, cut = [0] * len(texts), {}
        for i, text in enumerate(texts):
            if any(t in text for t in self.added):
                out[i] = len(self.tokenizer.encode(text, add_special_tokens=False).ids)
            elif text:
                cut[i] = pieces(text)
        if new := set().union(*cut.values()).difference(self.known):
            self.known.passing = self.encode_pieces(new)
            if len(self.known) < CACHED_PIECES:
                self.known.update(self.known.passing)
        for i, parts in cut.items():
            out[i] = sum(map(self.known.__getitem__, parts))
        return out


def _read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def _frequent_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: Counter[str] = Counter()
    for batch in batches:
        for text in batch.column(0).to_pylist():
            seen.update(pieces(text or ""))
        if len(seen) > CACHED_PIECES:
            seen = Counter(dict(heapq.nlargest(CACHED_PIECES // 4, seen.items(), lambda x: x[1])))
    top = heapq.nlargest(PIECES_OF_A_TASK, seen.items(), lambda x: x[1])
    yield pa.RecordBatch.from_pydict(
        {"piece": [p for p, _ in top if p], "n": pa.array([n for p, n in top if p], pa.int64())}
    )


def frequent_piece_lengths(docs: DataFrame, data: str, text_col: str = "text") -> dict[str, int]:
    """Token counts of the corpus's most frequent pieces, at most ``SHARED_PIECES`` of them."""
    top = (
        docs.select(text_col)
        .mapInArrow(_frequent_in_task, "piece string, n long")
        .groupBy("piece")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "piece")
        .limit(SHARED_PIECES)
    )
    frequent = [row.piece for row in top.collect()]
    return TokenCounter(data).encode_pieces(frequent)


def count_tokens(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``n_tokens``: tokens of ``text_col``, no special ones added.

    ``tokenizer_path`` names a byte-level BPE file on the driver; its content travels with the
    tasks. An existing column of that name is replaced.
    """
    data = _read_tokenizer(tokenizer_path)
    shared = docs.sparkSession.sparkContext.broadcast(
        (data, frequent_piece_lengths(docs, data, text_col))
    )

    @F.arrow_udf("long")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(shared)
        for texts in batches:
            yield pa.array(counter.count([t or "" for t in texts.to_pylist()]), pa.int64())

    return docs.withColumn("n_tokens", n_tokens(F.col(text_col)))


_COUNTERS: dict[int, TokenCounter] = {}


def _counter(shared) -> TokenCounter:
    """The worker's counter for one broadcast table; it outlives the task."""
    key = hash((shared.value[0], len(shared.value[1])))
    if key not in _COUNTERS:
        _COUNTERS.clear()
        _COUNTERS[key] = TokenCounter(*shared.value)
    return _COUNTERS[key]


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None, limit: int = 1024
) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it exceeds ``limit`` tokens.

    The tokenizer defaults to ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, path).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
