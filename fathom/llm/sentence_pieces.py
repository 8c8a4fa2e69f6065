"""Encode texts with a SentencePiece model, keeping track of the bytes that each piece stands for.

A model normalises a text before it looks for pieces: its compiled character map replaces the
longest prefix that it knows at each position, white space becomes a visible mark, and a mark may be
put in front. Here this happens outside the model, and every normalised character remembers where
in the original text it came from. The normalised text then goes to the model, and the sizes of the
pieces lead back to byte spans of the original.

BPE pieces never reach across a mark that follows another character, as no piece of such a model
holds one there. So very long texts are cut there and take no more memory than their parts. With a
model of another kind, texts are encoded uncut.

Null texts count as empty: they have no pieces but the begin and end ids.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from fathom.sources.tables import read_table

MARK = "▁"
_MARK, _SPACE = ord(MARK), ord(" ")
_WORD_END = re.compile(f"[^{MARK}](?={MARK})")
#: Characters of a text that go to the model at a time, and up to the end of a word.
PART_LENGTH = 1 << 18

#: Texts whose pieces a worker holds before it hands them on.
TEXTS_AT_A_TIME = 128

#: Ids of the pieces of a text and the bytes of the text, from and up to, that each stands for.
PIECES = pa.struct([(name, pa.list_(pa.int32())) for name in ("ids", "starts", "ends")])


class CharacterMap:
    """Longest-prefix replacements from a model's compiled character map.

    The map is a double-array trie over UTF-8 bytes, followed by the replacements, each ended by a
    zero byte. A unit of the trie holds a label (8 bits), whether a value follows (bit 8) and the
    offset to its children (from bit 10, in steps of 256 if bit 9 is set).
    """

    def __init__(self, compiled: bytes) -> None:
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if compiled else []
        self.replacements = compiled[4 + size :]
        self.longer: dict[str, bool] = {}

    def _walk(self, data: bytes) -> tuple[int, int, bool]:
        """Bytes of the longest known prefix of ``data``, its value, and whether all of it was read."""
        node, length, value = self._children(0), 0, 0
        for i, byte in enumerate(data, 1):
            node ^= byte
            unit = self.units[node]
            if unit & 0x800000FF != byte:
                return length, value, False
            node ^= self._offset(unit)
            if unit >> 8 & 1:
                length, value = i, self.units[node] & 0x7FFFFFFF
        return length, value, True

    def _offset(self, unit: int) -> int:
        return unit >> 10 << ((unit & 1 << 9) >> 6)

    def _children(self, node: int) -> int:
        return node ^ self._offset(self.units[node])

    def _begins(self, character: str) -> bool:
        """True if any known prefix begins with ``character``."""
        if character not in self.longer:
            length, _, whole = self._walk(character.encode())
            self.longer[character] = whole or length > 0
        return self.longer[character]

    def matches(self, text: str) -> Iterator[tuple[int, int, str]]:
        """Start, end and replacement of every prefix replaced, from left to right."""
        if not self.units or not any(map(self._begins, set(text))):
            return
        at = 0
        while at < len(text):
            if self._begins(text[at]):
                # No key is longer than a few characters; a window of 32 holds the longest.
                data = text[at : at + 32].encode()
                length, value, _ = self._walk(data)
                if length:
                    end = at + len(data[:length].decode())
                    stop = self.replacements.index(b"\0", value)
                    yield at, end, self.replacements[value:stop].decode()
                    at = end
                    continue
            at += 1


def _widths(codes: np.ndarray) -> np.ndarray:
    """Bytes that each code point takes in UTF-8."""
    return 1 + (codes >= 0x80).astype(np.int64) + (codes >= 0x800) + (codes >= 0x10000)


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


class Normalizer:
    """A model's normalisation, with the source of every character."""

    def __init__(self, spec, suffix: bool = False) -> None:
        if suffix:
            raise ValueError("models that mark the end of words are not supported")
        self.map = CharacterMap(spec.precompiled_charsmap)
        self.spec = spec

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text and, for each of its bytes and its end, the source byte there."""
        codes = _codes(text)
        begins = np.concatenate([[0], np.cumsum(_widths(codes))])
        end, begins = begins[-1], begins[:-1]
        parts, last = [], 0
        for start, stop, new in self.map.matches(text):
            parts.append((codes[last:start], begins[last:start]))
            new = _codes(new)
            parts.append((new, np.full(len(new), begins[start])))
            last = stop
        if parts:
            parts.append((codes[last:], begins[last:]))
            codes, begins = (np.concatenate(p) for p in zip(*parts, strict=True))
        if self.spec.remove_extra_whitespaces:
            space = codes == _SPACE
            kept = ~space | ~np.concatenate([[True], space])[:-1]
            codes, begins = codes[kept], begins[kept]
        if self.spec.add_dummy_prefix and len(codes):
            codes = np.concatenate([[_SPACE], codes])
            begins = np.concatenate([begins[:1], begins])
        blank = _SPACE
        if self.spec.escape_whitespaces:
            blank = _MARK
            codes = np.where(codes == _SPACE, _MARK, codes)
        if self.spec.remove_extra_whitespaces and len(codes) and codes[-1] == blank:
            size = np.flatnonzero(codes != blank).max(initial=-1) + 1
            end, codes, begins = begins[size], codes[:size], begins[:size]
        text = codes.astype("<u4").tobytes().decode("utf-32-le")
        return text, np.concatenate([np.repeat(begins, _widths(codes)), [end]])


class PieceEncoder:
    """Encodes with a model file's content, and tells the source of every piece."""

    def __init__(self, model: bytes) -> None:
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.normalize = Normalizer(proto.normalizer_spec, proto.trainer_spec.treat_whitespace_as_suffix)
        self.model = SentencePieceProcessor(model_proto=model)
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        marked = any(MARK in p.piece.lstrip(MARK) for p in proto.pieces)
        if any(p.type == kinds.USER_DEFINED for p in proto.pieces):
            raise ValueError("models with symbols of their own are not supported")
        bpe = proto.trainer_spec.model_type == sentencepiece_model_pb2.TrainerSpec.BPE
        self.cuts = bpe and not marked and any(p.piece == MARK for p in proto.pieces)
        self.sizes = np.array(
            [1 if p.type == kinds.BYTE else len(p.piece.encode()) for p in proto.pieces], np.int32
        )
        # The same pieces without any normalisation, for texts that have been through it.
        bare = sentencepiece_model_pb2.ModelProto.FromString(model)
        spec = bare.normalizer_spec
        spec.precompiled_charsmap = b""
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = spec.escape_whitespaces = False
        self.pieces = SentencePieceProcessor(model_proto=bare.SerializeToString())
        self.unknown = self.pieces.unk_id()

    def _parts(self, normal: str) -> Iterator[str]:
        start = 0
        while self.cuts and (end := _WORD_END.search(normal, start + PART_LENGTH)):
            yield normal[start : end.end()]
            start = end.end()
        yield normal[start:]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the pieces of ``text`` and the first and last (exclusive) byte of each."""
        normal, source = self.normalize(text)
        found, places = [], [np.zeros(1, np.int64)]
        for part in self._parts(normal):
            ids = self.pieces.encode_as_numpy(part)
            sizes = self.sizes[ids]
            if (ids == self.unknown).any():
                pieces = self.pieces.encode(part, return_type="proto").pieces
                sizes = np.array([len(p.surface.encode()) for p in pieces])
            found.append(ids)
            places.append(places[-1][-1] + np.cumsum(sizes))
        edges = source[np.concatenate(places)]
        return np.concatenate(found), edges[:-1], edges[1:]


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> PieceEncoder:
    """The worker's encoder, which outlives the task."""
    return PieceEncoder(model)


def _lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(row) for row in rows])])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(rows), pa.int32()))


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def _on_pieces(
    text: Column, model: bytes, result: str, finish: Callable[[pa.StructArray, PieceEncoder], pa.Array]
) -> Column:
    """What ``finish`` makes of the pieces of whole texts, a few texts at a time."""

    @F.arrow_udf(result)
    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(model)
        before, after = [encoder.model.bos_id()], [encoder.model.eos_id()]
        for texts in batches:
            for at in range(0, len(texts), TEXTS_AT_A_TIME):
                rows = []
                for text in texts.slice(at, TEXTS_AT_A_TIME):
                    text = text.as_py() or ""
                    ids, starts, ends = encoder.encode(text)
                    ids = np.concatenate([before, ids, after])
                    starts, ends = (np.concatenate([[0], edge, [len(text.encode())]]) for edge in (starts, ends))
                    rows.append([column.astype(np.int32) for column in (ids, starts, ends)])
                columns = [_lists([*column]) for column in zip(*rows, strict=True)]
                yield finish(pa.StructArray.from_arrays(columns, fields=[*PIECES]), encoder)

    return evaluate(text)


def encode(text: Column, model: bytes) -> Column:
    """The ``PIECES`` of whole texts, between the model's begin and end ids.

    ``model`` is the content of a model file; it travels with the tasks.
    """
    return _on_pieces(text, model, "ids array<int>, starts array<int>, ends array<int>", lambda pieces, _: pieces)


def decode(ids: Column, model: bytes) -> Column:
    """The texts that arrays of ids stand for."""

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _encoder(model).model
        for lists in batches:
            # One list of numbers at a time; as Python numbers they take ten times the memory.
            yield pa.array((decoder.decode(row.values.to_numpy().tolist()) for row in lists), pa.string())

    return text(ids)


def _digests(pieces: pa.StructArray, encoder: PieceEncoder) -> pa.Array:
    rows = []
    for ids in pieces.field("ids"):
        ids = ids.values.to_numpy()
        text = encoder.model.decode(ids.tolist())
        rows.append((len(ids), sha256(ids.astype("<u4").tobytes()).hexdigest(), sha256(text.encode()).hexdigest()))
    fields = [("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())]
    return pa.array(rows, pa.struct(fields))


def piece_digests(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Number of ids of every document, and digests of its ids and of the text they decode to.

    The model defaults to ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    model = read_model(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = read_table(spark, data_dir, "documents")
    digests = _on_pieces(
        F.col("text"), model, "n_tokens long, ids_sha256 string, decoded_sha256 string", _digests
    )
    return docs.select("doc_id", digests.alias("d")).select("doc_id", "d.*")
