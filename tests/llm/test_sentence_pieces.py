"""Piece encoding against the sentencepiece library, with and without a character map."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2

from fathom.llm import sentence_pieces as sp

TEXTS = [
    "", " ", "   ", "a", "Hello  world, again and again.", "  lead\n\ttabs  trail  ", "▁own▁ mark ▁▁", "é ﬁne ① ｆｕｌｌ ㍿",
    "日本語のテキスト 😀😀 mixed", " nbsp wide", "<s> </s> <unk> <0x41>", "x" * 500 + " " * 70 + "y", "Ａ́b­", "nul\x00 byte",
]


@pytest.fixture(scope="module")
def model():
    return sp.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.mark.parametrize("rules", ["identity", "nfkc", "nmt_nfkc", "nmt_nfkc_cf"])
@pytest.mark.parametrize("squeeze", [True, False])
def test_normalised_text_and_its_sources_equal_the_library(rules, squeeze):
    library = SentencePieceNormalizer(rule_name=rules, add_dummy_prefix=True, escape_whitespaces=True, remove_extra_whitespaces=squeeze)
    spec = sentencepiece_model_pb2.ModelProto.FromString(library.serialized_model_proto()).normalizer_spec
    normalize = sp.Normalizer(spec)
    for text in TEXTS:
        expected, offsets = library.normalize(text, with_offsets=True)
        found, source = normalize(text)
        assert found == expected, text
        # The library tells code points of the source, and one offset for each character.
        at = np.cumsum([0] + [len(c.encode()) for c in text])
        starts = np.cumsum([0] + [len(c.encode()) for c in found])
        assert not expected or [at[i] for i in offsets] == source[starts].tolist(), text


def with_rules(model, rules):
    """The model as if it had been made with another character map."""
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    other = sentencepiece_model_pb2.ModelProto.FromString(SentencePieceNormalizer(rule_name=rules).serialized_model_proto())
    proto.normalizer_spec.precompiled_charsmap = other.normalizer_spec.precompiled_charsmap
    return proto.SerializeToString()


@pytest.mark.parametrize("rules", ["identity", "nfkc"])
@pytest.mark.parametrize("part", [1, 1 << 18])
def test_ids_equal_the_library_and_spans_cover_the_text(model, rules, part, monkeypatch):
    monkeypatch.setattr(sp, "PART_LENGTH", part)
    model = with_rules(model, rules)
    encoder, library = sp.PieceEncoder(model), SentencePieceProcessor(model_proto=model)
    for text in TEXTS:
        ids, starts, ends = encoder.encode(text)
        assert ids.tolist() == library.encode(text), text
        if len(ids):
            assert (starts[0], ends[-1]) == (0, len(text.encode())) and (starts[1:] == ends[:-1]).all()
    ids, starts, ends = encoder.encode("un café")
    spans = ["un café".encode()[a:b].decode() for a, b in zip(starts, ends, strict=True)]
    assert "".join(spans) == "un café" and spans[0] == "un"


def test_documents_round_trip(spark, model):
    library = SentencePieceProcessor(model_proto=model)
    rows = [*enumerate(TEXTS), (50, None), (50, None)]
    table = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, ids int")
    pieces = table.select("text", sp.encode(F.col("text"), model).alias("pieces"))
    for row in pieces.select("text", "pieces.*", sp.decode(F.col("pieces.ids"), model).alias("back")).collect():
        expected = library.encode(row.text or "", add_bos=True, add_eos=True)
        assert row.ids == expected and row.back == library.decode(expected)
        assert row.ends[-1] == len((row.text or "").encode())
    assert table.limit(0).select(sp.encode(F.col("text"), model)).count() == 0


def test_digests_of_the_documents(spark, model, small_dir):
    library = SentencePieceProcessor(model_proto=model)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    found = sp.piece_digests(spark, small_dir).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = library.encode(texts[row.doc_id], add_bos=True, add_eos=True)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
