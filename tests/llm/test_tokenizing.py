"""Token ids against the tokenizer library on whole texts."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from ledgerspark.llm import tokenizing

# Invented texts with odd spacing, control characters, signs without a piece and one very long word.
TEXTS = ["", None, " ", "  ", "a", "a ", " a", "  a   b  ", "a▁b", "▁", "\n", "x\ty \n\n z", "\x00a b", "<s> </s> <unk>",
         "Ünïcode 中文 mixed 😀 text", "same same same  same", "word " * 3, "y" * 300_000, "a b　c", "12 345,678.90"]


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def expected(rows, path):
    processor = SentencePieceProcessor(model_file=path)
    out = []
    for key, text in rows:
        ids = processor.encode(text or "", add_bos=True, add_eos=True)
        out.append((key, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                    hashlib.sha256(processor.decode(ids).encode()).hexdigest()))
    return sorted(out)


def test_ids_and_texts_equal_the_library(spark, model_path):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(0, "repeated id"), (0, "repeated id")]
    docs = spark.createDataFrame([(k, t, "clash", [1]) for k, t in rows], "doc_id long, text string, n_tokens string, ids array<int>")
    got = tokenizing.token_digests(docs, tokenizing.read_model(model_path))
    assert sorted(tuple(r) for r in got.collect()) == expected(rows, model_path)


def test_small_tables_and_segments_change_nothing(monkeypatch, model_path):
    whole = SentencePieceProcessor(model_file=model_path)
    monkeypatch.setattr(tokenizing, "SEGMENT", 7)
    monkeypatch.setattr(tokenizing, "TABLE_WORDS", 3)
    table = tokenizing.WordTable(tokenizing.read_model(model_path))
    for text in TEXTS[:17] + TEXTS[18:]:
        assert np.frombuffer(table.encode(text or ""), "<i4").tolist() == whole.encode(text or "", add_bos=True, add_eos=True)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_tables_equal_the_library(spark, request, scale, model_path):
    folder = request.getfixturevalue(scale)
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(tuple(r) for r in tokenizing.document_tokens(spark, folder).collect()) == expected(rows, model_path)


def test_decoded_column(spark, model_path):
    model = tokenizing.read_model(model_path)
    docs = spark.createDataFrame([(t,) for t in ("two  words", None)], "text string")
    rows = docs.select(tokenizing.encode("text", model).alias("ids")).select("ids", tokenizing.decode("ids", model).alias("back"))
    assert sorted((len(r.ids), r.back) for r in rows.collect()) == [(2, ""), (5, "two  words")]


def test_empty_table(spark, model_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert tokenizing.token_digests(docs, tokenizing.read_model(model_path)).collect() == []
