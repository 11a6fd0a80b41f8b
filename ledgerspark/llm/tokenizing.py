"""Encoding whole texts to SentencePiece ids and back, each distinct word segmented once."""

from __future__ import annotations

import hashlib
import os
import re
import sys
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerspark.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: The sign that stands for a space in pieces.
MARK = "▁"
#: Characters of text cut into words at a time, which bounds memory for any length of text.
SEGMENT = 1 << 20
#: Words, and characters in them, that a task's table holds before it makes room.
TABLE_WORDS, TABLE_CHARACTERS = 100_000, 4_000_000
#: Texts whose ids are put together at a time.
ROWS = 500

_WORD = re.compile(f"{MARK}+[^{MARK}]*")
_WORD_END = re.compile(f"[^{MARK}]{MARK}")


def read_model(path: str) -> bytes:
    """The content of a model file whose words can be segmented apart from each other.

    That takes a model without pieces that go on after a space, and one that only marks
    spaces and puts one mark before the text. Other models raise ``ValueError``.
    """
    with open(path, "rb") as file:
        model = file.read()
    processor = SentencePieceProcessor(model_proto=model)
    probe = " ﬁ  Å\tx　Ａ "
    if processor.normalize(probe) != MARK + probe.replace(" ", MARK) \
            or any(_WORD_END.search(processor.id_to_piece(i)) for i in range(processor.get_piece_size())):
        raise ValueError(f"{path}: its pieces or its normalisation reach over spaces")
    return model


class WordTable:
    """The ids of marked words, as little-endian 32-bit integers.

    A full table becomes the older one, from which words that occur again come back, so the
    common words stay while the table remains small.
    """

    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model)
        self.ids: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.characters = 0

    def _learn(self, words: set[str]) -> None:
        self.characters += sum(map(len, words))
        again = {word: self.older[word] for word in words if word in self.older}
        self.ids.update(again)
        new = list(words.difference(again))
        # The library puts a mark before what it encodes, so the word goes in without its first one.
        found = self.processor.encode([word[1:] for word in new], num_threads=1)
        self.ids.update((word, array("i", ids).tobytes()) for word, ids in zip(new, found))
        if MARK in new:
            self.ids[MARK] = array("i", [self.processor.piece_to_id(MARK)]).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, begin and end included."""
        parts = [array("i", [self.processor.bos_id()]).tobytes()]
        marked, at = MARK + text.replace(" ", MARK) if text else "", 0
        while at < len(marked):
            end = _WORD_END.search(marked, at + SEGMENT)
            end = end.start() + 1 if end else len(marked)
            words = _WORD.findall(marked, at, end)
            new = set(words).difference(self.ids)
            if new:
                self._learn(new)
            parts.append(b"".join(map(self.ids.__getitem__, words)))
            if len(self.ids) > TABLE_WORDS or self.characters > TABLE_CHARACTERS:
                self.ids, self.older, self.characters = {}, self.ids, 0
            at = end
        parts.append(array("i", [self.processor.eos_id()]).tobytes())
        return b"".join(parts)


def encode(text: Column, model: bytes) -> Column:
    """The ids of a text column as ``array<int>``, with the begin and end ids.

    They are the ids that the library gives for the whole text. A missing text is encoded
    like an empty one, as begin and end alone.
    """
    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = WordTable(model)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                found = [table.encode(value.as_py() or "") for value in batch.slice(at, ROWS)]
                offsets = np.concatenate(([0], np.cumsum([len(f) // 4 for f in found]))).astype(np.int32)
                yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(found), np.int32)))
    return ids(text)


def _ids(column: pa.Array) -> Iterator[np.ndarray]:
    for value in column:
        yield value.values.to_numpy() if value.is_valid else np.zeros(0, np.int32)


def decode(ids: Column, model: bytes) -> Column:
    """The text of a column of ids. Missing ids give an empty text."""
    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                yield pa.array([processor.decode(value) for value in _ids(batch.slice(at, ROWS))], pa.string())
    return texts(ids)


def _digests(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=model)
        for batch in batches:
            rows = [(len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(),
                     hashlib.sha256(processor.decode(ids).encode()).hexdigest()) for ids in _ids(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([r[0] for r in rows], pa.int64()), *[pa.array([r[i] for r in rows], pa.string()) for i in (1, 2)]],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    return run


def token_digests(documents: DataFrame, model: bytes) -> DataFrame:
    """Encode and decode every text of documents (doc_id, text): lengths and digests of both.

    Returns (doc_id, n_tokens, ids_sha256, decoded_sha256), the ids digested as little-endian
    unsigned 32-bit integers and the decoded text as UTF-8. Each row is encoded on its own,
    so repeated rows and ids give equal rows.
    """
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), encode(F.col("text"), model).alias("ids")) \
        .mapInArrow(_digests(model), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document; ``tokenizer_dir`` defaults to ``TOKENIZER_DIR``."""
    model = read_model(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return token_digests(read_table(spark, tables_dir, "documents"), model)
