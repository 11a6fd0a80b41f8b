"""Hashing the words and word sequences of whole Arrow text columns with numpy."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE_WORDS = 5
#: Bytes of text hashed at a time, which bounds memory for any length of text.
SEGMENT_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_PLACES = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB,
                    0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], dtype=np.uint64)

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)

#: Bytes that end a word: the space and the ASCII controls from tab to carriage return.
WHITESPACE = np.zeros(256, dtype=bool)
WHITESPACE[[32, 9, 10, 11, 12, 13]] = True
#: Bytes that end a word when only letters count; bytes of non-ASCII letters are kept.
NON_LETTERS = np.ones(256, dtype=bool)
NON_LETTERS[65:91] = NON_LETTERS[97:123] = NON_LETTERS[128:] = False

_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that any of their bits can be used alone."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    if "up" not in _powers or len(_powers["up"]) < size:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(size, SEGMENT_BYTES + 1), base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def _segment_words(data: np.ndarray, ends_word: np.ndarray, stems: tuple[int, ...]) -> np.ndarray:
    """Hashes of the words of one piece of text, in order, then of their first bytes."""
    gap = ends_word[data]
    edge = np.diff(np.concatenate(([True], gap, [True])).astype(np.int8))
    first, last = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    up, down = _power_table(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_LOWER[data] + np.uint64(1)) * up[:len(data)], out=total[1:])
    hashed = [(total[last] - total[first]) * down[first] + (last - first).astype(np.uint64)]
    for size in stems:
        long = first[last - first > size]
        hashed.append((total[long + size] - total[long]) * down[long] + np.uint64(size << 32))
    return mix(np.concatenate(hashed))


def text_words(data: np.ndarray, ends_word: np.ndarray = WHITESPACE, stems: tuple[int, ...] = ()) -> np.ndarray:
    """A 64-bit hash of each word of a UTF-8 text, A-Z lower-cased, in order.

    With ``stems``, the first so many bytes of longer words are hashed as well, in no order.

    Long texts are hashed in segments that end between words; only one word longer than a
    segment is held whole.
    """
    parts, at = [], 0
    while at < len(data):
        end = min(at + SEGMENT_BYTES, len(data))
        if end < len(data):
            gaps = np.flatnonzero(ends_word[data[at:end]])
            if len(gaps):
                end = at + int(gaps[-1]) + 1
            else:
                while end < len(data) and not ends_word[data[end]]:
                    end += 1
        parts.append(_segment_words(data[at:end], ends_word, stems))
        at = end
    return np.concatenate(parts) if parts else np.zeros(0, dtype=np.uint64)


def shingles(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``size`` words; fewer words are one run."""
    if not len(words):
        return words
    width = min(size, len(words))
    count = len(words) - width + 1
    joined = np.full(count, width, dtype=np.uint64)
    for i in range(width):
        joined += words[i:i + count] * _PLACES[i]
    return np.unique(mix(joined))


def texts(column: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text of an Arrow column, without copies; a null is empty."""
    column = column.cast(pa.large_string()) if not pa.types.is_large_string(column.type) else column
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, dtype=np.int64)
    body = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    missing = column.is_null().to_numpy(zero_copy_only=False)
    for i in range(len(column)):
        yield body[:0] if missing[i] else body[bounds[i]:bounds[i + 1]]


def long_lists(values: list[np.ndarray]) -> pa.Array:
    """An Arrow list column of 64-bit values."""
    offsets = np.zeros(len(values) + 1, dtype=np.int32)
    np.cumsum([len(v) for v in values], out=offsets[1:])
    body = np.concatenate(values) if values else np.zeros(0, dtype=np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(body.view(np.int64)))
