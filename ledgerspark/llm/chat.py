"""Chat conversations as training text with a loss mask, assembled column by column."""

from __future__ import annotations

import hashlib
import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A turn is written as "### role: text </turn>\n". Inside texts a backslash goes before each
# backslash, before a # that follows a # and before a / that follows a <, so neither mark
# can occur there. In roles it also goes before each colon.
END = b" </turn>\n"
#: Bytes of text whose places in the output are worked out at a time.
SEGMENT_BYTES = 1 << 20
_TURN = re.compile(r"### ((?:\\.|[^\\:])*): (.*) </turn>\n", re.DOTALL)


def _header(role: str) -> bytes:
    return b"### " + re.sub(r"([\\:]|(?<=#)#|(?<=<)/)", r"\\\1", role).encode() + b": "


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def _escaped(body: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which bytes get a backslash before them; ``starts`` are the places where texts begin."""
    pairs = ((body[1:] == 35) & (body[:-1] == 35)) | ((body[1:] == 47) & (body[:-1] == 60))
    pairs[starts[(starts > 0) & (starts < len(body))] - 1] = False
    escaped = body == 92
    escaped[1:] |= pairs
    return escaped


def _counts_before(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set before each of the ascending bounds."""
    out, total = np.zeros(len(bounds), np.int64), 0
    for at in range(0, len(flags) + 1, SEGMENT_BYTES):
        counts = np.concatenate(([0], np.cumsum(flags[at:at + SEGMENT_BYTES])))
        here = slice(*np.searchsorted(bounds, [at, at + SEGMENT_BYTES]))
        out[here] = total + counts[bounds[here] - at]
        total += int(counts[-1])
    return out


def write_turns(roles: list[str], texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The written turns, and where each one's text starts and how long it is, in code points.

    Lengths and offsets of all parts are worked out first; then headers, texts and escapes
    are scattered into one buffer, which becomes the Arrow column. Indices exist for one
    segment of the texts at a time, so memory is a few bytes per byte of text.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    rows = len(texts)
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + rows + 1]
    body = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    escaped = _escaped(body, bounds[:-1])
    escapes = _counts_before(escaped, bounds)
    headers = [_header(r) for r in roles]
    head = np.array([len(h) for h in headers], np.int64)
    offsets = np.concatenate(([0], np.cumsum(head + np.diff(bounds) + np.diff(escapes) + len(END))))
    out = np.empty(offsets[-1], np.uint8)
    heads = np.frombuffer(b"".join(headers), np.uint8)
    out[np.repeat(offsets[:-1] - np.concatenate(([0], np.cumsum(head)[:-1])), head) + np.arange(len(heads))] = heads
    shift, before = offsets[:-1] + head - bounds[:-1] - escapes[:-1], 0
    for at in range(0, len(body), SEGMENT_BYTES):
        end = min(at + SEGMENT_BYTES, len(body))
        marks = escaped[at:end]
        to = np.arange(at, end) + before + np.cumsum(marks) + np.repeat(shift, np.diff(np.clip(bounds, at, end)))
        out[to] = body[at:end]
        out[to[marks] - 1] = 92
        before += int(np.count_nonzero(marks))
    out[(offsets[1:, None] - len(END)) + np.arange(len(END))] = np.frombuffer(END, np.uint8)
    chars = np.diff(_counts_before((body & 0xC0) != 0x80, bounds)) + np.diff(escapes)
    written = pa.LargeStringArray.from_buffers(rows, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out))
    return written, np.array([len(h.decode()) for h in headers], np.int64), chars


def _write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            roles = batch.column("role").fill_null("").to_pylist()
            written, start, chars = write_turns(roles, batch.column("text"))
            learned = np.array([r == "assistant" for r in roles])
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("turn"), written.cast(pa.string()),
                 pa.array(np.where(learned, start, 0)), pa.array(np.where(learned, chars, 0))],
                ["conv_id", "turn", "written", "loss_start", "loss_length"])


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Write conversations (conv_id, turn, role, text) for training, a row per turn.

    Returns (conv_id, turn, written, loss_start, loss_length). The turns of a conversation
    lie together and in order in one partition; their ``written`` texts joined are the
    formatted conversation, however long it is. The loss mask covers the texts of the
    assistant, in code points of ``written``. Missing roles and texts are empty; turns with
    the same number are ordered by role and text.
    """
    rows = conversations.select("conv_id", "turn", "role", "text")
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text") \
        .mapInArrow(_write, "conv_id long, turn long, written string, loss_start long, loss_length long")


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    state: list | None = None

    def done() -> list:
        return [state[0], state[1], state[2].hexdigest(), state[3], state[4].hexdigest(), state[5]]

    for batch in batches:
        rows = []
        for key, written, start, length in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "written", "loss_start", "loss_length"))):
            if state is None or state[0] != key:
                if state is not None:
                    rows.append(done())
                state = [key, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            role, text = (unescape(part) for part in _TURN.fullmatch(written).groups())
            learned = unescape(written[start:start + length])
            state[1] += 1
            state[2].update(f"{role}\n{text}\n".encode())
            state[3] += len(learned)
            state[4].update(learned.encode())
            state[5] += len(written)
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)
    if state is not None:
        yield pa.RecordBatch.from_arrays([pa.array([c]) for c in done()], names)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and read them back: turns, digests and lengths of each.

    A conversation is digested turn by turn, so memory does not grow with its length.
    """
    return format_conversations(conversations).mapInArrow(
        _read_back, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
