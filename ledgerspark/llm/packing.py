"""Packing documents into training sequences of several permitted lengths."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.staging import number_within
from ledgerspark.session import staged
from ledgerspark.sources.tables import read_table

#: Permitted sequence lengths in tokens. A token is a UTF-8 byte; each piece ends with one more.
CAPACITIES = (1024, 2048, 4096, 8192)


def training_cost(capacity: int) -> float:
    """Relative cost of one training sequence: linear layers, attention, and a fixed share."""
    return capacity * (1 + capacity / 65536) + 64


def plan_packing(lengths: dict[int, int], capacities: tuple[int, ...] = CAPACITIES,
                 cost: Callable[[int], float] = training_cost) -> pd.DataFrame:
    """Best-fit-decreasing packing of a whole corpus, planned on its histogram of lengths.

    Pieces of one length are alike, so the plan deals them out in runs: pieces number
    ``first`` to ``first + pieces`` of ``length`` go, ``per_bin`` to each, to the bins from
    ``bin`` on, starting at ``offset``. A piece goes to the fullest open bin that it fits;
    where none is open, the size with the least cost per token that can still come is
    opened. In the end each bin shrinks to the smallest permitted length for its contents.
    The plan depends on the number of lengths, not of documents.
    """
    sizes = sorted(capacities)
    waiting = sum(length * count for length, count in lengths.items())
    open_bins: dict[int, list[tuple[int, int, int]]] = {}  # room left: (first bin, bins, tokens in each)
    rooms: list[int] = []
    runs, closed, next_bin = [], [], 0

    def keep(first: int, bins: int, used: int, room: int) -> None:
        if room not in open_bins:
            open_bins[room] = []
            insort(rooms, room)
        open_bins[room].append((first, bins, used))

    for length in sorted(lengths, reverse=True):
        left = lengths[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, bins, used = open_bins[room].pop()
                if not open_bins[room]:
                    del open_bins[room], rooms[at]
            else:
                size = min((s for s in sizes if s >= length), key=lambda s: cost(s) / min(s, waiting))
                first, bins, used, room = next_bin, -(-left // (size // length)), 0, size
                next_bin += bins
            per_bin = min(room // length, left)
            filled = min(bins, left // per_bin)
            runs.append((length, lengths[length] - left, filled * per_bin, first, per_bin, used))
            keep(first, filled, used + per_bin * length, room - per_bin * length)
            if bins > filled:
                keep(first + filled, bins - filled, used, room)
            left -= filled * per_bin
            waiting -= filled * per_bin * length
    closed = sorted(b for group in open_bins.values() for b in group if b[2])
    starts = np.array([b[0] for b in closed], dtype=np.int64)
    rows = []
    for length, first, pieces, bin_, per_bin, offset in runs:
        last = bin_ + pieces // per_bin
        at = int(np.searchsorted(starts, bin_, side="right")) - 1
        while bin_ < last:  # bins opened together may have ended up with different contents
            start, bins, used = closed[at]
            end = min(last, start + bins)
            rows.append((length, first, (end - bin_) * per_bin, bin_, per_bin, offset,
                         next(s for s in sizes if s >= used)))
            first, bin_, at = first + (end - bin_) * per_bin, end, at + 1
    return pd.DataFrame(rows, columns=["length", "first", "pieces", "bin", "per_bin", "offset", "capacity"], dtype="int64")


def pack(documents: DataFrame, capacities: tuple[int, ...] = CAPACITIES,
         cost: Callable[[int], float] = training_cost) -> DataFrame:
    """Place every byte of every document in a training sequence.

    Returns a row per piece: (sequence_id, capacity, position, doc_id, part, start, length,
    tokens). ``tokens`` are the UTF-8 bytes of the text from ``start`` on; with the end mark
    after them they take ``length`` places from ``position`` on. A document longer than the
    largest sequence is cut into parts; an empty or missing text is a piece with the end
    mark alone. Rows that repeat an id are packed one by one.
    """
    most = max(capacities) - 1
    data = F.encode(F.coalesce(F.col("text").cast("string"), F.lit("")), "UTF-8")
    parts = F.sequence(F.lit(0), F.greatest(F.ceil(F.length("data") / most).cast("int") - 1, F.lit(0)))
    pieces = staged(documents.select(F.col("doc_id").cast("long").alias("doc_id"), data.alias("data"))
                    .select("doc_id", F.explode_outer(F.transform(parts, lambda i: F.struct(
                        i.alias("part"), F.substring("data", i * most + 1, F.lit(most)).alias("tokens")))).alias("piece"))
                    .select("doc_id", "piece.*").withColumn("length", F.length("tokens") + 1), "pieces")
    lengths = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = documents.sparkSession.createDataFrame(
        plan_packing(lengths, capacities, cost), "length long, first long, pieces long, bin long, per_bin long, offset long, capacity long")
    numbered = number_within(pieces, ["length"], [F.col("doc_id"), F.col("part"), F.xxhash64("tokens")], "number")
    # The plan has a few rows for each possible length, whatever the number of documents.
    return (numbered.join(F.broadcast(plan), "length").where("number >= first and number < first + pieces")
            .select((F.col("bin") + F.expr("(number - first) div per_bin")).alias("sequence_id"), "capacity",
                    (F.col("offset") + F.expr("(number - first) % per_bin") * F.col("length")).alias("position"),
                    "doc_id", "part", (F.col("part").cast("long") * most).alias("start"), "length", "tokens"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack(read_table(spark, tables_dir, "documents"))
