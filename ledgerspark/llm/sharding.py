"""A uniform shuffle of a whole table into shards of exact sizes."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.staging import number_within
from ledgerspark.session import staged
from ledgerspark.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHARDS = 24


def hypergeometric(random: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` rows without replacement are good, for any table size.

    Inverts the distribution over twelve standard deviations around its mean; the rest has
    less weight than a double can show.
    """
    total = good + bad
    low, high = max(0, draws - bad), min(good, draws)
    mean = draws * good / max(1, total)
    reach = 12 * np.sqrt(mean * (1 - good / max(1, total))) + 12
    low, high = max(low, int(mean - reach)), min(high, int(mean + reach) + 1)
    k = np.arange(low, high, dtype=float)
    steps = np.log((good - k) * (draws - k)) - np.log((k + 1) * (bad - draws + k + 1))
    weight = np.concatenate(([0.0], np.cumsum(steps)))
    weight = np.cumsum(np.exp(weight - weight.max()))
    return low + int(np.searchsorted(weight, random.random() * weight[-1], side="right"))


def communication_matrix(blocks: list[int], shards: int, seed: int) -> np.ndarray:
    """How many rows each block sends to each shard under a uniform shuffle.

    Rows add up to the blocks' sizes and columns to the shards' sizes, which differ by one
    at most. It has as many numbers as Spark itself keeps on the driver for the exchange.
    """
    random, total = np.random.default_rng(seed), sum(blocks)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = np.zeros((len(blocks), shards), dtype=np.int64)
    for b, left in enumerate(blocks):
        rest = sum(room)
        for s in range(shards):
            rest -= room[s]
            matrix[b, s] = hypergeometric(random, room[s], rest, left)
            room[s] -= int(matrix[b, s])
            left -= int(matrix[b, s])
    return matrix


def shuffle_into_shards(table: DataFrame, shards: int = SHARDS, seed: int = 20) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot``, the row's gapless place in its shard.

    Every order of the rows is equally likely, and shard sizes differ by one row at most.
    First the exact number of rows that each block of the input sends to each shard is
    drawn; each block permutes its rows to fill those numbers; after the exchange the rows
    of a shard are permuted again, in pieces. Repeated and null rows are rows like others.
    Columns named shard or slot are replaced.
    """
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    rows = staged(table.withColumns({"_block": F.spark_partition_id(), "_at": place}), "shard-blocks")
    sizes = dict(rows.groupBy("_block").count().collect())
    matrix = dict(zip(sorted(sizes), communication_matrix([sizes[b] for b in sorted(sizes)], shards, seed)))

    @F.pandas_udf("int")
    def destination(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        # The rows of a block follow each other, so each block is permuted once and then let go.
        current, dealt = None, np.zeros(0, dtype=np.int32)
        for block, at in batches:
            out = np.zeros(len(block), dtype=np.int32)
            for b in block.unique():
                if b != current:
                    numbers = np.repeat(np.arange(shards, dtype=np.int32), matrix[b])
                    current, dealt = b, np.random.default_rng([seed, int(b)]).permutation(numbers)
                here = (block == b).to_numpy()
                out[here] = dealt[at.to_numpy()[here]]
            yield pd.Series(out)

    sent = rows.withColumn("shard", destination("_block", "_at"))
    return number_within(sent, ["shard"], [F.xxhash64("_at", "_block", F.lit(seed)), F.col("_block"), F.col("_at")], "slot") \
        .drop("_block", "_at")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document."""
    text = F.coalesce("text", F.lit(""))
    return shuffle_into_shards(read_table(spark, tables_dir, "documents")).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
