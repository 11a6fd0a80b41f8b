"""Joins and numbering over intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Ids that a join may send to every executor: about 16 MB of them.
BROADCAST_IDS = 2_000_000


def with_ids(df: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """The rows whose id is among ``ids``, a staged one-column table of distinct ids.

    The ids go to the rows while they are few enough, so that wide rows stay where they
    are; more ids than that are joined by a shuffle.
    """
    few = ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS
    return df.join(F.broadcast(ids) if few else ids, column, "left_semi")


def number_within(df: DataFrame, group: list[str], order: list[Column], out: str,
                  rows_per_piece: int = 50_000) -> DataFrame:
    """Number rows 0, 1, 2, ... within each group without gathering a group in one task.

    A group is cut into pieces by a hash of the ordering columns; each piece is numbered on
    its own and shifted by the rows in the pieces before it. The order is thus arbitrary but
    repeatable. ``df`` must give the same rows each time it is computed, as a staged table does.
    """
    total = df.count()
    pieces = max(1, -(-total // rows_per_piece))
    cut = df.withColumn("_piece", F.pmod(F.xxhash64(F.lit(17), *order), F.lit(pieces)))
    sizes = cut.groupBy(*group, "_piece").count()
    from pyspark.sql import Window
    before = sizes.select(
        *[F.col(c).alias(f"_g{i}") for i, c in enumerate(group)], F.col("_piece").alias("_p"),
        (F.sum("count").over(Window.partitionBy(*group).orderBy("_piece")) - F.col("count")).alias("_before"))
    same = F.col("_piece") == F.col("_p")
    for i, c in enumerate(group):
        same = same & F.col(c).eqNullSafe(F.col(f"_g{i}"))
    place = F.row_number().over(Window.partitionBy(*group, "_piece").orderBy(*order)) - 1
    return (cut.withColumn("_place", place).join(before, same)
            .withColumn(out, F.col("_place") + F.col("_before"))
            .drop("_piece", "_place", "_p", "_before", *[f"_g{i}" for i in range(len(group))]))
