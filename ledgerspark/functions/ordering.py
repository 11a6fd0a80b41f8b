"""Positions in a global order and exact quantiles without a single-task window.

An unpartitioned ``row_number()`` pulls every row into one task. Here the table is sorted
by ranges and written once, each row with its place in its range. Numbering then only needs
the number of rows in the ranges before, one small row per range, and never sorts or
computes the input again.

The order should end in a unique column, so that a value shared by a third of the rows is
spread over many ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import staged

# Order specification: (column name, ascending). Ascending puts NULLs first and
# descending puts them last, as Spark's ``asc()`` and ``desc()`` do.
Order = list[tuple[str, bool]]

# ``monotonically_increasing_id`` holds the partition above these bits and the row's place below.
_PLACE_BITS = 33


def _sorted_ranges(df: DataFrame, order: Order, num_ranges: int | None) -> DataFrame:
    """``df`` sorted and written once, with ``_range`` and the row's ``_place`` in it, from 0."""
    keys = [F.asc(name) if ascending else F.desc(name) for name, ascending in order]
    ranges = df.repartitionByRange(num_ranges, *keys) if num_ranges else df.repartitionByRange(*keys)
    rows = staged(ranges.sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id()), "sorted-ranges")
    return rows.withColumns({"_range": F.shiftright("_at", _PLACE_BITS),
                             "_place": F.col("_at").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))}).drop("_at")


def _before(group: list[str] | None = None) -> Column:
    """The sum of ``_n`` over the ranges before this one, one row per range (and group)."""
    window = Window.partitionBy(*(group or [])).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum("_n").over(window), F.lit(0))


def with_positions(df: DataFrame, order: Order, name: str = "position", num_ranges: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order`` over the whole DataFrame.

    ``order`` should be a total order (end it with a unique column) for the numbers to
    be reproducible; with ties the numbering of tied rows is arbitrary.
    """
    rows = _sorted_ranges(df, order, num_ranges)
    sizes = rows.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_range", _before().alias("_offset"))
    return (rows.join(F.broadcast(offsets), "_range")
            .withColumn(name, F.col("_offset") + F.col("_place") + 1)
            .drop("_range", "_place", "_offset"))


def with_group_positions(df: DataFrame, group: list[str], order: Order,
                         name: str = "position", num_ranges: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... within each group, in ``order``.

    Unlike ``row_number().over(partitionBy(group))`` a group larger than one task is
    spread over many ranges, so a hot key does not pile up in one task: each range numbers
    its own part of the group. Only the first group of a range can have begun in an earlier
    one, so the table of rows that came before has fewer rows than there are ranges.
    """
    rows = _sorted_ranges(df, [(g, True) for g in group] + list(order), num_ranges)
    parts = rows.groupBy("_range", *group).agg(F.count(F.lit(1)).alias("_n"))
    begun = parts.withColumn("_offset", _before(group)).where("_offset > 0").select(
        F.col("_range").alias("_r"), "_offset", *[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)])
    same = F.col("_range") == F.col("_r")
    for i, g in enumerate(group):
        same = same & F.col(g).eqNullSafe(F.col(f"_g{i}"))
    local = F.row_number().over(Window.partitionBy("_range", *group).orderBy("_place"))
    return (rows.withColumn("_local", local)
            .join(F.broadcast(begun), same, "left")
            .withColumn(name, F.col("_local") + F.coalesce("_offset", F.lit(0)))
            .drop("_range", "_place", "_local", "_r", "_offset", *[f"_g{i}" for i in range(len(group))]))


def exact_quantiles(df: DataFrame, value: str, probs: dict[str, float], num_ranges: int | None = None) -> dict[str, Column]:
    """Linearly interpolated quantiles of ``value`` as scalar-subquery columns.

    Quantile p of n sorted values v0..v(n-1) is read at position p * (n - 1), as NumPy's
    default does. Equal values are counted before they are sorted, so a value that most
    rows share is one row. Only the ranges that hold a needed position are added up
    value by value. All quantiles are NULL when there is no value.
    """
    counts = df.select(F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull()) \
        .groupBy("_v").agg(F.count(F.lit(1)).alias("_n"))
    values = _sorted_ranges(counts, [("_v", True)], num_ranges)
    sizes = values.groupBy("_range").agg(F.sum("_n").alias("_n"))
    n = sizes.agg(F.sum("_n")).first()[0]
    if n is None:
        return {alias: F.lit(None).cast("double") for alias in probs}
    spans = sizes.select("_range", _before().alias("_offset"), F.col("_n").alias("_size"))
    low = {alias: int(p * (n - 1)) for alias, p in probs.items()}
    wanted = {at for lo in low.values() for at in (lo, min(lo + 1, n - 1))}

    def holds(at: int, first: Column, size: Column) -> Column:
        return (first <= at) & (F.lit(at) < first + size)

    def any_wanted(first: Column, size: Column) -> Column:
        found = F.lit(False)
        for at in sorted(wanted):
            found = found | holds(at, first, size)
        return found

    near = values.join(F.broadcast(spans.where(any_wanted(F.col("_offset"), F.col("_size")))), "_range")
    running = F.sum("_n").over(Window.partitionBy("_range").orderBy("_place"))
    placed = near.withColumn("_first", F.col("_offset") + running - F.col("_n"))

    def value_at(at: int) -> Column:
        return F.max(F.when(holds(at, F.col("_first"), F.col("_n")), F.col("_v")))

    exprs = []
    for alias, p in probs.items():
        lo, hi = value_at(low[alias]), value_at(min(low[alias] + 1, n - 1))
        exprs.append(lo + (hi - lo) * F.lit(p * (n - 1) - low[alias]))
    packed = placed.agg(F.array(*exprs).alias("_q")).scalar()
    return {alias: packed[i] for i, alias in enumerate(probs)}
