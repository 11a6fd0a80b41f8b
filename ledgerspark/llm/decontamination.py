"""Benchmark items hidden in training documents, found by MinHash containment search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from ledgerspark.llm.staging import with_ids
from ledgerspark.session import staged
from ledgerspark.sources.tables import read_table

#: Words in a shingle.
WIDTH = 5
#: A document is contaminated by an item when it holds this share of the item's shingles.
MIN_CONTAINMENT = 0.75
#: Minima kept of each item. An item right at the threshold is missed once in a million.
MINIMA = 10


def _with_words(rows: DataFrame) -> DataFrame:
    """Replace ``text`` by its ``words``. Case and white space don't count."""
    words = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), "[ \\t-\\r]+"), "")
    return rows.withColumn("words", words).drop("text")


def _with_shingles(rows: DataFrame, widths: list[int]) -> DataFrame:
    """Replace ``text`` by ``shingles``, the hashes of its runs of so many words, and ``n_words``."""
    count = F.size("words")

    def runs(width: int) -> Column:
        each = F.transform(F.sequence(F.lit(0), F.greatest(count - width, F.lit(0))),
                           lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(width)]))
        return F.when(count >= width, each).otherwise(F.array().cast("array<long>"))

    found = [runs(w) for w in widths] or [F.array().cast("array<long>")]
    return _with_words(rows).withColumns({"shingles": F.concat(*found), "n_words": count}).drop("words")


def _item_shingles(items: DataFrame) -> DataFrame:
    """(item_id, shingle, width) of every item; one of fewer than five words is one shingle of its own width."""
    rows = _with_words(items).where("item_id is not null and size(words) > 0").withColumn("width", F.least(F.size("words"), F.lit(WIDTH)))
    # A missing word leaves a hash as it is, so short items hash like runs of their width.
    runs = F.transform(F.sequence(F.lit(0), F.size("words") - F.col("width")),
                       lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WIDTH)]))
    return rows.select("item_id", F.explode(runs).alias("shingle"), "width").distinct()


def _each_shingle() -> Column:
    # The outer form gives texts without words a null, which no join matches. Of the plain
    # form Spark would derive a filter that hashes every text once more for each shingle.
    return F.explode_outer("shingles").alias("shingle")


def _size_class(count: Column) -> Column:
    return F.floor(F.log2(count)).cast("int")


def contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which documents (doc_id, text) hold which benchmark items (item_id, text).

    Returns (doc_id, item_id, containment, incidental): the share of the item's distinct
    five-word shingles that the whole document has, where it is 0.75 or more. An item of one
    to four words is a single shingle and is found wherever its words follow each other; it
    is ``incidental`` in a document that has other words too. Items are dealt to
    classes by size. Each is known by the smallest of its shingle hashes, so of a long
    document only hashes below its classes' highest minimum are looked up; whoever shares a
    minimum is compared exactly. Rows without an id and texts without words match nothing;
    rows that repeat an id count as one document or item.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .where("doc_id is not null")
    items = staged(_item_shingles(benchmark.select("item_id", F.col("text").cast("string").alias("text")))
                   .withColumn("item_size", F.count("*").over(Window.partitionBy("item_id"))), "benchmark-shingles")
    widths = sorted(r.width for r in items.select("width").distinct().collect())
    place = F.row_number().over(Window.partitionBy("item_id").orderBy("shingle"))
    minima = staged(items.withColumn("place", place).where(F.col("place") <= MINIMA)
                    .select("shingle", _size_class(F.col("item_size")).alias("size_class")).distinct(), "benchmark-minima")
    limits = minima.groupBy("size_class").agg(F.max("shingle").alias("highest")).collect()
    size = F.size("shingles")
    highest = F.greatest(F.lit(-(1 << 63)), F.lit(-(1 << 63)), *[
        F.when(size >= MIN_CONTAINMENT * 2 ** r.size_class, r.highest) for r in limits])
    looked_up = _with_shingles(docs, widths).withColumn("highest", highest) \
        .select("doc_id", "highest", _each_shingle()).where("shingle <= highest")
    suspects = staged(looked_up.join(minima.select("shingle").distinct(), "shingle", "left_semi")
                      .select("doc_id").distinct(), "suspects")
    held = _with_shingles(with_ids(docs, suspects, "doc_id"), widths).select("doc_id", "n_words", _each_shingle()) \
        .join(items, "shingle").groupBy("doc_id", "item_id", "item_size", "shingle") \
        .agg(F.min((F.col("width") < WIDTH) & (F.col("n_words") > F.col("width"))).alias("incidental"))
    return held.groupBy("doc_id", "item_id", "item_size").agg(F.count("*").alias("shared"), F.min("incidental").alias("incidental")) \
        .select("doc_id", "item_id", (F.col("shared") / F.col("item_size")).alias("containment"), "incidental") \
        .where(F.col("containment") >= MIN_CONTAINMENT)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item; those without an id stay.

    Items of fewer than five words also occur in clean texts, so they only count where the
    document has no other words.
    """
    found = staged(contaminated(documents, benchmark).where("not incidental").select("doc_id").distinct(), "contaminated")
    return documents.join(found, "doc_id", "left_anti").select(documents.columns)
