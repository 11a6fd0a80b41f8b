"""Near-duplicate documents: an exact Jaccard join over word shingles, found by parity sketches."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import words
from ledgerspark.operators.components import connected_components
from ledgerspark.llm.staging import with_ids
from ledgerspark.session import staged
from ledgerspark.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Two documents link when their shingle sets share this many hundredths of their union.
MIN_SIMILARITY = 75
#: Words of a sketch. Two sets right at the threshold agree on 14 of them or more on average.
SKETCH_WORDS = 80
#: Shingles that fall into one sketch word in the largest sets of a size band.
SHINGLES_PER_WORD = 6
#: Sketch words that a document must share with a hub to be compared with it early. The
#: search of the rest goes by any shared word, so no link depends on this number.
MIN_COMMON = 4
#: Parity bits of a set at least; small sets need several bits a shingle to tell them apart.
LEAST_BITS = 1024
#: Hubs of a group of equal sketch words in the first search.
HUBS = 4
#: Members of a group that one cell of the last search holds on either side.
BLOCK = 2_000


def parity_sketch(shingles: np.ndarray, band: int) -> np.ndarray:
    """The sketch of a set in one size band, as keys that are equal where sketch words are.

    Every shingle hash is XOR-ed into the word that it falls into. A shingle that only one
    of two sets has changes one word per round, so the number of words that differ is a
    lower bound of the symmetric difference, and sets that are alike must agree on some
    words. Small sets have few words per round and are hashed in several rounds. Words
    that no shingle fell into say nothing and are left out.
    """
    size = max(2, round((2 << band) / SHINGLES_PER_WORD))
    rounds = -(-SKETCH_WORDS // size)
    seeds = words.mix(np.arange(1, rounds + 1, dtype=np.uint64) + np.uint64(band << 32))
    hashed = words.mix(shingles[None, :] ^ seeds[:, None])
    place = ((hashed >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
    place = (place + np.arange(rounds)[:, None] * size).ravel()
    kept = place < SKETCH_WORDS
    place, hashed = place[kept], hashed.ravel()[kept]
    sketch = np.zeros(SKETCH_WORDS, dtype=np.uint64)
    np.bitwise_xor.at(sketch, place, hashed)
    filled = np.unique(place)
    return words.mix(sketch[filled] + words.mix(filled.astype(np.uint64) + np.uint64((band + 1) << 32)))


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """Bits for the parity of the shingles that fall on each, at least one bit a shingle.

    Two sets' bits differ in no more places than the sets have shingles that only one of them
    has. Longer bits are folded onto shorter ones by XOR-ing their halves.
    """
    size = max(LEAST_BITS, 1 << len(shingles).bit_length())
    odd = np.bincount((shingles & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def can_link(n_a: str, bits_a: str, n_b: str, bits_b: str) -> Column:
    """Whether the parity bits of two sets leave room for the similarity.

    Sets of a and b shingles that share ``MIN_SIMILARITY`` hundredths of their union differ in
    at most (a + b) * (100 - s) / (100 + s) shingles, so no link is lost.
    """
    def halved(bits: Column) -> Column:
        half = (F.size(bits) / 2).cast("int")
        return F.zip_with(F.slice(bits, 1, half), F.slice(bits, half + 1, half), lambda x, y: x.bitwiseXOR(y))

    a, b = F.col(bits_a), F.col(bits_b)
    differing = F.aggregate(
        F.zip_with(F.when(F.size(a) > F.size(b), halved(a)).otherwise(a), F.when(F.size(b) > F.size(a), halved(b)).otherwise(b),
                   lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
    alike = 100 * F.least(n_a, n_b) >= MIN_SIMILARITY * F.greatest(n_a, n_b)
    return F.when(alike, differing * (100 + MIN_SIMILARITY) <= (F.col(n_a) + F.col(n_b)) * (100 - MIN_SIMILARITY)).otherwise(False)


def size_bands(count: int) -> range:
    """Bands [2^b, 2^(b+1)) of this size and of the largest set it can link with."""
    return range(count.bit_length() - 1, (count * 100 // MIN_SIMILARITY).bit_length())


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, low, high, keys, bits = [], [], [], [], []
        for text in words.texts(batch.column(1)):
            found = words.shingles(words.text_words(text))
            counts.append(len(found))
            low.append(np.bitwise_xor.reduce(found))
            high.append(words.mix(found + np.uint64(1)).sum(dtype=np.uint64))
            # Sets of one or two shingles link only with equal sets, which need no search.
            keys.append(np.concatenate([parity_sketch(found, b) for b in size_bands(len(found))])
                        if len(found) > 2 else found[:0])
            bits.append(parity_bits(found) if len(found) > 2 else found[:0])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(counts, pa.int64()), pa.array(np.array(low, np.uint64).view(np.int64)),
             pa.array(np.array(high, np.uint64).view(np.int64)), words.long_lists(keys), words.long_lists(bits)],
            ["doc_id", "n_shingles", "low", "high", "sketch", "bits"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [words.shingles(words.text_words(t)) for t in words.texts(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), words.long_lists(found)], ["doc_id", "shingles"])


def sketch_groups(sketches: DataFrame) -> DataFrame:
    """Who agrees on which sketch word: (key, doc_id, n_shingles, bits, weight), from a table
    (doc_id, n_shingles, sketch, bits).

    The weight is high for a document whose sketch words are common, like the original of
    many edited copies. Sketch words of a single document are left out.
    """
    keys = sketches.select("doc_id", F.explode("sketch").alias("key"))
    common = keys.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    shared = staged(keys.join(common, "key"), "common-words")
    weights = shared.groupBy("doc_id").agg(F.sum("members").alias("weight"), F.collect_list("key").alias("keys"))
    return staged(weights.join(sketches.select("doc_id", "n_shingles", "bits"), "doc_id")
                  .select(F.explode("keys").alias("key"), "doc_id", "n_shingles", "bits", "weight"), "sketch-groups")


def hub_pairs(shared: DataFrame) -> DataFrame:
    """Pairs (a, b) of documents that are likely to link, few for each document.

    The members of a group are not paired with each other but with the group's hubs, the
    member of the greatest weight in each of ``HUBS`` parts of the group. That joins most
    large groups of copies, which then need no comparison of all their pairs.
    """
    best = shared.groupBy("key", F.pmod(F.xxhash64("doc_id"), F.lit(HUBS)).alias("part")) \
        .agg(F.max(F.struct("weight", "doc_id", "n_shingles", "bits")).alias("hub")) \
        .select("key", F.col("hub.doc_id").alias("hub"), F.col("hub.n_shingles").alias("n_hub"), F.col("hub.bits").alias("hub_bits"))
    return (shared.join(best, "key").where("doc_id <> hub").where(can_link("n_shingles", "bits", "n_hub", "hub_bits"))
            .groupBy(F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b"))
            .agg(F.count_distinct("key").alias("common")).where(F.col("common") >= MIN_COMMON).select("a", "b"))


def remaining_pairs(shared: DataFrame, found: DataFrame) -> DataFrame:
    """All pairs (a, b) of documents that share a sketch word but no component of ``found``.

    In each group, the members outside its largest component are paired with all others, so
    a group that is one component by now costs nothing. Both sides are cut into parts, and
    each cell of two parts is a task's work of its own, however large the group is. Only pairs
    whose sizes and parity bits leave room for a link come out of it.
    """
    members = shared.drop("weight").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left") \
        .withColumn("component", F.coalesce("component", "doc_id"))
    groups = members.groupBy("key", "component").agg(F.count("*").alias("members")) \
        .groupBy("key").agg(F.max(F.struct("members", "component")).alias("main"), F.sum("members").alias("members")) \
        .where("members > main.members") \
        .select("key", F.col("main.component").alias("main"),
                F.ceil(F.col("members") / BLOCK).cast("int").alias("parts"),
                F.ceil((F.col("members") - F.col("main.members")) / BLOCK).cast("int").alias("outer_parts"))
    members = staged(members.join(groups, "key").withColumn("outer", F.col("component") != F.col("main")), "unjoined-groups")

    def part(count: str) -> Column:
        return F.pmod(F.xxhash64("doc_id"), F.col(count)).cast("int")

    def each(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    outer = members.where("outer").select("key", part("outer_parts").alias("x"), each("parts").alias("y"),
                                          F.col("doc_id").alias("a"), F.col("component").alias("of_a"), F.col("n_shingles").alias("n_a"), F.col("bits").alias("bits_a"))
    every = members.select("key", each("outer_parts").alias("x"), part("parts").alias("y"),
                           F.col("doc_id").alias("b"), F.col("component").alias("of_b"), F.col("n_shingles").alias("n_b"), F.col("bits").alias("bits_b"), "outer")
    return (outer.join(every, ["key", "x", "y"]).where("of_a <> of_b and (a < b or not outer)")
            .where(can_link("n_a", "bits_a", "n_b", "bits_b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def similar_pairs(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of the pairs whose whole shingle sets reach the similarity."""
    pairs = staged(pairs, "pairs")
    wanted = staged(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(), "paired-ids")
    sets = staged(with_ids(docs, wanted, "doc_id")
                  .mapInArrow(_shingle_sets, "doc_id long, shingles array<long>"), "shingle-sets")
    both = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a")), "a") \
        .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b")), "b")
    same = both.select("a", "b", F.size(F.array_intersect("of_a", "of_b")).alias("same"),
                       (F.size("of_a") + F.size("of_b")).alias("total"))
    return same.where(100 * F.col("same") >= MIN_SIMILARITY * (F.col("total") - F.col("same"))).select("a", "b")


def near_duplicate_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of 0.75 or more.

    Returns (doc_id, n_shingles, component_id) for every row with an id: the size of its
    shingle set and the smallest id reachable by links. A document without words has an
    empty set and stays alone; one with fewer than five words is a single shingle. Equal
    sets count as one in the search, however many documents have them. Rows that repeat an
    id are one document to the links; rows without an id are left out. Other columns are
    ignored.
    """
    docs = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text")) \
        .where("doc_id is not null")
    sets = staged(docs.mapInArrow(_sketches, "doc_id long, n_shingles long, low long, high long, sketch array<long>, bits array<long>"),
                  "sketches")
    classes = staged(sets.where("n_shingles > 0").groupBy("low", "high", "n_shingles")
                     .agg(F.min("doc_id").alias("first")), "equal-sets")
    firsts = sets.where("n_shingles > 2").join(classes.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi")
    shared = sketch_groups(firsts.select("doc_id", "n_shingles", "sketch", "bits"))
    links = staged(similar_pairs(docs, hub_pairs(shared)), "hub-links")
    rest = similar_pairs(docs, remaining_pairs(shared, connected_components(links)))
    groups = connected_components(links.union(rest))
    named = classes.join(groups.withColumnRenamed("node", "first"), "first", "left") \
        .select("low", "high", "n_shingles", F.coalesce("component", "first").alias("component"))
    return sets.drop("sketch", "bits").join(named, ["low", "high", "n_shingles"], "left") \
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """One document of each near-duplicate group; the one with the smallest id stays.

    Documents without an id can't be told apart and all stay. Rows that share an id but not a
    text are documents of their own; of rows that repeat both, one stays.
    """
    key = F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = documents.where("doc_id is not null").select(
        key.alias("key"), "doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"))
    groups = near_duplicate_groups(rows, "key").select(F.col("doc_id").alias("key"), "component_id").distinct()
    kept = groups.join(rows.select("key", "doc_id").distinct(), "key").groupBy("component_id") \
        .agg(F.min(F.struct("doc_id", "key")).alias("first")).select("first.key")
    return rows.join(staged(kept, "kept-documents"), "key", "left_semi").dropDuplicates(["key", "doc_id"]) \
        .select("document.*").unionByName(documents.where("doc_id is null"))
