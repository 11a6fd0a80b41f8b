"""Approximate nearest neighbours over balanced posting lists."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.session import staged
from ledgerspark.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

NEAREST = 5
#: Vectors per posting list on average, and the most lists, whose centroids every task holds.
LIST_SIZE = 400
MAX_LISTS = 16_384
#: Vectors that the centroids are fitted on, per list.
SAMPLE_PER_LIST = 24
#: A vector also joins lists whose centroids are up to this much farther than the nearest one.
BOUNDARY, MOST_COPIES = 1.05, 4
#: A query searches lists up to this much farther than its nearest centroid.
SEARCH, MOST_LISTS = 1.25, 24
#: Scores that agree to so many decimals are equal, as for vectors of one direction.
SAME_SCORE = 12
#: Vectors, and queries, that one task compares at a time.
BLOCK = 4_000


class CentroidGraph:
    """Centroids linked to their nearest ones, searched from link to link."""

    def __init__(self, centroids: np.ndarray, links: int = 16, entries: int = 32):
        self.centroids = centroids
        near = [np.argsort(-(centroids[i:i + 512] @ centroids.T), axis=1, kind="stable")[:, :links + 1]
                for i in range(0, len(centroids), 512)]
        self.links = np.concatenate(near)
        self.entries = np.linspace(0, len(centroids) - 1, min(entries, len(centroids))).astype(int)

    def nearest(self, vector: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The best centroids for a unit vector, nearest first, and their distances."""
        seen = np.zeros(len(self.centroids), dtype=bool)
        seen[self.entries] = True
        found, score = self.entries, self.centroids[self.entries] @ vector
        open_ = np.ones(len(found), dtype=bool)
        while True:
            best = np.argsort(-score, kind="stable")[:2 * count]
            found, score, open_ = found[best], score[best], open_[best]
            if not open_.any():
                break
            step = np.flatnonzero(open_)[:8]
            open_[step] = False
            new = np.unique(self.links[found[step]])
            new = new[~seen[new]]
            seen[new] = True
            found, score = np.concatenate((found, new)), np.concatenate((score, self.centroids[new] @ vector))
            open_ = np.concatenate((open_, np.ones(len(new), dtype=bool)))
        return found[:count], np.sqrt(np.maximum(0, 2 - 2 * score[:count]))


def fit_centroids(sample: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """Unit centroids by k-means whose lists are kept balanced.

    After each round but the last, the centroid of a list with under a quarter of the average
    members moves into the largest list, while one has over twice the average.
    """
    random = np.random.default_rng(1)
    centroids = sample[random.permutation(len(sample))[:lists]]
    for turn in range(rounds):
        at = np.concatenate([np.argmax(sample[i:i + 4096] @ centroids.T, axis=1) for i in range(0, len(sample), 4096)])
        sums = np.zeros_like(centroids)
        np.add.at(sums, at, sample)
        sizes = np.bincount(at, minlength=len(centroids))
        sums[sizes == 0] = centroids[sizes == 0]
        average, left = len(sample) / len(centroids), sizes.copy()
        for small in np.argsort(sizes, kind="stable") if turn < rounds - 1 else ():
            largest = left.argmax()
            if sizes[small] >= average / 4 or left[largest] <= 2 * average:
                break
            sums[small] = sample[random.choice(np.flatnonzero(at == largest))]
            left[largest] //= 2
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centroids


def lists_near(graph: CentroidGraph, vector: np.ndarray, ratio: float, most: int, members: np.ndarray | None) -> np.ndarray:
    """The lists whose centroids are within ``ratio`` of the nearest one's distance.

    With ``members``, the number of vectors that each list is nearest to, further lists
    follow, nearest first, until those chosen hold enough vectors besides the query itself.
    """
    found, distance = graph.nearest(vector, most)
    near = distance <= ratio * distance[0] + 1e-9
    if members is not None:
        if members[found].sum() <= NEAREST:
            found = np.argsort(-(graph.centroids @ vector), kind="stable")
            near = np.zeros(len(found), dtype=bool)
        near |= np.cumsum(members[found]) - members[found] <= NEAREST
    return found[near]


def _lists(centroids: np.ndarray, ratio: float, most: int, members: np.ndarray | None = None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph = CentroidGraph(centroids)
        for batch in batches:
            chosen = []
            for vector in batch.column(1).to_pylist():
                vector = np.asarray(vector, float)
                chosen.append(lists_near(graph, vector / np.linalg.norm(vector), ratio, most, members).tolist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chosen, pa.list_(pa.int32()))],
                                             [*batch.schema.names, "lists"])
    return run


def _compare(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
    """The nearest vectors of one block for each query, equal scores by smaller id."""
    rows = []
    if len(vectors) and len(queries):
        ids, all_ = vectors["vec_id"].to_numpy(), np.stack(vectors["vector"]).astype(float)
        norms = np.sqrt((all_ * all_).sum(axis=1))
        for query, vector in zip(queries["vec_id"], queries["vector"]):
            vector = np.asarray(vector, float)
            rough = np.where(ids == query, -np.inf, all_ @ vector / norms)
            # All that may tie with the fifth stay; rough scores of equals differ in the last digits.
            fifth = np.partition(rough, -NEAREST)[-NEAREST] if len(rough) > NEAREST else -np.inf
            best = np.flatnonzero((rough >= fifth - 1e-9 * np.linalg.norm(vector)) & (ids != query))
            score = (all_[best] * vector).sum(axis=1) / (norms[best] * np.sqrt((vector * vector).sum()))
            order = np.lexsort((ids[best], -score.round(SAME_SCORE)))[:NEAREST]
            rows.append(pd.DataFrame({"query_id": query, "vec_id": ids[best][order], "score": score[order]}))
    return pd.concat(rows) if rows else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest_neighbours(embeddings: DataFrame, is_query: Column) -> DataFrame:
    """The five nearest vectors of each query by cosine: (query_id, rank, vec_id, score).

    ``embeddings`` has vec_id and embedding. Vectors that are null, zero or hold nulls or
    non-finite numbers take no part. Of equal vectors only the six with the smallest ids can
    be among anyone's nearest, so no list grows with copies. Long lists are compared in
    blocks. A query may miss neighbours in lists that it doesn't search, but finds five
    wherever there are five. Rows that share an id count as one vector, the nearest of them,
    and never as their own neighbours. Other columns play no part.
    """
    spark = embeddings.sparkSession
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) \
        & F.exists("vector", lambda x: x != 0)
    rows = staged(embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
                  .where("vec_id is not null and vector is not null").where(usable), "vectors")
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    kept = staged(rows.withColumn("copy", copy).where(F.col("copy") <= NEAREST + 1).drop("copy"), "distinct-vectors")
    count = kept.count()
    schema = "query_id long, rank int, vec_id long, score double"
    if not count:
        return spark.createDataFrame([], schema)
    lists = min(MAX_LISTS, max(1, count // LIST_SIZE))
    share = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) <= int(1_000_000 * SAMPLE_PER_LIST * lists / count)
    sample = kept.where(share).limit(2 * SAMPLE_PER_LIST * lists).select("vector").toPandas()["vector"]
    sample = np.stack(sample if len(sample) else kept.limit(1).toPandas()["vector"]).astype(float)
    centroids = fit_centroids(sample / np.linalg.norm(sample, axis=1, keepdims=True), lists)
    listed = "vec_id long, vector array<double>, lists array<int>"
    members = staged(kept.mapInArrow(_lists(centroids, BOUNDARY, MOST_COPIES), listed)
                     .select("vec_id", "vector", F.posexplode("lists").alias("choice", "list")), "posting-lists")
    nearest_to = np.zeros(len(centroids), dtype=np.int64)
    for row in members.where("choice = 0").groupBy("list").count().collect():
        nearest_to[row["list"]] = row["count"]
    blocks = members.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = members.drop("choice").join(F.broadcast(blocks), "list").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")) \
        .drop("blocks")
    asked = staged(rows.where(is_query).mapInArrow(_lists(centroids, SEARCH, MOST_LISTS, nearest_to), listed)
                   .select("vec_id", "vector", F.explode("lists").alias("list")), "queries")
    parts = blocks.select(F.col("list").alias("of"), F.col("blocks").alias("parts"))
    asked = asked.join(F.broadcast(parts), F.col("list") == F.col("of")) \
        .select("vec_id", "vector", "list", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("block"))
    found = members.groupBy("list", "block").cogroup(asked.groupBy("list", "block")) \
        .applyInPandas(_compare, "query_id long, vec_id long, score double") \
        .groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc(F.round("score", SAME_SCORE)), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= NEAREST).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest vectors of every fiftieth vector."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
