"""Whitening embeddings with exact covariances, from popcounts over bit planes."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.session import staged
from ledgerspark.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Entries are counted in steps of 1 / SCALE from -ORIGIN steps on.
SCALE, ORIGIN = 64, 1_000_000
COMPONENTS = 16
#: Entries from here on are too large to be counted in steps.
LARGEST = 2.0 ** 50
#: Components with less than this share of the largest one's variance are rounding noise.
LEAST_VARIANCE = 1e-12


def cross_products(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The exact column sums and cross-products of an integer matrix, as Python integers.

    Each column is shifted to start at 0 and cut into bit planes, whose bits over all rows
    are packed into 64-bit words. The product of two columns is the number of rows in which
    both planes have a bit, weighted by the places of the two bits, summed over all planes.
    """
    rows, width = x.shape
    low = x.min(axis=0)
    shifted = (x - low).astype(np.uint64)
    bits = [max(1, int(m).bit_length()) for m in shifted.max(axis=0)]
    planes = np.zeros((sum(bits), -(-rows // 64) * 8), dtype=np.uint8)
    first = np.concatenate(([0], np.cumsum(bits)[:-1]))
    for column in range(width):
        for bit in range(bits[column]):
            packed = np.packbits((shifted[:, column] >> np.uint64(bit)) & np.uint64(1) != 0)
            planes[first[column] + bit, :len(packed)] = packed
    planes = planes.view(np.uint64)
    both = np.zeros((len(planes), len(planes)), dtype=np.int64)
    for p in range(len(planes)):
        both[p, p:] = both[p:, p] = np.bitwise_count(planes[p:] & planes[p]).sum(axis=1, dtype=np.int64)
    weight = np.array([1 << b for count in bits for b in range(count)], dtype=object)
    weighted = both.astype(object) * weight[:, None] * weight[None, :]
    products = np.add.reduceat(np.add.reduceat(weighted, first, axis=0), first, axis=1)
    sums = np.add.reduceat(both.diagonal().astype(object) * weight, first)
    low = low.astype(object)
    products = products + np.outer(low, sums) + np.outer(sums, low) + rows * np.outer(low, low)
    return sums + rows * low, products


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows, sums (i, -1) and cross-products (i, j) of one task's vectors."""
    rows, total = 0, None
    for batch in batches:
        if batch.num_rows:
            found = cross_products(_matrix(batch.column(0)))
            rows, total = rows + batch.num_rows, found if total is None else tuple(a + b for a, b in zip(total, found))
    if rows:
        i, j = np.triu_indices(len(total[0]))
        values = [rows, *total[0], *total[1][i, j]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(([-1], np.arange(len(total[0])), i)), pa.int32()),
             pa.array(np.concatenate((np.full(len(total[0]) + 1, -1), j)), pa.int32()),
             pa.array([Decimal(int(v)) for v in values], pa.decimal128(38, 0))], ["i", "j", "value"])


def _projected(x: np.ndarray, n: int, sums: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Vectors less the mean, along the scaled components."""
    middle = np.array([s // n for s in sums], dtype=np.int64)
    rest = np.array([(s % n) / n for s in sums])
    return ((x - middle) - rest) @ axes


def _whitened_moments(n: int, sums: np.ndarray, axes: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((axes.shape[1], axes.shape[1]))
        for batch in batches:
            if batch.num_rows:
                z = _projected(_matrix(batch.column(0)), n, sums, axes)
                total += z.T @ z
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel(), pa.int32()), pa.array(j.ravel(), pa.int32()), pa.array(total.ravel())],
                                         ["i", "j", "value"])
    return run


def _whiten(n: int, sums: np.ndarray, axes: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1)) if batch.num_rows else np.zeros((0, len(sums)), np.int64)
            deviation = ((x.astype(object) * n - sums) ** 2).sum(axis=1)
            z = _projected(x, n, sums, axes)
            offsets = np.arange(len(z) + 1, dtype=np.int32) * axes.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([Decimal(int(d)) for d in deviation], pa.decimal128(38, 0)),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(z.ravel()))], ["id", "deviation", "whitened"])
    return run


def principal_axes(n: int, sums: np.ndarray, products: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The components as columns scaled to unit variance, and their shares of the variance.

    The covariance is centred in whole numbers before it is rounded. Components without
    variance are left out. The largest entry of each component is positive.
    """
    centred = n * products - np.outer(sums, sums)
    values, vectors = np.linalg.eigh((centred / (n * n)).astype(float))
    order = np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > LEAST_VARIANCE * max(values.max(), 0)]
    vectors = vectors[:, order]
    vectors = vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(order))])
    return vectors / np.sqrt(values[order]), values[order] / max(np.trace(centred) / (n * n), 1e-300)


def whiten(embeddings: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """Whiten vectors along their first principal components.

    Entries are taken in whole steps of 1/64. Mean and covariance are over the distinct
    vectors, so copies don't pull the components towards themselves. Returns for each row
    (id, n, deviation, whitened, explained, identity_error): the number of distinct vectors;
    the squared distance from the mean times n^2, exact; the whitened entries; each
    component's share of the variance; and how far the covariance of the whitened
    distinct vectors is from the identity.

    Left out are rows whose vector is null, empty, holds null or non-finite entries or ones
    of 2^50 and more, or has another length than most vectors. Repeated ids and missing ids
    are rows like others. Vectors without any variance have no components.
    """
    spark = embeddings.sparkSession
    usable = F.forall("vector", lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))
    rows = staged(embeddings.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
                  .where(F.size("vector") > 0).where(usable)
                  .select("id", F.transform("vector", lambda c: F.floor(c * SCALE) + ORIGIN).alias("x")), "vector-steps")
    id_type = rows.schema["id"].dataType.simpleString()
    schema = "n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double"
    lengths = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).head()
    if lengths is None:
        return spark.createDataFrame([], f"id {id_type}, {schema}")
    width = lengths["size"]
    rows = rows.where(F.size("x") == width)
    distinct = staged(rows.select("x").distinct(), "distinct-steps")
    moments = distinct.mapInArrow(_moments, "i int, j int, value decimal(38,0)").groupBy("i", "j").agg(F.sum("value").alias("value"))
    sums, products, n = np.zeros(width, object), np.zeros((width, width), object), 0
    # One row for each pair of dimensions, however many vectors there are.
    for i, j, value in moments.toPandas().itertuples(index=False):
        if i < 0:
            n = int(value)
        elif j < 0:
            sums[i] = int(value)
        else:
            products[i, j] = products[j, i] = int(value)
    axes, explained = principal_axes(n, sums, products, components)
    error = 0.0
    if len(explained):
        found = distinct.mapInArrow(_whitened_moments(n, sums, axes), "i int, j int, value double") \
            .groupBy("i", "j").agg((F.sum("value") / n).alias("value"))
        error = found.agg(F.max(F.abs(F.col("value") - (F.col("i") == F.col("j")).cast("double")))).head()[0]
    return rows.mapInArrow(_whiten(n, sums, axes), f"id {id_type}, deviation decimal(38,0), whitened array<double>").select(
        "id", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.array(*[F.lit(float(e)) for e in explained]).cast("array<double>").alias("explained"), F.lit(float(error)).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whitened vectors of the embeddings table, a row per vector and component.

    ``deviation`` is null where it exceeds a long; ``exact_deviation`` always holds it.
    """
    rows = whiten(read_table(spark, tables_dir, "embeddings"))
    return rows.select("*", F.posexplode("whitened").alias("at", "value")).select(
        F.col("id").alias("vec_id"), (F.col("at") + 1).alias("component"), "n",
        F.expr("try_cast(deviation AS long)").alias("deviation"), F.col("value").alias("whitened"),
        F.get("explained", F.col("at")).alias("explained"), "identity_error", F.col("deviation").alias("exact_deviation"))
