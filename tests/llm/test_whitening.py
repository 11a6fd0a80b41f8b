"""Whitening against plain arithmetic over all vectors."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from ledgerspark.llm.whitening import cross_products, whiten, whitened_embeddings


def test_cross_products_are_exact():
    draw = np.random.default_rng(4)
    for x in (draw.integers(999_900, 1_000_100, (130, 5)), draw.integers(-(1 << 50), 1 << 50, (7, 3)), np.full((1, 2), -3)):
        sums, products = cross_products(x)
        exact = x.astype(object)
        assert (sums == exact.sum(axis=0)).all()
        assert (products == exact.T @ exact).all()


def steps(vector):
    return tuple(math.floor(64 * float(c)) + 1_000_000 for c in vector)


def check(rows, got, dims):
    """Compare with the definition, computed in one process."""
    usable = [(k, steps(v)) for k, v in rows if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    fit = sorted({x for _, x in usable})
    n, sums = len(fit), [sum(x[d] for x in fit) for d in range(dims)]
    centred = np.array(fit, float) - np.array(sums) / n
    covariance = centred.T @ centred / n
    values = np.sort(np.linalg.eigvalsh(covariance))[::-1]
    k = min(16, dims)
    assert len(got) == len(usable) * k
    deviation = sorted((key, sum((n * x[d] - sums[d]) ** 2 for d in range(dims))) for key, x in usable)
    assert sorted((r.vec_id, r.deviation) for r in got if r.component == 1) == deviation
    assert {r.n for r in got} == {n}
    for r in got:
        assert r.explained == pytest.approx(values[r.component - 1] / np.trace(covariance), rel=1e-6)
        assert r.identity_error < 1e-8
    whitened = {}
    for r in got:
        whitened.setdefault(r.vec_id, {})[r.component] = r.whitened
    first = {x: key for key, x in reversed(usable)}
    z = np.array([[whitened[first[x]][c + 1] for c in range(k)] for x in fit])
    assert np.abs(z.T @ z / n - np.eye(k)).max() < 1e-8
    # Projections are right when the vectors' covariance with them is a multiple of each component.
    assert np.allclose(np.linalg.norm(centred.T @ z / n, axis=0) ** 2, values[:k])


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_tables_keep_the_definition(spark, request, scale):
    folder = request.getfixturevalue(scale)
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()]
    check(rows, whitened_embeddings(spark, folder).collect(), 64)


def test_odd_rows_are_left_out_and_copies_count_once(spark, tmp_path):
    draw = random.Random(8)
    rows = [(i, [draw.gauss(0, 1) for _ in range(4)]) for i in range(60)] + [(100 + i, [0.5, 0.25, -1.0, 2.0]) for i in range(200)]
    odd = [(900, None), (901, []), (902, [1.0, None, 2.0, 3.0]), (903, [float("nan")] * 4), (904, [float("inf"), 0.0, 0.0, 0.0])]
    schema = "vec_id long, embedding array<double>, n string, whitened string"
    spark.createDataFrame([(k, v, "clash", None) for k, v in rows + odd], schema).write.parquet(str(tmp_path / "embeddings.parquet"))
    check(rows, whitened_embeddings(spark, str(tmp_path)).collect(), 4)


def test_empty_and_constant_tables(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema)).collect() == []
    row, = whiten(spark.createDataFrame([(1, [1.0, 2.0])], schema)).collect()
    assert (row.id, row.n, row.deviation, row.whitened) == (1, 1, 0, [])
