"""Forecasts on made-up daily series with known answers, against NumPy where there is no SQL."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerspark.operators import forecast as fc

START = dt.date(2025, 1, 6)  # a Monday


def _series(spark, values, key=None):
    rows = [(key, START + dt.timedelta(days=i), float(v), 1) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "series_key string, day date, amount double, count bigint")
    return df.withColumn("amount", F.col("amount").cast("decimal(38,2)"))


def _forecast(table, method):
    return [r.amount for r in table.where((F.col("method") == method) & (F.col("kind") == "forecast"))
            .orderBy("day").collect()]


def test_constant_series_every_method_repeats_it(spark):
    series = _series(spark, [100] * 35)
    table = fc.forecast_table(series, 30)
    for method in ["linear", "polynomial", "moving_average", "seasonal", "ensemble"]:
        got = _forecast(table, method)
        assert len(got) == 30 and np.allclose(got, 100.0), method
    acc = {r.method: r for r in fc.forecast_accuracy(series, table, 30).collect()}
    for method in ["linear", "polynomial", "moving_average", "seasonal"]:
        assert acc[method].mae == pytest.approx(0, abs=1e-6) and acc[method].rmse == pytest.approx(0, abs=1e-6)
        assert acc[method].horizon_total == pytest.approx(3000)
    assert acc["ensemble"].mae is None and acc["ensemble"].mean_per_day == pytest.approx(100)


def test_weekly_pattern(spark):
    values = [30 if (START + dt.timedelta(days=i)).weekday() >= 5 else 100 for i in range(35)]
    series = _series(spark, values)
    dec = fc.seasonal_decomposition(series).orderBy("day").collect()
    assert all(r.trend == pytest.approx(80) for r in dec)
    seasonal = {r.day.weekday(): r.seasonal for r in dec}
    assert seasonal[0] == pytest.approx(20) and seasonal[5] == pytest.approx(-50)
    table = fc.forecast_table(series, 30)
    assert np.allclose(_forecast(table, "moving_average"), 80)
    expected = [30 if (START + dt.timedelta(days=35 + i)).weekday() >= 5 else 100 for i in range(30)]
    assert np.allclose(_forecast(table, "seasonal"), expected)
    assert np.allclose(_forecast(table, "linear"), expected)


def test_short_series_lack_methods(spark):
    table29 = fc.forecast_table(_series(spark, list(range(29))), 30)
    assert _forecast(table29, "seasonal") == [] and len(_forecast(table29, "moving_average")) == 30
    table6 = fc.forecast_table(_series(spark, [5, 6, 7, 8, 9, 10]), 30)
    assert _forecast(table6, "moving_average") == [] and len(_forecast(table6, "linear")) == 30


def test_regression_matches_numpy_and_keys_are_independent(spark):
    rng = np.random.default_rng(7)
    a = rng.normal(1000, 200, 60)
    b = rng.normal(50, 5, 20)
    series = _series(spark, a, "A").unionByName(_series(spark, b, "B"))
    table = fc.forecast_table(series, 30)
    only_a = fc.forecast_table(_series(spark, a, "A"), 30)
    got = [r.amount for r in table.where((F.col("series_key") == "A") & (F.col("method") == "polynomial")
                                          & (F.col("kind") == "forecast")).orderBy("day").collect()]
    assert np.allclose(got, _forecast(only_a, "polynomial"))
    days = [START + dt.timedelta(days=i) for i in range(60)]
    x = np.array([[d.timetuple().tm_yday, d.month, d.weekday(), int(d.weekday() >= 5)] for d in days], float)
    coef = np.linalg.lstsq(x - x.mean(0), a - a.mean(), rcond=None)[0]
    fut = [START + dt.timedelta(days=60 + i) for i in range(30)]
    xf = np.array([[d.timetuple().tm_yday, d.month, d.weekday(), int(d.weekday() >= 5)] for d in fut], float)
    expected = xf @ coef + (a.mean() - x.mean(0) @ coef)
    got_lin = [r.amount for r in table.where((F.col("series_key") == "A") & (F.col("method") == "linear")
                                              & (F.col("kind") == "forecast")).orderBy("day").collect()]
    assert np.allclose(got_lin, expected)


def test_daily_series_fills_gaps(spark):
    rows = [(1, dt.datetime(2025, 1, 1, 10), 5.0, "X"), (2, dt.datetime(2025, 1, 3, 9), 7.0, "X"),
            (3, dt.datetime(2025, 1, 3, 11), 1.0, None)]
    tx = spark.createDataFrame(rows, "id long, date timestamp_ntz, amount double, bank string") \
        .withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    got = [(r.day.day, float(r.amount), r["count"]) for r in fc.daily_series(tx).orderBy("day").collect()]
    assert got == [(1, 5.0, 1), (2, 0.0, 0), (3, 8.0, 2)]
    by_bank = fc.daily_series(tx, "bank").collect()
    assert sorted((r.series_key, r.day.day) for r in by_bank) == [("X", 1), ("X", 2), ("X", 3)]
