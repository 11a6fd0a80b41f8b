"""Forecasting jobs over the ``payments`` ledger (30-day horizon), with SQL statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import forecast as fc
from ..sources.tables import read_ledger

HORIZON = 30


def _series(spark: SparkSession, tables_dir: str, by: str | None = None) -> DataFrame:
    return fc.daily_series(read_ledger(spark, tables_dir), by)


def daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _series(spark, tables_dir)


DAILY_SERIES_SQL = """
WITH d AS (SELECT CAST(date AS DATE) AS day, sum(amount) AS amount, count(*) AS n FROM payments GROUP BY 1),
grid AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d)
SELECT NULL::VARCHAR AS series_key, g.day, coalesce(d.amount, 0)::DECIMAL(38,2) AS amount,
  coalesce(d.n, 0)::BIGINT AS count
FROM grid g LEFT JOIN d ON d.day = g.day
"""


def _method(spark: SparkSession, tables_dir: str, method: str) -> DataFrame:
    series = _series(spark, tables_dir)
    if method in ("linear", "polynomial"):
        rows = fc.regression_forecasts(series, HORIZON)
    elif method == "moving_average":
        rows = fc.moving_average(series, HORIZON)
    else:
        rows = fc.seasonal_forecast(series, HORIZON)
    return (rows.where((F.col("method") == method) & (F.col("kind") == "forecast"))
            .select("day", "amount", F.lit(fc.LABELS[method]).alias("label")))


def forecast_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _method(spark, tables_dir, "linear")


def forecast_polynomial(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _method(spark, tables_dir, "polynomial")


def forecast_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _method(spark, tables_dir, "moving_average")


def forecast_seasonal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _method(spark, tables_dir, "seasonal")


def seasonal_decomposition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.seasonal_decomposition(_series(spark, tables_dir)).select("day", "trend", "seasonal")


def forecast_ensemble(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = fc.forecast_table(_series(spark, tables_dir), HORIZON)
    return fc.forecasts_only(table).select("method", "day", "amount", "label")


def forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    series = _series(spark, tables_dir)
    return fc.forecast_accuracy(series, fc.forecast_table(series, HORIZON), HORIZON).drop(fc.KEY)


def bank_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = fc.forecast_table(_series(spark, tables_dir, "bank"), HORIZON)
    return fc.forecasts_only(table).select(F.col(fc.KEY).alias("bank"), "method", "day", "amount", "label")


FORECAST_MOVING_AVERAGE_SQL = """
WITH d AS (SELECT CAST(date AS DATE) AS day, sum(amount) AS amount FROM payments GROUP BY 1),
grid AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d),
s AS (SELECT g.day, coalesce(d.amount, 0)::DOUBLE AS y FROM grid g LEFT JOIN d ON d.day = g.day),
last7 AS (SELECT avg(y) AS m, max(day) AS last_day, count(*) AS n FROM (SELECT * FROM s ORDER BY day DESC LIMIT 7))
SELECT CAST(last_day + INTERVAL (i) DAY AS DATE) AS day, m AS amount, 'Low' AS label
FROM last7, range(1, 31) t(i) WHERE (SELECT count(*) FROM s) >= 7
"""
