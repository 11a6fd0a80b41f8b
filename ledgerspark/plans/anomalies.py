"""Anomaly jobs over the ``payments`` ledger, with SQL statements where they state the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import anomaly
from ..sources.tables import read_ledger


def anomaly_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomaly.anomaly_features(read_ledger(spark, tables_dir))


ANOMALY_FEATURES_SQL = """
WITH c AS (SELECT customer_name, count(*) AS n FROM payments WHERE customer_name IS NOT NULL GROUP BY 1),
raw AS (SELECT p.id, coalesce(p.amount::DOUBLE, 0) AS amount, (isodow(p.date) - 1)::DOUBLE AS weekday,
               0.0::DOUBLE AS hour, day(p.date)::DOUBLE AS day, coalesce(c.n, 0)::DOUBLE AS customer_count
        FROM payments p LEFT JOIN c ON c.customer_name = p.customer_name),
s AS (SELECT avg(amount) ma, stddev_pop(amount) sa, avg(weekday) mw, stddev_pop(weekday) sw, avg(hour) mh,
             stddev_pop(hour) sh, avg(day) md, stddev_pop(day) sd, avg(customer_count) mc, stddev_pop(customer_count) sc
      FROM raw)
SELECT id,
  CASE WHEN sa > 0 THEN (amount - ma) / sa ELSE 0.0 END AS z_amount,
  CASE WHEN sw > 0 THEN (weekday - mw) / sw ELSE 0.0 END AS z_weekday,
  CASE WHEN sh > 0 THEN (hour - mh) / sh ELSE 0.0 END AS z_hour,
  CASE WHEN sd > 0 THEN (day - md) / sd ELSE 0.0 END AS z_day,
  CASE WHEN sc > 0 THEN (customer_count - mc) / sc ELSE 0.0 END AS z_customer_count
FROM raw, s
"""


def amount_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomaly.amount_outliers(read_ledger(spark, tables_dir))


AMOUNT_OUTLIERS_SQL = """
WITH s AS (SELECT avg(amount::DOUBLE) AS m, stddev_samp(amount::DOUBLE) AS sd, count(*) AS n FROM payments)
SELECT id, amount, amount::DOUBLE - m AS score FROM payments, s
WHERE n >= 2 AND sd > 0 AND amount::DOUBLE > m + 2 * sd
"""


def detect_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomaly.detect_anomalies(anomaly.anomaly_features(read_ledger(spark, tables_dir)))


def anomaly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    tx = read_ledger(spark, tables_dir)
    return anomaly.anomaly_summary(tx, anomaly.detect_anomalies(anomaly.anomaly_features(tx)))
