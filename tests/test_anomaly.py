"""Anomaly scoring on a made-up ledger with planted outliers."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from ledgerspark.operators import anomaly


def _ledger(spark, n=2000, planted=20, seed=3):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        amount = float(rng.normal(50000, 5000))
        if i < planted:
            amount *= 40
        day = dt.datetime(2025, 1, 1) + dt.timedelta(days=int(rng.integers(0, 200)))
        rows.append((i + 1, day, round(amount, 2), f"Payer {i % 50}" if i % 7 else None))
    return spark.createDataFrame(rows, "id long, date timestamp_ntz, amount double, customer_name string") \
        .withColumn("amount", F.col("amount").cast("decimal(18,2)"))


def test_features_are_standardised(spark):
    feats = anomaly.anomaly_features(_ledger(spark)).toPandas()
    assert abs(feats["z_amount"].mean()) < 1e-9 and abs(feats["z_amount"].std(ddof=0) - 1) < 1e-9
    assert (feats["z_hour"] == 0).all()


def test_forest_flags_planted_rows_and_about_a_tenth(spark):
    tx = _ledger(spark)
    scored = anomaly.detect_anomalies(anomaly.anomaly_features(tx)).toPandas()
    assert len(scored) == 2000
    rate = scored["is_anomaly"].mean()
    assert 0.08 <= rate <= 0.12
    planted = scored[scored["id"] <= 20]
    assert planted["is_anomaly"].all()
    again = anomaly.detect_anomalies(anomaly.anomaly_features(tx)).toPandas()
    assert np.allclose(scored.sort_values("id")["anomaly_score"], again.sort_values("id")["anomaly_score"])


def test_small_or_constant_input_flags_nothing(spark):
    tiny = _ledger(spark, n=9, planted=0)
    assert not anomaly.detect_anomalies(anomaly.anomaly_features(tiny)).toPandas()["is_anomaly"].any()
    flat = _ledger(spark, n=50, planted=0).withColumn("amount", F.lit(100).cast("decimal(18,2)"))
    assert not anomaly.detect_anomalies(anomaly.anomaly_features(flat)).toPandas()["is_anomaly"].any()


def test_sigma_rule(spark):
    tx = _ledger(spark, n=200, planted=3)
    got = sorted(r.id for r in anomaly.amount_outliers(tx).collect())
    pdf = tx.toPandas()
    a = pdf["amount"].astype(float)
    expected = sorted(pdf[a > a.mean() + 2 * a.std(ddof=1)]["id"])
    assert got == expected and got == [1, 2, 3]


def test_summary(spark):
    tx = _ledger(spark)
    summary = anomaly.anomaly_summary(tx, anomaly.detect_anomalies(anomaly.anomaly_features(tx))).collect()[0]
    assert summary.rows == 2000 and 0 < summary.anomalies < 400
    assert len(summary.top_customers) <= 10
    counts = [c.anomalies for c in summary.top_customers]
    assert counts == sorted(counts, reverse=True)
