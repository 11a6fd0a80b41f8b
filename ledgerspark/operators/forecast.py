"""Daily revenue series and forecasts, for one series or one per key (for example per bank).

Payments are reduced to one row per (key, day) first, so every later step works on
series whose length is bounded by the calendar, never by the number of payments.
Moving averages and the weekly decomposition are window functions over those rows;
the two regressions need a least-squares solve, done per series with
``applyInPandas`` (one small NumPy problem per key, run in parallel across keys).
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ..functions.common import TOTAL

# The functions below run in Python workers; they are shipped by value, so executors
# do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LABELS = {"linear": "Medium", "polynomial": "High", "moving_average": "Low", "seasonal": "High",
          "ensemble": "Very High"}
METHODS = ["linear", "polynomial", "moving_average", "seasonal"]
KEY = "series_key"


def daily_series(tx: DataFrame, by: str | None = None) -> DataFrame:
    """Revenue and payment count per day from each series' first to last payment day, gaps 0."""
    rows = tx if by is None else tx.where(F.col(by).isNotNull())
    key = F.lit(None).cast("string") if by is None else F.col(by).cast("string")
    daily = rows.groupBy(key.alias(KEY), F.to_date("date").alias("day")).agg(
        F.sum("amount").alias("_amount"), F.count(F.lit(1)).alias("_count"))
    bounds = daily.groupBy(KEY).agg(F.min("day").alias("_lo"), F.max("day").alias("_hi"))
    grid = bounds.select(KEY, F.explode(F.sequence("_lo", "_hi")).alias("day"))
    keys = [grid[KEY].eqNullSafe(daily[KEY]), grid["day"] == daily["day"]]
    joined = grid.join(daily, keys, "left").select(grid[KEY], grid["day"], "_amount", "_count")
    return joined.select(KEY, "day", F.coalesce("_amount", F.lit(0)).cast(TOTAL).alias("amount"),
                         F.coalesce("_count", F.lit(0)).cast("bigint").alias("count"))


# ---------------------------------------------------------------- regressions

def _features(days: pd.Series, degree: int) -> np.ndarray:
    d = pd.to_datetime(days)
    base = np.column_stack([d.dt.dayofyear, d.dt.month, d.dt.dayofweek,
                            (d.dt.dayofweek >= 5).astype(int)]).astype(float)
    if degree == 1:
        return base
    cols = [base[:, i] for i in range(4)]
    cols += [base[:, i] * base[:, j] for i in range(4) for j in range(i, 4)]
    return np.column_stack(cols)


def _fit(days: pd.Series, y: np.ndarray, degree: int):
    """Least squares with intercept; the least-norm solution of the centred problem."""
    x = _features(days, degree)
    mx, my = x.mean(axis=0), y.mean()
    coef = np.linalg.lstsq(x - mx, y - my, rcond=None)[0]
    return coef, my - mx @ coef


_REGRESSION_SCHEMA = T.StructType([
    T.StructField(KEY, T.StringType()), T.StructField("method", T.StringType()),
    T.StructField("kind", T.StringType()), T.StructField("day", T.DateType()),
    T.StructField("amount", T.DoubleType())])


def _regressions(h: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        days = pd.to_datetime(pdf["day"])
        y = pdf["amount"].astype(float).to_numpy()
        future = pd.Series(pd.date_range(days.iloc[-1] + pd.Timedelta(days=1), periods=h, freq="D"))
        out = []
        for method, degree in (("linear", 1), ("polynomial", 2)):
            coef, intercept = _fit(days, y, degree)
            for kind, when in (("fitted", days.reset_index(drop=True)), ("forecast", future)):
                pred = _features(when, degree) @ coef + intercept
                out.append(pd.DataFrame({KEY: pdf[KEY].iloc[0], "method": method, "kind": kind,
                                         "day": when.dt.date, "amount": pred}))
        return pd.concat(out, ignore_index=True)
    return run


def regression_forecasts(series: DataFrame, h: int = 30) -> DataFrame:
    """Linear and degree-2 polynomial fits on calendar features: fitted and forecast rows."""
    small = series.select(KEY, "day", F.col("amount").cast("double").alias("amount"))
    return small.groupBy(KEY).applyInPandas(_regressions(h), _REGRESSION_SCHEMA)


# ---------------------------------------------------------------- window methods

def _indexed(series: DataFrame) -> DataFrame:
    w = Window.partitionBy(KEY).orderBy("day")
    return (series.select(KEY, "day", F.col("amount").cast("double").alias("y"))
            .withColumn("i", F.row_number().over(w) - 1)
            .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy(KEY))))


def _future(last: DataFrame, h: int) -> DataFrame:
    """(key, i, day) for i = 1..h after each series' last day."""
    return last.select("*", F.explode(F.sequence(F.lit(1), F.lit(h))).alias("step")) \
        .withColumn("day", F.date_add("last_day", F.col("step")))


def moving_average(series: DataFrame, h: int = 30, window: int = 7) -> DataFrame:
    """Fitted trailing means and a flat forecast of the last full mean; none if too short."""
    ix = _indexed(series).where(F.col("n") >= window)
    w = Window.partitionBy(KEY).orderBy("i").rowsBetween(-(window - 1), 0)
    ix = ix.withColumn("ma", F.when(F.count(F.lit(1)).over(w) == window, F.avg("y").over(w)))
    per = ix.groupBy(KEY).agg(F.min_by("ma", F.when(F.col("ma").isNotNull(), F.col("i"))).alias("first_ma"),
                              F.max_by("ma", "i").alias("last_ma"), F.max("day").alias("last_day"))
    ends = per.select(F.col(KEY).alias("_pk"), "first_ma")
    fitted = (ix.join(ends, F.col(KEY).eqNullSafe(F.col("_pk"))).select(
        KEY, F.lit("moving_average").alias("method"), F.lit("fitted").alias("kind"), "day",
        F.coalesce("ma", "first_ma").alias("amount")))
    forecast = _future(per, h).select(KEY, F.lit("moving_average").alias("method"), F.lit("forecast").alias("kind"),
                                      "day", F.col("last_ma").alias("amount"))
    return fitted.unionByName(forecast)


def seasonal_decomposition(series: DataFrame, period: int = 7, min_days: int = 14) -> DataFrame:
    """Centred moving-average trend and a weekly seasonal term summing to zero."""
    half = period // 2
    ix = _indexed(series).where(F.col("n") >= min_days)
    w = Window.partitionBy(KEY).orderBy("i").rowsBetween(-half, half)
    ix = ix.withColumn("_t", F.when(F.count(F.lit(1)).over(w) == period, F.avg("y").over(w))) \
        .withColumn("cls", F.col("i") % period)
    cls = (ix.where(F.col("_t").isNotNull()).groupBy(KEY, "cls")
           .agg(F.avg(F.col("y") - F.col("_t")).alias("_c")))
    cls = cls.withColumn("seasonal", F.col("_c") - F.avg("_c").over(Window.partitionBy(KEY)))
    ends = ix.where(F.col("_t").isNotNull()).groupBy(F.col(KEY).alias("_ek")).agg(
        F.min_by("_t", "i").alias("_first_t"), F.max_by("_t", "i").alias("_last_t"),
        F.min("i").alias("_lo"), F.max("i").alias("_hi"))
    cls = cls.select(F.col(KEY).alias("_ck"), F.col("cls").alias("_cc"), "seasonal")
    joined = (ix.join(ends, F.col(KEY).eqNullSafe(F.col("_ek")))
              .join(cls, F.col(KEY).eqNullSafe(F.col("_ck")) & (F.col("cls") == F.col("_cc"))))
    trend = (F.when(F.col("i") < F.col("_lo"), F.col("_first_t"))
             .when(F.col("i") > F.col("_hi"), F.col("_last_t")).otherwise(F.col("_t")))
    return joined.select(KEY, "day", "i", "n", "y", trend.alias("trend"), "seasonal", "cls")


def seasonal_forecast(series: DataFrame, h: int = 30, min_days: int = 30, period: int = 7) -> DataFrame:
    """Trend extended by its average daily change plus the weekly term, never below 0."""
    dec = seasonal_decomposition(series, period).where(F.col("n") >= min_days)
    fitted = dec.select(KEY, F.lit("seasonal").alias("method"), F.lit("fitted").alias("kind"), "day",
                        (F.col("trend") + F.col("seasonal")).alias("amount"))
    per = dec.groupBy(KEY).agg(F.min_by("trend", "i").alias("t0"), F.max_by("trend", "i").alias("t1"),
                               F.max("n").alias("n"), F.max("day").alias("last_day"))
    terms = dec.select(F.col(KEY).alias("_k"), F.col("cls").alias("_cls"), "seasonal").distinct()
    fut = _future(per, h).withColumn("_cls", (F.col("n") - 1 + F.col("step")) % period)
    fut = fut.join(terms, [fut[KEY].eqNullSafe(terms["_k"]), fut["_cls"] == terms["_cls"]])
    slope = (F.col("t1") - F.col("t0")) / F.col("n")
    amount = F.greatest(F.lit(0.0), F.col("t1") + slope * F.col("step") + F.col("seasonal"))
    forecast = fut.select(KEY, F.lit("seasonal").alias("method"), F.lit("forecast").alias("kind"), "day",
                          amount.alias("amount"))
    return fitted.unionByName(forecast)


# ---------------------------------------------------------------- combined

def forecast_table(series: DataFrame, h: int = 30) -> DataFrame:
    """Fitted and forecast rows of every method for every series, plus the ensemble forecast."""
    parts = regression_forecasts(series, h).unionByName(moving_average(series, h)) \
        .unionByName(seasonal_forecast(series, h))
    forecasts = parts.where(F.col("kind") == "forecast")
    ensemble = forecasts.groupBy(KEY, "day").agg(F.avg("amount").alias("amount")).select(
        KEY, F.lit("ensemble").alias("method"), F.lit("forecast").alias("kind"), "day", "amount")
    out = parts.unionByName(ensemble)
    label = F.create_map(*[x for m, l in LABELS.items() for x in (F.lit(m), F.lit(l))])
    return out.withColumn("label", label[F.col("method")])


def forecasts_only(table: DataFrame) -> DataFrame:
    return table.where(F.col("kind") == "forecast").select(KEY, "method", "day", "amount", "label")


def forecast_accuracy(series: DataFrame, table: DataFrame, h: int = 30) -> DataFrame:
    """Per series and method: in-sample MAE and RMSE, horizon total and mean per day."""
    actual = series.select(F.col(KEY).alias("_k"), F.col("day").alias("_d"), F.col("amount").cast("double").alias("_y"))
    fitted = table.where(F.col("kind") == "fitted")
    err = fitted.join(actual, [fitted[KEY].eqNullSafe(actual["_k"]), fitted["day"] == actual["_d"]]) \
        .withColumn("e", F.col("amount") - F.col("_y"))
    errors = err.groupBy(KEY, "method").agg(F.avg(F.abs("e")).alias("mae"), F.sqrt(F.avg(F.col("e") ** 2)).alias("rmse"))
    totals = table.where(F.col("kind") == "forecast").groupBy(KEY, "method").agg(F.sum("amount").alias("horizon_total"))
    errors = errors.select(F.col(KEY).alias("_ek"), F.col("method").alias("_em"), "mae", "rmse")
    joined = totals.join(errors, F.col(KEY).eqNullSafe(F.col("_ek")) & (F.col("method") == F.col("_em")), "left") \
        .select(KEY, "method", "mae", "rmse", "horizon_total")
    return joined.withColumn("mean_per_day", F.col("horizon_total") / F.lit(h))
