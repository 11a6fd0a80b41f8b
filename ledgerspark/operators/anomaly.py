"""Unusual payments: standardised features, a sigma rule and an isolation forest.

The isolation forest follows Liu, Ting and Zhou (ICDM 2008): each tree isolates a
random sample of psi = min(256, n) rows with random axis-parallel splits; a row's score
is 2 ** (-mean path length / c(psi)). Training samples are chosen by seeded hashes of
the row id, so the training set has a fixed expected size whatever the data size; trees
are built one per group with ``applyInPandas``; the finished forest (at most 100 trees of
511 nodes) is shipped to every scoring task, which scores its rows in NumPy batches.
"""

from __future__ import annotations

import sys

import math

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import shared_dir

# The functions below run in Python workers; they are shipped by value, so executors
# do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEATURES = ["z_amount", "z_weekday", "z_hour", "z_day", "z_customer_count"]
_RAW = ["amount", "weekday", "hour", "day", "customer_count"]


def anomaly_features(tx: DataFrame, use_time: bool = False) -> DataFrame:
    """Amount, weekday (Monday 0), hour, day of month and the payer's payment count,
    standardised by the population deviation (a constant feature gives 0)."""
    counts = (tx.where(F.col("customer_name").isNotNull()).groupBy("customer_name")
              .agg(F.count(F.lit(1)).alias("_n")))
    raw = tx.select("id", "customer_name", F.col("amount").cast("double").alias("amount"),
                    F.weekday("date").cast("double").alias("weekday"),
                    (F.hour("date") if use_time else F.lit(0)).cast("double").alias("hour"),
                    F.dayofmonth("date").cast("double").alias("day"))
    raw = raw.join(counts, "customer_name", "left").withColumn(
        "customer_count", F.coalesce(F.col("_n"), F.lit(0)).cast("double"))
    raw = raw.select("id", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in _RAW])
    stats = raw.agg(F.struct(*[F.avg(c).alias(f"m_{c}") for c in _RAW],
                             *[F.stddev_pop(c).alias(f"s_{c}") for c in _RAW])).scalar()
    z = [F.when(stats[f"s_{c}"] > 0, (F.col(c) - stats[f"m_{c}"]) / stats[f"s_{c}"]).otherwise(0.0).alias(f)
         for c, f in zip(_RAW, FEATURES)]
    return raw.select("id", *z)


def amount_outliers(tx: DataFrame, sigmas: float = 2.0) -> DataFrame:
    """Payments above mean + sigmas x sample deviation, with their distance from the mean."""
    stats = tx.agg(F.struct(F.avg(F.col("amount").cast("double")).alias("m"),
                            F.stddev_samp(F.col("amount").cast("double")).alias("s"),
                            F.count(F.lit(1)).alias("n"))).scalar()
    amount = F.col("amount").cast("double")
    keep = (stats["n"] >= 2) & (stats["s"] > 0) & (amount > stats["m"] + F.lit(sigmas) * stats["s"])
    return tx.where(keep).select("id", "amount", (amount - stats["m"]).alias("score"))


# ---------------------------------------------------------------- isolation forest

def _c(n: float) -> float:
    """Average path length of an unsuccessful search in a binary search tree of n items."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + 0.5772156649) - 2.0 * (n - 1) / n


_NODE_SCHEMA = T.StructType([T.StructField(n, t) for n, t in [
    ("tree", T.IntegerType()), ("node", T.IntegerType()), ("feature", T.IntegerType()),
    ("threshold", T.DoubleType()), ("left", T.IntegerType()), ("right", T.IntegerType()),
    ("size", T.IntegerType())]])


def _build_tree(psi: int, max_depth: int, seed: int):
    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        pdf = pdf.sort_values(["_h", "id"]).head(psi)
        x = pdf[FEATURES].to_numpy(dtype=float)
        rng = np.random.default_rng(seed + tree)
        nodes = []

        def grow(idx: np.ndarray, depth: int) -> int:
            me = len(nodes)
            nodes.append([tree, me, -1, 0.0, -1, -1, len(idx)])
            if depth >= max_depth or len(idx) <= 1:
                return me
            sub = x[idx]
            lo, hi = sub.min(axis=0), sub.max(axis=0)
            usable = np.flatnonzero(hi > lo)
            if usable.size == 0:
                return me
            f = int(rng.choice(usable))
            cut = float(rng.uniform(lo[f], hi[f]))
            left = grow(idx[sub[:, f] < cut], depth + 1)
            right = grow(idx[sub[:, f] >= cut], depth + 1)
            nodes[me][2:6] = [f, cut, left, right]
            return me

        grow(np.arange(len(x)), 0)
        return pd.DataFrame(nodes, columns=[f.name for f in _NODE_SCHEMA.fields])
    return build


def _score_batches(shared, psi: int):
    norm = _c(psi)

    def score(batches):
        forest = shared.value
        trees = [forest[t] for t in sorted(forest)]
        leaf_extra = [np.array([_c(s) for s in t["size"]]) for t in trees]
        for pdf in batches:
            x = pdf[FEATURES].to_numpy(dtype=float)
            depth_sum = np.zeros(len(x))
            for t, extra in zip(trees, leaf_extra):
                node = np.zeros(len(x), dtype=np.int64)
                depth = np.zeros(len(x))
                while True:
                    inner = t["feature"][node] >= 0
                    if not inner.any():
                        break
                    rows = np.flatnonzero(inner)
                    f = t["feature"][node[rows]]
                    go_left = x[rows, f] < t["threshold"][node[rows]]
                    node[rows] = np.where(go_left, t["left"][node[rows]], t["right"][node[rows]])
                    depth[rows] += 1
                depth_sum += depth + extra[node]
            s = np.power(2.0, -(depth_sum / len(trees)) / norm) if norm > 0 else np.full(len(x), 0.5)
            yield pd.DataFrame({"id": pdf["id"].to_numpy(), "anomaly_score": -s})
    return score


def detect_anomalies(features: DataFrame, contamination: float = 0.1, trees: int = 100,
                     seed: int = 42) -> DataFrame:
    """Isolation-forest scores for every row and a flag on about the most unusual tenth.

    ``anomaly_score`` is minus the forest score (lower is more unusual); ``decision`` is
    that minus its ``contamination`` quantile, and rows with a negative decision are
    flagged. With fewer than 10 rows, or when every amount is the same, nothing is flagged.
    """
    spark = features.sparkSession
    head = features.agg(F.count(F.lit(1)).alias("n"), (F.max("z_amount") - F.min("z_amount")).alias("spread")).first()
    n, spread = head["n"], head["spread"] or 0.0
    if n < 10 or spread == 0:
        return features.select("id", F.lit(None).cast("double").alias("anomaly_score"),
                               F.lit(None).cast("double").alias("decision"), F.lit(False).alias("is_anomaly"))
    psi = min(256, n)
    depth = int(math.ceil(math.log2(psi)))
    # Pool of about 1.5 x psi x trees rows (fixed size), each row then drawn for one tree
    # on average: every tree sees a uniform sample of about 1.5 x psi rows.
    pool_p = min(1.0, 1.5 * psi * trees / n)
    tree_p = min(1.0, (1.5 * psi / n) / pool_p)
    unit = lambda *cols: (F.pmod(F.xxhash64(*cols), F.lit(1 << 30)) / float(1 << 30))
    pool = features.where(unit(F.col("id"), F.lit(seed)) < pool_p)
    member = pool.select("id", *FEATURES, F.explode(F.filter(
        F.sequence(F.lit(0), F.lit(trees - 1)),
        lambda t: unit(F.col("id"), F.lit(seed), t) < tree_p)).alias("tree"))
    member = member.withColumn("_h", F.xxhash64("id", F.lit(seed + 1), "tree"))
    nodes = member.groupBy("tree").applyInPandas(_build_tree(psi, depth, seed), _NODE_SCHEMA)
    # The forest is bounded by trees x (2 ** (depth + 1)) nodes, so it is shipped to the tasks.
    pdf = nodes.toPandas()
    forest = {int(t): {k: g.sort_values("node")[k].to_numpy() for k in ["feature", "threshold", "left", "right", "size"]}
              for t, g in pdf.groupby("tree")}
    shared = spark.sparkContext.broadcast(forest)
    scored = features.select("id", *FEATURES).mapInPandas(
        _score_batches(shared, psi), "id long, anomaly_score double")
    # Scores are written once to the shared checkpoint folder: the cut-off and the flags
    # both read them, so the forest is evaluated once per row.
    shared_dir(spark)
    scored = scored.checkpoint(eager=True)
    cut = scored.agg(F.percentile_approx("anomaly_score", contamination, 100000)).scalar()
    return scored.select("id", "anomaly_score", (F.col("anomaly_score") - cut).alias("decision"),
                         (F.col("anomaly_score") < cut).alias("is_anomaly"))


def anomaly_summary(tx: DataFrame, scored: DataFrame, k: int = 10) -> DataFrame:
    """Rows scored, anomalies, anomaly rate (%) and the k customers with most anomalies."""
    flagged = scored.join(tx.select("id", "customer_name"), "id")
    head = flagged.agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_anomaly").alias("anomalies"))
    top = (flagged.where(F.col("is_anomaly") & F.col("customer_name").isNotNull())
           .groupBy("customer_name").agg(F.count(F.lit(1)).alias("anomalies"))
           .orderBy(F.desc("anomalies"), F.asc("customer_name")).limit(k))
    ordered = F.sort_array(F.collect_list(F.struct((-F.col("anomalies")).alias("k"), "customer_name", "anomalies")))
    top_list = top.agg(F.transform(ordered, lambda e: F.struct(
        e["customer_name"].alias("customer_name"), e["anomalies"].alias("anomalies")))).scalar()
    return head.select("rows", "anomalies",
                       F.coalesce(F.col("anomalies") * 100.0 / F.col("rows"), F.lit(0.0)).alias("anomaly_rate"),
                       top_list.alias("top_customers"))
