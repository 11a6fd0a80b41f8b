"""Dashboard, report and KPI jobs over the payments ledger.

Every job is a pruned scan, a partial aggregate, one shuffle on the grouping key and
a final aggregate; top-k results use ``orderBy().limit()`` so Spark keeps only k rows
per task. Trailing windows are literal bounds on ``date`` and reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.common import (DEFAULT_AS_OF, DEFAULT_WINDOW_DAYS, TOTAL, in_period,
                                known_name, period_range, ratio, total, trailing_window,
                                ts_lit, year_month)
from ..functions.ordering import with_positions


def _rank_top(df: DataFrame, k: int, order: list, rank_name: str = "rank") -> DataFrame:
    """Keep the first k rows of ``order`` and number them 1..k (k is small)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


# ---------------------------------------------------------------- headline figures

def ledger_stats(tx: DataFrame) -> DataFrame:
    """Payments, total received, known customers and receiving banks of the ledger."""
    return tx.agg(
        F.count(F.lit(1)).alias("payments"),
        F.coalesce(total("amount"), F.lit(0).cast(TOTAL)).alias("total"),
        F.count_distinct(F.when(known_name(), F.col("customer_name"))).alias("customers"),
        F.count_distinct("bank").alias("banks"),
    )


def dashboard_top_customers(tx: DataFrame, k: int = 5) -> DataFrame:
    """The k known customers with the most revenue over all time."""
    per = (tx.where(known_name()).groupBy("customer_name")
           .agg(total("amount").alias("revenue"), F.count(F.lit(1)).alias("payments")))
    top = _rank_top(per, k, [F.desc("revenue"), F.asc("customer_name")])
    return top.select("rank", "customer_name", "revenue", "payments")


def customer_summary(tx: DataFrame, bank: str | None = None, file_source: str | None = None) -> DataFrame:
    """Per (name, e-mail) of known customers: count, total, mean, first and last payment."""
    rows = tx.where(known_name())
    if bank is not None:
        rows = rows.where(F.col("bank") == bank)
    if file_source is not None:
        rows = rows.where(F.col("file_source") == file_source)
    return (rows.groupBy("customer_name", "customer_email")
            .agg(F.count(F.lit(1)).alias("payments"), total("amount").alias("total"),
                 F.min("date").alias("first_date"), F.max("date").alias("last_date"))
            .select("customer_name", "customer_email", "payments", "total",
                    ratio(F.col("total"), F.col("payments")).alias("mean_amount"),
                    "first_date", "last_date"))


def customer_transactions(tx: DataFrame, identifier: str, channel: str | None = None,
                          bank: str | None = None, customer_bank: str | None = None) -> DataFrame:
    """One customer's payments by e-mail or name, newest first, numbered from 1."""
    rows = tx.where((F.col("customer_email") == identifier) | (F.col("customer_name") == identifier))
    for col, value in (("channel", channel), ("bank", bank), ("customer_bank", customer_bank)):
        if value is not None:
            rows = rows.where(F.col(col) == value)
    # One customer's rows: a customer may be hot, so number them with range partitions.
    shown = ["date", "amount", "reference", "description", "bank", "customer_bank", "channel", "card_type", "file_source"]
    numbered = with_positions(rows.select("id", *shown), [("date", False), ("id", True)], "position")
    return numbered.select("id", F.col("position").cast("int").alias("position"), *shown)


def customer_payment_summary(tx: DataFrame, identifier: str, channel: str | None = None,
                             bank: str | None = None, customer_bank: str | None = None) -> DataFrame:
    """Count, total and mean of one customer's payments; zeros when none match."""
    rows = tx.where((F.col("customer_email") == identifier) | (F.col("customer_name") == identifier))
    for col, value in (("channel", channel), ("bank", bank), ("customer_bank", customer_bank)):
        if value is not None:
            rows = rows.where(F.col(col) == value)
    return rows.agg(
        F.count(F.lit(1)).alias("payments"),
        F.coalesce(total("amount"), F.lit(0).cast(TOTAL)).alias("total"),
    ).select(F.lit(identifier).alias("identifier"), "payments", "total",
             F.coalesce(ratio(F.col("total"), F.col("payments")), F.lit(0.0)).alias("mean_amount"))


def _like_pattern(q: str) -> str:
    """``%q%`` where ``%`` and ``_`` in q stay wildcards and the escape is literal."""
    return "%" + q.replace("\\", "\\\\") + "%"


def ledger_search(tx: DataFrame, q: str, limit: int = 100) -> DataFrame:
    """The newest ``limit`` payments whose name, e-mail, reference or narration match q."""
    q = (q or "").strip()
    pattern = _like_pattern(q)
    fields = ["customer_name", "customer_email", "reference", "description"]
    hit = None
    for f in fields:
        cond = F.col(f).ilike(pattern)
        hit = cond if hit is None else (hit | cond)
    rows = tx.where(F.lit(bool(q)) & F.coalesce(hit, F.lit(False)))
    top = _rank_top(rows, limit, [F.desc("date"), F.asc("id")], "position")
    return top.select("id", "position", "date", "amount", "customer_name", "customer_email",
                      "reference", "description")


def recent_transactions(tx: DataFrame, k: int | None = None) -> DataFrame:
    """The ledger newest first (date descending, id ascending), all rows or the first k."""
    order = [F.desc("date"), F.asc("id")]
    tx = tx.select("id", "date", "amount", "customer_name", "bank", "channel")
    if k is None:
        numbered = with_positions(tx, [("date", False), ("id", True)], "position")
    else:
        top = tx.orderBy(*order).limit(k)
        numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    return numbered.select("id", F.col("position").cast("bigint").alias("position"), "date",
                           "amount", "customer_name", "bank", "channel")


# ---------------------------------------------------------------- revenue reports

def daily_revenue(tx: DataFrame, as_of=DEFAULT_AS_OF, days: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    return (trailing_window(tx, as_of, days)
            .groupBy(F.to_date("date").alias("day"))
            .agg(total("amount").alias("revenue"), F.count(F.lit(1)).alias("payments")))


def revenue_totals(tx: DataFrame, as_of=DEFAULT_AS_OF, days: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    return (trailing_window(tx, as_of, days)
            .agg(F.coalesce(total("amount"), F.lit(0).cast(TOTAL)).alias("revenue"),
                 F.count(F.lit(1)).alias("payments"))
            .withColumn("mean_amount", F.coalesce(ratio(F.col("revenue"), F.col("payments")), F.lit(0.0))))


def revenue_by_bank(tx: DataFrame) -> DataFrame:
    return tx.groupBy("bank").agg(total("amount").alias("revenue"), F.count(F.lit(1)).alias("payments"))


def revenue_by_channel(tx: DataFrame) -> DataFrame:
    return (tx.where(F.col("channel").isNotNull() & (F.col("channel") != ""))
            .groupBy("channel").agg(total("amount").alias("revenue"), F.count(F.lit(1)).alias("payments")))


def revenue_by_customer_bank(tx: DataFrame) -> DataFrame:
    return (tx.where(F.col("customer_bank").isNotNull() & (F.col("customer_bank") != ""))
            .groupBy("customer_bank")
            .agg(total("amount").alias("revenue"), F.count(F.lit(1)).alias("payments")))


def top_payer_banks(tx: DataFrame, k: int = 10) -> DataFrame:
    return _rank_top(revenue_by_customer_bank(tx), k, [F.desc("revenue"), F.asc("customer_bank")]).select(
        "rank", "customer_bank", "revenue", "payments")


def file_inventory(tx: DataFrame) -> DataFrame:
    return (tx.groupBy("file_source", "bank")
            .agg(F.count(F.lit(1)).alias("payments"), total("amount").alias("total"),
                 F.min("date").alias("first_date"), F.max("date").alias("last_date")))


def facets(tx: DataFrame, identifier: str | None = None) -> DataFrame:
    """Distinct filter values: banks and files overall, one customer's processors and payer banks."""
    banks = tx.where(F.col("bank").isNotNull() & (F.col("bank") != "")).select(
        F.lit("bank").alias("facet"), F.col("bank").alias("value"))
    files = tx.where(F.col("file_source").isNotNull()).select(
        F.lit("file").alias("facet"), F.col("file_source").alias("value"))
    parts = [banks, files]
    if identifier is not None:
        mine = tx.where((F.col("customer_email") == identifier) | (F.col("customer_name") == identifier))
        for facet, col in (("customer_processor", "bank"), ("customer_payer_bank", "customer_bank")):
            parts.append(mine.where(F.col(col).isNotNull() & ~F.col(col).isin("", "-"))
                         .select(F.lit(facet).alias("facet"), F.col(col).alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


# ---------------------------------------------------------------- periodic reports

def period_transactions(tx: DataFrame, kind: str = "month", year: int | None = None,
                        n: int | None = None) -> DataFrame:
    return in_period(tx, kind, year, n).select("id", "date", "customer_name", "amount", "bank", "channel")


def period_summary(tx: DataFrame, kind: str = "month", year: int | None = None,
                   n: int | None = None) -> DataFrame:
    """Revenue, payments, customers (NULL counts as one), mean payment and ARPU of a period."""
    lo, _ = period_range(kind, year, n)
    rows = in_period(tx, kind, year, n)
    agg = rows.agg(
        total("amount").alias("revenue"),
        F.count(F.lit(1)).alias("payments"),
        (F.count_distinct("customer_name")
         + F.max(F.when(F.col("customer_name").isNull(), 1).otherwise(0))).cast("bigint").alias("customers"),
    )
    return (agg.where(F.col("payments") > 0)
            .select(F.lit(kind).alias("kind"), F.lit(lo).cast("date").alias("period_start"),
                    "revenue", "payments", "customers",
                    ratio(F.col("revenue"), F.col("payments")).alias("mean_amount"),
                    ratio(F.col("revenue"), F.col("customers")).alias("arpu")))


def period_breakdown(tx: DataFrame, kind: str = "month", year: int | None = None,
                     n: int | None = None) -> DataFrame:
    """A month split by bank and by channel; a quarter or year split by calendar month."""
    rows = in_period(tx, kind, year, n)

    def by(dimension: str, value):
        return (rows.groupBy(F.lit(dimension).alias("dimension"), value.alias("value"))
                .agg(total("amount").alias("revenue"), F.count(F.lit(1)).alias("payments")))

    if kind == "month":
        unknown = lambda c: F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit("Unknown")).otherwise(F.col(c))
        return by("bank", unknown("bank")).unionByName(by("channel", unknown("channel")))
    return by("month", year_month("date"))


def period_top_customers(tx: DataFrame, kind: str = "month", year: int | None = None,
                         n: int | None = None, k: int = 10) -> DataFrame:
    rows = in_period(tx, kind, year, n)
    name = F.when(F.col("customer_name").isNull() | (F.col("customer_name") == ""),
                  F.lit("Unknown")).otherwise(F.col("customer_name"))
    per = rows.groupBy(name.alias("customer_name")).agg(total("amount").alias("revenue"))
    return _rank_top(per, k, [F.desc("revenue"), F.asc("customer_name")]).select(
        "rank", "customer_name", "revenue")


# ---------------------------------------------------------------- KPI board

def activity_kpis(tx: DataFrame, as_of=DEFAULT_AS_OF, days: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """Revenue and payments in total and per active day, overall (month NULL) and per month."""
    daily = (trailing_window(tx, as_of, days)
             .groupBy(F.to_date("date").alias("day"))
             .agg(F.sum("amount").alias("rev"), F.count(F.lit(1)).alias("n")))
    # One pass over the daily rows gives both the overall row and the monthly rows.
    rolled = (daily.rollup(year_month("day").alias("month"))
              .agg(F.sum("rev").cast(TOTAL).alias("revenue"),
                   F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("payments"),
                   F.count("day").alias("active_days"),
                   F.grouping_id().alias("_overall")))
    rolled = rolled.where((F.col("_overall") == 1) | F.col("month").isNotNull())
    return rolled.select(F.when(F.col("_overall") == 0, F.col("month")).alias("month"),
                         "revenue", "payments",
                         ratio(F.col("revenue"), F.col("active_days")).alias("revenue_per_day"),
                         ratio(F.col("payments"), F.col("active_days")).alias("payments_per_day"))


def _window_start(as_of, days: int | None) -> dt.datetime | None:
    if days is None or days <= 0:
        return None
    base = as_of if isinstance(as_of, dt.datetime) else dt.datetime.fromisoformat(str(as_of))
    return base - dt.timedelta(days=days)


def customer_kpis(tx: DataFrame, as_of=DEFAULT_AS_OF, days: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """Distinct, new and first-time customers, ARPU and 30-day retention in the window.

    ``new_customers`` counts customers whose first payment inside the window falls in the
    window, which is all of them; ``first_time_customers`` looks at the whole ledger.
    """
    window = trailing_window(tx, as_of, days)
    start = _window_start(as_of, days)
    named = F.col("customer_name").isNotNull()
    per = window.where(named).groupBy("customer_name").agg(F.max("date").alias("last_date"))
    if start is not None:
        earlier = (tx.where(named & (F.col("date") < ts_lit(start)))
                   .select("customer_name").distinct())
        per = per.join(earlier.withColumn("_seen", F.lit(True)), "customer_name", "left")
    else:
        per = per.withColumn("_seen", F.lit(None).cast("boolean"))
    latest = window.agg(F.max("date")).scalar()
    revenue = window.agg(F.sum("amount")).scalar()
    out = per.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("_seen").isNull()).alias("first_time"),
        F.count_if(F.col("last_date") >= latest - F.expr("INTERVAL 30 DAYS")).alias("kept"),
    ).withColumn("revenue", revenue)
    return out.select(
        F.col("customers").cast("bigint").alias("customers"),
        F.col("customers").cast("bigint").alias("new_customers"),
        F.col("first_time").cast("bigint").alias("first_time_customers"),
        F.coalesce(ratio(F.col("revenue"), F.col("customers")), F.lit(0.0)).alias("arpu"),
        F.coalesce(ratio(F.col("kept") * 100, F.col("customers")), F.lit(0.0)).alias("retention"),
    )


def performance_by(tx: DataFrame, dim: str, as_of=DEFAULT_AS_OF, days: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """Revenue, count, mean and share per non-blank value of ``dim``; the share's base is
    every window row, blank ones included."""
    window = trailing_window(tx, as_of, days)
    per = window.groupBy(dim).agg(total("amount").alias("revenue"), F.count(F.lit(1)).alias("payments"))
    all_rev = F.sum("revenue").over(Window.partitionBy())
    return (per.withColumn("_all", all_rev)
            .where(F.col(dim).isNotNull() & (F.col(dim) != ""))
            .select(dim, "revenue", "payments",
                    ratio(F.col("revenue"), F.col("payments")).alias("mean_amount"),
                    (ratio(F.col("revenue"), F.col("_all")) * 100).alias("share")))


def weekday_profile(tx: DataFrame, as_of=DEFAULT_AS_OF, days: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    return (trailing_window(tx, as_of, days)
            .groupBy(F.date_format("date", "EEEE").alias("weekday"))
            .agg(total("amount").alias("revenue"), F.count(F.lit(1)).alias("payments"))
            .withColumn("mean_amount", ratio(F.col("revenue"), F.col("payments"))))


def top_customers_by_count(tx: DataFrame, as_of=DEFAULT_AS_OF, days: int = DEFAULT_WINDOW_DAYS,
                           k: int = 10) -> DataFrame:
    """The k customers with most revenue in the window, re-ranked by payment count."""
    per = (trailing_window(tx, as_of, days).where(F.col("customer_name").isNotNull())
           .groupBy("customer_name")
           .agg(F.count(F.lit(1)).alias("payments"), total("amount").alias("revenue")))
    top = per.orderBy(F.desc("revenue"), F.asc("customer_name")).limit(k)
    order = [F.desc("payments"), F.desc("revenue"), F.asc("customer_name")]
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "customer_name", "payments", "revenue")


def latest_growth(tx: DataFrame, metric: str = "revenue", as_of=DEFAULT_AS_OF,
                  days: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """% change of revenue or count between the last two months with payments."""
    value = F.sum("amount").cast("double") if metric == "revenue" else F.count(F.lit(1)).cast("double")
    monthly = trailing_window(tx, as_of, days).groupBy(year_month("date").alias("month")).agg(value.alias("v"))
    last_two = monthly.orderBy(F.desc("month")).limit(2)
    agg = last_two.agg(
        F.max("month").alias("last_month"),
        F.count(F.lit(1)).alias("_n"),
        F.max_by("v", "month").alias("_last"),
        F.min_by("month", "month").alias("_prev_month"),
        F.min_by("v", "month").alias("_prev"),
    )
    growth = F.when((F.col("_n") < 2) | (F.col("_prev") == 0), F.lit(0.0)).otherwise(
        (F.col("_last") - F.col("_prev")) * 100.0 / F.col("_prev"))
    return agg.select(F.lit(metric).alias("metric"), "last_month",
                      F.when(F.col("_n") >= 2, F.col("_prev_month")).alias("previous_month"),
                      F.coalesce(growth, F.lit(0.0)).alias("growth"))
