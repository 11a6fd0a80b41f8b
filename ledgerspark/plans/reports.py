"""Dashboard and report jobs over the ``payments`` ledger, with their SQL statements.

Defaults: trailing windows end at 2025-10-01 00:00 and cover 30 days (from
2025-09-01); periodic reports cover the month holding 2025-09-30.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.common import known_name
from ..operators import reports
from ..sources.tables import read_ledger

SEARCH_TEXT = "renewal"


def _tx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_ledger(spark, tables_dir)


def busiest_customer(tx: DataFrame) -> str | None:
    """The known customer with the most payments (name ascending on ties).

    Jobs that look at one customer use it when no identifier is given.
    """
    row = (tx.where(known_name() & (F.trim("customer_name") != ""))
           .groupBy("customer_name").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), F.asc("customer_name")).select("customer_name").first())
    return row[0] if row else None


# Shared SQL fragments: the 30-day window and the busiest known customer.
_WINDOW = "date >= TIMESTAMP '2025-09-01 00:00:00'"
_PERIOD = "date >= TIMESTAMP '2025-09-01 00:00:00' AND date < TIMESTAMP '2025-10-01 00:00:00'"
_BUSIEST = """ident AS (
  SELECT customer_name AS identifier FROM payments
  WHERE customer_name IS NOT NULL AND customer_name <> 'Unknown Customer' AND trim(customer_name) <> ''
  GROUP BY customer_name ORDER BY count(*) DESC, customer_name LIMIT 1)"""


def ledger_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.ledger_stats(_tx(spark, tables_dir))


LEDGER_STATS_SQL = """
SELECT count(*)::BIGINT AS payments, coalesce(sum(amount), 0)::DECIMAL(38,2) AS total,
  count(DISTINCT CASE WHEN customer_name <> 'Unknown Customer' THEN customer_name END)::BIGINT AS customers,
  count(DISTINCT bank)::BIGINT AS banks
FROM payments
"""


def dashboard_top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.dashboard_top_customers(_tx(spark, tables_dir))


DASHBOARD_TOP_CUSTOMERS_SQL = """
SELECT (row_number() OVER (ORDER BY revenue DESC, customer_name))::INT AS rank, customer_name, revenue, payments
FROM (SELECT customer_name, sum(amount)::DECIMAL(38,2) AS revenue, count(*)::BIGINT AS payments
      FROM payments WHERE customer_name IS NOT NULL AND customer_name <> 'Unknown Customer'
      GROUP BY customer_name)
ORDER BY rank LIMIT 5
"""


def customer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customer_summary(_tx(spark, tables_dir))


CUSTOMER_SUMMARY_SQL = """
SELECT customer_name, customer_email, count(*)::BIGINT AS payments, sum(amount)::DECIMAL(38,2) AS total,
  sum(amount)::DOUBLE / count(*) AS mean_amount, min(date) AS first_date, max(date) AS last_date
FROM payments WHERE customer_name IS NOT NULL AND customer_name <> 'Unknown Customer'
GROUP BY customer_name, customer_email
"""


def customer_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    tx = _tx(spark, tables_dir)
    return reports.customer_transactions(tx, busiest_customer(tx) or "")


CUSTOMER_TRANSACTIONS_SQL = f"""
WITH {_BUSIEST}
SELECT id, (row_number() OVER (ORDER BY date DESC, id))::INT AS position, date, amount, reference,
  description, bank, customer_bank, channel, card_type, file_source
FROM payments, ident WHERE customer_email = identifier OR customer_name = identifier
"""


def customer_payment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    tx = _tx(spark, tables_dir)
    return reports.customer_payment_summary(tx, busiest_customer(tx) or "")


CUSTOMER_PAYMENT_SUMMARY_SQL = f"""
WITH {_BUSIEST}
SELECT identifier, count(amount)::BIGINT AS payments, coalesce(sum(amount), 0)::DECIMAL(38,2) AS total,
  coalesce(sum(amount)::DOUBLE / nullif(count(amount), 0), 0.0) AS mean_amount
FROM ident LEFT JOIN payments ON customer_email = identifier OR customer_name = identifier
GROUP BY identifier
"""


def ledger_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.ledger_search(_tx(spark, tables_dir), SEARCH_TEXT)


LEDGER_SEARCH_SQL = """
SELECT id, position, date, amount, customer_name, customer_email, reference, description FROM (
  SELECT *, (row_number() OVER (ORDER BY date DESC, id))::INT AS position FROM payments
  WHERE customer_name ILIKE '%renewal%' OR customer_email ILIKE '%renewal%'
     OR reference ILIKE '%renewal%' OR description ILIKE '%renewal%')
WHERE position <= 100
"""


def recent_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.recent_transactions(_tx(spark, tables_dir))


RECENT_TRANSACTIONS_SQL = """
SELECT id, (row_number() OVER (ORDER BY date DESC, id))::BIGINT AS position, date, amount,
  customer_name, bank, channel
FROM payments
"""


def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_revenue(_tx(spark, tables_dir))


DAILY_REVENUE_SQL = f"""
SELECT CAST(date AS DATE) AS day, sum(amount)::DECIMAL(38,2) AS revenue, count(*)::BIGINT AS payments
FROM payments WHERE {_WINDOW} GROUP BY CAST(date AS DATE)
"""


def revenue_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.revenue_totals(_tx(spark, tables_dir))


REVENUE_TOTALS_SQL = f"""
SELECT coalesce(sum(amount), 0)::DECIMAL(38,2) AS revenue, count(*)::BIGINT AS payments,
  coalesce(sum(amount)::DOUBLE / nullif(count(*), 0), 0.0) AS mean_amount
FROM payments WHERE {_WINDOW}
"""


def revenue_by_bank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.revenue_by_bank(_tx(spark, tables_dir))


REVENUE_BY_BANK_SQL = """
SELECT bank, sum(amount)::DECIMAL(38,2) AS revenue, count(*)::BIGINT AS payments FROM payments GROUP BY bank
"""


def revenue_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.revenue_by_channel(_tx(spark, tables_dir))


REVENUE_BY_CHANNEL_SQL = """
SELECT channel, sum(amount)::DECIMAL(38,2) AS revenue, count(*)::BIGINT AS payments FROM payments
WHERE channel IS NOT NULL AND channel <> '' GROUP BY channel
"""


def revenue_by_customer_bank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.revenue_by_customer_bank(read_ledger(spark, tables_dir))


REVENUE_BY_CUSTOMER_BANK_SQL = """
SELECT customer_bank, sum(amount)::DECIMAL(38,2) AS revenue, count(*)::BIGINT AS payments
FROM payments WHERE customer_bank <> '' GROUP BY customer_bank
"""


def top_payer_banks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_payer_banks(_tx(spark, tables_dir))


TOP_PAYER_BANKS_SQL = """
SELECT (row_number() OVER (ORDER BY revenue DESC, customer_bank))::INT AS rank, customer_bank, revenue, payments
FROM (SELECT customer_bank, sum(amount)::DECIMAL(38,2) AS revenue, count(*)::BIGINT AS payments FROM payments
      WHERE customer_bank IS NOT NULL AND customer_bank <> '' GROUP BY customer_bank)
ORDER BY rank LIMIT 10
"""


def file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.file_inventory(_tx(spark, tables_dir))


FILE_INVENTORY_SQL = """
SELECT file_source, bank, count(*)::BIGINT AS payments, sum(amount)::DECIMAL(38,2) AS total,
  min(date) AS first_date, max(date) AS last_date
FROM payments GROUP BY file_source, bank
"""


def facets(spark: SparkSession, tables_dir: str) -> DataFrame:
    tx = _tx(spark, tables_dir)
    return reports.facets(tx, busiest_customer(tx))


FACETS_SQL = f"""
WITH {_BUSIEST}
SELECT 'bank' AS facet, bank AS value FROM payments WHERE bank IS NOT NULL AND bank <> ''
UNION
SELECT 'file', file_source FROM payments WHERE file_source IS NOT NULL
UNION
SELECT 'customer_processor', bank FROM payments, ident
WHERE (customer_email = identifier OR customer_name = identifier) AND bank IS NOT NULL AND bank NOT IN ('', '-')
UNION
SELECT 'customer_payer_bank', customer_bank FROM payments, ident
WHERE (customer_email = identifier OR customer_name = identifier)
  AND customer_bank IS NOT NULL AND customer_bank NOT IN ('', '-')
"""


def period_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.period_transactions(_tx(spark, tables_dir))


PERIOD_TRANSACTIONS_SQL = f"""
SELECT id, date, customer_name, amount, bank, channel FROM payments WHERE {_PERIOD}
"""


def period_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.period_summary(_tx(spark, tables_dir))


PERIOD_SUMMARY_SQL = f"""
SELECT 'month' AS kind, DATE '2025-09-01' AS period_start, sum(amount)::DECIMAL(38,2) AS revenue,
  count(*)::BIGINT AS payments, customers,
  sum(amount)::DOUBLE / count(*) AS mean_amount, sum(amount)::DOUBLE / customers AS arpu
FROM (SELECT *, (SELECT (count(DISTINCT customer_name) + max(CASE WHEN customer_name IS NULL THEN 1 ELSE 0 END))::BIGINT
                 FROM payments WHERE {_PERIOD}) AS customers
      FROM payments WHERE {_PERIOD})
GROUP BY customers HAVING count(*) > 0
"""


def period_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.period_breakdown(_tx(spark, tables_dir))


PERIOD_BREAKDOWN_SQL = f"""
SELECT 'bank' AS dimension, CASE WHEN bank IS NULL OR bank = '' THEN 'Unknown' ELSE bank END AS value,
  sum(amount)::DECIMAL(38,2) AS revenue, count(*)::BIGINT AS payments
FROM payments WHERE {_PERIOD} GROUP BY 2
UNION ALL
SELECT 'channel', CASE WHEN channel IS NULL OR channel = '' THEN 'Unknown' ELSE channel END,
  sum(amount)::DECIMAL(38,2), count(*)::BIGINT
FROM payments WHERE {_PERIOD} GROUP BY 2
"""


def period_top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.period_top_customers(_tx(spark, tables_dir))


PERIOD_TOP_CUSTOMERS_SQL = f"""
SELECT (row_number() OVER (ORDER BY revenue DESC, customer_name))::INT AS rank, customer_name, revenue
FROM (SELECT CASE WHEN customer_name IS NULL OR customer_name = '' THEN 'Unknown' ELSE customer_name END AS customer_name,
             sum(amount)::DECIMAL(38,2) AS revenue
      FROM payments WHERE {_PERIOD} GROUP BY 1)
ORDER BY rank LIMIT 10
"""


def activity_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.activity_kpis(_tx(spark, tables_dir))


ACTIVITY_KPIS_SQL = f"""
WITH daily AS (SELECT CAST(date AS DATE) AS d, sum(amount) AS rev, count(*) AS n
               FROM payments WHERE {_WINDOW} GROUP BY 1)
SELECT NULL::VARCHAR AS month, sum(rev)::DECIMAL(38,2) AS revenue, coalesce(sum(n), 0)::BIGINT AS payments,
  sum(rev)::DOUBLE / count(*) AS revenue_per_day, sum(n)::DOUBLE / count(*) AS payments_per_day FROM daily
UNION ALL
SELECT strftime(d, '%Y-%m'), sum(rev)::DECIMAL(38,2), sum(n)::BIGINT, sum(rev)::DOUBLE / count(*),
  sum(n)::DOUBLE / count(*) FROM daily GROUP BY 1
"""


def customer_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customer_kpis(_tx(spark, tables_dir))


CUSTOMER_KPIS_SQL = f"""
WITH w AS (SELECT * FROM payments WHERE {_WINDOW}),
per AS (SELECT customer_name, max(date) AS last_date FROM w WHERE customer_name IS NOT NULL GROUP BY 1),
earlier AS (SELECT DISTINCT customer_name FROM payments
            WHERE customer_name IS NOT NULL AND date < TIMESTAMP '2025-09-01 00:00:00')
SELECT count(*)::BIGINT AS customers, count(*)::BIGINT AS new_customers,
  count(*) FILTER (WHERE customer_name NOT IN (SELECT customer_name FROM earlier))::BIGINT AS first_time_customers,
  coalesce((SELECT sum(amount) FROM w)::DOUBLE / nullif(count(*), 0), 0.0) AS arpu,
  coalesce(100.0 * count(*) FILTER (WHERE last_date >= (SELECT max(date) FROM w) - INTERVAL 30 DAY)
           / nullif(count(*), 0), 0.0) AS retention
FROM per
"""


def channel_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.performance_by(_tx(spark, tables_dir), "channel")


def bank_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.performance_by(_tx(spark, tables_dir), "bank")


def _performance_sql(dim: str) -> str:
    return f"""
WITH w AS (SELECT * FROM payments WHERE {_WINDOW})
SELECT {dim}, sum(amount)::DECIMAL(38,2) AS revenue, count(*)::BIGINT AS payments,
  sum(amount)::DOUBLE / count(*) AS mean_amount,
  100.0 * sum(amount)::DOUBLE / (SELECT sum(amount) FROM w)::DOUBLE AS share
FROM w WHERE {dim} IS NOT NULL AND {dim} <> '' GROUP BY {dim}
"""


CHANNEL_PERFORMANCE_SQL = _performance_sql("channel")
BANK_PERFORMANCE_SQL = _performance_sql("bank")


def weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekday_profile(_tx(spark, tables_dir))


WEEKDAY_PROFILE_SQL = f"""
SELECT strftime(date, '%A') AS weekday, sum(amount)::DECIMAL(38,2) AS revenue, count(*)::BIGINT AS payments,
  sum(amount)::DOUBLE / count(*) AS mean_amount
FROM payments WHERE {_WINDOW} GROUP BY 1
"""


def top_customers_by_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_customers_by_count(_tx(spark, tables_dir))


TOP_CUSTOMERS_BY_COUNT_SQL = f"""
WITH per AS (SELECT customer_name, count(*) AS payments, sum(amount) AS revenue FROM payments
             WHERE {_WINDOW} AND customer_name IS NOT NULL GROUP BY 1),
top AS (SELECT * FROM per ORDER BY revenue DESC, customer_name LIMIT 10)
SELECT (row_number() OVER (ORDER BY payments DESC, revenue DESC, customer_name))::INT AS rank, customer_name,
  payments::BIGINT AS payments, revenue::DECIMAL(38,2) AS revenue
FROM top
"""


def latest_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.latest_growth(_tx(spark, tables_dir), "revenue")


LATEST_GROWTH_SQL = f"""
WITH m AS (SELECT strftime(date, '%Y-%m') AS month, sum(amount)::DOUBLE AS v FROM payments WHERE {_WINDOW} GROUP BY 1),
r AS (SELECT month, v, row_number() OVER (ORDER BY month DESC) AS i FROM m),
l AS (SELECT (SELECT month FROM r WHERE i = 1) AS last_month, (SELECT month FROM r WHERE i = 2) AS previous_month,
             (SELECT v FROM r WHERE i = 1) AS lv, (SELECT v FROM r WHERE i = 2) AS pv)
SELECT 'revenue' AS metric, last_month, previous_month,
  CASE WHEN pv IS NULL OR pv = 0 THEN 0.0 ELSE 100.0 * (lv - pv) / pv END AS growth
FROM l
"""
