"""Customer analytics jobs over the ``payments`` ledger, with their SQL statements.

``as_of`` defaults to 2025-10-01, the day after the last loaded payment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import customers, identities
from ..operators.ingest import judge_uploads
from ..session import staged
from ..sources.tables import LEDGER_COLUMNS, read_ledger, read_table


def _metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_metrics(read_ledger(spark, tables_dir))


# Per-customer metrics as a reusable SQL block.
_METRICS = """metrics AS (
  SELECT customer_name, sum(amount)::DECIMAL(38,2) AS total, count(*)::BIGINT AS payments,
    sum(amount)::DOUBLE / count(*) AS mean_amount,
    min(CAST(date AS DATE)) AS first_day, max(CAST(date AS DATE)) AS last_day,
    (max(CAST(date AS DATE)) - min(CAST(date AS DATE)) + 1)::INT AS days_active,
    count(*)::DOUBLE / (max(CAST(date AS DATE)) - min(CAST(date AS DATE)) + 1) * 30 AS frequency,
    (DATE '2025-10-01' - max(CAST(date AS DATE)))::INT AS recency,
    sum(amount)::DOUBLE / 30 AS clv
  FROM payments WHERE customer_name IS NOT NULL AND trim(customer_name) <> ''
  GROUP BY customer_name)"""

_SEGMENT = """CASE
    WHEN clv > 1000000 AND frequency > 4 AND recency < 30 THEN 'Champions'
    WHEN clv > 500000 AND frequency > 2 AND recency < 60 THEN 'Loyal Customers'
    WHEN clv > 200000 AND frequency > 1 AND recency < 90 THEN 'Potential Loyalists'
    WHEN clv > 100000 AND frequency > 1 THEN 'New Customers'
    WHEN recency > 180 THEN 'At Risk'
    WHEN clv < 50000 AND frequency < 1 THEN 'Need Attention'
    ELSE 'Regular' END"""


def customer_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _metrics(spark, tables_dir)


CUSTOMER_METRICS_SQL = f"WITH {_METRICS} SELECT * FROM metrics"


def rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.rfm_scores(_metrics(spark, tables_dir))


RFM_SCORES_SQL = f"""
WITH {_METRICS},
s AS (SELECT customer_name,
        least(greatest(6 - floor(recency / 30.0), 1), 5)::INT AS r,
        least(greatest(floor(frequency / 2.0), 1), 5)::INT AS f,
        least(greatest(floor(total / 100000), 1), 5)::INT AS m FROM metrics)
SELECT customer_name, r, f, m, (100 * r + 10 * f + m)::INT AS rfm FROM s
"""


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_segments(_metrics(spark, tables_dir))


CUSTOMER_SEGMENTS_SQL = f"""
WITH {_METRICS}
SELECT customer_name, {_SEGMENT} AS segment, clv, frequency, recency FROM metrics
"""


def segment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.segment_summary(_metrics(spark, tables_dir))


SEGMENT_SUMMARY_SQL = f"""
WITH {_METRICS},
seg AS (SELECT *, {_SEGMENT} AS segment FROM metrics)
SELECT segment, count(*)::BIGINT AS customers, sum(total)::DECIMAL(38,2) AS revenue,
  sum(payments)::BIGINT AS payments, avg(clv) AS mean_clv, avg(frequency) AS mean_frequency,
  100.0 * sum(total)::DOUBLE / (SELECT sum(total) FROM metrics)::DOUBLE AS revenue_share
FROM seg GROUP BY segment
"""


def arpu_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.arpu_distribution(_metrics(spark, tables_dir))


ARPU_DISTRIBUTION_SQL = f"""
WITH {_METRICS}
SELECT count(*)::BIGINT AS customers, sum(total)::DECIMAL(38,2) AS revenue,
  sum(total)::DOUBLE / count(*) AS arpu, sum(payments)::DOUBLE / count(*) AS payments_per_customer,
  min(total)::DOUBLE AS min, quantile_cont(total::DOUBLE, 0.25) AS q1, quantile_cont(total::DOUBLE, 0.5) AS median,
  quantile_cont(total::DOUBLE, 0.75) AS q3, max(total)::DOUBLE AS max
FROM metrics
"""


def payment_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.payment_consistency(read_ledger(spark, tables_dir))


PAYMENT_CONSISTENCY_SQL = """
WITH rows AS (SELECT * FROM payments WHERE customer_name IS NOT NULL AND trim(customer_name) <> ''),
m AS (SELECT customer_name, strftime(date, '%Y-%m') AS month, count(*) AS n FROM rows GROUP BY 1, 2),
mc AS (SELECT customer_name, stddev_samp(n) AS sd_n, avg(n) AS mean_n FROM m GROUP BY 1),
a AS (SELECT customer_name, count(*) AS payments, stddev_samp(amount::DOUBLE) AS sd_a, avg(amount::DOUBLE) AS mean_a
      FROM rows GROUP BY 1)
SELECT customer_name,
  CASE WHEN payments < 2 THEN 0.0 ELSE coalesce(sd_n / nullif(mean_n, 0), 0.0) END AS monthly_cv,
  CASE WHEN payments < 2 THEN 0.0 ELSE coalesce(sd_a / nullif(mean_a, 0), 0.0) END AS amount_cv
FROM a JOIN mc USING (customer_name)
"""


def bank_preferences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.bank_preferences(read_ledger(spark, tables_dir))


BANK_PREFERENCES_SQL = """
WITH rows AS (SELECT * FROM payments WHERE customer_name IS NOT NULL AND trim(customer_name) <> ''),
b AS (SELECT customer_name, bank, count(*)::BIGINT AS n FROM rows GROUP BY 1, 2)
SELECT customer_name,
  coalesce(map_from_entries(list({'k': bank, 'v': n}) FILTER (WHERE bank IS NOT NULL)), MAP {}) AS banks,
  coalesce(arg_min(bank, (-n, bank)) FILTER (WHERE bank IS NOT NULL), 'Unknown') AS top_bank
FROM b GROUP BY customer_name
"""


def preferred_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.preferred_days(read_ledger(spark, tables_dir))


PREFERRED_DAYS_SQL = """
WITH rows AS (SELECT * FROM payments WHERE customer_name IS NOT NULL AND trim(customer_name) <> ''),
d AS (SELECT customer_name, strftime(date, '%A') AS day, count(*) AS n FROM rows GROUP BY 1, 2)
SELECT customer_name,
  CASE WHEN sum(n) < 2 THEN []::VARCHAR[] ELSE list(day ORDER BY n DESC, day)[1:3] END AS days
FROM d GROUP BY customer_name
"""


def customer_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_trend(read_ledger(spark, tables_dir))


CUSTOMER_TREND_SQL = """
WITH rows AS (SELECT * FROM payments WHERE customer_name IS NOT NULL AND trim(customer_name) <> ''),
m AS (SELECT customer_name, strftime(date, '%Y-%m') AS month, sum(amount)::DOUBLE AS rev, count(*) AS n
      FROM rows GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_name ORDER BY month) AS i,
             count(*) OVER (PARTITION BY customer_name) AS months,
             sum(n) OVER (PARTITION BY customer_name) AS payments FROM m),
g AS (SELECT customer_name, any_value(months) AS months, any_value(payments) AS payments,
             avg(rev) FILTER (WHERE i <= floor(months / 2)) AS a, avg(rev) FILTER (WHERE i > floor(months / 2)) AS b
      FROM r GROUP BY customer_name)
SELECT customer_name, months::INT AS months,
  CASE WHEN payments >= 3 AND months >= 2 AND b > 1.1 * a THEN 'growing'
       WHEN payments >= 3 AND months >= 2 AND b < 0.9 * a THEN 'declining'
       ELSE 'stable' END AS trend
FROM g
"""


def churn_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.churn_status(read_ledger(spark, tables_dir))


_CHURN = """churn AS (
  SELECT customer_name, max(CAST(date AS DATE)) AS last_day,
    (DATE '2025-10-01' - max(CAST(date AS DATE)))::INT AS recency,
    count(*)::BIGINT AS payments, sum(amount)::DECIMAL(38,2) AS revenue
  FROM payments WHERE customer_name IS NOT NULL GROUP BY customer_name)"""

CHURN_STATUS_SQL = f"""
WITH {_CHURN}
SELECT customer_name, last_day, recency,
  CASE WHEN recency <= 30 THEN 'Active' WHEN recency <= 90 THEN 'At Risk'
       WHEN recency <= 180 THEN 'Churned (Recent)' ELSE 'Churned (Long-term)' END AS status,
  payments, revenue
FROM churn
"""


def churn_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.churn_summary(customers.churn_status(read_ledger(spark, tables_dir)))


CHURN_SUMMARY_SQL = f"""
WITH {_CHURN}
SELECT count(*)::BIGINT AS customers,
  count(*) FILTER (WHERE recency <= 30)::BIGINT AS active,
  count(*) FILTER (WHERE recency > 30 AND recency <= 90)::BIGINT AS at_risk,
  count(*) FILTER (WHERE recency > 90 AND recency <= 180)::BIGINT AS churned_recent,
  count(*) FILTER (WHERE recency > 180)::BIGINT AS churned_long,
  100.0 * count(*) FILTER (WHERE recency <= 30) / count(*) AS retention,
  100.0 * count(*) FILTER (WHERE recency > 90) / count(*) AS churn,
  avg(recency) AS mean_recency, quantile_cont(recency::DOUBLE, 0.5) AS median_recency
FROM churn
"""


def customer_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_profiles(read_ledger(spark, tables_dir))


def top_customers_by_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.top_customers_by_metric(_metrics(spark, tables_dir), "clv")


TOP_CUSTOMERS_BY_METRIC_SQL = f"""
WITH {_METRICS}
SELECT (row_number() OVER (ORDER BY clv DESC, customer_name))::INT AS rank, customer_name, clv AS value
FROM metrics ORDER BY rank LIMIT 10
"""


CUSTOMER_PROFILES_SQL = f"""
WITH {_METRICS},
rows AS (SELECT * FROM payments WHERE customer_name IS NOT NULL AND trim(customer_name) <> ''),
m AS (SELECT customer_name, strftime(date, '%Y-%m') AS month, count(*) AS n, sum(amount)::DOUBLE AS rev
      FROM rows GROUP BY 1, 2),
mc AS (SELECT customer_name, stddev_samp(n) AS sd_n, avg(n) AS mean_n FROM m GROUP BY 1),
a AS (SELECT customer_name, count(*) AS pays, stddev_samp(amount::DOUBLE) AS sd_a, avg(amount::DOUBLE) AS mean_a
      FROM rows GROUP BY 1),
b AS (SELECT customer_name, bank, count(*)::BIGINT AS n FROM rows GROUP BY 1, 2),
tb AS (SELECT customer_name, coalesce(arg_min(bank, (-n, bank)) FILTER (WHERE bank IS NOT NULL), 'Unknown') AS top_bank
       FROM b GROUP BY 1),
d AS (SELECT customer_name, strftime(date, '%A') AS day, count(*) AS n FROM rows GROUP BY 1, 2),
pdays AS (SELECT customer_name, CASE WHEN sum(n) < 2 THEN []::VARCHAR[] ELSE list(day ORDER BY n DESC, day)[1:3] END AS days
          FROM d GROUP BY 1),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_name ORDER BY month) AS i,
             count(*) OVER (PARTITION BY customer_name) AS months, sum(n) OVER (PARTITION BY customer_name) AS mpays
      FROM m),
g AS (SELECT customer_name, any_value(months) AS months, any_value(mpays) AS mpays,
             avg(rev) FILTER (WHERE i <= floor(months / 2)) AS ea, avg(rev) FILTER (WHERE i > floor(months / 2)) AS lb
      FROM r GROUP BY 1)
SELECT metrics.customer_name, total, payments, clv, frequency, recency,
  (100 * least(greatest(6 - floor(recency / 30.0), 1), 5) + 10 * least(greatest(floor(frequency / 2.0), 1), 5)
   + least(greatest(floor(total / 100000), 1), 5))::INT AS rfm,
  {_SEGMENT} AS segment,
  CASE WHEN pays < 2 THEN 0.0 ELSE coalesce(sd_n / nullif(mean_n, 0), 0.0) END AS monthly_cv,
  CASE WHEN pays < 2 THEN 0.0 ELSE coalesce(sd_a / nullif(mean_a, 0), 0.0) END AS amount_cv,
  top_bank, days AS preferred_days,
  CASE WHEN mpays >= 3 AND months >= 2 AND lb > 1.1 * ea THEN 'growing'
       WHEN mpays >= 3 AND months >= 2 AND lb < 0.9 * ea THEN 'declining' ELSE 'stable' END AS trend
FROM metrics JOIN a USING (customer_name) JOIN mc USING (customer_name) JOIN tb USING (customer_name)
  JOIN pdays USING (customer_name) JOIN g USING (customer_name)
"""


def customer_detail(spark: SparkSession, tables_dir: str, identifier: str | None = None) -> DataFrame:
    """The customer page of every name and e-mail, or of one."""
    tx = read_ledger(spark, tables_dir)
    return customers.customer_detail(tx, customers.customer_profiles(tx), identifier)


CUSTOMER_DETAIL_SQL = f"""
WITH profiles AS ({CUSTOMER_PROFILES_SQL}),
i AS (SELECT customer_name AS identifier, * FROM payments WHERE customer_name <> ''
      UNION ALL
      SELECT customer_email, * FROM payments WHERE customer_email <> '' AND customer_email IS DISTINCT FROM customer_name),
page AS (SELECT identifier, first(customer_name ORDER BY date DESC, id) AS customer_name, count(*)::BIGINT AS payments,
                sum(amount)::DECIMAL(38,2) AS total,
                coalesce(list_sort(list(DISTINCT bank) FILTER (bank NOT IN ('', '-'))), []) AS processors,
                coalesce(list_sort(list(DISTINCT customer_bank) FILTER (customer_bank NOT IN ('', '-'))), []) AS payer_banks
         FROM i GROUP BY identifier)
SELECT identifier, page.customer_name, CASE WHEN page.payments > 1 THEN 'Active' ELSE 'New' END AS status, page.payments, page.total,
       page.total::DOUBLE / page.payments AS mean_amount, processors, payer_banks, clv, frequency, rfm, segment, monthly_cv,
       amount_cv, top_bank, preferred_days, trend
FROM page LEFT JOIN profiles USING (customer_name)
"""


def customer_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers behind all their names and e-mails, in the ledger and in new gateway uploads.

    Writes the map from each name or e-mail to its customer.
    """
    tx = read_ledger(spark, tables_dir)
    loaded = tx.select(F.col("file_source").alias("file_name")).distinct()
    _, uploaded = judge_uploads(read_table(spark, tables_dir, "uploads"), lambda rows: rows.join(loaded, "file_name", "left_anti"))
    tx = tx.unionByName(uploaded.where("source = 'Paystack'").select(LEDGER_COLUMNS))
    keys = staged(identities.identity_keys(tx), "customer-keys")
    return identities.customer_identities(tx, keys)
