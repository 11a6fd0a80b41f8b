"""Jobs that read the ledger as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import output_dir
from ..sources.tables import read_table, table_path
from ..streaming.revenue import LiveRevenue


def live_revenue(spark: SparkSession, tables_dir: str, files_per_batch: int = 8) -> DataFrame:
    """Monthly revenue per receiving bank after the whole ledger has streamed past."""
    # A pattern as the path lets the stream read a table that is one file as well as a folder of files.
    path = table_path(tables_dir, "payments").removesuffix("t") + "[t]"
    revenue = LiveRevenue(spark, output_dir(spark, "live_revenue"))
    payments = spark.readStream.schema(read_table(spark, tables_dir, "payments").schema) \
        .option("maxFilesPerTrigger", files_per_batch).parquet(path)
    revenue.follow(payments).awaitTermination()
    return revenue.current()


LIVE_REVENUE_SQL = """
WITH p AS (SELECT coalesce(reference, '') AS r, date, customer_name, amount, bank, count(*) AS n, max(created_at) AS loaded
           FROM payments GROUP BY ALL)
SELECT date_trunc('month', date)::DATE AS month_start, bank, sum(amount)::DECIMAL(38,2) AS revenue, count(*)::BIGINT AS payments,
       sum(n - 1)::BIGINT AS repeats, max(loaded) AS last_loaded
FROM p GROUP BY 1, 2
"""
