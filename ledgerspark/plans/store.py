"""Jobs that write: the ledger table, exports and the statement load, with SQL statements.

Each run writes under a new folder of the session's shared folder
(``spark.checkpoint.dir``), so runs never touch each other's output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import exports, ingest, store
from ..operators.trends import customer_month_matrix, top_customer_statements
from ..session import output_dir
from ..sources import uploads
from ..sources.tables import read_ledger, read_table


def _loaded_table(spark: SparkSession, tables_dir: str, job: str) -> store.LedgerTable:
    """A new ledger table holding the stored payments."""
    table = store.fresh_table(spark, output_dir(spark, job), job)
    table.append(read_ledger(spark, tables_dir))
    return table


def append_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = store.fresh_table(spark, output_dir(spark, "append_ledger"), "ledger")
    return table.append(read_ledger(spark, tables_dir))


APPEND_LEDGER_SQL = """
SELECT file_source, count(*)::BIGINT AS rows_added FROM payments GROUP BY file_source
"""


def largest_file(tx: DataFrame) -> str | None:
    """The statement file with the most ledger rows (name ascending on ties)."""
    row = (tx.where(F.col("file_source").isNotNull()).groupBy("file_source").count()
           .orderBy(F.desc("count"), F.asc("file_source")).first())
    return row[0] if row else None


def delete_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = _loaded_table(spark, tables_dir, "delete_file")
    return table.delete_file(largest_file(read_ledger(spark, tables_dir)))


DELETE_FILE_SQL = """
SELECT file_source, count(*)::BIGINT AS rows_deleted FROM payments
WHERE file_source = (SELECT file_source FROM payments WHERE file_source IS NOT NULL GROUP BY file_source
                     ORDER BY count(*) DESC, file_source LIMIT 1)
GROUP BY file_source
"""


def clear_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _loaded_table(spark, tables_dir, "clear_ledger").clear()


CLEAR_LEDGER_SQL = "SELECT count(*)::BIGINT AS rows_deleted FROM payments"


def dedupe_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    removed = store.dedupe_ledger(read_ledger(spark, tables_dir))
    table = _loaded_table(spark, tables_dir, "dedupe_ledger")
    table.remove_rows(removed)
    return removed


DEDUPE_LEDGER_SQL = """
WITH k AS (SELECT id, file_source, coalesce(reference, '') AS r, date, customer_name, amount, bank FROM payments),
f AS (SELECT r, date, customer_name, amount, bank, min(id) AS kept_id FROM k
      GROUP BY r, date, customer_name, amount, bank HAVING count(*) > 1)
SELECT k.id, k.file_source, f.kept_id FROM k JOIN f
  ON k.r = f.r AND k.date = f.date AND k.customer_name IS NOT DISTINCT FROM f.customer_name
  AND k.amount = f.amount AND k.bank IS NOT DISTINCT FROM f.bank
WHERE k.id <> f.kept_id
"""


def export_report_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.export_report_tables(read_ledger(spark, tables_dir), output_dir(spark, "export_report_tables"))


EXPORT_REPORT_TABLES_SQL = """
SELECT 'customer' AS "table", customer_name AS name, count(*)::BIGINT AS payments, sum(amount)::DECIMAL(38,2) AS total
FROM payments WHERE customer_name IS NOT NULL AND customer_name <> 'Unknown Customer' GROUP BY customer_name
UNION ALL
SELECT 'channel', channel, count(*)::BIGINT, sum(amount)::DECIMAL(38,2)
FROM payments WHERE channel IS NOT NULL AND channel <> '' GROUP BY channel
"""


def monthly_customer_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the customer-by-month matrix and one statement per top-50 customer."""
    tx = read_ledger(spark, tables_dir)
    out = output_dir(spark, "monthly_customer_report")
    customer_month_matrix(tx).write.mode("error").parquet(f"{out}/customer_month_matrix")
    statements = top_customer_statements(tx).checkpoint()
    exports.export_sheets(statements, f"{out}/statements", ["customer_name"], ["line"])
    return (statements.where(~F.col("is_total")).groupBy("customer_name")
            .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(38,2)").alias("total")))


MONTHLY_CUSTOMER_REPORT_SQL = """
WITH top AS (SELECT customer_name, count(*)::BIGINT AS payments, sum(amount)::DECIMAL(38,2) AS total FROM payments
             WHERE customer_name IS NOT NULL GROUP BY customer_name ORDER BY sum(amount) DESC, customer_name LIMIT 50)
SELECT customer_name, payments, total FROM top
"""


def ledger_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the whole ledger as CSV, newest first."""
    return exports.export_ledger(read_ledger(spark, tables_dir), output_dir(spark, "ledger_export"))


def customer_export(spark: SparkSession, tables_dir: str, identifier: str | None = None) -> DataFrame:
    """Writes every customer's payments as CSV, or those of one name or e-mail."""
    return exports.export_customers(read_ledger(spark, tables_dir), output_dir(spark, "customer_export"), identifier)


def ingest_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appends statement files that the ledger of stored payments lacks; returns the new rows."""
    table = _loaded_table(spark, tables_dir, "ingest_statements")
    return ingest.ingest_statements(read_table(spark, tables_dir, "statement_rows"), table)


def csv_upload_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows of uploaded CSV files; the uploads refused for their format are written beside."""
    files = read_table(spark, tables_dir, "uploads")
    exports.write_csv(uploads.refused_uploads(files), f"{output_dir(spark, 'csv_upload_rows')}/refused")
    return uploads.csv_upload_rows(files)


def load_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appends uploaded CSV statements to the ledger of stored payments."""
    table = _loaded_table(spark, tables_dir, "load_uploads")
    return ingest.load_uploads(read_table(spark, tables_dir, "uploads"), table)
