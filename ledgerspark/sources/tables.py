"""Reading the stored tables: the payments ledger, raw statement rows and workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 15 ledger columns, in stored order.
LEDGER_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("description", T.StringType()),
    T.StructField("reference", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("customer_email", T.StringType()),
    T.StructField("bank", T.StringType()),
    T.StructField("customer_bank", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("card_type", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("gateway_response", T.StringType()),
    T.StructField("file_source", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])
LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]

# One line of a statement file, workbook sheet or PDF page table.
RAW_ROW_SCHEMA = T.StructType([
    T.StructField("file_source", T.StringType()),
    T.StructField("sheet_index", T.IntegerType()),
    T.StructField("sheet_name", T.StringType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
    T.StructField("received_at", T.TimestampType()),
])

RAW_KEY = ["file_source", "sheet_index", "row_no"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_ledger(spark: SparkSession, tables_dir: str, name: str = "payments") -> DataFrame:
    """The payments ledger with its declared column types."""
    df = read_table(spark, tables_dir, name)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in LEDGER_SCHEMA.fields])


def distinct_lines(raw: DataFrame) -> DataFrame:
    """Raw rows with repeated deliveries removed.

    A file that arrives twice gives identical rows (rows equal on the file, sheet and line
    number are copies), so a plain ``distinct`` over the row content keeps one of each.
    Grouping on every column lets the aggregate hash its keys, and every branch of a job
    that starts from these lines shares one shuffle.
    """
    return raw.drop("received_at").distinct()


def read_raw_rows(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Raw statement, charge or roster rows, one copy of each line."""
    return distinct_lines(read_table(spark, tables_dir, name))
