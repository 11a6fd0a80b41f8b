"""The stored ledger: a catalog table partitioned by load, and dataset exports.

All files of one append form a load, which is one partition: the number of folders grows with
the number of loads, not of statement files. A file lies in one load whole, and a load counts
once the catalog lists its partition, so what a stopped append left behind is never read.
Deleting or replacing files and removing duplicate copies rewrite the loads concerned: the rows
these shall hold are first written to the shared folder and that folder is noted on the table, so
a stopped rewrite is carried out to its end before the next one, or when the table is next opened.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.common import TOTAL, known_name
from ..session import output_dir, shared_dir
from ..sources.tables import LEDGER_COLUMNS, LEDGER_SCHEMA
from .exports import write_csv

#: Table property that names the folder of a rewrite which is staged but not finished.
PENDING_REWRITE = "ledger.pending-rewrite"

#: A stored row: the ledger's columns and the load that the row's file belongs to.
STORED_COLUMNS = [*LEDGER_COLUMNS, "load"]
STORED_SCHEMA = T.StructType([*LEDGER_SCHEMA.fields, T.StructField("load", T.StringType())])


def _quote(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


class LedgerTable:
    """A managed ledger table in the session catalog; ``create`` opens it, new or not."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name

    def create(self) -> "LedgerTable":
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in STORED_SCHEMA.fields)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({cols}) USING parquet PARTITIONED BY (load)")
        self.finish_rewrite()
        return self

    def read(self) -> DataFrame:
        return self.spark.table(self.name).select(*LEDGER_COLUMNS)

    def loaded_files(self) -> DataFrame:
        """Every loaded file (file_source) with its load; only these two columns are read."""
        return self.spark.table(self.name).select("file_source", "load").distinct()

    def not_loaded(self, rows: DataFrame, name: str = "file_source") -> DataFrame:
        """The rows whose file name isn't among the loaded files."""
        loaded = self.loaded_files().select(F.col("file_source").alias("_loaded"))
        return rows.join(loaded, F.col(name).eqNullSafe(F.col("_loaded")), "left_anti")

    def count(self) -> int:
        return self.spark.table(self.name).count()

    # -------------------------------------------------------------- writes

    def append(self, batch: DataFrame) -> DataFrame:
        """Append the batch's files that are not loaded yet; report rows added per file.

        All new files are written by one job, so each file is committed whole or not at
        all, and a file already in the table (the same name, NULL included) adds nothing,
        so re-running a batch, or resuming one after a stop, never loads a file twice.
        """
        rows = batch.select(*LEDGER_COLUMNS)
        per_file = rows.groupBy("file_source").agg(F.count(F.lit(1)).alias("_n"))
        loaded = self.loaded_files().select(F.col("file_source").alias("_file"), F.lit(True).alias("_skip"))
        decided = per_file.join(loaded, F.col("file_source").eqNullSafe(F.col("_file")), "left") \
            .select("file_source", "_n", F.coalesce("_skip", F.lit(False)).alias("_skip"))
        # The decision is taken before writing, so the report does not see the new rows.
        shared_dir(self.spark)
        decision = decided.checkpoint(eager=True)
        new_files = decision.where(~F.col("_skip")).select("file_source")
        # Names are broadcast: a join dealt by file name would put a large file's rows into one task.
        fresh = rows.join(F.broadcast(new_files), rows["file_source"].eqNullSafe(new_files["file_source"]), "left_semi")
        self._write(fresh.withColumn("load", F.lit(uuid.uuid4().hex)))
        return decision.select("file_source", F.when(F.col("_skip"), F.lit(0)).otherwise(F.col("_n"))
                               .cast("bigint").alias("rows_added"))

    def _write(self, rows: DataFrame) -> None:
        """Write the loads that the stored rows belong to, in place of what these held."""
        # Rebalance on the file name: a file's rows lie together, while adaptive execution
        # joins small files in one task and splits a file too large for one.
        rows = rows.hint("rebalance", "file_source")
        # A stream's batches belong to a session of their own, whose setting is the one that counts.
        conf, mode_key = rows.sparkSession.conf, "spark.sql.sources.partitionOverwriteMode"
        previous = conf.get(mode_key, "static")
        conf.set(mode_key, "dynamic")
        try:
            rows.select(*STORED_COLUMNS).write.mode("overwrite").insertInto(self.name)
        finally:
            conf.set(mode_key, previous)
        self.spark.catalog.refreshTable(self.name)

    def replace(self, rows: DataFrame, files: DataFrame) -> None:
        """Put ``rows`` in place of all that the ledger holds of ``files`` (file_source).

        Each file is replaced whole or not at all, and doing it again changes nothing.
        """
        shared_dir(self.spark)
        self._replace_files(rows.select(*LEDGER_COLUMNS).checkpoint(), files)

    def _replace_files(self, rows: DataFrame, files: DataFrame | None = None) -> None:
        """``replace`` for rows that are written already; without ``files``, for those in ``rows``."""
        self._finish_earlier()
        names = (rows if files is None else files).select(F.col("file_source").alias("_file")).distinct()
        held = self.loaded_files().join(names, F.col("file_source").eqNullSafe(F.col("_file")), "left_semi") \
            .select(F.col("file_source").alias("_file"), F.col("load").alias("_load")).checkpoint()
        new_load = F.lit(uuid.uuid4().hex)
        if held.isEmpty():
            self._write(rows.withColumn("load", new_load))
            return
        # A file stays in its load, so that one partition holds all of it at any time.
        same = F.col("file_source").eqNullSafe(F.col("_file"))
        placed = rows.join(F.broadcast(held), same, "left").withColumn("load", F.coalesce("_load", new_load))
        touched = held.select(F.col("_load").alias("load")).distinct()
        others = self._rows_of(touched).join(F.broadcast(held), same, "left_anti")
        self._rewrite(touched, others.select(*STORED_COLUMNS).union(placed.select(*STORED_COLUMNS)))

    def delete_file(self, file_source: str | None) -> DataFrame:
        """Remove one file's rows; report the rows removed."""
        spark = self.spark
        if file_source is None:
            return spark.createDataFrame([(None, 0)], "file_source string, rows_deleted bigint")
        self._finish_earlier()
        doomed = spark.table(self.name).where(F.col("file_source") == file_source)
        n = doomed.count()
        if n:
            touched = doomed.select("load").distinct()
            self._rewrite(touched, self._rows_of(touched).where(~F.col("file_source").eqNullSafe(F.lit(file_source))))
        return spark.createDataFrame([(file_source, n)], "file_source string, rows_deleted bigint")

    def clear(self) -> DataFrame:
        """Remove every row; the table and its schema stay."""
        n = self.count()
        self.spark.sql(f"TRUNCATE TABLE {self.name}")
        return self.spark.createDataFrame([(n,)], "rows_deleted bigint")

    def remove_rows(self, rows: DataFrame) -> None:
        """Remove the rows with these (id, file_source); only their loads are rewritten."""
        self._finish_earlier()
        doomed = rows.select(F.col("id").alias("_id"), F.col("file_source").alias("_file")).distinct()
        same = (F.col("id") == F.col("_id")) & F.col("file_source").eqNullSafe(F.col("_file"))
        touched = self.spark.table(self.name).join(doomed, same, "left_semi").select("load").distinct()
        self._rewrite(touched, self._rows_of(touched).join(doomed, same, "left_anti"))

    def _rows_of(self, loads: DataFrame) -> DataFrame:
        """The stored rows of these loads; their few names are broadcast, so no task gets all of a load."""
        return self.spark.table(self.name).join(F.broadcast(loads), "load", "left_semi")

    def _rewrite(self, touched: DataFrame, kept: DataFrame) -> None:
        """Put the stored rows ``kept`` in place of the ``touched`` loads, even if stopped on the way."""
        staged = output_dir(self.spark, "ledger-rewrite")
        touched.write.parquet(f"{staged}/touched")
        kept.select(*STORED_COLUMNS).write.parquet(f"{staged}/kept")
        self.spark.sql(f"ALTER TABLE {self.name} SET TBLPROPERTIES ('{PENDING_REWRITE}' = {_quote(staged)})")
        self.finish_rewrite()

    def _pending_rewrite(self) -> str | None:
        return {r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()}.get(PENDING_REWRITE)

    def _finish_earlier(self) -> None:
        """Finish what a stopped rewrite left, so that the next one starts from whole loads."""
        if self._pending_rewrite() is not None:
            self.finish_rewrite()

    def finish_rewrite(self) -> None:
        """Put staged rows in place of their loads; without a staged rewrite, do nothing."""
        spark, staged = self.spark, self._pending_rewrite()
        if staged is None:
            return
        kept = spark.read.schema(STORED_SCHEMA).parquet(f"{staged}/kept")
        self._write(kept)
        # An overwrite leaves loads alone for which there is no row.
        emptied = spark.read.schema("load string").parquet(f"{staged}/touched").join(kept, "load", "left_anti")
        for row in emptied.toLocalIterator():
            spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS PARTITION (load = {_quote(row['load'])})")
        spark.sql(f"ALTER TABLE {self.name} UNSET TBLPROPERTIES ('{PENDING_REWRITE}')")


def fresh_table(spark: SparkSession, root: str, label: str) -> LedgerTable:
    """A new, empty ledger table in a new database stored under ``root`` (a folder this run creates)."""
    database = f"{label}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION {_quote(root.rstrip('/') + '/' + database)}")
    return LedgerTable(spark, f"{database}.ledger").create()


def dedupe_ledger(tx: DataFrame) -> DataFrame:
    """Rows loaded more than once: same reference (NULL as ''), date, name, amount and bank.

    The earliest loaded copy (smallest id) is kept; one row per removed copy. The group
    minimum is an aggregate joined back on the key, so a large group of copies is
    combined map-side rather than buffered in one task.
    """
    key = [F.coalesce(F.col("reference"), F.lit("")).alias("_ref"), "date", "customer_name", "amount", "bank"]
    keyed = tx.select("id", "file_source", *key)
    names = ["_ref", "date", "customer_name", "amount", "bank"]
    firsts = keyed.groupBy(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(names)]).agg(
        F.min("id").alias("kept_id"), F.count(F.lit(1)).alias("_n"))
    firsts = firsts.where(F.col("_n") > 1)
    joined = keyed.join(firsts, [F.col(c).eqNullSafe(F.col(f"_k{i}")) for i, c in enumerate(names)])
    return joined.where(F.col("id") != F.col("kept_id")).select("id", "file_source", "kept_id")


# ---------------------------------------------------------------- dataset exports

EXPORT_COLUMNS = [("date", "Date"), ("customer_name", "Customer Name"), ("customer_email", "Customer Email"),
                  ("amount", "Amount"), ("reference", "Reference"), ("bank", "Payment Processor"),
                  ("customer_bank", "Customer Bank"), ("channel", "Channel"), ("card_type", "Card Type")]


def report_transactions(tx: DataFrame) -> DataFrame:
    """Every ledger row with the export headings, newest first."""
    return tx.orderBy(F.desc("date"), F.asc("id")).select(*[F.col(c).alias(h) for c, h in EXPORT_COLUMNS])


def report_summaries(tx: DataFrame) -> DataFrame:
    """Count and total per known customer and per non-blank channel, in long form."""
    cust = (tx.where(known_name()).groupBy(F.col("customer_name").alias("name"))
            .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(TOTAL).alias("total"))
            .select(F.lit("customer").alias("table"), "name", "payments", "total"))
    chan = (tx.where(F.col("channel").isNotNull() & (F.col("channel") != ""))
            .groupBy(F.col("channel").alias("name"))
            .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(TOTAL).alias("total"))
            .select(F.lit("channel").alias("table"), "name", "payments", "total"))
    return cust.unionByName(chan)


def export_report_tables(tx: DataFrame, out_dir: str) -> DataFrame:
    """Write the transactions, customer and channel datasets (CSV with headings)."""
    write_csv(report_transactions(tx), f"{out_dir}/transactions")
    summaries = report_summaries(tx)
    for table in ("customer", "channel"):
        write_csv(summaries.where(F.col("table") == table).select("name", "payments", "total"),
                  f"{out_dir}/{table}_summary")
    return summaries


# ---------------------------------------------------------------- saved analyses

def save_analysis(df: DataFrame, root: str, run_id: str) -> str:
    """Store an analysis result under its run id; returns the folder written."""
    path = f"{root.rstrip('/')}/run_id={run_id}"
    df.write.mode("error").parquet(path)
    return path


def load_analysis(spark: SparkSession, root: str, run_id: str, schema: T.StructType) -> DataFrame:
    """Read a saved analysis back with its declared schema."""
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/run_id={run_id}")
