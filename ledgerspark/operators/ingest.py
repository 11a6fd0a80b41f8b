"""The whole statement load: raw rows of arriving files in, new ledger rows out.

Files with an unaccepted extension are refused before any reading; each remaining
file is routed by its issuing institution to one normaliser; files whose name is
already in the ledger are refused whole (an anti join on the file name).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.common import TOTAL
from ..session import shared_dir
from ..sources.statements import ACCEPTED_EXTENSIONS, flag_empty, header_rows, statement_sources
from ..sources.tables import LEDGER_SCHEMA
from ..sources.uploads import csv_upload_rows
from . import statements as ops
from .store import LedgerTable

_TEXT = ["description", "reference", "customer_email", "customer_bank", "channel", "card_type",
         "gateway_response"]


def accepted_rows(raw: DataFrame) -> DataFrame:
    ext = F.lower(F.substring_index("file_source", ".", -1))
    return raw.where(F.col("file_source").contains(".") & ext.isin(ACCEPTED_EXTENSIONS))


def normalise_statements(raw: DataFrame) -> DataFrame:
    """Ledger rows of every accepted file in ``raw`` (all layouts), with stable ids.

    ``id`` hashes (file, sheet, line), so reloading a file gives the same ids;
    ``created_at`` is when the file arrived.
    """
    accepted = accepted_rows(raw)
    st = ops.Statements(accepted)
    parts = [ops.gateway_ledger_rows(st), ops.credit_statement_payments(accepted, st),
             ops.deposit_statement_payments(accepted, st), ops.generic_statement_payments(accepted, st)]
    rows = None
    for p in parts:
        for c in _TEXT + ["status"]:
            if c not in p.columns:
                p = p.withColumn(c, F.lit("success") if c == "status" else F.lit(""))
        p = p.select("file_source", "sheet_index", "row_no", "date", "amount", "customer_name", "bank", *_TEXT, "status")
        rows = p if rows is None else rows.unionByName(p)
    arrived = raw.groupBy("file_source").agg(F.min("received_at").alias("created_at"))
    out = rows.join(arrived, "file_source").withColumn(
        "id", F.xxhash64("file_source", "sheet_index", "row_no"))
    return out.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in LEDGER_SCHEMA.fields])


def ingest_statements(raw: DataFrame, table: LedgerTable) -> DataFrame:
    """Append the payments of files that the ledger does not hold yet; returns the new rows.

    A second run over the same files adds and returns nothing.
    """
    shared_dir(raw.sparkSession)
    accepted = accepted_rows(raw)
    # Decided once per file: the lines are read several times, and each time only looked up.
    new_files = table.not_loaded(accepted.select("file_source").distinct()).checkpoint()
    fresh = accepted.join(F.broadcast(new_files), "file_source", "left_semi")
    rows = normalise_statements(fresh).checkpoint()
    table.append(rows)
    return rows


def judge_uploads(uploads: DataFrame, not_loaded: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Decide what becomes of each uploaded statement; returns (uploads, payments to load).

    ``not_loaded`` keeps the rows whose file_name isn't in the ledger. Of uploads with the
    same name the first that yields payments is loaded. The uploads have the columns
    upload_id, file_name, outcome (refused, left, empty, already_loaded or loaded), source,
    rows and total; the payments are ledger rows with their ``source``.
    """
    # Names repeat, so each upload is read as a file of its own, named by its id as well.
    own_name = F.concat_ws("/", F.col("upload_id").cast("string"), "file_name")
    extension = F.lower(F.substring_index("file_name", ".", -1))
    known = F.col("file_name").contains(".") & extension.isin(ACCEPTED_EXTENSIONS)
    files = uploads.select("upload_id", "file_name", "received_at", own_name.alias("file_source"),
                           known.alias("known"), (known & (extension == "csv")).alias("is_csv"))
    shared_dir(uploads.sparkSession)
    raw = csv_upload_rows(uploads).join(files.select("upload_id", "file_source", "received_at"), "upload_id").select(
        "file_source", F.lit(0).alias("sheet_index"), F.lit(None).cast("string").alias("sheet_name"),
        "row_no", "cells", "received_at").checkpoint()
    payments = normalise_statements(raw).checkpoint()
    sources = statement_sources(files.where("is_csv"), header_rows(flag_empty(raw)))
    found = payments.groupBy("file_source").agg(F.count("*").alias("rows"), F.sum("amount").alias("total"))
    judged = files.join(sources, "file_source", "left").join(found, "file_source", "left")
    first = not_loaded(judged.where("rows > 0")).groupBy("file_name") \
        .agg(F.min(F.struct("received_at", "upload_id"))["upload_id"].alias("upload_id")) \
        .select("upload_id", F.lit(True).alias("loads"))
    outcome = (F.when(~F.col("known"), "refused").when(~F.col("is_csv"), "left").when(F.col("rows").isNull(), "empty")
               .when(F.col("loads").isNull(), "already_loaded").otherwise("loaded"))
    # The decision is written before the ledger changes, so the report does not see the new rows.
    decided = judged.join(first, "upload_id", "left").withColumn("outcome", outcome).checkpoint()
    loads = decided.where("outcome = 'loaded'").select("file_source", "file_name", "source")
    return decided, payments.join(loads, "file_source").drop("file_source").withColumnRenamed("file_name", "file_source")


def load_uploads(uploads: DataFrame, table: LedgerTable) -> DataFrame:
    """Append the payments of uploaded CSV statements; returns what became of each upload.

    Columns: upload_id, file_name, outcome (see ``judge_uploads``), source, rows_added and
    amount_added.
    """
    decided, payments = judge_uploads(uploads, lambda rows: table.not_loaded(rows, "file_name"))
    table.append(payments)
    added = F.col("outcome") == "loaded"
    return decided.select("upload_id", "file_name", "outcome", "source",
                          F.when(added, F.col("rows")).otherwise(0).cast("long").alias("rows_added"),
                          F.when(added, F.col("total")).otherwise(0).cast(TOTAL).alias("amount_added"))
