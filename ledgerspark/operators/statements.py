"""Statement normalisers: raw statement rows in, ledger rows (and rejects) out.

Layouts: payment-gateway exports, credit/debit statements with banner rows,
deposit/withdrawal statements and any other layout with a date and an amount
column. Every step is a projection, filter or equi-join on ``(file_source,
sheet_index)``; the only shuffles are the header aggregate per sheet and the
duplicate search per (file, key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text
from ..functions.parsing import (CREDIT_FORMS, DEPOSIT_FORMS, GATEWAY_FORMS, GENERIC_FORMS,
                                 amount_value, parse_timestamp, parsed_amount, strip_ws,
                                 ALL_FORMS_DAY_FIRST, ALL_FORMS_MONTH_FIRST)
from ..session import staged
from ..sources import statements as src
from ..sources.statements import FCMB, PAYSTACK, PROVIDUS, cell, leftmost, rightmost

MONEY = "decimal(18,2)"
TOTAL = "decimal(38,2)"


class Statements:
    """The layout facts of a batch of raw statement rows, worked out once and shared."""

    def __init__(self, raw: DataFrame):
        # Copies of a line are identical, so header rows and sources read the raw rows
        # directly; only the data rows need one copy of each line (one shuffle).
        flagged = src.flag_empty(raw)
        # One row per sheet, written once: the column names and the sources both start from it.
        self.headers = staged(src.header_rows(flagged), "statement-headers")
        self.raw = raw
        self.sources = src.statement_sources(flagged, self.headers)
        # One row per sheet, written once: every layout of a load reads it.
        self.sheets = staged(src.with_header_names(self.headers).join(self.sources, "file_source"), "statement-sheets")

    def rows_of(self, sources: list[str] | None = None, exclude: list[str] | None = None,
                keep_empty: bool = False, places: dict[str, F.Column] | None = None) -> DataFrame:
        """Data rows with their sheet's layout; lines of other sources are left out before copies are removed.

        ``places`` are columns read from the sheet's header, such as the index of its date
        column: they are worked out once per sheet, not again for every line.
        """
        sheets = self.sheets.withColumns(places or {})
        if sources is not None:
            sheets = sheets.where(F.col("source").isin(sources))
        if exclude is not None:
            sheets = sheets.where(~F.col("source").isin(exclude))
        wanted = self.raw.join(sheets.select("file_source").distinct(), "file_source", "left_semi")
        return src.data_rows(src.statement_lines(wanted), sheets, keep_empty)


# ---------------------------------------------------------------- file checks

def statement_file_validation(raw: DataFrame) -> DataFrame:
    """Per file: extension, accepted format, sheets, lines, empty lines and a status."""
    lines = src.statement_lines(raw)
    ext = F.when(F.col("file_source").contains("."),
                 F.lower(F.substring_index("file_source", ".", -1))).otherwise(F.lit(""))
    per = lines.groupBy("file_source").agg(
        F.count_distinct("sheet_index").cast("int").alias("sheets"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if("is_empty").alias("empty_rows"))
    accepted = ext.isin(src.ACCEPTED_EXTENSIONS)
    status = (F.when(~accepted, "refused").when(F.col("rows") == F.col("empty_rows"), "empty").otherwise("ok"))
    return per.select("file_source", ext.alias("extension"), accepted.alias("accepted"), "sheets",
                      "rows", "empty_rows", status.alias("status"))


def only_new_files(raw: DataFrame, tx: DataFrame) -> DataFrame:
    """Per arriving file: whether its name is already in the ledger, its row count and arrival."""
    per = raw.groupBy("file_source").agg(F.count(F.lit(1)).alias("row_count"),
                                         F.min("received_at").alias("received_at"))
    loaded = tx.where(F.col("file_source").isNotNull()).select("file_source").distinct() \
        .withColumn("_loaded", F.lit(True))
    return (per.join(loaded, "file_source", "left")
            .select("file_source", F.coalesce("_loaded", F.lit(False)).alias("already_loaded"),
                    "row_count", "received_at"))


# ---------------------------------------------------------------- gateway exports

def _gateway_rows(st: Statements) -> DataFrame:
    ln = F.col("lnames")
    places = {
        "i_name": leftmost(ln, lambda n: n.contains("fullname") | n.contains("full name")),
        "i_email": leftmost(ln, lambda n: n.contains("email") & n.contains("customer")),
        "i_date": leftmost(ln, lambda n: n.contains("transaction date")),
        "i_amount": leftmost(ln, lambda n: n.contains("amount") & n.contains("paid")),
        "i_status": leftmost(ln, lambda n: n == "status"),
        "i_reference": leftmost(ln, lambda n: n == "reference"),
        "i_channel": leftmost(ln, lambda n: n == "channel"),
        "i_card_bank": leftmost(ln, lambda n: n.contains("card bank")),
        "i_card_type": leftmost(ln, lambda n: n.contains("card type")),
        "i_response": leftmost(ln, lambda n: n.contains("gateway response")),
        "i_description": leftmost(ln, lambda n: n.contains("description") | n.contains("narration")),
    }
    rows = st.rows_of([PAYSTACK], places=places)
    rows = (rows.withColumn("raw_date", cell("i_date")).withColumn("raw_amount", cell("i_amount"))
            .withColumn("raw_status", cell("i_status"))
            .withColumn("p_date", parse_timestamp(F.col("raw_date"), GATEWAY_FORMS))
            .withColumn("p_amount", amount_value(F.col("raw_amount"))))
    status_ok = (F.col("i_status") < 0) | (F.lower(F.col("raw_status")) == "success")
    reason = (F.when(~F.coalesce(status_ok, F.lit(False)), "status")
              .when(F.col("p_date").isNull(), "date")
              .when(F.col("p_amount").isNull() | (F.col("p_amount") <= 0), "amount"))
    return rows.withColumn("reason", reason)


def _text(index: str, default: str = "") -> F.Column:
    return F.coalesce(strip_ws(cell(index)), F.lit(default))


def gateway_ledger_rows(st: Statements) -> DataFrame:
    """Successful gateway payments with a valid date and a positive amount, as ledger rows
    (with the sheet index that locates each row)."""
    rows = _gateway_rows(st).where(F.col("reason").isNull())
    name = _text("i_name")
    return rows.select(
        "file_source", "sheet_index", "row_no", F.col("p_date").alias("date"), F.col("p_amount").alias("amount"),
        _text("i_reference").alias("reference"),
        F.when(name == "", F.lit("Unknown Customer")).otherwise(name).alias("customer_name"),
        _text("i_email").alias("customer_email"), F.lit(PAYSTACK).alias("bank"),
        _text("i_card_bank").alias("customer_bank"), _text("i_channel").alias("channel"),
        _text("i_card_type").alias("card_type"), _text("i_status", "success").alias("status"),
        _text("i_response").alias("gateway_response"), _text("i_description").alias("description"))


def gateway_payments(raw: DataFrame, st: Statements | None = None) -> DataFrame:
    return gateway_ledger_rows(st or Statements(raw)).drop("sheet_index")


def gateway_rejects(raw: DataFrame, st: Statements | None = None) -> DataFrame:
    """Gateway data rows that do not become ledger rows, with the first failing test."""
    rows = _gateway_rows(st or Statements(raw)).where(F.col("reason").isNotNull())
    return rows.select("file_source", "row_no", "reason", "raw_date", "raw_amount")


def statement_profile(raw: DataFrame, st: Statements | None = None) -> DataFrame:
    """Per gateway export: rows, blank names, amount statistics, date range, top card banks."""
    rows = _gateway_rows(st or Statements(raw))
    name_blank = src.blank_cell(cell("i_name"))
    amount = F.col("p_amount")
    per = rows.groupBy("file_source").agg(
        F.count(F.lit(1)).alias("data_rows"), F.count_if(name_blank).alias("blank_names"),
        F.sum(amount).cast(TOTAL).alias("amount_total"), F.avg(amount.cast("double")).alias("amount_mean"),
        F.min(amount).alias("amount_min"), F.max(amount).alias("amount_max"),
        F.min("p_date").alias("first_date"), F.max("p_date").alias("last_date"))
    bank = strip_ws(cell("i_card_bank"))
    banks = (rows.where(bank.isNotNull() & (bank != "")).groupBy("file_source", bank.alias("b"))
             .agg(F.count(F.lit(1)).alias("n"))
             .groupBy("file_source")
             .agg(F.slice(F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("k"), F.col("b").alias("b")))),
                          1, 10).alias("_top")))
    return (per.join(banks, "file_source", "left")
            .select("file_source", "data_rows", "blank_names", "amount_total", "amount_mean",
                    "amount_min", "amount_max", "first_date", "last_date",
                    F.coalesce(F.transform("_top", lambda e: e["b"]),
                               F.array().cast("array<string>")).alias("top_card_banks")))


# ---------------------------------------------------------------- bank statements

def plain_amount(col) -> F.Column:
    """A number with thousands separators removed; NULL if it is not a plain number."""
    t = strip_ws(F.regexp_replace(col, ",", ""))
    return F.when(t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"),
                  F.round(t.try_cast("decimal(38,10)"), 2).try_cast(MONEY))


def _first_of_key(cands: DataFrame, group: list[str], key: list[str]) -> DataFrame:
    """``duplicate_of``: the lowest row_no with the same key in the same group, NULL for it.

    The minimum is an aggregate joined back (not a window), so a key repeated on many
    rows is combined map-side instead of being buffered in one task.
    """
    names = group + key
    firsts = cands.groupBy(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(names)]).agg(
        F.min("row_no").alias("_first"))
    joined = cands.join(firsts, [F.col(c).eqNullSafe(F.col(f"_k{i}")) for i, c in enumerate(names)])
    joined = joined.drop(*[f"_k{i}" for i in range(len(names))])
    return joined.withColumn("duplicate_of",
                             F.when(F.col("row_no") == F.col("_first"), F.lit(None).cast("int"))
                             .otherwise(F.col("_first").cast("int"))).drop("_first")


def _credit_candidates(st: Statements) -> DataFrame:
    ln = F.col("lnames")
    rows = st.rows_of([PROVIDUS], places={
        "i_date": leftmost(ln, lambda n: n.contains("date")),
        "i_credit": leftmost(ln, lambda n: n.contains("credit") | (n == "cr")),
        "i_narration": leftmost(ln, lambda n: n.contains("narration") | n.contains("description") | n.contains("details"))})
    narration = F.coalesce(cell("i_narration"), F.lit(""))
    rows = (rows.withColumn("narration", narration)
            .withColumn("date", parse_timestamp(cell("i_date"), CREDIT_FORMS))
            .withColumn("amount", plain_amount(cell("i_credit"))))
    low = F.lower(F.col("narration"))
    cands = rows.where(F.col("date").isNotNull() & (F.col("amount") > 0)
                       & ~(low.contains("balance") & low.contains("b/f")))
    return cands.withColumn("day", F.to_date("date")).withColumn(
        "_key", F.lower(F.trim(F.col("narration"))))


def dedupe_by_narration(raw: DataFrame, st: Statements | None = None) -> DataFrame:
    cands = _credit_candidates(st or Statements(raw))
    marked = _first_of_key(cands, ["file_source", "sheet_index"], ["day", "amount", "_key"])
    return marked.select("file_source", "sheet_index", "row_no", "day", "amount", "duplicate_of")


def credit_statement_payments(raw: DataFrame, st: Statements | None = None) -> DataFrame:
    """Credit lines of credit/debit statements as ledger rows, repeats dropped."""
    # Narrations are read before repeats are looked for: the lines are still dealt evenly then.
    named = text.add_payer_bank(text.add_credit_payer(_credit_candidates(st or Statements(raw)), "narration", "_payer"),
                                "narration", "_payer_bank")
    named = named.withColumns({"customer_email": text.narration_email("narration"),
                               "channel": text.narration_channel("narration", F.lit(PROVIDUS))})
    kept = _first_of_key(named, ["file_source", "sheet_index"], ["day", "amount", "_key"]) \
        .where(F.col("duplicate_of").isNull())
    return kept.select(
        "file_source", "sheet_index", "row_no", "date", "amount",
        F.lit("").alias("reference"),
        F.when(F.col("_payer") == "", F.lit("Unknown Customer")).otherwise(F.col("_payer")).alias("customer_name"),
        "customer_email", F.lit(PROVIDUS).alias("bank"),
        F.col("_payer_bank").alias("customer_bank"), "channel",
        F.lit("").alias("card_type"), F.lit("success").alias("status"),
        F.col("narration").alias("gateway_response"), F.col("narration").alias("description"))


# Narrations of balance lines and bank charges on deposit/withdrawal statements.
DEPOSIT_SKIP = ["opening balance", "closing balance", "balance b/f", "balance c/f", "emt levy",
                "sms charge", "cot charge", "stamp duty"]


def _deposit_candidates(st: Statements) -> DataFrame:
    ln = F.col("lnames")
    rows = st.rows_of([FCMB], places={
        "i_date": rightmost(ln, lambda n: n.contains("tran date") | n.contains("transaction date")),
        "i_deposit": rightmost(ln, lambda n: n == "deposit"),
        "i_details": rightmost(ln, lambda n: n.contains("transaction details") | n.contains("narration")),
        "i_reference": rightmost(ln, lambda n: n == "reference")})
    rows = (rows.withColumn("details", F.coalesce(cell("i_details"), F.lit("")))
            .withColumn("reference", F.coalesce(cell("i_reference"), F.lit("")))
            .withColumn("date", parse_timestamp(cell("i_date"), DEPOSIT_FORMS))
            .withColumn("amount", plain_amount(cell("i_deposit"))))
    cands = rows.where((F.col("i_date") >= 0) & (F.col("i_deposit") >= 0) & F.col("date").isNotNull()
                       & (F.col("amount") > 0) & ~text.contains_any(F.lower("details"), DEPOSIT_SKIP))
    return cands.withColumn("day", F.to_date("date"))


def dedupe_by_reference(raw: DataFrame, st: Statements | None = None) -> DataFrame:
    cands = _deposit_candidates(st or Statements(raw))
    marked = _first_of_key(cands, ["file_source"], ["day", "amount", "reference", "details"])
    return marked.select("file_source", "row_no", "day", "amount", "duplicate_of")


def deposit_statement_payments(raw: DataFrame, st: Statements | None = None) -> DataFrame:
    """Deposit lines of deposit/withdrawal statements as ledger rows, repeats dropped."""
    # As for credit statements, narrations are read while the lines are dealt evenly.
    named = text.add_payer_bank(text.add_deposit_payer(_deposit_candidates(st or Statements(raw)), "details", "_payer"),
                                "details", "_payer_bank")
    named = named.withColumns({"customer_email": text.narration_email("details"),
                               "channel": text.narration_channel("details", F.lit(FCMB))})
    kept = _first_of_key(named, ["file_source"], ["day", "amount", "reference", "details"]) \
        .where(F.col("duplicate_of").isNull())
    return kept.select(
        "file_source", "sheet_index", "row_no", "date", "amount", "reference",
        F.coalesce(F.nullif(F.col("_payer"), F.lit("")), F.lit("Unknown Customer")).alias("customer_name"),
        "customer_email", F.lit(FCMB).alias("bank"), F.col("_payer_bank").alias("customer_bank"), "channel",
        F.lit("").alias("card_type"), F.lit("success").alias("status"),
        F.col("details").alias("gateway_response"), F.col("details").alias("description"))


def generic_statement_payments(raw: DataFrame, st: Statements | None = None) -> DataFrame:
    """Statements of any other bank: a date column and an amount column, payer unknown."""
    ln = F.col("lnames")
    amount_idx = leftmost(ln, lambda n: n.contains("amount") | n.contains("credit"))
    rows = (st or Statements(raw)).rows_of(exclude=[PAYSTACK, PROVIDUS, FCMB], places={
        "i_date": leftmost(ln, lambda n: n.contains("date")),
        "i_amount": F.when(amount_idx >= 0, amount_idx).otherwise(leftmost(ln, lambda n: n.contains("debit")))})
    rows = (rows.where((F.col("i_date") >= 0) & (F.col("i_amount") >= 0))
            .withColumn("date", parse_timestamp(cell("i_date"), GENERIC_FORMS))
            .withColumn("amount", amount_value(cell("i_amount"))))
    kept = rows.where(F.col("date").isNotNull() & (F.col("amount") > 0))
    return kept.select("file_source", "sheet_index", "row_no", "date", "amount",
                       F.lit("Unknown Customer").alias("customer_name"), F.col("source").alias("bank"),
                       F.lit("success").alias("status"), F.lit("").alias("description"),
                       F.lit("").alias("reference"))


# ---------------------------------------------------------------- PDF page tables

def pdf_page_tables(raw: DataFrame) -> DataFrame:
    """Page tables of PDF statements stacked per file, aligned by header name (long form)."""
    lines = src.statement_lines(raw).where(F.lower("file_source").endswith(".pdf"))
    sizes = lines.groupBy("file_source", "sheet_index").agg(F.count(F.lit(1)).alias("_n"))
    pages = lines.join(sizes.where(F.col("_n") >= 2).drop("_n"), ["file_source", "sheet_index"], "left_semi")
    heads = (pages.where(F.col("row_no") == 0)
             .select("file_source", "sheet_index",
                     F.posexplode(F.transform("cells", lambda c: F.trim(F.coalesce(c, F.lit(""))))).alias("pos", "name")))
    first_pos = heads.groupBy("file_source", "sheet_index", "name").agg(F.min("pos").alias("pos"))
    page_map = first_pos.groupBy("file_source", "sheet_index").agg(
        F.map_from_entries(F.collect_list(F.struct("name", "pos"))).alias("_cols"))
    file_names = first_pos.groupBy("file_source").agg(F.array_sort(F.collect_set("name")).alias("_names"))
    data = (pages.where(F.col("row_no") > 0)
            .join(page_map, ["file_source", "sheet_index"])
            .join(file_names, "file_source"))
    long = data.select("file_source", F.col("sheet_index").cast("int").alias("page"), "row_no", "cells", "_cols",
                       F.explode("_names").alias("column_name"))
    value = F.get(F.col("cells"), F.col("_cols")[F.col("column_name")])
    return long.select("file_source", "page", "row_no", "column_name",
                       F.when(value == "", F.lit(None)).otherwise(value).alias("value"))


# ---------------------------------------------------------------- cell readings

def _cells_under(st: Statements, predicate) -> DataFrame:
    rows = st.rows_of(keep_empty=True)
    lowered = F.transform("header", lambda h: F.coalesce(predicate(F.lower(h)), F.lit(False)))
    picked = F.filter(F.arrays_zip(F.col("cells").alias("c"), lowered.alias("m")),
                      lambda z: z["m"] & z["c"].isNotNull())
    return rows.select(F.explode(F.transform(picked, lambda z: z["c"])).alias("text")).distinct()


def parsed_amounts(raw: DataFrame, st: Statements | None = None) -> DataFrame:
    texts = _cells_under(st or Statements(raw), lambda h: text.contains_any(
        h, ["amount", "credit", "debit", "deposit", "withdrawal"]))
    return texts.select("text", parsed_amount("text").alias("amount"))


def parsed_dates(raw: DataFrame, st: Statements | None = None) -> DataFrame:
    texts = _cells_under(st or Statements(raw), lambda h: h.contains("date"))
    return texts.select("text", parse_timestamp("text", ALL_FORMS_MONTH_FIRST).alias("month_first"),
                        parse_timestamp("text", ALL_FORMS_DAY_FIRST).alias("day_first"))
