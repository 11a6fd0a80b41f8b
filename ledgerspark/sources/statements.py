"""Raw statement rows: repeated deliveries, header rows, column names and issuing bank.

A statement arrives as raw rows ``(file_source, sheet_index, sheet_name, row_no, cells)``
in file order. Layout is worked out per sheet with one aggregate (header row) and
array expressions over that single header, then brought back to the data rows with a
join on ``(file_source, sheet_index)``; no sheet is ever collected to one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import strip_ws
from .tables import distinct_lines

# Labels that mark a statement's header row; a row scores one per label found.
HEADER_LABELS = ["transaction date", "actual transaction date", "value date", "transaction details",
                 "narration", "description", "credit amount", "debit amount", "current balance", "dr/cr"]

# File-name aliases and the institution each names, in the order they are tried.
SOURCE_ALIASES = [
    ("paystack", "Paystack"), ("providus", "Providus Bank"), ("flutterwave", "Flutterwave"),
    ("gtbank", "GTBank"), ("gtb", "GTBank"), ("guaranty trust", "GTBank"),
    ("access", "Access Bank"), ("zenith", "Zenith Bank"),
    ("first bank", "First Bank"), ("firstbank", "First Bank"),
    ("uba", "UBA"), ("united bank", "UBA"), ("fidelity", "Fidelity Bank"), ("union", "Union Bank"),
    ("sterling", "Sterling Bank"), ("stanbic", "Stanbic IBTC"), ("standard chartered", "Standard Chartered"),
    ("wema", "WEMA Bank"), ("unity", "Unity Bank"), ("keystone", "Keystone Bank"), ("fcmb", "FCMB"),
    ("ecobank", "Ecobank"), ("polaris", "Polaris Bank"), ("kuda", "Kuda Bank"), ("opay", "OPay"),
    ("palmpay", "PalmPay"), ("carbon", "Carbon"), ("rubies", "Rubies Bank"),
]
GATEWAY_HEADER_MARKS = ["paystack fees", "gateway response", "card type", "transaction id"]
CREDIT_HEADER_MARKS = ["post date", "narration"]

PAYSTACK, PROVIDUS, FCMB = "Paystack", "Providus Bank", "FCMB"
ACCEPTED_EXTENSIONS = ["csv", "xlsx", "xls", "pdf"]


def blank_cell(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")


def flag_empty(rows: DataFrame) -> DataFrame:
    """Adds ``is_empty``: every cell of the line is NULL or blank."""
    return rows.withColumn("is_empty", F.forall("cells", blank_cell))


def statement_lines(raw: DataFrame) -> DataFrame:
    """One copy of every line, with ``is_empty`` when all its cells are NULL or blank."""
    return flag_empty(distinct_lines(raw))


def header_rows(lines: DataFrame) -> DataFrame:
    """The header row of every sheet: the first row scoring 4+ labels with both
    ``transaction date`` and ``transaction details``, else the first non-blank row.

    ``lines`` may hold repeated deliveries: copies are identical, so the answer is the same.
    A row is scored on its lower-cased cells joined by a control character that no label
    contains, so a label found in the joined text lies inside one cell. Only row numbers
    are aggregated (a hash aggregate); the header cells are joined back afterwards.
    """
    text = F.lower(F.array_join("cells", "\u0001"))
    has = lambda label: F.coalesce(text.contains(label), F.lit(False))
    score = sum(F.when(has(label), 1).otherwise(0) for label in HEADER_LABELS)
    qualifies = has("transaction date") & has("transaction details") & (score >= 4)
    per = (lines.select("file_source", "sheet_index",
                        F.when(qualifies, F.col("row_no")).alias("_q"),
                        F.when(~F.col("is_empty"), F.col("row_no")).alias("_ne"))
           .groupBy("file_source", "sheet_index").agg(F.min("_q").alias("_q"), F.min("_ne").alias("_ne"))
           .where(F.col("_ne").isNotNull())
           .select(F.col("file_source").alias("_f"), F.col("sheet_index").alias("_s"),
                   F.coalesce("_q", "_ne").cast("int").alias("header_row_no")))
    cells = lines.select("file_source", "sheet_index", "row_no", "cells")
    # One short row per sheet is broadcast, so the lines stay where they are.
    found = cells.join(F.broadcast(per), (F.col("file_source") == F.col("_f")) & (F.col("sheet_index") == F.col("_s"))
                       & (F.col("row_no") == F.col("header_row_no")))
    # Copies of the header line give the same cells: keep one.
    return (found.groupBy("file_source", "sheet_index", "header_row_no")
            .agg(F.first("cells").alias("header")))


def _base_name(c: Column) -> Column:
    name = strip_ws(c)
    return F.when(c.isNull() | (name == "") | F.lower(name).isin("none", "nan"), F.lit("column")).otherwise(name)


def header_names(headers: DataFrame) -> DataFrame:
    """Adds ``_named``, the usable column names of each header row: trimmed, never blank, repeats
    numbered ``_2``, ``_3``...; ``keep`` is false for a name still equal to one on its left.

    Each step is a column of its own, so it isn't worked out again for every name.
    """
    base, renamed = F.col("_base"), F.col("_renamed")
    numbered = F.transform(base, lambda b, i: F.when(
        F.size(F.filter(F.slice(base, 1, i), lambda x: x == b)) > 0,
        F.concat(b, F.lit("_"), (F.size(F.filter(F.slice(base, 1, i), lambda x: x == b)) + 1).cast("string"))
    ).otherwise(b))
    named = F.transform(renamed, lambda n, i: F.struct(
        n.alias("name"), (~F.exists(F.slice(renamed, 1, i), lambda x: x == n)).alias("keep")))
    return (headers.withColumn("_base", F.transform("header", _base_name)).withColumn("_renamed", numbered)
            .withColumn("_named", named).drop("_base", "_renamed"))


def with_header_names(headers: DataFrame) -> DataFrame:
    """Adds ``names`` (normalized) and ``lnames`` (lower-cased) arrays to header rows."""
    return (header_names(headers)
            .withColumn("names", F.col("_named.name"))
            .withColumn("lnames", F.transform("names", lambda n: F.lower(n)))
            .drop("_named"))


def normalized_headers(headers: DataFrame) -> DataFrame:
    named = header_names(headers).select("file_source", "sheet_index", F.posexplode("_named").alias("position", "h"))
    return named.select("file_source", "sheet_index", F.col("position").cast("int").alias("position"),
                        F.col("h.name").alias("name"), F.col("h.keep").alias("keep"))


def statement_sources(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """The issuing institution of each file: file-name aliases first, then sheet 0's header.

    ``lines`` may hold repeated deliveries of a file; each file gets one row.
    """
    files = lines.select("file_source").distinct()
    name = F.regexp_replace(F.lower("file_source"), "_", " ")
    by_name = F.coalesce(*[F.when(name.contains(alias), F.lit(label)) for alias, label in SOURCE_ALIASES])
    first = headers.where(F.col("sheet_index") == 0).select(
        "file_source", F.transform("header", lambda c: F.lower(F.trim(c))).alias("_h"))
    joined_text = F.array_join(F.col("_h"), " ")
    by_header = (F.when(F.exists(F.array(*[F.lit(m) for m in GATEWAY_HEADER_MARKS]),
                                 lambda m: joined_text.contains(m)), F.lit(PAYSTACK))
                 .when(F.exists(F.array(*[F.lit(m) for m in CREDIT_HEADER_MARKS]),
                                lambda m: joined_text.contains(m)), F.lit(PROVIDUS))
                 .when(F.array_contains("_h", "deposit") & F.array_contains("_h", "withdrawal")
                       & F.array_contains("_h", "transaction details"), F.lit(FCMB)))
    return (files.join(first, "file_source", "left")
            .select("file_source", F.coalesce(by_name, by_header, F.lit("Unknown Bank")).alias("source")))


def leftmost(lnames: Column, predicate) -> Column:
    """0-based index of the first name matching ``predicate``; -1 when none does."""
    return F.array_position(F.transform(lnames, predicate), True).cast("int") - 1


def rightmost(lnames: Column, predicate) -> Column:
    """0-based index of the last name matching ``predicate``; -1 when none does."""
    pos = F.array_position(F.reverse(F.transform(lnames, predicate)), True).cast("int")
    return F.when(pos > 0, F.size(lnames) - pos).otherwise(F.lit(-1))


def cell(index: str | Column) -> Column:
    """The cell at a 0-based index, NULL when the index is -1 or past the row's end."""
    idx = F.col(index) if isinstance(index, str) else index
    return F.when(idx >= 0, F.get(F.col("cells"), idx))


def data_rows(lines: DataFrame, sheets: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Rows below each sheet's header joined with that sheet's layout columns."""
    rows = lines if keep_empty else lines.where(~F.col("is_empty"))
    joined = rows.join(sheets, ["file_source", "sheet_index"])
    return joined.where(F.col("row_no") > F.col("header_row_no"))
