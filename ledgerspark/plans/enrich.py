"""Enrichment jobs over the ``payments`` ledger, with their SQL statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import enrich
from ..sources.tables import read_ledger


def narration_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.narration_emails(read_ledger(spark, tables_dir))


NARRATION_EMAILS_SQL = r"""
SELECT id, coalesce(regexp_extract(coalesce(description, ''), '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}', 0), '') AS email
FROM payments
"""


def payer_banks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.payer_banks(read_ledger(spark, tables_dir))


def bank_name_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.bank_name_flags(read_ledger(spark, tables_dir))


def narration_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.narration_channels(read_ledger(spark, tables_dir))


NARRATION_CHANNELS_SQL = """
SELECT id, CASE
  WHEN bank = 'Providus Bank' THEN CASE WHEN lower(coalesce(description, '')) LIKE '%transfer%'
                                          OR lower(coalesce(description, '')) LIKE '%from%' THEN 'bank_transfer' ELSE '' END
  ELSE CASE WHEN lower(coalesce(description, '')) LIKE '%nip%' OR lower(coalesce(description, '')) LIKE '%trf%'
              OR lower(coalesce(description, '')) LIKE '%transfer%' THEN 'bank_transfer'
            WHEN lower(coalesce(description, '')) LIKE '%paystack%' THEN 'card' ELSE '' END
  END AS channel
FROM payments WHERE bank IN ('Providus Bank', 'FCMB')
"""


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.calendar_features(read_ledger(spark, tables_dir))


CALENDAR_FEATURES_SQL = """
SELECT id, dayofyear(date)::INT AS day_of_year, month(date)::INT AS month, quarter(date)::INT AS quarter,
  isodow(date)::INT - 1 AS weekday, isodow(date) >= 6 AS is_weekend,
  CAST(date_trunc('month', date) AS DATE) AS month_start,
  strftime(date, '%B') AS month_name, strftime(date, '%A') AS day_name
FROM payments
"""


def payer_names_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.payer_names_credit(read_ledger(spark, tables_dir))


def payer_names_deposit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.payer_names_deposit(read_ledger(spark, tables_dir))


def _alias_case(column: str) -> str:
    from ..functions.text import BANK_ALIASES
    arms = " ".join(f"WHEN {column} LIKE '%{alias}%' THEN '{bank}'" for alias, bank in BANK_ALIASES)
    return f"CASE {arms} END"


PAYER_BANKS_SQL = rf"""
WITH t AS (SELECT id, lower(coalesce(description, '')) AS text FROM payments),
c AS (SELECT id, text, trim(regexp_extract(text, 'from\s+([A-Za-z][A-Za-z\s]*?)[\s/\-]', 1)) AS cand FROM t)
SELECT id, coalesce({_alias_case('cand')}, {_alias_case('text')}, '') AS payer_bank FROM c
"""


def _bank_name_pattern() -> str:
    from ..functions.text import BANK_ALIASES
    names = "(?:" + "|".join(a for a, _ in BANK_ALIASES) + ")"
    return f"^{names}$|^{names} |^.* {names}$"


BANK_NAME_FLAGS_SQL = rf"""
SELECT customer_name,
  coalesce(regexp_matches(lower(regexp_replace(customer_name, '^\s+|\s+$', '', 'g')), '{_bank_name_pattern()}', 's'), false) AS is_bank
FROM (SELECT DISTINCT customer_name FROM payments WHERE customer_name IS NOT NULL)
"""
