"""Enrichment jobs: columns read from ledger rows' text and dates.

Each is a narrow projection over the ledger (no shuffle), except ``bank_name_flags``
which first reduces the ledger to its distinct names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text


def narration_emails(tx: DataFrame) -> DataFrame:
    return tx.select("id", text.narration_email("description").alias("email"))


def payer_banks(tx: DataFrame) -> DataFrame:
    return text.add_payer_bank(tx.select("id", "description"), "description", "payer_bank").select("id", "payer_bank")


def bank_name_flags(tx: DataFrame) -> DataFrame:
    names = tx.where(F.col("customer_name").isNotNull()).select("customer_name").distinct()
    return names.select("customer_name", text.is_bank_name("customer_name").alias("is_bank"))


def narration_channels(tx: DataFrame) -> DataFrame:
    rows = tx.where(F.col("bank").isin("Providus Bank", "FCMB"))
    return rows.select("id", text.narration_channel("description", "bank").alias("channel"))


def calendar_features(tx: DataFrame) -> DataFrame:
    day = F.to_date("date")
    return tx.select(
        "id",
        F.dayofyear(day).alias("day_of_year"), F.month(day).alias("month"), F.quarter(day).alias("quarter"),
        F.weekday(day).alias("weekday"), (F.weekday(day) >= 5).alias("is_weekend"),
        F.trunc(day, "month").alias("month_start"),
        F.date_format(day, "MMMM").alias("month_name"), F.date_format(day, "EEEE").alias("day_name"))


def payer_names_credit(tx: DataFrame) -> DataFrame:
    """Payer and payer bank of each credit/debit (Providus Bank) ledger row's narration.

    ``customer_name`` is the payer read from the narration, ``Unknown Customer`` when
    none is found, as the credit-statement loader stores it.
    """
    rows = tx.where(F.col("bank") == "Providus Bank").select("id", "description")
    named = text.add_credit_payer(rows, "description", "_payer")
    named = text.add_payer_bank(named, "description", "payer_bank")
    return named.select("id", "description",
                        F.when(F.col("_payer") == "", F.lit("Unknown Customer")).otherwise(F.col("_payer"))
                        .alias("customer_name"),
                        "payer_bank", text.narration_email("description").alias("customer_email"))


def payer_names_deposit(tx: DataFrame) -> DataFrame:
    """Payer of each deposit/withdrawal (FCMB) ledger row's narration."""
    rows = tx.where(F.col("bank") == "FCMB").select("id", "description")
    named = text.add_deposit_payer(rows, "description", "customer_name")
    return named.select("id", "description", "customer_name",
                        text.narration_email("description").alias("customer_email"))
