"""Identities, customer pages, arrears, settlements and live revenue on small ledgers worked out by hand.

All names, addresses and payments are made up.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerspark.operators import billing, identities
from ledgerspark.sources.tables import LEDGER_SCHEMA
from ledgerspark.streaming.revenue import LiveRevenue


def ledger(spark, rows):
    """A ledger from (id, date, amount, name, e-mail, bank, payer bank, reference)."""
    table = spark.createDataFrame(
        [(i, dt.datetime.fromisoformat(d), a, n, e, b, p, r, dt.datetime(2025, 10, 1, 0, i % 60)) for i, d, a, n, e, b, p, r in rows],
        "id long, date timestamp_ntz, amount int, customer_name string, customer_email string, bank string, customer_bank string, "
        "reference string, created_at timestamp")
    return table.select([F.col(f.name).cast(f.dataType) if f.name in table.columns else F.lit("").cast(f.dataType).alias(f.name)
                         for f in LEDGER_SCHEMA.fields])


def test_chains_of_names_and_emails_are_one_customer(spark):
    tx = ledger(spark, [
        (1, "2025-01-01", 10, "Ada Obi", "ada@x.example", "P", "", ""),
        (2, "2025-01-02", 20, "ADA  OBI ", "", "P", "", ""),
        (3, "2025-01-03", 30, "Obi, Ada", "ADA@x.example ", "P", "", ""),
        (4, "2025-01-04", 40, "Obi, Ada", "office@x.example", "P", "", ""),
        (5, "2025-01-05", 50, None, "office@x.example", "P", "", ""),
        (6, "2025-01-06", 60, "Unknown Customer", "", "P", "", ""),
        (7, "2025-01-07", 70, "unknown customer", "musa@x.example", "P", "", ""),
        (8, "2025-01-08", 80, "Zoe", None, "P", "", "")])
    keys = identities.identity_keys(tx)
    got = sorted(tuple(r) for r in identities.customer_identities(tx, keys).collect())
    assert got == [
        ("ada obi", ["ada obi", "ada@x.example", "obi, ada", "office@x.example"], "Obi, Ada", 5, D("150.00")),
        ("musa@x.example", ["musa@x.example"], None, 1, D("70.00")),
        ("zoe", ["zoe"], "Zoe", 1, D("80.00"))]
    upper = tx.withColumn("customer_name", F.upper("customer_name"))
    assert sorted(tuple(r) for r in identities.identity_keys(upper).collect()) == sorted(tuple(r) for r in keys.collect())


def test_arrears_and_settlement(spark):
    charges = spark.createDataFrame(
        [("w", "January", "Ada", 100, 20), ("w", "February", "Ada", 100, 0), ("w", "April", "Ada", 100, 0), ("w", "Arrears", "Ada", 999, 0),
         ("w", "March", "Musa", 50, 0)], "file_source string, month string, customer_name string, mrc int, nrc int") \
        .withColumns({c: F.col(c).cast("decimal(18,2)") for c in ("mrc", "nrc")})
    tx = ledger(spark, [(1, "2025-01-10", 100, "Ada", "", "", "", ""), (2, "2025-02-10", 60, "Ada", "", "", "", ""),
                        (3, "2025-02-10", 60, "Ada", "", "", "", ""), (4, "2025-09-30 23:00", 30, "Ada", "", "", "", ""),
                        (5, "2025-10-01", 500, "Ada", "", "", "", ""), (6, "2024-12-31", 500, "Ada", "", "", "", "")])
    lines = billing.mrc_ledger_lines(charges, tx)
    arrears = billing.charge_arrears(charges, lines)
    ada = sorted((r.month, int(r.charged), int(r.received), int(r.balance)) for r in arrears.where("customer_name = 'Ada'").collect())
    assert ada == [(1, 120, 100, 20), (2, 100, 120, 0), (3, 0, 0, 0), (4, 100, 0, 100), (5, 0, 0, 100), (6, 0, 0, 100),
                   (7, 0, 0, 100), (8, 0, 0, 100), (9, 0, 30, 70)]
    assert [int(r.balance) for r in arrears.where("customer_name = 'Musa'").orderBy("month").collect()] == [0, 0] + [50] * 7
    settled = sorted((r.customer_name, r.month, int(r.paid), int(r.owed), r.settled_on) for r in billing.charge_settlement(arrears, lines).collect())
    assert settled == [("Ada", 1, 120, 0, dt.date(2025, 2, 10)), ("Ada", 2, 100, 0, dt.date(2025, 2, 10)), ("Ada", 4, 30, 70, None),
                       ("Musa", 3, 0, 50, None)]


@pytest.mark.parametrize("order", [[0, 1, 2, 3, 4, 5], [5, 3, 1, 4, 2, 0]])
def test_live_revenue_in_any_order_and_after_a_repeated_batch(spark, order):
    rows = [(1, "2025-01-05", 100, "A", "", "Kuda", "", "r"), (2, "2025-01-05", 100, "A", "", "Kuda", "", "r"), (3, "2025-01-06", 100, None, "", None, "", None),
            (4, "2025-01-06", 100, None, "", None, "", ""), (5, "2025-01-05", 100, "a", "", "Kuda", "", "r"), (6, "2025-02-05", 7, "A", "", "Kuda", "", "")]
    live = LiveRevenue(spark, tempfile.mkdtemp(prefix="live-"))
    for number, pair in enumerate((order[:2], order[2:5], order[5:])):
        live.add(ledger(spark, [rows[i] for i in pair]), number)
        # A batch that ran before a stop runs again.
        live.add(ledger(spark, [rows[i] for i in pair]), number)
    got = sorted((r.month_start.month, r.bank or "", int(r.revenue), r.payments, r.repeats, r.last_loaded.minute) for r in live.current().collect())
    assert got == [(1, "", 100, 1, 1, 4), (1, "Kuda", 200, 2, 1, 5), (2, "Kuda", 7, 1, 0, 6)]
