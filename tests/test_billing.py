"""Billing jobs on small workbooks built here; the names and narrations are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerspark.operators import billing

SHEET_SCHEMA = "file_source string, sheet_index int, sheet_name string, row_no int, cells array<string>"


def _sheets(spark, rows):
    return spark.createDataFrame(rows, SHEET_SCHEMA)


def test_charge_lines_merge_both_layouts(spark):
    book = "book.xlsx"
    rows = [
        (book, 0, "January", 0, [None, "MONTHLY RECURRING CHARGES", None, None, None, None, None]),
        (book, 0, "January", 2, [None, "DATE", "ACCOUNT NAME", "TRANSACTION_DETAILS", "ENTITY NUMBER", "NRC", "MRC"]),
        (book, 0, "January", 3, ["1", "02 Jan 2025", "Main", "NIP FRM ADA OBI-Jan", "E1", "40000", "25000"]),
        (book, 0, "January", 4, ["2", "2025-01-05 00:00:00", "Main", "nan", "E2", None, "5000"]),
        (book, 0, "January", 5, ["3", "bad date", "Main", "POS SETTLEMENT 1516", "E3", None, "5000"]),
        (book, 1, "August", 0, [None, "AUGUST", None, None]),
        (book, 1, "August", 1, [None, "NAME", "NRC", "MRC"]),
        (book, 1, "August", 2, [None, "ADA OBI", None, "25000"]),
        (book, 1, "August", 3, [None, "nan", None, "1"]),
        (book, 1, "August", 3, [None, "nan", None, "1"]),
    ]
    charges = billing.mrc_charge_lines(_sheets(spark, rows))
    got = sorted((r.month, r.customer_name, r.nrc, r.mrc) for r in charges.collect())
    assert got == [("August", "Ada Obi", Decimal("0.00"), Decimal("25000.00")),
                   ("January", "Ada Obi", Decimal("40000.00"), Decimal("25000.00"))]
    analysis = billing.mrc_workbook_analysis(charges).collect()
    assert len(analysis) == 1
    a = analysis[0]
    assert (a.total_mrc, a.total_nrc, a.lines, a.active_months) == (Decimal("50000.00"), Decimal("40000.00"), 2, 2)
    assert a.monthly == {"January": Decimal("25000.00"), "August": Decimal("25000.00")}
    matrix = billing.mrc_month_matrix(billing.mrc_workbook_analysis(charges)).collect()[0]
    assert (matrix.january, matrix.august, matrix.total) == (Decimal("25000.00"), Decimal("25000.00"), Decimal("50000.00"))


def _roster(spark):
    book = "roster.xlsx"
    names = ["Ada Obi", "Transfer from MUSA BELLO 0800", "Jane Roe", "Acme", "Sani Abubakar"]
    rows = [(book, 0, "Customers", 0, ["Names", "Plan"])]
    rows += [(book, 0, "Customers", i + 1, [n, "Home"]) for i, n in enumerate(names)]
    rows += [(book, 1, "Deposits", 0, ["Tran Date", "Value Date", "Transaction Details", "Withdrawal", "Deposit", "Balance"]),
             (book, 1, "Deposits", 1, ["", "02 Jan 2025", "NIP FRM ADA OBI-installation", "", "40,000", ""]),
             (book, 1, "Deposits", 2, ["", "03 Feb 2025", "NIP FRM ADA OBI-February", "", "25,000", ""]),
             (book, 1, "Deposits", 3, ["", "04 Feb 2025", "TRF From MUSA/wifi", "", "18,000", ""]),
             (book, 1, "Deposits", 4, ["", "05 Feb 2025", "NIP FRM NOBODY HERE-x", "", "9,000", ""]),
             (book, 1, "Deposits", 5, ["", "not a date", "NIP FRM ADA OBI-x", "", "9,000", ""]),
             (book, 1, "Deposits", 6, ["", "06 Feb 2025", "   ", "", "9,000", ""])]
    return _sheets(spark, rows)


def test_roster_reconciliation(spark):
    sheets = _roster(spark)
    names = billing.roster_names(sheets)
    assert sorted(r.name for r in names.collect()) == ["Ada Obi", "Jane Roe", "MUSA BELLO"]
    deposits = billing.roster_deposits(sheets)
    assert sorted(r.row_no for r in deposits.collect()) == [1, 2, 3, 4]
    matches = billing.roster_matches(deposits, names)
    got = sorted((r.row_no, r.customer_name, r.direct, r.charge_type) for r in matches.collect())
    assert got == [(1, "Ada Obi", True, "NRC"), (2, "Ada Obi", True, "MRC"), (3, "MUSA BELLO", False, "MRC")]
    rec = billing.roster_reconciliation(names, matches)
    by_name = {r.customer_name: r for r in rec.collect()}
    assert by_name["Jane Roe"].payments == 0 and by_name["Jane Roe"].monthly == {}
    assert by_name["Ada Obi"].monthly == {"January": Decimal("40000.00"), "February": Decimal("25000.00")}
    totals = billing.roster_totals(sheets, rec).collect()[0]
    assert (totals.customers, totals.entries, totals.total_mrc, totals.total_nrc, totals.payments) == \
        (3, 3, Decimal("43000.00"), Decimal("40000.00"), 3)
    matrix = billing.roster_month_matrix(rec)
    total_row = matrix.where(F.col("is_total")).collect()[0]
    assert total_row.total == Decimal("83000.00") and total_row.payments == 3


def test_roster_matching_equals_brute_force(spark):
    """The trigram-keyed join finds exactly the pairs a full comparison finds."""
    sheets = _roster(spark)
    names = billing.roster_names(sheets).collect()
    deposits = billing.roster_deposits(sheets).collect()
    expected = {}
    for d in deposits:
        low = d.details.lower()
        direct = [n.name for n in names if n.name.lower() in low]
        if direct:
            expected[d.row_no] = sorted(direct, key=lambda s: (-len(s), s))[0]
    got = {r.row_no: r.customer_name for r in
           billing.roster_matches(billing.roster_deposits(sheets), billing.roster_names(sheets)).collect() if r.direct}
    assert got == expected


ANALYSIS_SCHEMA = ("file_source string, customer_name string, total_mrc decimal(38,2), total_nrc decimal(38,2), lines bigint, "
                   "mean_mrc double, active_months int, monthly map<string,decimal(38,2)>")


def _analysis(spark):
    """Two workbooks: Ada and Musa in the first, Ada alone in the second."""
    d = Decimal
    return spark.createDataFrame([
        ("a.xlsx", "Ada Obi", d(300), d(0), 3, 100.0, 3, {"January": d(300)}),
        ("a.xlsx", "Musa 100%", d(100), d(50), 5, 20.0, 1, {"May": d(100)}),
        ("b.xlsx", "Ada Obi", d(70), d(0), 1, 70.0, 1, {"June": d(70)})], ANALYSIS_SCHEMA)


def test_totals_per_workbook(spark):
    got = {r.file_source: r[1:] for r in billing.mrc_totals(_analysis(spark)).collect()}
    assert got == {"a.xlsx": (Decimal(400), 2, 200.0, 8), "b.xlsx": (Decimal(70), 1, 70.0, 1)}


def test_ranking_by_total_lines_and_name(spark):
    got = {(r.file_source, r.customer_name): (r.by_total, r.by_lines, r.by_name)
           for r in billing.mrc_customer_ranking(_analysis(spark)).collect()}
    assert got == {("a.xlsx", "Ada Obi"): (1, 2, 1), ("a.xlsx", "Musa 100%"): (2, 1, 2), ("b.xlsx", "Ada Obi"): (1, 1, 1)}


def test_filter_takes_the_text_literally(spark):
    found = lambda q: sorted((r.file_source, r.customer_name) for r in billing.mrc_customer_filter(_analysis(spark), q).collect())
    assert found("0%") == [("a.xlsx", "Musa 100%")]
    assert found("ADA") == [("a.xlsx", "Ada Obi"), ("b.xlsx", "Ada Obi")]
    assert found("_") == [] and len(found("")) == 3


def test_money_received_from_billed_customers(spark):
    """Payments count by exact name from 1 January to before 1 October; a total row closes each workbook."""
    day = dt.datetime
    tx = spark.createDataFrame([
        (1, "Ada Obi", day(2025, 1, 1), Decimal(100), "FCMB"), (2, "Ada Obi", day(2025, 9, 30, 23), Decimal(50), "Paystack"),
        (3, "Ada Obi", day(2025, 10, 1), Decimal(9), "FCMB"), (4, "ada obi", day(2025, 2, 1), Decimal(9), "FCMB"),
        (5, None, day(2025, 2, 1), Decimal(9), "FCMB")],
        "id long, customer_name string, date timestamp_ntz, amount decimal(18,2), bank string").withColumn("file_source", F.lit("bank.csv"))
    lines = billing.mrc_ledger_lines(_analysis(spark), tx)
    assert sorted((r.file_source, r.id) for r in lines.collect()) == [("a.xlsx", 1), ("a.xlsx", 2), ("b.xlsx", 1), ("b.xlsx", 2)]
    got = {(r.file_source, r.customer_name): r for r in billing.mrc_ledger_reconciliation(_analysis(spark), lines).collect()}
    assert len(got) == 5
    ada, musa, total = got["a.xlsx", "Ada Obi"], got["a.xlsx", "Musa 100%"], got["a.xlsx", "GRAND TOTAL"]
    assert (ada.received, ada.payments, ada.january, ada.september, ada.banks) == (150, 2, 100, 50, "FCMB, Paystack")
    assert (musa.received, musa.payments, musa.banks, musa.is_total) == (0, 0, "No transactions found", False)
    assert (total.received, total.payments, total.january, total.february, total.is_total) == (150, 2, 100, 0, True)
