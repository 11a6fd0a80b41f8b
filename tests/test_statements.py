"""Statement normalisers on small statements built here; names, banks and references are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerspark.operators import statements as ops
from ledgerspark.sources.tables import RAW_ROW_SCHEMA

WHEN = dt.datetime(2025, 3, 1, 9)


def _file(name, rows, sheet=0, sheet_name=None):
    return [(name, sheet, sheet_name, i, r, WHEN) for i, r in enumerate(rows)]


GATEWAY = _file("paystack_jan.csv", [
    ["Reference", "Transaction Date", "Customer (fullname)", "Customer (email)", "Amount Paid", "Status", "Channel",
     "Card Bank", "Card Type", "Gateway Response", "Description"],
    ["r1", "2025-01-06 09:30:00", "Ada Obi", "ada@example.com", "₦25,000.00", "success", "card", "Zenith Bank", "visa",
     "Approved", "January"],
    ["r2", "Jan 7, 2025 3:04:05 pm", "", "", "18000", "Success", "ussd", "", "", "Approved", ""],
    ["r3", "2025-01-08 10:00:00", "Musa Bello", "musa@example.com", "9000", "failed", "card", "", "", "Declined", ""],
    ["r4", "2025-01-09 10:00:00", "Musa Bello", "musa@example.com", "(500.00)", "success", "card", "", "", "Approved", ""],
    ["r5", "not a date", "Jane Roe", "jane@example.com", "7000", "success", "card", "", "", "Approved", ""],
])

CREDIT = _file("providus_feb.csv", [
    ["PROVIDUS BANK", "", "", "", "", "", ""],
    ["Statement of account", "", "", "", "", "", ""],
    ["Transaction Date", "Transaction Details", "Value Date", "Debit Amount", "Credit Amount", "Current Balance", "DR/CR"],
    ["01/02/2025", "Balance B/F", "01/02/2025", "", "1000.00", "1000.00", "CR"],
    ["03/02/2025", "INWARD TRANSFER(H) From GTBank/ADA OBI/Feb", "03/02/2025", "", "25,000.00", "26000.00", "CR"],
    ["03/02/2025", "inward transfer(h) from gtbank/ada obi/feb ", "03/02/2025", "", "25,000.00", "51000.00", "CR"],
    ["04/02/2025", "SMS alert", "04/02/2025", "50.00", "", "50950.00", "DR"],
    ["Total", "", "", "50.00", "51000.00", "", ""],
])

DEPOSIT = _file("fcmb_jan.csv", [
    ["SN", "Tran Date", "Value Date", "Reference", "Transaction Details", "Withdrawal", "Deposit", "Balance"],
    ["1", "01 Jan 2025", "01 Jan 2025", "", "Opening Balance", "", "500.00", "500.00"],
    ["2", "02 Jan 2025", "02 Jan 2025", "S1", "NIP FRM ADA OBI-January", "", "25,000.00", "25500.00"],
    ["3", "02 Jan 2025", "02 Jan 2025", "S1", "NIP FRM ADA OBI-January", "", "25,000.00", "50500.00"],
    ["4", "02 Jan 2025", "02 Jan 2025", "S2", "NIP FRM ADA OBI-January", "", "25,000.00", "75500.00"],
    ["5", "03 Jan 2025", "03 Jan 2025", "S3", "STAMP DUTY", "50.00", "", "75450.00"],
])

GENERIC = _file("kuda_jan.csv", [["Date", "Amount"], ["2025-01-06", "NGN 1200"], ["2025-01-07", "-40"]])

PDF = (_file("opay_jan.pdf", [["Date", "Amount", "Narration"], ["2025-01-06", "100", "a"], ["2025-01-07", "", "b"]],
             0, "page 1")
       + _file("opay_jan.pdf", [["Date", "Narration", "Amount", "Ref", "Ref"], ["2025-01-08", "c", "300", "x1", "x2"],
                                ["2025-01-09"]], 1, "page 2")
       + _file("opay_jan.pdf", [["Date", "Amount"]], 2, "page 3"))


def _raw(spark, *files):
    rows = [r for f in files for r in f]
    return spark.createDataFrame(rows + rows[:3], RAW_ROW_SCHEMA)  # the first rows arrive twice


def test_sources_and_headers(spark):
    st = ops.Statements(_raw(spark, GATEWAY, CREDIT, DEPOSIT, GENERIC))
    assert {r.file_source: r.source for r in st.sources.collect()} == {
        "paystack_jan.csv": "Paystack", "providus_feb.csv": "Providus Bank", "fcmb_jan.csv": "FCMB",
        "kuda_jan.csv": "Kuda Bank"}
    assert {r.file_source: r.header_row_no for r in st.headers.collect()}["providus_feb.csv"] == 2


def test_gateway_payments_and_rejects(spark):
    raw = _raw(spark, GATEWAY)
    kept = sorted((r.row_no, r.amount, r.customer_name, r.customer_email) for r in ops.gateway_payments(raw).collect())
    assert kept == [(1, Decimal("25000.00"), "Ada Obi", "ada@example.com"),
                    (2, Decimal("18000.00"), "Unknown Customer", "")]
    rejects = sorted((r.row_no, r.reason) for r in ops.gateway_rejects(raw).collect())
    assert rejects == [(3, "status"), (4, "amount"), (5, "date")]


def test_credit_statement(spark):
    raw = _raw(spark, CREDIT)
    marks = sorted((r.row_no, r.duplicate_of) for r in ops.dedupe_by_narration(raw).collect())
    assert marks == [(4, None), (5, 4)]
    rows = ops.credit_statement_payments(raw).collect()
    assert [(r.date, r.amount, r.customer_name, r.customer_bank, r.channel) for r in rows] == [
        (dt.datetime(2025, 2, 3), Decimal("25000.00"), "Ada Obi", "GTBank", "bank_transfer")]


def test_deposit_statement(spark):
    raw = _raw(spark, DEPOSIT)
    marks = sorted((r.row_no, r.duplicate_of) for r in ops.dedupe_by_reference(raw).collect())
    assert marks == [(2, None), (3, 2), (4, None)]
    rows = sorted((r.row_no, r.customer_name, r.amount) for r in ops.deposit_statement_payments(raw).collect())
    assert rows == [(2, "Ada Obi", Decimal("25000.00")), (4, "Ada Obi", Decimal("25000.00"))]


def test_generic_statement(spark):
    rows = ops.generic_statement_payments(_raw(spark, GENERIC)).collect()
    assert [(r.amount, r.bank, r.customer_name) for r in rows] == [(Decimal("1200.00"), "Kuda Bank", "Unknown Customer")]


def test_pdf_pages_stack_by_name(spark):
    got = {(r.page, r.row_no, r.column_name): r.value for r in ops.pdf_page_tables(_raw(spark, PDF)).collect()}
    names = {"Amount", "Date", "Narration", "Ref"}
    assert {k[2] for k in got} == names and {k[0] for k in got} == {0, 1}
    assert got[(0, 1, "Amount")] == "100" and got[(0, 1, "Ref")] is None and got[(0, 2, "Amount")] is None
    assert got[(1, 1, "Ref")] == "x1" and got[(1, 2, "Amount")] is None and got[(1, 2, "Date")] == "2025-01-09"
    assert len(got) == 4 * 4


def test_validation_refuses_other_formats(spark):
    rows = GENERIC + _file("notes.txt", [["hello"]]) + _file("blank.csv", [["", None], ["  "]])
    got = {r.file_source: (r.extension, r.accepted, r.status) for r in
           ops.statement_file_validation(spark.createDataFrame(rows, RAW_ROW_SCHEMA)).collect()}
    assert got == {"kuda_jan.csv": ("csv", True, "ok"), "notes.txt": ("txt", False, "refused"),
                   "blank.csv": ("csv", True, "empty")}


def test_profile_of_a_gateway_export(spark):
    """Unreadable dates and refused payments are part of the profile, repeated lines are not."""
    profile = ops.statement_profile(_raw(spark, GATEWAY, CREDIT)).collect()
    assert [r.file_source for r in profile] == ["paystack_jan.csv"]
    p = profile[0]
    assert (p.data_rows, p.blank_names, p.amount_total, p.amount_min, p.amount_max) == \
        (5, 1, Decimal("58500.00"), Decimal("-500.00"), Decimal("25000.00"))
    assert (p.amount_mean, p.first_date, p.last_date) == (11700.0, dt.datetime(2025, 1, 6, 9, 30), dt.datetime(2025, 1, 9, 10))
    assert p.top_card_banks == ["Zenith Bank"]


def test_narrations_are_read_before_repeats_are_joined(spark):
    """After the join few tasks hold all deposits of a load, so reading narrations there is slow."""
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    try:
        for rows, payments in ((DEPOSIT, ops.deposit_statement_payments), (CREDIT, ops.credit_statement_payments)):
            df = payments(spark.createDataFrame(rows, RAW_ROW_SCHEMA))
            above_join = df._jdf.queryExecution().optimizedPlan().toString().split("Join ")[0]
            assert "@" not in above_join and "stanbic" not in above_join
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
