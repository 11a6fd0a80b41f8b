"""Golden rows for the narration, name and parsing rules.

The narrations below are made up for the tests; they imitate bank statement text.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerspark.functions import parsing, text

DEPOSIT_CASES = [
    ("NIP FRM ADA OBI-March", "Ada Obi"),
    ("NIP FRM Paystack Ltd-settlement", "Paystack Ltd"),
    ("NIP FRM ZENITH BANK-sweep", "Unknown Customer"),
    ("02Jan2025 NIP_FROM ADA OBI", "Ada Obi"),
    ("COP FRM ADA   OBI", "Ada Obi"),
    ("TRF From App:home plan/ADA OBI", "Ada Obi"),
    ("web: TRF Frm ADA OBI/rent", "Ada Obi"),
    ("Transfer from ADA OBI;0800;wifi", "Ada Obi"),
    ("Transfer from UBA/ADA OBI/x", "Ada Obi"),
    ("CSH DEPOSIT BY:ADA OBI|IKEJA", "Ada Obi"),
    ("TRANSFER B/O: STUDIO 24 HOTEL", "Studio 24 Hotel"),
    ("CDB ADA OBI / 0123", "Ada Obi"),
    ("Mbanking Trf: SKY/9;;ADA OBI", "Ada Obi"),
    ("Mbanking Trf: SKY/9;;wifi renewal", "Unknown Customer"),
    ("ADA OBI|MOB: To FCMB|wifi", "Ada Obi"),
    ("ADA OBI for March|x", "Ada Obi"),
    ("ADA OBI TO", "Ada Obi"),
    ("COP FRM ADA OBI Lekki branch settlement 2024", "Ada Obi"),
    ("COP FRM ADA OBI Ltd", "ADA OBI Ltd"),
    ("BYRON FROMM", "Byron Fromm"),
    ("ZENITH/Chq123/ACME LTD", "Acme Ltd"),
    ("QTMOB/TSF To 0123456789 @ 55", "Unknown Customer"),
    ("Rvsl:web:TB1c/x/ADA", "Unknown Customer"),
    ("TXN CHRG 44", "Unknown Customer"),
    ("top up", "Unknown Customer"),
    ("  ", ""),
    (None, ""),
]

CREDIT_CASES = [
    ("FROM WEMA/ MUSA BELLO- rent", "Musa Bello", "Wema Bank"),
    ("NEFT CR FROM JANE ROE - 0123 - ACCESS BANK", "Jane Roe", "Access Bank"),
    ("cash by Ada Obi ada@example.com", "Ada Obi", ""),
    ("From UBA/TOLA BANKOLE/x", "", "UBA"),
    ("From ABUBAKAR SANI - rent", "Abubakar Sani", "UBA"),
    ("INWARD TRANSFER(H) From GTBank/ADA OBI/Feb", "Ada Obi", "GTBank"),
]


def _one(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    return [r[1] for r in df.select("i", expr(F.col("t"))).orderBy("i").collect()]


def _staged(spark, values, add):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    return [r["out"] for r in add(df, "t", "out").orderBy("i").collect()]


def test_deposit_payer_rules(spark):
    got = _staged(spark, [c[0] for c in DEPOSIT_CASES], text.add_deposit_payer)
    assert got == [c[1] for c in DEPOSIT_CASES]


def test_credit_payer_and_bank(spark):
    names = _staged(spark, [c[0] for c in CREDIT_CASES], text.add_credit_payer)
    banks = _staged(spark, [c[0] for c in CREDIT_CASES], text.add_payer_bank)
    assert names == [c[1] for c in CREDIT_CASES]
    assert banks == [c[2] for c in CREDIT_CASES]


def test_charge_sheet_payer(spark):
    cases = [("NIP FRM ADA OBI-Jan", "ADA OBI"), ("From KUDA/KIKELOMO ADNOBADU/january sub", "KIKELOMO ADNOBADU"),
             ("TRF From Olamide Gboveola/January", "Olamide Gboveola"),
             ("Mbanking Trf: SKY/42;;AISHATU OBLAGUYE", "AISHATU OBLAGUYE"),
             ("Osaro Kaloyife", "Osaro Kaloyife"), ("NIP FRM UGOCHI KALMOLEJI 469-January", None),
             ("POS SETTLEMENT 1516", None), ("", None)]
    assert _staged(spark, [c[0] for c in cases], text.add_charge_sheet_payer) == [c[1] for c in cases]


def test_display_and_roster_names(spark):
    display = [("  ADA   OBI ", "Ada Obi"), ("O'NEIL-JONES", "O'Neil-Jones"), ("ABC", "ABC"), ("Ada obi", "Ada obi")]
    assert _one(spark, [c[0] for c in display], text.display_name) == [c[1] for c in display]
    roster = [("NIP FRM ADA OBI-installation", "ADA OBI"), ("nan", None), ("TRF FROM Musa/x", "Musa"),
              ("Ada #Obi!", "Ada Obi"), ("a", None), ("  ", None)]
    assert _one(spark, [c[0] for c in roster], text.roster_name) == [c[1] for c in roster]


def test_roster_candidates_and_validity(spark):
    cells = ["Ada Obi", "Transfer from MUSA BELLO 0800", "Jane Roe", "Acme", "Sani Abubakar",
             "INWARD TRANSFER FROM OLUWASEYI YAKENEJI"]
    df = spark.createDataFrame([(c,) for c in cells], "t string")
    rows = df.select(F.explode(text.roster_candidates(F.col("t"))).alias("c")) \
        .select(text.roster_name(F.col("c")).alias("n")).where(text.valid_roster_name(F.col("n")))
    assert sorted(r[0] for r in rows.distinct().collect()) == ["Ada Obi", "Jane Roe", "MUSA BELLO",
                                                              "OLUWASEYI YAKENEJI"]


def test_bank_flags_and_channels(spark):
    assert _one(spark, ["Zenith Bank", " kuda ", "Bankole Ade", "opay transfer", "", None],
                text.is_bank_name) == [True, True, False, True, False, False]
    df = spark.createDataFrame([("NIP FRM X", "FCMB"), ("paystack", "FCMB"), ("sms", "FCMB"),
                                ("transfrom", "Providus Bank"), ("x", "Providus Bank"), ("nip", "Paystack")],
                               "d string, b string")
    assert [r[0] for r in df.select(text.narration_channel("d", "b")).collect()] == \
        ["bank_transfer", "card", "", "bank_transfer", "", None]
    assert _one(spark, ["Installation fee", "SETUP", "monthly"], text.charge_type) == ["NRC", "NRC", "MRC"]


def test_amounts(spark):
    cases = [("₦25,000.00", Decimal("25000.00")), ("NGN 25,000", Decimal("25000.00")),
             ("(500.00)", Decimal("-500.00")), ("N/A", Decimal("0.00")), ("", None), ("  ", None),
             ("$1,234.567", Decimal("1234.57")), ("-40", Decimal("-40.00")), ("25000.0", Decimal("25000.00"))]
    assert _one(spark, [c[0] for c in cases], parsing.parsed_amount) == [c[1] for c in cases]


def test_dates(spark):
    cases = [("2024-03-06 09:30:00", dt.datetime(2024, 3, 6, 9, 30), dt.datetime(2024, 3, 6, 9, 30)),
             ("2024-03-06T09:30:00", dt.datetime(2024, 3, 6, 9, 30), dt.datetime(2024, 3, 6, 9, 30)),
             ("Mar 6, 2024 9:30:00 pm", dt.datetime(2024, 3, 6, 21, 30), dt.datetime(2024, 3, 6, 21, 30)),
             ("Mar 6, 2024 12:05:00 AM", dt.datetime(2024, 3, 6, 0, 5), dt.datetime(2024, 3, 6, 0, 5)),
             ("03/06/2024 09:30", dt.datetime(2024, 3, 6, 9, 30), dt.datetime(2024, 6, 3, 9, 30)),
             ("31/01/2024", None, dt.datetime(2024, 1, 31)),
             ("06 Mar 2024", dt.datetime(2024, 3, 6), dt.datetime(2024, 3, 6)),
             ("06-mar-24", dt.datetime(2024, 3, 6), dt.datetime(2024, 3, 6)),
             ("not a date", None, None), ("2024-02-30", None, None)]
    mf = _one(spark, [c[0] for c in cases], lambda c: parsing.parse_timestamp(c, parsing.ALL_FORMS_MONTH_FIRST))
    df_ = _one(spark, [c[0] for c in cases], lambda c: parsing.parse_timestamp(c, parsing.ALL_FORMS_DAY_FIRST))
    assert mf == [c[1] for c in cases]
    assert df_ == [c[2] for c in cases]


@pytest.mark.parametrize("value,expected", [("write to ada.obi@example.com today", "ada.obi@example.com"),
                                            ("none here", ""), (None, "")])
def test_email(spark, value, expected):
    assert _one(spark, [value], text.narration_email) == [expected]
