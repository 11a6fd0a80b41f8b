"""Reading a payer by layouts, on narrations made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerspark.functions.layouts import Layout, first_payer


def _payers(spark, texts, layouts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r[1] for r in df.select("i", first_payer(F.col("t"), layouts)).orderBy("i").collect()]


def test_first_layout_that_gives_a_payer_wins(spark):
    layouts = [Layout("PAID BY <text>;", accept=lambda part: part != "till"), Layout("<text> paid #$")]
    texts = ["paid  by ADA OBI ;x", "PAID BY till;", "Musa (shop) PAID 20", "PAID BY ;", "", None]
    assert _payers(spark, texts, layouts) == ["ADA OBI", None, "Musa (shop)", None, None, None]


def test_signs_of_regular_expressions_are_plain_text(spark):
    assert _payers(spark, ["a.b|c*Ada", "aXb|c*Ada"], [Layout("a.b|c*<name>")]) == ["Ada", None]
