"""Ledger appends after a stopped run, odd file names, bracketed amounts, and numbering in ranges."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerspark.functions.ordering import exact_quantiles, with_group_positions, with_positions
from ledgerspark.functions.parsing import parsed_amount
from ledgerspark.operators.store import fresh_table
from ledgerspark.session import output_dir
from ledgerspark.sources.tables import LEDGER_COLUMNS, LEDGER_SCHEMA


def rows_of(spark, files):
    now = dt.datetime(2025, 1, 1)
    rows = [tuple({"id": i, "date": now, "amount": Decimal(1), "created_at": now, "file_source": f}.get(c) for c in LEDGER_COLUMNS)
            for i, f in enumerate(files)]
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def test_append_replaces_leftovers_of_a_stopped_run(spark):
    table = fresh_table(spark, output_dir(spark, "test"), "restart")
    batch = rows_of(spark, ["a b.csv", "a b.csv", "", None, "c.csv"])
    table.append(batch)
    # A run stopped before its commit: the data file is there, the catalog doesn't know the partition.
    spark.sql(f"ALTER TABLE {table.name} SET TBLPROPERTIES ('external.table.purge'='false')")
    location = [r.data_type for r in spark.sql(f"DESCRIBE FORMATTED {table.name}").collect() if r.col_name == "Location"][0]
    rows_of(spark, ["late.csv"]).write.mode("append").parquet(f"{location}/file_key=file%3Dlate.csv")
    assert {r.file_source: r.rows_added for r in table.append(rows_of(spark, ["late.csv"])).collect()} == {"late.csv": 1}
    assert table.read().where("file_source = 'late.csv'").count() == 1
    assert all(r.rows_added == 0 for r in table.append(batch).collect())
    assert sorted(r.file_source or "none" if r.file_source != "" else "" for r in table.read().collect()) == \
        ["", "a b.csv", "a b.csv", "c.csv", "late.csv", "none"]
    assert table.delete_file("").collect()[0].rows_deleted == 1 and table.count() == 5


def test_bracketed_amounts_with_a_currency_mark(spark):
    texts = ["(NGN 250,000)", "( 5.50 )", "(₦1)", "NGN 3", "", "N/A"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(parsed_amount("t").alias("v")).collect()
    assert [r.v for r in got] == [Decimal("-250000"), Decimal("-5.50"), Decimal("-1"), Decimal("3"), None, Decimal("0")]


def test_numbering_in_several_ranges(spark):
    rows = [(i, None if i % 10 == 0 else i % 3, "hot" if i % 3 else f"g{i}") for i in range(2000)]
    table = spark.createDataFrame(rows, "id long, value int, key string")
    got = with_positions(table, [("value", True), ("id", True)], num_ranges=7).collect()
    order = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[0]))
    assert [r.id for r in sorted(got, key=lambda r: r.position)] == [r[0] for r in order]
    numbered = with_group_positions(table, ["key"], [("id", False)], num_ranges=7).where(F.col("key") == "hot").collect()
    assert [r.position for r in sorted(numbered, key=lambda r: -r.id)] == list(range(1, len(numbered) + 1))
    assert with_positions(table.limit(0), [("id", True)]).count() == 0


def test_group_numbers_go_on_over_several_ranges(spark):
    """A hot group, a missing group and small ones, each numbered from 1 without gaps."""
    rows = [(i, None if i % 7 == 0 else "hot" if i % 5 else f"g{i % 15}") for i in range(3000)]
    table = spark.createDataFrame(rows, "id long, key string")
    got = {}
    for r in with_group_positions(table, ["key"], [("id", True)], num_ranges=9).collect():
        got.setdefault(r.key, []).append((r.id, r.position))
    for key in {k for _, k in rows}:
        ids = [i for i, k in rows if k == key]
        assert sorted(got[key]) == [(i, p + 1) for p, i in enumerate(ids)]


@pytest.mark.parametrize("values", [[4.0], [1.0, 2.0], [7.0] * 500 + [1.0, 9.5], [float(i * i % 101) for i in range(1000)] + [None]])
def test_quantiles_equal_numpy(spark, values):
    table = spark.createDataFrame([(v,) for v in values], "v double")
    probs = {"least": 0.0, "q1": 0.25, "median": 0.5, "q3": 0.75, "most": 1.0}
    found = exact_quantiles(table, "v", probs, num_ranges=5)
    got = spark.range(1).select(*[c.alias(k) for k, c in found.items()]).first()
    known = [v for v in values if v is not None]
    assert [got[k] for k in probs] == pytest.approx([np.quantile(known, p) for p in probs.values()])


def test_quantiles_of_nothing_are_null(spark):
    found = exact_quantiles(spark.createDataFrame([(None,)], "v double"), "v", {"median": 0.5})
    assert spark.range(1).select(found["median"].alias("m")).first().m is None
