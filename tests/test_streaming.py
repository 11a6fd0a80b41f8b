"""Streaming load of made-up statement files: exactly once, and equal to the batch load."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from ledgerspark.operators.ingest import normalise_statements
from ledgerspark.operators.store import fresh_table
from ledgerspark.sources.tables import RAW_ROW_SCHEMA
from ledgerspark.streaming.ingest import ingest_stream

GATEWAY_HEADER = ["Reference", "Transaction Date", "Customer (fullname)", "Customer (email)", "Amount Paid",
                  "Status", "Channel", "Card Bank", "Card Type", "Gateway Response", "Description"]


def _file(name, header, rows, when):
    lines = [(name, 0, None, 0, header, when)]
    lines += [(name, 0, None, i + 1, r, when) for i, r in enumerate(rows)]
    return lines


def _raw(spark):
    jan = dt.datetime(2025, 2, 1, 8)
    feb = dt.datetime(2025, 3, 1, 8)
    gateway = _file("paystack_jan.csv", GATEWAY_HEADER, [
        ["r1", "2025-01-06 09:30:00", "Ada Obi", "ada@example.com", "₦25,000.00", "success", "card", "Zenith Bank",
         "visa", "Approved", "January"],
        ["r2", "Jan 7, 2025 3:04:05 pm", "", "", "18000", "Success", "ussd", "", "", "Approved", ""],
        ["r3", "2025-01-08 10:00:00", "Musa Bello", "musa@example.com", "9000", "failed", "card", "", "", "Declined", ""],
    ], jan)
    generic = _file("kuda_jan.csv", ["Date", "Amount"], [["2025-01-06", "NGN 1200"], ["2025-01-07", "-40"]], feb)
    return gateway, generic


def test_stream_loads_each_file_once(spark):
    gateway, generic = _raw(spark)
    root = tempfile.mkdtemp(prefix="stream-")
    inbox = f"{root}/inbox"
    # Each inbox file holds whole statement files, as the loader expects.
    spark.createDataFrame(gateway, RAW_ROW_SCHEMA).coalesce(1).write.parquet(inbox, mode="append")
    spark.createDataFrame(generic + gateway, RAW_ROW_SCHEMA).coalesce(1).write.parquet(inbox, mode="append")
    table = fresh_table(spark, root, "streamed")
    ingest_stream(spark, inbox, table, f"{root}/checkpoint").awaitTermination()
    loaded = sorted((r.file_source, float(r.amount), r.customer_name) for r in table.read().collect())
    assert loaded == [("kuda_jan.csv", 1200.0, "Unknown Customer"),
                      ("paystack_jan.csv", 18000.0, "Unknown Customer"),
                      ("paystack_jan.csv", 25000.0, "Ada Obi")]
    # A restart over the same inbox and checkpoint adds nothing.
    ingest_stream(spark, inbox, table, f"{root}/checkpoint").awaitTermination()
    assert table.count() == 3
    # A fresh checkpoint replays every inbox file, and the append still refuses them.
    ingest_stream(spark, inbox, table, f"{root}/checkpoint2").awaitTermination()
    assert table.count() == 3
    batch = normalise_statements(spark.createDataFrame(gateway + generic, RAW_ROW_SCHEMA))
    assert sorted(r.id for r in batch.collect()) == sorted(r.id for r in table.read().collect())


def _statement_parts(spark):
    """A made-up statement of four payments whose lines arrive in two inbox files."""
    when = dt.datetime(2025, 2, 1, 8)
    rows = [[f"r{i}", f"2025-01-0{i} 09:30:00", "Ada Obi", "", f"{i}000", "success", "card", "", "", "", ""] for i in (1, 2, 3, 4)]
    lines = _file("paystack_jan.csv", GATEWAY_HEADER, rows, when)
    return [spark.createDataFrame(part, RAW_ROW_SCHEMA).coalesce(1) for part in (lines[:3], lines[3:])]


def _amounts(table):
    return sorted(float(r.amount) for r in table.read().collect())


def test_statement_over_two_inbox_files_loads_whole(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    table = fresh_table(spark, root, "streamed")
    first, second = _statement_parts(spark)
    first.write.parquet(f"{root}/inbox", mode="append")
    ingest_stream(spark, f"{root}/inbox", table, f"{root}/checkpoint").awaitTermination()
    assert _amounts(table) == [1000, 2000]
    second.write.parquet(f"{root}/inbox", mode="append")
    ingest_stream(spark, f"{root}/inbox", table, f"{root}/checkpoint").awaitTermination()
    assert _amounts(table) == [1000, 2000, 3000, 4000]


@pytest.mark.parametrize("written", [False, True])
def test_stop_inside_a_batch(spark, monkeypatch, written):
    """The stream stops before or after the ledger is written, but before the batch counts as done."""
    root = tempfile.mkdtemp(prefix="stream-")
    table = fresh_table(spark, root, "streamed")
    replace = table.replace

    def stop(rows, files):
        if written:
            replace(rows, files)
        raise RuntimeError("stopped for the test")

    first, second = _statement_parts(spark)
    first.write.parquet(f"{root}/inbox", mode="append")
    monkeypatch.setattr(table, "replace", stop)
    with pytest.raises(Exception, match="stopped for the test"):
        ingest_stream(spark, f"{root}/inbox", table, f"{root}/checkpoint").awaitTermination()
    monkeypatch.undo()
    second.write.parquet(f"{root}/inbox", mode="append")
    ingest_stream(spark, f"{root}/inbox", table, f"{root}/checkpoint").awaitTermination()
    assert _amounts(table) == [1000, 2000, 3000, 4000]


def test_the_other_ledger_is_read_once_for_all_batches(spark):
    gateway, generic = _raw(spark)
    root = tempfile.mkdtemp(prefix="stream-")
    for lines in (gateway, generic):
        spark.createDataFrame(lines, RAW_ROW_SCHEMA).coalesce(1).write.parquet(f"{root}/inbox", mode="append")
    read = spark.sparkContext.accumulator(0)

    def counted(frames):
        for frame in frames:
            read.add(len(frame))
            yield frame

    elsewhere = spark.createDataFrame([("kuda_jan.csv",)], "file_source string").mapInPandas(counted, "file_source string")
    table = fresh_table(spark, root, "streamed")
    ingest_stream(spark, f"{root}/inbox", table, f"{root}/checkpoint", loaded_elsewhere=elsewhere).awaitTermination()
    assert _amounts(table) == [18000, 25000]
    assert read.value == 1
