"""CSV exports read back whole, uploaded CSV files, and loads that add nothing twice.

All names, payments and file contents are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pathlib import Path

from ledgerspark.operators import exports
from ledgerspark.operators.ingest import ingest_statements, load_uploads
from ledgerspark.operators.store import PENDING_REWRITE, fresh_table
from ledgerspark.session import output_dir
from ledgerspark.sources.tables import LEDGER_COLUMNS, LEDGER_SCHEMA, RAW_ROW_SCHEMA
from ledgerspark.sources.uploads import csv_upload_rows, refused_uploads

DAY = dt.datetime(2025, 1, 6, 10, 30)
GENERIC = "Date,Amount\r\n2025-01-02,100\r\n2025-01-03,\"1,250.50\"\r\n"


def ledger(spark, rows):
    base = {"date": DAY, "amount": Decimal("5.00"), "created_at": DAY}
    return spark.createDataFrame([tuple((base | r).get(c) for c in LEDGER_COLUMNS) for r in rows], LEDGER_SCHEMA)


def test_ledger_export_reads_back_whole(spark):
    texts = ['a "quoted", text', "two\nlines", "ends with \r\n", "  spaced  ", "", None, "\\", '"', "x" * 1000]
    tx = ledger(spark, [{"id": i, "description": t, "date": DAY + dt.timedelta(days=i % 3)} for i, t in enumerate(texts)])
    out = output_dir(spark, "test")
    returned = {r.id: r for r in exports.export_ledger(tx, out).collect()}
    schema = ", ".join(f"{c} {'decimal(18,2)' if c == 'amount' else 'string'}" for c in exports.LEDGER_SHEET)
    back = [tuple(r) for part in sorted(Path(out).glob("part-*")) for r in exports.read_csv(spark, str(part), schema).collect()]
    assert back == [tuple(returned[i])[1:] for i in sorted(returned, key=lambda i: (-(i % 3), i))]
    assert returned[1].description == "two\nlines" and returned[5].description == "" and returned[0].date == "2025-01-06 10:30:00"


def test_customer_export_has_a_folder_per_customer(spark):
    rows = [{"id": i, "customer_name": n, "customer_email": "a@x.ng" if i < 2 else None, "date": DAY + dt.timedelta(days=i)}
            for i, n in enumerate(["Ada", "Musa", "Ada", " ", "", None, "N" * 300])]
    out = output_dir(spark, "test")
    got = exports.export_customers(ledger(spark, rows), out).collect()
    assert {(r.customer, r.id, r.line) for r in got} == {("Ada", 2, 1), ("Ada", 0, 2), ("Musa", 1, 1), (" ", 3, 1), ("N" * 300, 6, 1)}
    back = exports.read_csv(spark, f"{out}/sheet_customer=of Ada", "date string, amount decimal(18,2)").collect()
    assert [r.date[:10] for r in back] == ["2025-01-08", "2025-01-06"]
    one = exports.export_customers(ledger(spark, rows), output_dir(spark, "test"), "a@x.ng").collect()
    assert [(r.customer, r.id, r.line) for r in sorted(one, key=lambda r: r.line)] == [("a@x.ng", 1, 1), ("a@x.ng", 0, 2)]


def sheet_texts(out):
    """What each sheet's files hold, in the order of their names."""
    return {str(folder.relative_to(out)): b"".join(part.read_bytes() for part in sorted(folder.glob("part-*")))
            for folder in Path(out).rglob("*sheet_*") if list(folder.glob("part-*"))}


def test_very_many_sheets_are_written_as_by_spark(spark):
    """The tasks write the files themselves, byte for byte what Spark's writer makes of the same lines."""
    names = ["Ada", "a/b=c:'d'%", "[x]{y}^", "é\tü", 'say "hi"', "", None, "N" * 300]
    lines = ledger(spark, [{"id": i, "customer_name": n, "bank": "FCMB", "description": t} for i, (n, t) in enumerate(
        (n, t) for n in names for t in ['a "quoted", text', "two\nlines", " spaced ", "", None, "\\"])])
    direct, plain = output_dir(spark, "test"), output_dir(spark, "test")
    exports.export_sheets(lines, direct, ["bank", "customer_name"], ["id"])
    folders = {f"sheet_{c}": exports.folder_name(c) for c in ("bank", "customer_name")}
    exports.write_csv(lines.withColumns(folders).coalesce(1).sortWithinPartitions("id").select(*folders, *lines.columns), plain, list(folders))
    assert sheet_texts(direct) == sheet_texts(plain)
    written = exports.read_csv(spark, f"{direct}/_files", "file string, lines long").collect()
    assert len({r.file.rsplit("/", 1)[0] for r in written}) == len(names) and sum(r.lines for r in written) == lines.count()


def uploads(spark, files):
    rows = [(i, name, DAY + dt.timedelta(days=i), content) for i, (name, content) in enumerate(files)]
    return spark.createDataFrame(rows, "upload_id long, file_name string, received_at timestamp, content string")


def test_csv_records(spark):
    content = '﻿a,"b,1"\r\n\r\n,,\n"say ""hi""\nthere"x, "y"\r"open,\nto the end'
    got = csv_upload_rows(uploads(spark, [("one.CSV", content), ("two.csv", None), ("three.csv", ""), ("four.txt", "a")])).collect()
    assert [(r.upload_id, r.row_no, r.cells) for r in sorted(got, key=lambda r: r.row_no)] == [
        (0, 0, ["a", "b,1"]), (0, 3, ['say "hi"\ntherex', ' "y"']), (0, 4, ["open,\nto the end"])]
    assert refused_uploads(uploads(spark, [("a.csv", ""), ("a.txt", "")])).count() == 1


def test_uploads_load_once(spark):
    files = uploads(spark, [("new.csv", GENERIC), ("new.csv", GENERIC + "2025-01-04,7\n"), ("old.csv", GENERIC), ("none.csv", "Date,Amount"),
                            ("b.xlsx", None), ("noextension", "x"), ("c.csv.bak", GENERIC)])
    table = fresh_table(spark, output_dir(spark, "test"), "uploads")
    table.append(ledger(spark, [{"id": 1, "file_source": "old.csv"}]))
    got = {r.upload_id: (r.outcome, r.rows_added, r.amount_added) for r in load_uploads(files, table).collect()}
    assert got == {0: ("loaded", 2, Decimal("1350.50")), 1: ("already_loaded", 0, 0), 2: ("already_loaded", 0, 0), 3: ("empty", 0, 0),
                   4: ("left", 0, 0), 5: ("refused", 0, 0), 6: ("refused", 0, 0)}
    assert table.count() == 3 and table.read().where("file_source = 'new.csv'").count() == 2
    assert {r.outcome for r in load_uploads(files, table).collect()} == {"already_loaded", "empty", "left", "refused"}
    assert table.count() == 3


def test_statements_are_appended_once(spark):
    lines = [["Date", "Amount"], ["2025-01-02", "100"], ["2025-01-03", "50"]]
    raw = spark.createDataFrame([(f, 0, None, i, cells, DAY) for f in ("new.csv", "old.csv") for i, cells in enumerate(lines)],
                                RAW_ROW_SCHEMA)
    table = fresh_table(spark, output_dir(spark, "test"), "ingest")
    table.append(ledger(spark, [{"id": 1, "file_source": "old.csv"}]))
    assert [r.file_source for r in ingest_statements(raw, table).collect()] == ["new.csv"] * 2
    assert table.count() == 3
    assert ingest_statements(raw, table).count() == 0 and table.count() == 3


def test_stopped_rewrite_is_finished_when_the_table_is_opened(spark, monkeypatch):
    table = fresh_table(spark, output_dir(spark, "test"), "rewrite")
    tx = ledger(spark, [{"id": i, "file_source": f} for i, f in enumerate(["a.csv", "a.csv", "", None, "b.csv"])])
    table.append(tx)
    with monkeypatch.context() as stopped:
        stopped.setattr(type(table), "finish_rewrite", lambda self: None)
        table.remove_rows(tx.where("id in (0, 2, 3)"))
    assert table.count() == 5
    # The overwrite began, but the emptied partitions were not dropped yet.
    table._replace_files(tx.where("id = 1"))
    assert sorted(r.id for r in table.create().read().collect()) == [1, 4]
    assert PENDING_REWRITE not in {r.key for r in spark.sql(f"SHOW TBLPROPERTIES {table.name}").collect()}
