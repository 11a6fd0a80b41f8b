"""Ledger table writes on a small ledger built here (names and files are made up)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ledgerspark.operators import store
from ledgerspark.sources.tables import LEDGER_SCHEMA


def _ledger(spark):
    t = dt.datetime(2025, 1, 6, 10)
    made = dt.datetime(2025, 2, 1)
    rows = [
        (1, t, 100, "", "R1", "Ada Obi", "", "Paystack", "", "card", "", "success", "", "a.csv", made),
        (2, t, 100, "", None, "Ada Obi", "", "Paystack", "", "card", "", "success", "", "b.csv", made),
        (3, t, 100, "", "", "Ada Obi", "", "Paystack", "", "card", "", "success", "", "c.csv", made),
        (4, t, 250, "", "", None, "", None, "", "", "", "success", "", "c.csv", made),
        (5, t, 250, "", None, None, "", None, "", "", "", "success", "", None, made),
        (6, t, 999, "", "", "Musa", "", "FCMB", "", "", "", "success", "", "d.csv", made),
    ]
    df = spark.createDataFrame(rows, "id long, date timestamp_ntz, amount int, description string, reference string, "
                                     "customer_name string, customer_email string, bank string, customer_bank string, "
                                     "channel string, card_type string, status string, gateway_response string, "
                                     "file_source string, created_at timestamp")
    return df.select([F.col(f.name).cast(f.dataType) for f in LEDGER_SCHEMA.fields])


def _table(spark):
    return store.fresh_table(spark, tempfile.mkdtemp(prefix="ledger-", dir=os.environ.get("TMPDIR", "/tmp")), "t")


def test_append_is_idempotent(spark):
    tx = _ledger(spark)
    table = _table(spark)
    first = {r.file_source: r.rows_added for r in table.append(tx).collect()}
    assert first == {"a.csv": 1, "b.csv": 1, "c.csv": 2, None: 1, "d.csv": 1}
    again = {r.file_source: r.rows_added for r in table.append(tx).collect()}
    assert set(again.values()) == {0}
    assert sorted(r.id for r in table.read().collect()) == [1, 2, 3, 4, 5, 6]


def test_delete_and_clear(spark):
    tx = _ledger(spark)
    table = _table(spark)
    table.append(tx)
    assert table.delete_file("c.csv").collect()[0].rows_deleted == 2
    assert table.delete_file("nope.csv").collect()[0].rows_deleted == 0
    assert sorted(r.id for r in table.read().collect()) == [1, 2, 5, 6]
    assert table.clear().collect()[0].rows_deleted == 4
    assert table.count() == 0 and table.read().columns == [f.name for f in LEDGER_SCHEMA.fields]


def test_dedupe_rewrites_without_copies(spark):
    tx = _ledger(spark)
    removed = store.dedupe_ledger(tx)
    got = sorted((r.id, r.file_source, r.kept_id) for r in removed.collect())
    # 2 and 3: same payment (NULL reference reads as ''); 1 has its own reference;
    # 4 and 5: NULL names and NULL banks agree.
    assert got == [(3, "c.csv", 2), (5, None, 4)]
    table = _table(spark)
    table.append(tx)
    table.remove_rows(removed)
    assert sorted(r.id for r in table.read().collect()) == [1, 2, 4, 6]


def test_kept_rows_are_not_dealt_by_file(spark, monkeypatch):
    """Removing rows never gathers a file in one task: what is kept of it is staged by several."""
    table = _table(spark)
    rows = _ledger(spark).where("id = 1").drop("id").crossJoin(spark.range(4000))
    table.append(rows)
    staged = []
    monkeypatch.setattr(table, "finish_rewrite", lambda: staged.append(
        {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {table.name}").collect()}[store.PENDING_REWRITE]))
    # As with many removed rows: joins that deal their rows, into as many tasks as there are.
    dealt = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key, None) for key in dealt}
    try:
        for key, value in dealt.items():
            spark.conf.set(key, value)
        table.remove_rows(rows.where("id < 10"))
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    kept = spark.read.parquet(f"{staged[0]}/kept")
    assert kept.count() == 3990 and kept.select(F.input_file_name()).distinct().count() > 1


def test_odd_and_long_file_names(spark):
    """Names that a folder could not have load once, are told apart and can be deleted."""
    names = ["n" * 251 + ".csv", "n" * 250 + "x.csv", "a+b %2B.csv", "a b.csv", "é=/:.csv", "", None]
    tx = _ledger(spark).where("id = 1")
    rows = tx.drop("file_source").crossJoin(spark.createDataFrame([(n,) for n in names], "file_source string"))
    table = _table(spark)
    assert [r.rows_added for r in table.append(rows).collect()] == [1] * len(names)
    assert {r.rows_added for r in table.append(rows).collect()} == {0}
    assert table.not_loaded(rows).collect() == []
    for name in names[:-1]:
        assert table.delete_file(name).collect()[0].rows_deleted == 1
    assert [r.file_source for r in table.read().collect()] == [None]


def test_saved_analysis_reads_back(spark):
    """Runs are kept apart, and none is overwritten."""
    root = tempfile.mkdtemp(prefix="analyses-")
    first, second = (_ledger(spark).where(f"id {test} 3") for test in ("<=", ">"))
    store.save_analysis(first, root, "first")
    store.save_analysis(second, root, "second")
    loaded = store.load_analysis(spark, root, "first", LEDGER_SCHEMA)
    assert loaded.schema == LEDGER_SCHEMA and sorted(loaded.collect()) == sorted(first.collect())
    with pytest.raises(AnalysisException):
        store.save_analysis(second, root, "first")


def test_folders_grow_with_loads_not_with_files(spark):
    """An append is one partition, however many files it brings; other changes keep it whole."""
    table = _table(spark)
    one = _ledger(spark).where("id = 1").drop("id", "file_source")
    rows = one.crossJoin(spark.range(300)).withColumn("file_source", F.concat(F.lit("f"), F.col("id") % 100, F.lit(".csv")))
    table.append(rows)
    assert spark.sql(f"SHOW PARTITIONS {table.name}").count() == 1
    corrected = rows.where("id in (1, 102)").withColumn("amount", F.lit(7).cast("decimal(18,2)"))
    added = rows.where("id = 3").withColumn("file_source", F.lit("new.csv"))
    files = spark.createDataFrame([("f1.csv",), ("f2.csv",), ("f3.csv",), ("new.csv",)], "file_source string")
    for _ in range(2):
        table.replace(corrected.union(added.select(corrected.columns)), files)
        assert table.count() == 300 - 9 + 3 and table.read().where("amount = 7").count() == 2
    assert table.delete_file("f4.csv").collect()[0].rows_deleted == 3 and table.count() == 291
    assert spark.sql(f"SHOW PARTITIONS {table.name}").count() == 2
