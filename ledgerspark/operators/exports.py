"""Ledger exports as CSV datasets that read back as the same rows.

Every export is written in order by many tasks: the names of its files sort as its rows
do. A sheet (one customer's payments, say) is a folder of its own, and a large sheet is
split over several files rather than written by one task.
"""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Callable, Iterator
from itertools import groupby
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.ordering import with_group_positions
from ..session import shared_dir

# Functions that run in Python workers travel by value, so executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Quotes are doubled and spaces kept, so any text survives, line breaks included.
CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"', "emptyValue": "",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

#: Longest name, in bytes, that can name a folder once special characters are escaped.
FOLDER_BYTES = 75

_TEXTS = {"reference": "reference", "description": "description", "payment_processor": "bank",
          "customer_bank": "customer_bank", "channel": "channel", "card_type": "card_type",
          "file_source": "file_source"}
CUSTOMER_SHEET = ["date", "amount", *_TEXTS]
LEDGER_SHEET = ["date", "customer_name", "customer_email", "amount", *_TEXTS]


def write_csv(df: DataFrame, path: str, folders: list[str] | None = None) -> None:
    """Write a new CSV dataset, one folder per value of the ``folders`` columns."""
    df.write.mode("error").options(**CSV_OPTIONS).option("quoteAll", True).partitionBy(*folders or []).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a dataset of ``write_csv`` back; an empty text stays empty and is not NULL."""
    return spark.read.schema(schema).options(**CSV_OPTIONS, multiLine=True, nullValue="\0").csv(path)


def folder_name(name: str) -> Column:
    """A folder name for any text: missing, empty and very long ones get their own too."""
    col = F.col(name)
    return (F.when(col.isNull(), "missing")
            .when(F.octet_length(col) > FOLDER_BYTES, F.concat(F.lit("hash "), F.sha2(col, 256)))
            .otherwise(F.concat(F.lit("of "), col)))


def _local_folder(spark: SparkSession, path: str) -> str | None:
    """The folder as every machine's own file system names it, or None if it lies in another store."""
    scheme = urlsplit(path).scheme
    if not scheme and not urlsplit(shared_dir(spark)).scheme:
        scheme = urlsplit(spark.sparkContext.getCheckpointDir()).scheme
    folder = unquote(urlsplit(path).path) if urlsplit(path).scheme else path
    return folder if scheme == "file" and os.path.isabs(folder) else None


def _sheet_writer(root: str, folders: list[str],
                  header: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Writes sorted lines of text into a file per folder and task; gives each file and its number of lines."""

    def escaped(name: str) -> str:
        return re.sub(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""", lambda sign: f"%{ord(sign[0]):02X}", name)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = f"part-{TaskContext.get().partitionId():05d}.csv"
        lines = (line for batch in batches for line in zip(*(column.to_pylist() for column in batch.columns)))
        for names, sheet in groupby(lines, lambda line: line[:-1]):
            folder = "/".join(f"{column}={escaped(name)}" for column, name in zip(folders, names))
            os.makedirs(f"{root}/{folder}", exist_ok=True)
            written = 0
            with open(f"{root}/{folder}/{part}", "w", encoding="utf-8", newline="") as file:
                file.write(header + "\n")
                for line in sheet:
                    file.write(line[-1] + "\n")
                    written += 1
            yield pa.RecordBatch.from_pydict({"file": [f"{folder}/{part}"], "lines": [written]})

    return write


def export_sheets(lines: DataFrame, out_dir: str, sheet: list[str], order: list[str],
                  columns: list[Column] | None = None) -> None:
    """One folder per distinct value of the ``sheet`` columns, its lines in ``order``.

    The lines are dealt by ranges of sheet and order, so a customer with very many lines
    is written by several tasks. ``columns`` are those written, all by default. ``lines``
    is read twice; pass a checkpoint if it is dear to compute.

    In a folder that all machines have mounted, the tasks write the files themselves: there
    Spark's writer starts several processes for every file, which takes most of the time
    when there are very many sheets. The dataset ``_files`` then lists what was written.
    """
    folders = {f"sheet_{c}": folder_name(c) for c in sheet}
    by = [*folders, *order]
    dealt = lines.withColumns(folders).repartitionByRange(*by).sortWithinPartitions(*by)
    root = _local_folder(lines.sparkSession, out_dir)
    if root is None:
        write_csv(dealt.select(*folders, *(columns or lines.columns)), out_dir, list(folders))
        return
    cells = F.struct(*(columns or lines.columns))
    options = {name: str(value).lower() for name, value in CSV_OPTIONS.items()} | {"quoteAll": "true"}
    header = ",".join('"' + name.replace('"', '""') + '"' for name in lines.select(*(columns or lines.columns)).columns)
    files = dealt.select(*folders, F.to_csv(cells, options).alias("text")) \
        .mapInArrow(_sheet_writer(root, list(folders), header), "file string, lines long")
    write_csv(files, f"{out_dir}/_files")


def _export_value(column: str) -> Column:
    """A ledger value as exports show it: texts whole, '' for NULL."""
    if column == "amount":
        return F.col(column)
    value = F.substring(F.col("date").cast("string"), 1, 19) if column == "date" else F.col(_TEXTS.get(column, column))
    return F.coalesce(value, F.lit("")).alias(column)


def _headed(columns: list[str]) -> list[Column]:
    return [F.col(c).alias(c.replace("_", " ").title()) for c in columns]


def export_ledger(tx: DataFrame, out_dir: str) -> DataFrame:
    """Write the whole ledger, newest first; returns the exported values with their ids."""
    newest_first = tx.orderBy(F.desc("date"), "id").select(*map(_export_value, LEDGER_SHEET))
    write_csv(newest_first.select(_headed(LEDGER_SHEET)), out_dir)
    return tx.select("id", *map(_export_value, LEDGER_SHEET))


def export_customers(tx: DataFrame, out_dir: str, identifier: str | None = None) -> DataFrame:
    """Write each customer's payments, newest first, into a folder per customer name.

    With ``identifier`` there is one export: the payments whose name or e-mail equals it.
    Returns the exported values with the customer, the ledger id and the line number.
    """
    name = F.col("customer_name")
    if identifier is None:
        mine = tx.where(name != "").withColumn("customer", name)
    else:
        mine = tx.where((name == identifier) | (F.col("customer_email") == identifier)) \
            .withColumn("customer", F.lit(identifier))
    kept = mine.select("customer", "id", F.col("date").alias("_paid"), *map(_export_value, CUSTOMER_SHEET))
    numbered = with_group_positions(kept, ["customer"], [("_paid", False), ("id", True)], "line")
    shared_dir(tx.sparkSession)
    lines = numbered.select("customer", "id", F.col("line").cast("long").alias("line"),
                            *kept.columns[3:]).checkpoint()
    export_sheets(lines, out_dir, ["customer"], ["line"], _headed(CUSTOMER_SHEET))
    return lines
