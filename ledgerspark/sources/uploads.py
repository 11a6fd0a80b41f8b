"""Uploaded files as they arrived: CSV texts read into numbered raw rows."""

from __future__ import annotations

import csv
import io
import itertools
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

UPLOAD_ROWS = "upload_id long, file_name string, row_no int, cells array<string>"
#: Records handed on at a time, so a large file is not held twice.
BATCH_RECORDS = 5_000


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("upload_id", pa.int64()), ("file_name", pa.string()), ("row_no", pa.int32()),
                        ("cells", pa.list_(pa.string()))])
    csv.field_size_limit(sys.maxsize)
    for batch in batches:
        for upload_id, name, content in zip(*batch.columns):
            text = io.StringIO(content.as_py().removeprefix("﻿"), newline="")
            filled = ((i, cells) for i, cells in enumerate(csv.reader(text)) if any(cells))
            while part := list(itertools.islice(filled, BATCH_RECORDS)):
                numbers, cells = zip(*part)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([upload_id.as_py()] * len(part), pa.int64()), pa.array([name.as_py()] * len(part), pa.string()),
                     pa.array(numbers, pa.int32()), pa.array(cells, pa.list_(pa.string()))], schema=schema)


def is_csv() -> Column:
    return F.lower("file_name").endswith(".csv")


def csv_upload_rows(uploads: DataFrame) -> DataFrame:
    """The records of every uploaded CSV file: (upload_id, file_name, row_no, cells).

    Quoted cells may hold commas, quotes and line breaks; line ends may be LF, CR or CRLF.
    Records are numbered from 0 within their upload; those without any text are left out.
    """
    texts = uploads.where(is_csv() & F.col("content").isNotNull())
    return texts.select(F.col("upload_id").cast("long"), "file_name", "content").mapInArrow(_records, UPLOAD_ROWS)


def refused_uploads(uploads: DataFrame) -> DataFrame:
    """Uploads that are not CSV files."""
    return uploads.where(~F.coalesce(is_csv(), F.lit(False))).select("upload_id", "file_name", "received_at")
