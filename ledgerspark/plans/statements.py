"""Statement-ingest jobs over ``statement_rows`` (and ``payments``), with SQL statements.

Repeated deliveries of a file are read once: rows equal on (file, sheet, line) are
copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import statements as ops
from ..sources import statements as src
from ..sources.tables import read_ledger, read_table


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "statement_rows")


def statement_file_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.statement_file_validation(_raw(spark, tables_dir))


_LINES = """lines AS (
  SELECT file_source, sheet_index, row_no, any_value(cells) AS cells FROM statement_rows
  GROUP BY file_source, sheet_index, row_no),
flagged AS (
  SELECT *, coalesce(list_bool_and(list_transform(cells, lambda c: c IS NULL OR trim(c) = '')), true) AS is_empty
  FROM lines)"""

STATEMENT_FILE_VALIDATION_SQL = f"""
WITH {_LINES}
SELECT file_source,
  CASE WHEN contains(file_source, '.') THEN lower(split_part(file_source, '.', -1)) ELSE '' END AS extension,
  (CASE WHEN contains(file_source, '.') THEN lower(split_part(file_source, '.', -1)) ELSE '' END)
    IN ('csv', 'xlsx', 'xls', 'pdf') AS accepted,
  count(DISTINCT sheet_index)::INT AS sheets, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE is_empty)::BIGINT AS empty_rows,
  CASE WHEN NOT ((CASE WHEN contains(file_source, '.') THEN lower(split_part(file_source, '.', -1)) ELSE '' END)
                 IN ('csv', 'xlsx', 'xls', 'pdf')) THEN 'refused'
       WHEN count(*) = count(*) FILTER (WHERE is_empty) THEN 'empty' ELSE 'ok' END AS status
FROM flagged GROUP BY file_source
"""


def statement_header_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.header_rows(src.statement_lines(_raw(spark, tables_dir)))


def _has(label: str) -> str:
    return f"coalesce(list_bool_or(list_transform(cells, lambda c: contains(lower(trim(c)), '{label}'))), false)"


STATEMENT_HEADER_ROWS_SQL = f"""
WITH {_LINES},
scored AS (
  SELECT *, ({' + '.join(f'({_has(l)})::INT' for l in src.HEADER_LABELS)}) AS score FROM flagged),
per AS (
  SELECT file_source, sheet_index,
    min(row_no) FILTER (WHERE score >= 4 AND {_has('transaction date')} AND {_has('transaction details')}) AS q,
    min(row_no) FILTER (WHERE NOT is_empty) AS ne
  FROM scored GROUP BY file_source, sheet_index)
SELECT p.file_source, p.sheet_index, coalesce(q, ne)::INT AS header_row_no, l.cells AS header
FROM per p JOIN lines l ON l.file_source = p.file_source AND l.sheet_index = p.sheet_index
  AND l.row_no = coalesce(q, ne)
WHERE ne IS NOT NULL
"""


def normalized_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.normalized_headers(src.header_rows(src.statement_lines(_raw(spark, tables_dir))))


def statement_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = src.statement_lines(_raw(spark, tables_dir))
    return src.statement_sources(lines, src.header_rows(lines))


def gateway_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.gateway_payments(_raw(spark, tables_dir))


def gateway_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.gateway_rejects(_raw(spark, tables_dir))


def statement_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.statement_profile(_raw(spark, tables_dir))


def credit_statement_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.credit_statement_payments(_raw(spark, tables_dir))


def dedupe_by_narration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.dedupe_by_narration(_raw(spark, tables_dir))


def deposit_statement_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.deposit_statement_payments(_raw(spark, tables_dir))


def dedupe_by_reference(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.dedupe_by_reference(_raw(spark, tables_dir))


def generic_statement_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.generic_statement_payments(_raw(spark, tables_dir))


def pdf_page_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.pdf_page_tables(_raw(spark, tables_dir))


def parsed_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.parsed_amounts(_raw(spark, tables_dir))


def parsed_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.parsed_dates(_raw(spark, tables_dir))


def only_new_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.only_new_files(_raw(spark, tables_dir), read_ledger(spark, tables_dir))


ONLY_NEW_FILES_SQL = """
SELECT s.file_source, (p.file_source IS NOT NULL) AS already_loaded, s.row_count, s.received_at
FROM (SELECT file_source, count(*)::BIGINT AS row_count, min(received_at) AS received_at
      FROM statement_rows GROUP BY file_source) s
LEFT JOIN (SELECT DISTINCT file_source FROM payments WHERE file_source IS NOT NULL) p
  ON p.file_source = s.file_source
"""
