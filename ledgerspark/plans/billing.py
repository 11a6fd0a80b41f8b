"""Billing jobs over ``charge_sheets``, ``roster_sheets`` and ``payments``, with SQL statements.

The ledger cross-checks cover 2025-01-01 <= date < 2025-10-01 by default.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..operators import billing, exports, store
from ..session import output_dir, staged
from ..sources.tables import read_ledger, read_table

CUSTOMER_SEARCH = "ventures"


def _charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billing.mrc_charge_lines(read_table(spark, tables_dir, "charge_sheets"))


def _analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billing.mrc_workbook_analysis(_charges(spark, tables_dir))


def _rosters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "roster_sheets")


def mrc_charge_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _charges(spark, tables_dir)


def mrc_workbook_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saves the analysis under a new run id and returns it as read back by that id."""
    analysis = _analysis(spark, tables_dir)
    root, run_id = output_dir(spark, "mrc_workbook_analysis"), uuid.uuid4().hex
    store.save_analysis(analysis, root, run_id)
    return store.load_analysis(spark, root, run_id, analysis.schema)


def mrc_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billing.mrc_totals(_analysis(spark, tables_dir))


def mrc_month_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billing.mrc_month_matrix(_analysis(spark, tables_dir))


def mrc_customer_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billing.mrc_customer_ranking(_analysis(spark, tables_dir))


def mrc_customer_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billing.mrc_customer_filter(_analysis(spark, tables_dir), CUSTOMER_SEARCH)


def mrc_ledger_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billing.mrc_ledger_lines(_charges(spark, tables_dir), read_ledger(spark, tables_dir))


def mrc_ledger_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Also exports the matched ledger payments, one folder per workbook and customer."""
    charges = staged(_charges(spark, tables_dir), "charge-lines")
    out = output_dir(spark, "mrc_ledger_reconciliation")
    lines = billing.mrc_ledger_lines(charges, read_ledger(spark, tables_dir)).checkpoint()
    exports.export_sheets(lines, out, ["file_source", "customer_name"], ["date", "id"])
    return billing.mrc_ledger_reconciliation(billing.mrc_workbook_analysis(charges), lines)


def charge_arrears(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charges against money received, month by month, with the balance carried forward."""
    charges = _charges(spark, tables_dir)
    return billing.charge_arrears(charges, billing.mrc_ledger_lines(charges, read_ledger(spark, tables_dir)))


def charge_settlement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which monthly charges are paid, since when, and what is owed."""
    charges = staged(_charges(spark, tables_dir), "charge-lines")
    lines = staged(billing.mrc_ledger_lines(charges, read_ledger(spark, tables_dir)), "charge-payments")
    return billing.charge_settlement(billing.charge_arrears(charges, lines), lines)


def clean_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billing.clean_names(_rosters(spark, tables_dir))


def roster_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billing.roster_names(_rosters(spark, tables_dir))


def roster_deposits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billing.roster_deposits(_rosters(spark, tables_dir))


ROSTER_DEPOSITS_SQL = r"""
WITH lines AS (SELECT DISTINCT file_source, sheet_index, row_no, cells FROM roster_sheets),
head AS (SELECT file_source, list_position(cells, 'Value Date') AS d, list_position(cells, 'Transaction Details') AS t,
                list_position(cells, 'Deposit') AS a
         FROM lines WHERE sheet_index = 1 AND row_no = 0),
rows AS (SELECT l.file_source, l.row_no, trim(l.cells[h.d]) AS dtext, l.cells[h.t] AS details,
                trim(replace(l.cells[h.a], ',', '')) AS amt
         FROM lines l JOIN head h USING (file_source)
         WHERE l.sheet_index = 1 AND l.row_no >= 1 AND h.d IS NOT NULL AND h.t IS NOT NULL AND h.a IS NOT NULL),
parsed AS (SELECT file_source, row_no, details,
             CAST(coalesce(CASE WHEN regexp_matches(dtext, '^\d{1,2} [A-Za-z]{3} \d{4}$') THEN try_strptime(dtext, '%d %b %Y') END,
                           CASE WHEN regexp_matches(dtext, '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(dtext, '%m/%d/%Y') END) AS DATE) AS date,
             CASE WHEN regexp_matches(amt, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                  THEN round(TRY_CAST(amt AS DOUBLE), 2)::DECIMAL(18,2) END AS amount
           FROM rows)
SELECT file_source, row_no, date, details, amount, strftime(date, '%B') AS month_name, year(date)::INT AS year
FROM parsed WHERE date IS NOT NULL AND details IS NOT NULL AND trim(details) <> '' AND amount > 0
"""


def charge_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billing.charge_types(_rosters(spark, tables_dir))


CHARGE_TYPES_SQL = """
WITH lines AS (SELECT DISTINCT file_source, sheet_index, row_no, cells FROM roster_sheets),
head AS (SELECT file_source, list_position(cells, 'Transaction Details') AS t FROM lines
         WHERE sheet_index = 1 AND row_no = 0)
SELECT l.file_source, l.row_no,
  CASE WHEN regexp_matches(lower(coalesce(l.cells[h.t], '')), 'install|setup|nrc') THEN 'NRC' ELSE 'MRC' END AS charge_type
FROM lines l LEFT JOIN head h USING (file_source)
WHERE l.sheet_index = 1 AND l.row_no >= 1
"""


def _matches(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    rosters = _rosters(spark, tables_dir)
    names = billing.roster_names(rosters)
    return names, billing.roster_matches(billing.roster_deposits(rosters), names)


def roster_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _matches(spark, tables_dir)[1]


def _reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    names, matches = _matches(spark, tables_dir)
    return billing.roster_reconciliation(names, matches)


def roster_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports each customer's matched deposits, saves the reconciliation under a new run
    id and returns it as read back by that id."""
    names, matches = _matches(spark, tables_dir)
    out = output_dir(spark, "roster_reconciliation")
    matches = matches.checkpoint()
    exports.export_sheets(matches, f"{out}/deposits", ["file_source", "customer_name"], ["row_no"])
    result = billing.roster_reconciliation(names, matches)
    run_id = uuid.uuid4().hex
    store.save_analysis(result, f"{out}/saved", run_id)
    return store.load_analysis(spark, f"{out}/saved", run_id, result.schema)


def roster_month_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billing.roster_month_matrix(_reconciliation(spark, tables_dir))


def roster_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billing.roster_totals(_rosters(spark, tables_dir), _reconciliation(spark, tables_dir))
