"""Billing reconciliation: recurring-charge workbooks, customer rosters and the ledger.

Workbook rows arrive as raw rows (one per sheet line). Charge lines come from
per-row expressions; summaries are aggregates per (workbook, customer). Matching roster
deposits to roster names is a substring test; instead of testing every deposit against
every name of its workbook, each name is keyed by its rarest character trigram and only
deposits whose narration holds that trigram are tested, which loses no match because a
contained name's trigrams all occur in the narration.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions import text
from ..functions.common import MONTH_NAMES, TOTAL, date_lit
from ..functions.ordering import with_group_positions
from ..functions.parsing import CHARGE_FORMS, ROSTER_FORMS, amount_value, parse_timestamp, strip_ws
from ..sources.tables import distinct_lines

MONEY = "decimal(18,2)"
SUMMARY_SHEETS = ["August", "September"]
NO_DETAILS = "(No transaction details available)"
MRC_MONTHS = MONTH_NAMES[:9]


def _money(c) -> F.Column:
    return F.coalesce(amount_value(c), F.lit(0).cast(MONEY))


def _bad_name(c) -> F.Column:
    return c.isNull() | (strip_ws(c) == "") | F.upper(strip_ws(c)).isin("NAME", "NAN")


# ---------------------------------------------------------------- charge workbooks

def mrc_charge_lines(sheets: DataFrame) -> DataFrame:
    """One charge line per customer entry of each workbook sheet.

    August and September sheets hold (name, NRC, MRC) from line 2; the other sheets hold
    (date, account, details, entity, NRC, MRC) from line 3 with the payer read from the
    details. Names are tidied for display on both, so one customer keeps one name.
    """
    lines = distinct_lines(sheets)
    get = lambda i: F.get(F.col("cells"), i)
    summary = (lines.where(F.col("sheet_name").isin(SUMMARY_SHEETS) & (F.col("row_no") >= 2))
               .withColumn("_name", strip_ws(get(1)))
               .where(~_bad_name(F.col("_name")))
               .select("file_source", F.col("sheet_name").alias("month"), "row_no",
                       text.display_name(F.col("_name")).alias("customer_name"),
                       F.lit(None).cast("date").alias("date"), F.lit(NO_DETAILS).alias("details"),
                       F.lit(None).cast("string").alias("entity_number"),
                       _money(get(2)).alias("nrc"), _money(get(3)).alias("mrc")))
    detail = (lines.where(~F.col("sheet_name").isin(SUMMARY_SHEETS) & (F.col("row_no") >= 3))
              .withColumn("details", strip_ws(get(3)))
              .where(F.col("details").isNotNull() & (F.col("details") != "") & (F.lower("details") != "nan")))
    detail = text.add_charge_sheet_payer(detail, "details", "_payer")
    detail = (detail.where(~_bad_name(F.col("_payer")))
              .select("file_source", F.col("sheet_name").alias("month"), "row_no",
                      text.display_name(F.col("_payer")).alias("customer_name"),
                      F.to_date(parse_timestamp(get(1), CHARGE_FORMS)).alias("date"), "details",
                      strip_ws(get(4)).alias("entity_number"),
                      _money(get(5)).alias("nrc"), _money(get(6)).alias("mrc")))
    return summary.unionByName(detail)


def mrc_workbook_analysis(charges: DataFrame) -> DataFrame:
    """Per (workbook, customer): MRC and NRC totals, lines, mean MRC, active months, MRC by month."""
    per_month = (charges.groupBy("file_source", "customer_name", "month")
                 .agg(F.sum("mrc").cast(TOTAL).alias("m_mrc"), F.sum("nrc").cast(TOTAL).alias("m_nrc"),
                      F.count(F.lit(1)).alias("m_lines")))
    # One row per (workbook, customer, sheet): bounded by the sheets of a workbook.
    return per_month.groupBy("file_source", "customer_name").agg(
        F.sum("m_mrc").cast(TOTAL).alias("total_mrc"), F.sum("m_nrc").cast(TOTAL).alias("total_nrc"),
        F.sum("m_lines").cast("bigint").alias("lines"),
        F.count_if(F.col("m_mrc") > 0).cast("int").alias("active_months"),
        F.map_from_entries(F.collect_list(F.struct("month", "m_mrc"))).alias("monthly"),
    ).select("file_source", "customer_name", "total_mrc", "total_nrc", "lines",
             (F.col("total_mrc").cast("double") / F.col("lines")).alias("mean_mrc"),
             "active_months", "monthly")


def mrc_totals(analysis: DataFrame) -> DataFrame:
    return analysis.groupBy("file_source").agg(
        F.sum("total_mrc").cast(TOTAL).alias("total_mrc"), F.count(F.lit(1)).alias("customers"),
        F.sum("lines").cast("bigint").alias("lines"),
    ).select("file_source", "total_mrc", "customers",
             (F.col("total_mrc").cast("double") / F.col("customers")).alias("mean_mrc_per_customer"), "lines")


def mrc_month_matrix(analysis: DataFrame) -> DataFrame:
    """January..September MRC per customer (0 when absent), their total and the line count."""
    cols = [F.coalesce(F.col("monthly")[m], F.lit(0)).cast(TOTAL).alias(m.lower()) for m in MRC_MONTHS]
    out = analysis.select("file_source", "customer_name", *cols, "lines")
    total = sum((F.col(m.lower()) for m in MRC_MONTHS[1:]), F.col(MRC_MONTHS[0].lower()))
    return out.select("file_source", "customer_name", *[m.lower() for m in MRC_MONTHS],
                      total.cast(TOTAL).alias("total"), "lines")


def mrc_customer_ranking(analysis: DataFrame) -> DataFrame:
    """Numbers each workbook's customers by MRC total, by line count and by name.

    Numbering is per workbook; a workbook with very many customers is spread over
    several tasks by bucketed numbering.
    """
    base = analysis.select("file_source", "customer_name", "total_mrc", "lines")
    by_total = with_group_positions(base, ["file_source"], [("total_mrc", False), ("customer_name", True)], "by_total")
    by_lines = with_group_positions(base, ["file_source"], [("lines", False), ("customer_name", True)], "by_lines")
    by_name = with_group_positions(base, ["file_source"], [("customer_name", True)], "by_name")
    keys = ["file_source", "customer_name"]
    return (by_total.join(by_lines.select(*keys, "by_lines"), keys)
            .join(by_name.select(*keys, "by_name"), keys)
            .select(*keys, "total_mrc", "lines", F.col("by_total").cast("int").alias("by_total"),
                    F.col("by_lines").cast("int").alias("by_lines"), F.col("by_name").cast("int").alias("by_name")))


def mrc_customer_filter(analysis: DataFrame, q: str) -> DataFrame:
    """Customers whose name contains ``q`` as a literal, case-insensitive substring."""
    rows = analysis.where(F.lower("customer_name").contains((q or "").lower()))
    return rows.drop("monthly")


def _range(tx: DataFrame, start, end) -> DataFrame:
    return tx.where((F.col("date") >= date_lit(start).cast("timestamp_ntz"))
                    & (F.col("date") < date_lit(end).cast("timestamp_ntz")))


def mrc_ledger_lines(charges: DataFrame, tx: DataFrame, start=dt.date(2025, 1, 1),
                     end=dt.date(2025, 10, 1)) -> DataFrame:
    """Ledger payments of each workbook's customers (exact name) with start <= date < end."""
    names = charges.select("file_source", "customer_name").distinct()
    pays = _range(tx, start, end).where(F.col("customer_name").isNotNull()) \
        .select(F.col("file_source").alias("_paid_file"), "id", "customer_name", "date", "amount", "bank")
    return names.join(pays, "customer_name").select("file_source", "id", "customer_name", "date", "amount", "bank")


def mrc_ledger_reconciliation(analysis: DataFrame, ledger_lines: DataFrame) -> DataFrame:
    """Per workbook customer: money received, count, January..September and paying banks,
    with a GRAND TOTAL row per workbook."""
    month_no = F.month("date")
    per = ledger_lines.groupBy("file_source", "customer_name").agg(
        F.sum("amount").alias("received"), F.count(F.lit(1)).alias("payments"),
        *[F.sum(F.when(month_no == i + 1, F.col("amount"))).alias(m.lower()) for i, m in enumerate(MRC_MONTHS)],
        F.array_join(F.array_sort(F.collect_set("bank")), ", ").alias("banks"))
    cols = ["received"] + [m.lower() for m in MRC_MONTHS]
    rows = (analysis.select("file_source", "customer_name")
            .join(per, ["file_source", "customer_name"], "left")
            .select("file_source", "customer_name", F.lit(False).alias("is_total"),
                    *[F.coalesce(F.col(c), F.lit(0)).cast(TOTAL).alias(c) for c in cols[:1]],
                    F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
                    *[F.coalesce(F.col(c), F.lit(0)).cast(TOTAL).alias(c) for c in cols[1:]],
                    F.when(F.col("payments").isNull(), F.lit("No transactions found"))
                    .otherwise(F.col("banks")).alias("banks")))
    totals = rows.groupBy("file_source").agg(
        F.sum("received").cast(TOTAL).alias("received"), F.sum("payments").cast("bigint").alias("payments"),
        *[F.sum(F.col(m.lower())).cast(TOTAL).alias(m.lower()) for m in MRC_MONTHS])
    totals = totals.select("file_source", F.lit("GRAND TOTAL").alias("customer_name"), F.lit(True).alias("is_total"),
                           "received", "payments", *[m.lower() for m in MRC_MONTHS], F.lit("All").alias("banks"))
    return rows.unionByName(totals)


def charge_arrears(charges: DataFrame, ledger_lines: DataFrame) -> DataFrame:
    """What each workbook customer was charged and paid from January to September, with the balance.

    Every customer has a row for every month. The balance adds up what was charged and not
    received so far: above 0 the customer owes, below 0 they have paid ahead. Charges count
    on the sheet named after the month. Charges, payments and the empty grid are added up
    together, so no month is missing and nothing is joined.
    """
    none = F.lit(0).cast(TOTAL)
    month_no = F.array_position(F.array(*[F.lit(m) for m in MRC_MONTHS]), F.col("month")).cast("int")
    who = ["file_source", "customer_name"]
    grid = charges.select(*who).distinct().select(
        *who, F.explode(F.sequence(F.lit(1), F.lit(len(MRC_MONTHS)))).alias("month"), none.alias("charged"), none.alias("received"))
    charged = charges.select(*who, month_no.alias("month"), (F.col("mrc") + F.col("nrc")).cast(TOTAL).alias("charged"), none.alias("received")) \
        .where("month > 0")
    received = ledger_lines.select(*who, F.month("date").alias("month"), none.alias("charged"), F.col("amount").cast(TOTAL).alias("received"))
    months = grid.union(charged).union(received).groupBy(*who, "month").agg(
        F.sum("charged").cast(TOTAL).alias("charged"), F.sum("received").cast(TOTAL).alias("received"))
    so_far = Window.partitionBy(*who).orderBy("month")
    return months.withColumn("balance", F.sum(F.col("charged") - F.col("received")).over(so_far).cast(TOTAL))


def charge_settlement(arrears: DataFrame, ledger_lines: DataFrame) -> DataFrame:
    """Pay each customer's monthly charges from their payments, oldest first.

    ``arrears`` has what was charged in each month. Returns a row per month with charges:
    what is paid and owed of them, and the day of the payment that settled them, if one did.
    Payments are added up by day before they are put in order, so a customer is a row per
    day. Bills and money are laid end to end; a bill is settled on the first day by which
    the money reaches its end.
    """
    who = ["file_source", "customer_name"]
    bills = arrears.where("charged > 0").withColumn("due", F.sum("charged").over(Window.partitionBy(*who).orderBy("month")))
    days = ledger_lines.where("amount > 0").groupBy(*who, F.to_date("date").alias("day")).agg(F.sum("amount").cast(TOTAL).alias("money"))
    days = days.withColumn("reached", F.sum("money").over(Window.partitionBy(*who).orderBy("day")))
    events = bills.select(*who, F.col("due").cast(TOTAL).alias("at"), "month", "charged", F.lit(None).cast("date").alias("day")) \
        .union(days.select(*who, F.col("reached").cast(TOTAL), F.lit(None).cast("int"), F.lit(None).cast(TOTAL), "day"))
    # Of equal sums the bill comes first, so the day that reaches it exactly lies after it.
    later = Window.partitionBy(*who).orderBy("at", F.col("month").isNull(), "month", "day").rowsBetween(1, Window.unboundedFollowing)
    money = F.coalesce(F.max(F.when(F.col("month").isNull(), F.col("at"))).over(Window.partitionBy(*who)), F.lit(0))
    start = F.col("at") - F.col("charged")
    return events.withColumns({"settled_on": F.min("day").over(later), "money": money}).where("month is not null") \
        .withColumn("paid", F.greatest(F.lit(0), F.least(F.col("charged"), F.col("money") - start)).cast(TOTAL)) \
        .select(*who, "month", "charged", "paid", (F.col("charged") - F.col("paid")).cast(TOTAL).alias("owed"), "settled_on")


# ---------------------------------------------------------------- rosters

def _header_index(lines: DataFrame, sheet: int, label: str, alias: str) -> DataFrame:
    """Per workbook, the 0-based index of the column headed exactly ``label`` in row 0."""
    head = lines.where((F.col("sheet_index") == sheet) & (F.col("row_no") == 0))
    return head.select("file_source", (F.array_position("cells", label).cast("int") - 1).alias(alias))


def clean_names(roster_sheets: DataFrame) -> DataFrame:
    lines = distinct_lines(roster_sheets)
    cells = (lines.where((F.col("sheet_index") == 0) & (F.col("row_no") >= 1))
             .select(F.get(F.col("cells"), 0).alias("text")).where(F.col("text").isNotNull()).distinct())
    return cells.select("text", text.display_name(F.col("text")).alias("display"),
                        text.roster_name(F.col("text")).alias("roster"))


def roster_names(roster_sheets: DataFrame) -> DataFrame:
    """Valid customer names of each roster's Names column, pulled out of pasted narrations."""
    lines = distinct_lines(roster_sheets)
    idx = _header_index(lines, 0, "Names", "_i").where(F.col("_i") >= 0)
    cells = (lines.where((F.col("sheet_index") == 0) & (F.col("row_no") >= 1))
             .join(idx, "file_source")
             .select("file_source", strip_ws(F.get(F.col("cells"), F.col("_i"))).alias("_cell"))
             .where(F.col("_cell").isNotNull()))
    cands = cells.select("file_source", F.explode(text.roster_candidates(F.col("_cell"))).alias("_cand"))
    named = cands.select("file_source", text.roster_name(F.col("_cand")).alias("name"))
    return named.where(text.valid_roster_name(F.col("name")) & (F.length("name") > 2)).distinct()


def roster_deposits(roster_sheets: DataFrame) -> DataFrame:
    """Dated deposits of each roster workbook's deposits sheet."""
    lines = distinct_lines(roster_sheets)
    head = lines.where((F.col("sheet_index") == 1) & (F.col("row_no") == 0)).select(
        "file_source",
        (F.array_position("cells", "Value Date").cast("int") - 1).alias("_d"),
        (F.array_position("cells", "Transaction Details").cast("int") - 1).alias("_t"),
        (F.array_position("cells", "Deposit").cast("int") - 1).alias("_a"))
    head = head.where((F.col("_d") >= 0) & (F.col("_t") >= 0) & (F.col("_a") >= 0))
    rows = (lines.where((F.col("sheet_index") == 1) & (F.col("row_no") >= 1)).join(head, "file_source")
            .select("file_source", "row_no",
                    F.to_date(parse_timestamp(F.get(F.col("cells"), F.col("_d")), ROSTER_FORMS)).alias("date"),
                    F.get(F.col("cells"), F.col("_t")).alias("details"),
                    strip_ws(F.regexp_replace(F.get(F.col("cells"), F.col("_a")), ",", "")).alias("_amt")))
    number = F.when(F.col("_amt").rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"),
                    F.round(F.col("_amt").try_cast("double").try_cast("decimal(38,10)"), 2).try_cast(MONEY))
    kept = rows.withColumn("amount", number).where(
        F.col("date").isNotNull() & F.col("details").isNotNull() & (strip_ws(F.col("details")) != "")
        & (F.col("amount") > 0))
    return kept.select("file_source", "row_no", "date", "details", "amount",
                       F.date_format("date", "MMMM").alias("month_name"), F.year("date").cast("int").alias("year"))


def charge_types(roster_sheets: DataFrame) -> DataFrame:
    lines = distinct_lines(roster_sheets)
    idx = _header_index(lines, 1, "Transaction Details", "_t")
    rows = lines.where((F.col("sheet_index") == 1) & (F.col("row_no") >= 1)).join(idx, "file_source", "left")
    details = F.when(F.col("_t") >= 0, F.get(F.col("cells"), F.col("_t")))
    return rows.select("file_source", "row_no", text.charge_type(F.coalesce(details, F.lit(""))).alias("charge_type"))


def _grams(col, n: int):
    """Distinct substrings of length n of a string column (none when it is shorter)."""
    return F.array_distinct(F.filter(
        F.transform(F.sequence(F.lit(1), F.greatest(F.length(col) - (n - 1), F.lit(1))),
                    lambda i: F.substring(col, i, n)),
        lambda g: F.length(g) == n))


def roster_matches(deposits: DataFrame, names: DataFrame) -> DataFrame:
    """Each deposit's roster customer: the name appears in the narration (direct) or the
    payer named in the narration appears in the name (indirect); direct first, then the
    longest name, then the alphabetically first. Unmatched deposits give no row."""
    dep = text.add_roster_payer(deposits, "details", "_payer").select(
        "file_source", "row_no", "amount", "month_name", "details",
        F.lower("details").alias("_ldet"), F.lower("_payer").alias("_p"))
    nm = names.select("file_source", F.col("name").alias("customer_name"), F.lower("name").alias("_lname"))

    # Direct: key every name by its rarest trigram among this workbook's narrations.
    dgrams = dep.select("file_source", "row_no", F.explode(_grams(F.col("_ldet"), 3)).alias("_g"))
    dfreq = dgrams.groupBy("file_source", "_g").agg(F.count(F.lit(1)).alias("_n"))
    ngrams = nm.select("file_source", "customer_name", "_lname", F.explode(_grams(F.col("_lname"), 3)).alias("_g"))
    rarest = (ngrams.join(dfreq, ["file_source", "_g"])
              .groupBy("file_source", "customer_name", "_lname")
              .agg(F.min(F.struct("_n", "_g"))["_g"].alias("_g")))
    direct = (dgrams.join(rarest, ["file_source", "_g"])
              .join(dep.select("file_source", "row_no", "_ldet"), ["file_source", "row_no"])
              .where(F.col("_ldet").contains(F.col("_lname")))
              .select("file_source", "row_no", "customer_name", F.lit(True).alias("direct")))

    # Indirect: the payer (2+ characters) keyed by its rarest trigram among the names,
    # or by the whole payer when it is exactly two characters long.
    payers = dep.where(F.col("_p").isNotNull() & (F.length("_p") >= 2)).select("file_source", "row_no", "_p")
    nfreq = ngrams.groupBy("file_source", "_g").agg(F.count(F.lit(1)).alias("_n"))
    pgrams = payers.where(F.length("_p") >= 3).select("file_source", "row_no", "_p",
                                                      F.explode(_grams(F.col("_p"), 3)).alias("_g"))
    prarest = (pgrams.join(nfreq, ["file_source", "_g"])
               .groupBy("file_source", "row_no", "_p").agg(F.min(F.struct("_n", "_g"))["_g"].alias("_g")))
    long_ind = (prarest.join(ngrams, ["file_source", "_g"])
                .where(F.col("_lname").contains(F.col("_p"))).select("file_source", "row_no", "customer_name"))
    bigrams = nm.select("file_source", "customer_name", F.explode(_grams(F.col("_lname"), 2)).alias("_p"))
    short_ind = (payers.where(F.length("_p") == 2).join(bigrams, ["file_source", "_p"])
                 .select("file_source", "row_no", "customer_name"))
    indirect = long_ind.unionByName(short_ind).withColumn("direct", F.lit(False))

    pairs = direct.unionByName(indirect)
    best = pairs.groupBy("file_source", "row_no").agg(F.min(F.struct(
        (~F.col("direct")).alias("_indirect"), (-F.length("customer_name")).alias("_len"),
        F.col("customer_name").alias("_name"))).alias("_b"))
    out = best.join(dep.select("file_source", "row_no", "amount", "month_name", "details"), ["file_source", "row_no"])
    return out.select("file_source", "row_no", F.col("_b._name").alias("customer_name"),
                      (~F.col("_b._indirect")).alias("direct"), "amount", "month_name",
                      text.charge_type(F.col("details")).alias("charge_type"))


def roster_reconciliation(names: DataFrame, matches: DataFrame) -> DataFrame:
    """Every roster name (non-payers included) with MRC and NRC totals, count and amounts by month."""
    per_month = matches.groupBy("file_source", "customer_name", "month_name").agg(
        F.sum(F.when(F.col("charge_type") == "MRC", F.col("amount"))).alias("_mrc"),
        F.sum(F.when(F.col("charge_type") == "NRC", F.col("amount"))).alias("_nrc"),
        F.sum("amount").alias("_all"), F.count(F.lit(1)).alias("_n"))
    per = per_month.groupBy("file_source", "customer_name").agg(
        F.sum("_mrc").alias("mrc_total"), F.sum("_nrc").alias("nrc_total"), F.sum("_n").alias("payments"),
        F.map_from_entries(F.collect_list(F.struct("month_name", F.col("_all").cast(TOTAL)))).alias("monthly"))
    base = names.select("file_source", F.col("name").alias("customer_name"))
    joined = base.join(per, ["file_source", "customer_name"], "left")
    return joined.select(
        "file_source", "customer_name",
        F.coalesce("mrc_total", F.lit(0)).cast(TOTAL).alias("mrc_total"),
        F.coalesce("nrc_total", F.lit(0)).cast(TOTAL).alias("nrc_total"),
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        F.coalesce("monthly", F.create_map().cast("map<string,decimal(38,2)>")).alias("monthly"))


def roster_month_matrix(reconciliation: DataFrame) -> DataFrame:
    """January..December per roster customer with totals, and a TOTAL row per workbook."""
    months = [m.lower() for m in MONTH_NAMES]
    rows = reconciliation.select(
        "file_source", "customer_name", F.lit(False).alias("is_total"),
        *[F.coalesce(F.col("monthly")[m], F.lit(0)).cast(TOTAL).alias(m.lower()) for m in MONTH_NAMES],
        (F.col("mrc_total") + F.col("nrc_total")).cast(TOTAL).alias("total"), "payments")
    totals = rows.groupBy("file_source").agg(
        *[F.sum(m).cast(TOTAL).alias(m) for m in months], F.sum("total").cast(TOTAL).alias("total"),
        F.sum("payments").cast("bigint").alias("payments"))
    totals = totals.select("file_source", F.lit("TOTAL").alias("customer_name"), F.lit(True).alias("is_total"),
                           *months, "total", "payments")
    return rows.unionByName(totals)


def roster_totals(roster_sheets: DataFrame, reconciliation: DataFrame) -> DataFrame:
    """Per roster workbook with a Names column: customers, entries, MRC, NRC and payments."""
    lines = distinct_lines(roster_sheets)
    files = _header_index(lines, 0, "Names", "_i").where(F.col("_i") >= 0).select("file_source").distinct()
    per = reconciliation.groupBy("file_source").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("mrc_total").alias("total_mrc"),
        F.sum("nrc_total").alias("total_nrc"), F.sum("payments").alias("payments"))
    out = files.join(per, "file_source", "left")
    return out.select("file_source", F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
                      F.coalesce("customers", F.lit(0)).cast("bigint").alias("entries"),
                      F.coalesce("total_mrc", F.lit(0)).cast(TOTAL).alias("total_mrc"),
                      F.coalesce("total_nrc", F.lit(0)).cast(TOTAL).alias("total_nrc"),
                      F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"))
