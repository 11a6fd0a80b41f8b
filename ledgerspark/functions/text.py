"""Names, banks, e-mails, channels and charge types read from free text.

All of it is built-in column expressions (regular expressions and higher-order array
functions), so it runs inside whole-stage code generation with no Python on the
executors. Rule lists are ordered: the first hit wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .layouts import Layout, all_parts, first_payer, holds_any
from .parsing import strip_ws

# Payer-bank aliases and the bank each names, in the order they are tried.
BANK_ALIASES = [
    ("gtbank", "GTBank"), ("gt bank", "GTBank"), ("guaranty trust", "GTBank"),
    ("access", "Access Bank"), ("access bank", "Access Bank"),
    ("zenith", "Zenith Bank"), ("zenith bank", "Zenith Bank"),
    ("first bank", "First Bank"), ("firstbank", "First Bank"), ("fbn", "First Bank"),
    ("uba", "UBA"), ("united bank", "UBA"),
    ("fidelity", "Fidelity Bank"), ("fidelity bank", "Fidelity Bank"),
    ("union", "Union Bank"), ("union bank", "Union Bank"),
    ("stanbic", "Stanbic IBTC"), ("stanbic ibtc", "Stanbic IBTC"),
    ("sterling", "Sterling Bank"), ("sterling bank", "Sterling Bank"),
    ("wema", "Wema Bank"), ("wema bank", "Wema Bank"),
    ("polaris", "Polaris Bank"), ("polaris bank", "Polaris Bank"),
    ("ecobank", "Ecobank"), ("fcmb", "FCMB"), ("opay", "OPay"),
    ("kuda", "Kuda Bank"), ("kuda bank", "Kuda Bank"), ("palmpay", "PalmPay"),
]

# E-mail address inside a narration.
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def extract(text: Column, pattern: str, group: int = 1) -> Column:
    """The group of the first match, or NULL when the pattern does not occur."""
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, group))


def _alternation(words: list[str]) -> str:
    return "|".join(r"\Q" + w + r"\E" for w in words)


def contains_any(text: Column, words: list[str]) -> Column:
    """True when ``text`` contains any of the literal words (one regular expression)."""
    return F.coalesce(text.rlike("(?s)" + _alternation(words)), F.lit(False))


def staged(df: DataFrame, steps: list[tuple[str, Column]], keep: list[str]) -> DataFrame:
    """Add ``steps`` as columns one after another, then drop those not in ``keep``.

    Each heavy expression becomes a column that later steps reference, so it is computed
    once per row instead of being copied into every expression that uses it.
    """
    for name, expr in steps:
        df = df.withColumn(name, expr)
    return df.drop(*[n for n, _ in steps if n not in keep])


# ---------------------------------------------------------------- casing and cleaning

def title_case(col: str | Column) -> Column:
    """First letter of each run of letters upper-cased, the rest lower-cased."""
    runs = F.regexp_extract_all(_c(col), F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    return F.array_join(F.transform(runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)),
                                                            F.lower(F.substring(r, 2, 1 << 30)))), "")


def is_upper(col: str | Column) -> Column:
    """Has an upper-case letter and no lower-case one."""
    c = _c(col)
    return c.rlike(r"\p{Lu}") & ~c.rlike(r"\p{Ll}")


def collapse_ws(col: str | Column) -> Column:
    return strip_ws(F.regexp_replace(_c(col), r"(?U)\s+", " "))


def display_name(col: str | Column, limit: int = 80) -> Column:
    """Billing display form: single spaces, title case when all upper and over 3 long, 80 chars."""
    c = collapse_ws(col)
    titled = F.when(is_upper(c) & (F.length(c) > 3), title_case(c)).otherwise(c)
    return F.substring(titled, 1, limit)


def roster_name(col: str | Column) -> Column:
    """Roster matching form; NULL when nothing of at least 2 characters is left."""
    c = strip_ws(col)
    c = F.when((c == "") | (F.lower(c) == "nan"), F.lit(None)).otherwise(c)
    c = F.regexp_replace(c, r"(?i)^(NIP FRM|TRF FROM|FROM)\s*", "")
    c = F.regexp_replace(c, r"-[^-]*$", "")
    c = F.regexp_replace(c, r"/[^/]*$", "")
    c = collapse_ws(c)
    c = F.regexp_replace(c, r"(?U)[^\w\s\-&.,()]", "")
    c = collapse_ws(c)
    return F.when(F.length(c) >= 2, c)


# ---------------------------------------------------------------- banks, e-mail, channel

def is_bank_name(col: str | Column) -> Column:
    """The trimmed lower-case text is an alias, starts with ``alias `` or ends with `` alias``."""
    t = F.lower(strip_ws(col))
    names = "(?:" + _alternation([a for a, _ in BANK_ALIASES]) + ")"
    pattern = "^" + names + " |(?:^| )" + names + "$"
    return F.coalesce(t.rlike(pattern), F.lit(False))


def _first_alias(text: Column) -> Column:
    """Bank of the first alias (in list order) contained in ``text``, a column reference."""
    # Not a filter over an array of aliases: ``text`` would be worked out anew for each of them.
    return F.coalesce(*[F.when(text.contains(alias), F.lit(bank)) for alias, bank in BANK_ALIASES])


def add_payer_bank(df: DataFrame, src: str, out: str = "payer_bank") -> DataFrame:
    """The payer's bank: first alias in the word run after ``from``, else anywhere, else ''."""
    return staged(df, [
        ("_pb_text", F.lower(F.coalesce(F.col(src), F.lit("")))),
        ("_pb_cand", F.trim(extract(F.col("_pb_text"), r"from\s+([A-Za-z][A-Za-z\s]*?)[\s/\-]"))),
        (out, F.coalesce(_first_alias(F.col("_pb_cand")), _first_alias(F.col("_pb_text")), F.lit(""))),
    ], [out])


def narration_email(col: str | Column) -> Column:
    # The pattern is slow on long words, and most narrations have no address.
    return F.when(_c(col).contains("@"), F.regexp_extract(_c(col), EMAIL_PATTERN, 0)).otherwise("")


def narration_channel(description: str | Column, bank: str | Column) -> Column:
    """bank_transfer / card / '' from words in a Providus Bank or FCMB narration."""
    text = F.lower(F.coalesce(_c(description), F.lit("")))
    b = _c(bank)
    providus = F.when(contains_any(text, ["transfer", "from"]), "bank_transfer").otherwise("")
    fcmb = (F.when(contains_any(text, ["nip", "trf", "transfer"]), "bank_transfer")
            .when(text.contains("paystack"), "card").otherwise(""))
    return F.when(b == "Providus Bank", providus).when(b == "FCMB", fcmb)


def charge_type(col: str | Column) -> Column:
    """NRC for installation, setup or nrc narrations; MRC otherwise."""
    text = F.lower(F.coalesce(_c(col), F.lit("")))
    return F.when(contains_any(text, ["install", "setup", "nrc"]), "NRC").otherwise("MRC")


# ---------------------------------------------------------------- payer names

def _tidy(name: Column) -> Column:
    """Title case for names written in capitals only."""
    return F.when(is_upper(name), title_case(name)).otherwise(name)


def _all_capitalised(text: Column) -> Column:
    words = F.split(text, r"\s+")
    return (F.size(words) <= 6) & F.forall(words, lambda w: w.rlike(r"^\p{Lu}"))


CHARGE_SHEET_LAYOUTS = [
    Layout("NIP FRM <name>-"), Layout("NIP FRM <name>$"), Layout("From @/<name>/"), Layout("TRF From <name>/"),
    Layout("Mbanking Trf:…;;<name>"), Layout("^<text>$", accept=_all_capitalised),
]

ROSTER_LAYOUTS = [
    Layout("NIP FRM <text>-"), Layout("TRF From <text>/"), Layout("From <text>/"),
    Layout("INWARD TRANSFER~(…)…From…/<text>/"),
]

# What stands right before the payer in a deposit narration: "NIP FRM x", "CSH DEPOSIT BY:x",
# "TRANSFER B/O: x", "CDB x", and two semicolons after a mobile transfer's reference.
DEPOSIT_MARKS = r"(?i)(?<![A-Za-z])(?:by:|b/o:|(?:from|frm|cdb)(?![A-Za-z]))|;;"
# Words that the bank writes into narrations itself.
BANKING_WORDS = ("app", "mob", "qtmob", "trf", "tsf", "txn", "nip", "nxg", "pos", "mbanking", "transfer", "deposit",
                 "settlement", "sweep", "chrg", "charge", "charges", "fee", "alert", "vat")
# Words for what a subscriber pays for.
SERVICE_WORDS = ("subscription", "sub", "internet", "wifi", "fibre", "renewal", "installation", "setup", "upgrade",
                 "payment", "balance", "rent", "top up", "plan", "link", "invoice")
# A name in capitals, then a note that isn't.
NAME_AND_NOTE = r"(?s)^((?:[\p{Lu}.'&]+\s+)+[\p{Lu}.'&]{2,})\s+(?!(?i:ltd|plc|limited)\b)\p{L}*\p{Ll}.*$"
# Money that comes back is nobody's payment.
REVERSALS = r"(?i)\b(?:rvsl|rsvl|reversal|reversed)\b"


def add_charge_sheet_payer(df: DataFrame, src: str, out: str = "payer") -> DataFrame:
    """Payer named in a charge-sheet narration, in its own case; NULL if none."""
    return df.withColumn(out, first_payer(strip_ws(F.col(src)), CHARGE_SHEET_LAYOUTS))


def add_roster_payer(df: DataFrame, src: str, out: str = "payer") -> DataFrame:
    """Payer named in a roster deposit narration, in roster matching form."""
    return staged(df, [("_named", first_payer(F.col(src), ROSTER_LAYOUTS)), (out, roster_name("_named"))], [out])


def _is_payer_field(field: Column) -> Column:
    """Whether a field of a narration is a name: words, and no code, bank, service or banking word."""
    other = r"(?i)\d{3}|\b(?:" + "|".join(BANKING_WORDS + SERVICE_WORDS) + r")\b"
    return field.rlike(r"\p{L}{2}") & ~field.rlike(other) & ~is_bank_name(field)


def add_deposit_payer(df: DataFrame, src: str, out: str = "payer") -> DataFrame:
    """Payer of a deposit/withdrawal statement narration.

    A narration is a row of fields between slashes, bars, semicolons and dashes. The payer is
    the first field after a mark such as ``from`` that is a name; without a mark, the first
    such field of all. ``Unknown Customer`` where there is none, '' for an empty narration.
    """
    text, name = F.col("_text"), F.col("_named")
    fields = F.transform(F.split("_after", r"[/|;\-]"), lambda f: F.regexp_replace(
        strip_ws(F.regexp_replace(f, r"(?i)\s(?:for|to)(?:\s.*)?$", "")), NAME_AND_NOTE, "$1"))
    return staged(df, [
        ("_text", strip_ws(F.coalesce(F.col(src), F.lit("")))),
        ("_after", F.element_at(F.split(text, DEPOSIT_MARKS, 2), -1)),
        ("_named", F.when(~text.rlike(REVERSALS), F.get(F.filter(fields, _is_payer_field), 0))),
        ("_spaced", F.regexp_replace(name, r"\s+", " ")),
        (out, F.coalesce(_tidy(F.col("_spaced")), F.when(text == "", "").otherwise("Unknown Customer"))),
    ], [out])


# Words that show that a text after ``from`` is no payer, and those that no payer's name has.
CREDIT_NOT_A_PAYER = ("providus", "transfer", "credit", "reversal", "charge", "fee", "branch")
CREDIT_NOT_IN_NAMES = ("providus", "bank", "reversal", "charge", "fee")
# Neighbouring words that are each written as Title or as UPPER.
_CAPITAL_WORD = "[A-Z](?:[a-z]*|[A-Z]*)"
CAPITAL_WORDS = rf"(?<!\S)({_CAPITAL_WORD}(?:\s+{_CAPITAL_WORD})*)(?!\S)"


def longest_name(text: Column) -> Column:
    """Of the runs of two to six capitalised words, the one with the most letters, the first
    of equals; NULL when there is none."""
    runs = F.regexp_extract_all(F.regexp_replace(text, "[^A-Za-z]+", " "), F.lit(CAPITAL_WORDS), 1)
    sized = F.transform(runs, lambda run, at: F.struct(F.length(F.replace(run, F.lit(" "), F.lit(""))).alias("letters"),
                                                       (-at).alias("place"), run.alias("name")))
    return F.array_max(F.filter(sized, lambda r: F.size(F.split(r["name"], " ")).between(2, 6)))["name"]


def add_credit_payer(df: DataFrame, src: str, out: str = "payer") -> DataFrame:
    """Payer of a credit/debit statement narration; '' when it names none.

    The payer stands after ``from``: between slashes beside the bank's name, or else up to a
    dash or semicolon. Without one there, the longest name in the whole text counts.
    """
    text, rest, said, name = F.col("_text"), F.col("_rest"), F.col("_said"), F.col("_named")
    fields = F.filter(F.transform(F.split(rest, "/"), lambda f: strip_ws(f)), lambda f: f != "")
    before_dash = F.transform(F.filter(fields, lambda f: f.rlike("[A-Za-z]")),
                              lambda f: strip_ws(F.substring_index(f, "-", 1)))
    between_slashes = F.get(F.filter(F.concat(before_dash, fields), lambda f: (f != "") & ~is_bank_name(f)), 0)
    is_payer = said.rlike("[A-Za-z]") & ~holds_any(said, CREDIT_NOT_A_PAYER) & ~is_bank_name(said)
    return staged(df, [
        ("_text", F.coalesce(F.col(src), F.lit(""))),
        ("_rest", first_payer(text, [Layout("from <text>")])),
        ("_said", F.when(rest.contains("/"), between_slashes).otherwise(strip_ws(F.regexp_substr(rest, F.lit("^[^-;]+"))))),
        ("_named", F.coalesce(F.when(is_payer, F.regexp_replace(said, r"\s+", " ")), longest_name(text), F.lit(""))),
        (out, F.when(holds_any(name, CREDIT_NOT_IN_NAMES), "").otherwise(_tidy(name))),
    ], [out])


# ---------------------------------------------------------------- roster entries

PASTED_LAYOUTS = [Layout(start + end) for start in ("Transfer from <name>", "INWARD TRANSFER~FROM <name>") for end in "#$"]
# A capital and then 2 to 20 capitals or spaces, between word boundaries.
CAPITALS = r"\b([A-Z][A-Z\s]{2,20})\b"
# Words of narrations that are written in capitals too.
ROSTER_EXCLUDED = ("transfer", "banking", "trf", "inward", "nip", "fcmb", "acb", "sky")
# Words that make a cleaned roster entry a narration or a bank rather than a customer.
ROSTER_INVALID = ("transfer", "banking", "trf from", "trf:", "nip frm", "app:", "paystack", "providus",
                  "uba", "fcmb", "acb", "gtb", "access", "zenith", "first bank", "firstbank", "wema",
                  "union", "sterling", "polaris", "kuda", "opay", "palmpay")


def roster_candidates(col: str | Column) -> Column:
    """Names pulled out of a roster cell; the cell itself when none is found."""
    cell = strip_ws(col)
    capitals = F.filter(F.regexp_extract_all(cell, F.lit(CAPITALS), 1), lambda n: ~holds_any(n, ROSTER_EXCLUDED))
    names = F.filter(F.concat(all_parts(cell, PASTED_LAYOUTS), F.transform(capitals, lambda n: strip_ws(n))),
                     lambda n: F.length(n) > 3)
    return F.when(F.size(names) > 0, names).otherwise(F.array(cell))


def valid_roster_name(col: str | Column) -> Column:
    """Whether a cleaned roster entry is a customer: two words or more, none of a narration."""
    name = F.coalesce(_c(col), F.lit(""))
    return name.rlike(r"\p{L}") & name.rlike(r"\S\s+\S") & ~holds_any(name, ROSTER_INVALID)
