"""Reading money and dates written as text in statements, as built-in expressions.

Each recognised date form is matched by a regular expression and assembled with
``try_make_timestamp_ntz``, so a reading that is not a real calendar date is NULL and
no text is read in a form it was not written in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Currency marks removed from amounts, and the pattern of a plain decimal number.
_CURRENCY = r"₦|NGN|\$|,"
_PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


# White-space characters trimmed from the ends of statement text.
_WHITESPACE = " \t\n\r\x0b\x0c\u00a0"


def strip_ws(col: str | Column) -> Column:
    """Trim every kind of outer white space, not just spaces."""
    return F.trim(_c(col), F.lit(_WHITESPACE))


def amount_text(col: str | Column) -> Column:
    """The amount text without currency marks, separators or outer white space."""
    return strip_ws(F.regexp_replace(_c(col), _CURRENCY, ""))


def amount_value(col: str | Column) -> Column:
    """The amount as DECIMAL(18,2); ``(x)`` is negative; blank or other text gives NULL."""
    signed = F.regexp_replace(amount_text(col), r"^\(\s*(.*?)\s*\)$", "-$1")
    return F.when(signed.rlike(_PLAIN_NUMBER),
                  F.round(signed.try_cast("decimal(38,10)"), 2).try_cast("decimal(18,2)"))


def parsed_amount(col: str | Column) -> Column:
    """Statement amount reading: blank is NULL, unreadable text is 0."""
    return F.when(amount_text(col) == "", F.lit(None).cast("decimal(18,2)")).otherwise(
        F.coalesce(amount_value(col), F.lit(0).cast("decimal(18,2)")))


def _read(text: Column, shape: str, fmt: str) -> Column:
    """``fmt`` applied only to text of the given shape, so no text is read in another form
    and the formatter never has to reject it; impossible dates give NULL."""
    return F.when(text.rlike(shape), F.try_to_timestamp(text, F.lit(fmt)).cast("timestamp_ntz"))


def _iso(text: Column, allow_t: bool = True) -> Column:
    forms = [_read(text, r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
             _read(text, r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss")]
    if allow_t:
        forms.append(_read(text, r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$", "yyyy-MM-dd'T'HH:mm:ss"))
    return F.coalesce(*forms)


def _slashed(text: Column, month_first: bool, with_time: bool) -> Column:
    order = "M/d/yyyy" if month_first else "d/M/yyyy"
    forms = [_read(text, r"^\d{1,2}/\d{1,2}/\d{4}$", order)]
    if with_time:
        forms.append(_read(text, r"^\d{1,2}/\d{1,2}/\d{4} \d{2}:\d{2}$", order + " HH:mm"))
    return F.coalesce(*forms)


FORMS = {
    # yyyy-MM-dd, optionally with (space or T) HH:mm:ss
    "iso": lambda t: _iso(t, True),
    # yyyy-MM-dd, optionally with a space and HH:mm:ss
    "iso_space": lambda t: _iso(t, False),
    # yyyy-MM-dd HH:mm:ss, the time required
    "iso_time": lambda t: _read(t, r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss"),
    # MMM d, yyyy h:mm:ss am|pm (month and am/pm in any case)
    "mon_d_y_time": lambda t: _read(t, r"^[A-Za-z]{3} \d{1,2}, \d{4} \d{1,2}:\d{2}:\d{2} [AaPp][Mm]$",
                                    "MMM d, yyyy h:mm:ss a"),
    # dd MMM yyyy
    "d_mon_y": lambda t: _read(t, r"^\d{1,2} [A-Za-z]{3} \d{4}$", "d MMM yyyy"),
    # dd-MMM-yy, years 2000-2099
    "d_mon_yy": lambda t: _read(t, r"^\d{1,2}-[A-Za-z]{3}-\d{2}$", "d-MMM-yy"),
    # n/n/yyyy read month first or day first, optionally with HH:mm
    "mdy": lambda t: _slashed(t, True, True),
    "dmy": lambda t: _slashed(t, False, True),
    "mdy_date": lambda t: _slashed(t, True, False),
    "dmy_date": lambda t: _slashed(t, False, False),
}

# The form lists of each statement layout, tried in order.
GATEWAY_FORMS = ["iso", "mon_d_y_time", "mdy"]
GENERIC_FORMS = ["iso_space", "d_mon_yy", "mdy_date"]
CREDIT_FORMS = ["dmy_date"]
DEPOSIT_FORMS = ["d_mon_y", "dmy_date"]
ROSTER_FORMS = ["d_mon_y", "mdy_date"]
CHARGE_FORMS = ["iso_time", "d_mon_y"]
ALL_FORMS_MONTH_FIRST = ["iso", "mon_d_y_time", "d_mon_y", "d_mon_yy", "mdy"]
ALL_FORMS_DAY_FIRST = ["iso", "mon_d_y_time", "d_mon_y", "d_mon_yy", "dmy"]


def parse_timestamp(col: str | Column, forms: list[str]) -> Column:
    """The first of ``forms`` that reads the trimmed text, as TIMESTAMP_NTZ; else NULL."""
    text = strip_ws(col)
    return F.coalesce(*[FORMS[f](text) for f in forms])
