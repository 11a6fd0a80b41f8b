"""Payers read from narrations by the layouts that banks write them in.

A layout is written as the narration shows it, with signs for the parts that vary:

====================  ==========================================================
``<text>``            the payer: any text
``<name>``            the payer: letters and spaces
``…``                 anything, as little as possible; ``~`` the same without ``(``
``#`` and ``@``       a run of digits, a run of letters
``^`` and ``$``       the start and the end of the narration
====================  ==========================================================

A space stands for any white space. A payer runs up to what follows it in the layout.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from .parsing import strip_ws

_PAYER = {"<text>": ".+", "<name>": r"[A-Za-z][A-Za-z\s]+"}
_SIGNS = {"…": ".*?", "~": "[^(]*?", "#": r"\d+", "@": "[A-Za-z]+", "^": "^", "$": "$"}


class Layout(NamedTuple):
    """One way to name a payer, and a test that the part found must pass to count as one."""

    shape: str
    accept: Callable[[Column], Column] | None = None


def layout_pattern(layout: Layout) -> str:
    """The regular expression of a layout; its only group is the payer."""
    pieces = [p for p in re.split(r"(<\w+>|[…~#@^$]|\s+)", layout.shape) if p]
    out = []
    for at, piece in enumerate(pieces):
        if piece in _PAYER:
            out.append(f"({_PAYER[piece]}{'' if at == len(pieces) - 1 else '?'})")
        elif piece.isspace():
            out.append(r"\s+")
        else:
            out.append(_SIGNS.get(piece) or f"(?i:{re.escape(piece)})")
    return "".join(out)


def holds_any(text: Column, words: tuple[str, ...]) -> Column:
    """Whether the text has one of the lower-case words in it, in any case."""
    return F.lower(text).rlike("|".join(re.escape(w) for w in words))


def _payer(text: Column, layout: Layout) -> Column:
    part = strip_ws(F.regexp_extract(text, layout_pattern(layout), 1))
    counts = part != ""
    return F.when(counts & layout.accept(part) if layout.accept else counts, part)


def first_payer(text: Column, layouts: list[Layout]) -> Column:
    """The payer by the first layout that gives one, or NULL. Later layouts aren't tried."""
    return F.coalesce(*[_payer(text, layout) for layout in layouts])


def all_parts(text: Column, layouts: list[Layout]) -> Column:
    """Every part that any of the layouts finds, trimmed."""
    return F.transform(F.concat(*[F.regexp_extract_all(text, F.lit(layout_pattern(layout)), 1) for layout in layouts]),
                       lambda part: strip_ws(part))
