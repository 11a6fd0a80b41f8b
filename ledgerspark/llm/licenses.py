"""Finding licence texts and notices in documents by the digest of their canonical form."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.sources.tables import read_table

#: Headings and lines that come before the short licences, or don't.
_HEADINGS = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "BSD-2-Clause": ["BSD 2-Clause License", "All rights reserved.", "BSD 2-Clause License\nAll rights reserved."],
    "BSD-3-Clause": ["BSD 3-Clause License", "All rights reserved.", "BSD 3-Clause License\nAll rights reserved."],
}
_END = "END OF TERMS AND CONDITIONS"


def full_texts() -> list[tuple[str, str]]:
    """The whole texts in ``license_texts``, as (license, text), in their usual forms: with and
    without a heading, an "all rights reserved" and the advice that follows the terms."""
    found = []
    for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt")):
        name, text = path.stem, path.read_text(encoding="utf-8")
        found += [(name, text), *[(name, f"{heading}\n{text}") for heading in _HEADINGS.get(name, [])]]
        if _END in text:
            terms = text[:text.index(_END)]
            found += [(name, terms), (name, terms + _END)]
    return found


#: Known texts by licence, full texts and the usual one-line notices.
KNOWN = [
    *full_texts(),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""),
]
#: Spellings that mean the same, in lower case.
SAME_SPELLING = [("licence", "license"), ("organisation", "organization"), ("non-commercial", "nc"), ("noncommercial", "nc")]
#: Ways to write "version" before a number.
_VERSION = r"\bv(?:\.|ersion)? ?(?=[0-9])"
#: Lines that name the owner. A line inside a licence may start with "copyright" or "(c)" too.
_OWNER = (r"(?m)^[^\w\n]*(?:copyright\b(?! *(?:notice|holder|owner|law|licen[sc]e|interest|statement|permission|treaty"
          r"|doctrine|disclaimer|(?:and|or|on|if|of|are|resulting)\b))|\(c\)(?=.*[0-9]{4})|©).*$")
#: A gap between words, unless it is a single space already.
_GAP = r" *[^\p{L}\p{N} \n][^\p{L}\p{N}\n]*|  +"


def canonical_lines(text: Column) -> Column:
    """The lines of a text that hold words: lower case, one spelling, single spaces between
    words, and no lines that name the copyright's owner."""
    text = F.regexp_replace(F.lower(text), _OWNER, "")
    for other, spelling in SAME_SPELLING:
        text = F.replace(text, F.lit(other), F.lit(spelling))
    text = F.regexp_replace(F.regexp_replace(text, _VERSION, "version "), _GAP, " ")
    lines = F.transform(F.split(text, "\n"), lambda line: F.trim(line))
    return F.filter(lines, lambda line: line != "")


def scan_licenses(documents: DataFrame, known: list[tuple[str, str]] = KNOWN) -> DataFrame:
    """Which documents (doc_id, text) are, or hold as a line, a known licence text.

    Returns (doc_id, license, whole_text), a row per document and licence; ``whole_text``
    says that the document is nothing but the licence. Empty and missing texts match none.
    """
    def digest(words: Column) -> Column:
        return F.sha2(words, 256)

    names = documents.sparkSession.createDataFrame(known, "license string, known string") \
        .select("license", digest(F.array_join(canonical_lines(F.col("known")), " ")).alias("digest")).distinct()
    # Each text is made canonical once; its lines and the whole are digested from that.
    texts = documents.where("text is not null").select("doc_id", canonical_lines(F.col("text")).alias("lines"))
    whole = F.array(F.struct(F.lit(True).alias("whole"), digest(F.array_join("lines", " ")).alias("digest")))
    lines = F.transform("lines", lambda line: F.struct(F.lit(False).alias("whole"), digest(line).alias("digest")))
    parts = texts.select("doc_id", F.explode(F.concat(whole, lines)).alias("part")).select("doc_id", "part.*")
    return parts.join(F.broadcast(names), "digest").groupBy("doc_id", "license").agg(F.max("whole").alias("whole_text"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences stated in every document."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
