"""Personal data in texts: patterns with checks, and credentials, names and addresses found by
weak supervision.

All work on texts is built-in Spark expressions. Patterns never go back over text that they
have read (possessive repeats, one character class each), so long texts cost linear time.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.sources.tables import read_table

#: Kinds in the order that breaks ties between spans with the same start.
KINDS = ("email", "ip", "card", "phone", "secret", "name", "address")

# Stand-ins, one code point each, for characters that join two parts of one match. They are
# noncharacters, which no valid text holds; should one turn up, it is read as U+FFFD.
DOT, SPACE, DASH, ODD = "\ufdd0", "\ufdd1", "\ufdd2", "\ufffd"

# (stand-ins to put in, what must be in a text for a match, the pattern)
_LOCAL = f"A-Za-z0-9._%+{DOT}-"
PATTERNS = {
    "email": ([(r"(?<=[A-Za-z0-9-])\.(?=[A-Za-z0-9-])", DOT)], "@",
              rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++{DOT}[A-Za-z0-9{DOT}-]++"),
    "ip": ([], r"[0-9]\.[0-9]", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"),
    "card": ([(r"(?<=[0-9]) (?=[0-9])", SPACE), (r"(?<=[0-9])-(?=[0-9])", DASH)], r"[0-9][ -]?[0-9]",
             rf"[0-9][0-9{SPACE}{DASH}]{{13,}}+"),
    "phone": ([], r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]"),
    # Long runs, and shorter ones that mix letters and digits.
    "secret": ([], r"[0-9][A-Za-z_-]|[A-Za-z_-][0-9]|[0-9A-Za-z_-]{24}",
               r"(?<![0-9A-Za-z_-])(?:[0-9A-Za-z_-]{24,}+|(?=[A-Za-z_-]{0,23}[0-9])(?=[0-9_-]{0,23}[A-Za-z])[0-9A-Za-z_-]{8,23}+)"),
    # Two to four capitalised words, and the same after a house number.
    "name": ([], r"\p{Lu}\p{Ll}+ \p{Lu}\p{Ll}", r"(?<!\p{L})\p{Lu}\p{Ll}++(?: \p{Lu}\p{Ll}++){1,3}+"),
    "address": ([], r"[0-9][A-Za-z]? \p{Lu}\p{Ll}+ \p{Lu}\p{Ll}",
                r"(?<![\p{L}0-9])[0-9]{1,5}+[A-Za-z]?+(?: \p{Lu}\p{Ll}++){2,4}+"),
}

# Common given names and surnames, words that streets end in, and often-used passwords.
GIVEN_NAMES = """Ada Adam Ahmed Alan Alice Amina Amy Andrea Andrew Anna Anne Antonio Barbara Ben Brian Carlos Carmen
    Charles Chloe Christine Claire Daniel David Diana Elena Elizabeth Emily Emma Eric Fatima Francisco George Grace
    Hannah Hans Helen Henry Ivan Jack James Jane Javier Jean Jennifer Jessica Joan John Jonas Jorge Joseph Juan Julia
    Karen Karl Kevin Klaus Laura Linda Lisa Louis Lucia Luis Manuel Maria Marie Mark Martin Mary Michael Miguel Mohamed
    Monika Nancy Nicolas Nina Olga Oliver Pablo Patricia Paul Pedro Peter Philippe Pierre Rachel Richard Robert Rosa
    Sabine Samuel Sandra Sarah Sophie Stefan Stephen Susan Thomas Ursula Victoria William Wolfgang""".split()
SURNAMES = """Adams Ali Allen Anderson Baker Bauer Becker Bernard Brown Campbell Clark Davis Diaz Dubois Durand Evans
    Fernandez Fischer Garcia Gomez Gonzalez Green Hall Harris Hernandez Hill Hoffmann Jackson Johnson Jones Khan King
    Laurent Lee Lefebvre Lewis Lopez Martinez Meyer Miller Mitchell Moore Moreau Morris Muller Nelson Nguyen Parker Patel
    Perez Petit Phillips Ramirez Roberts Robinson Rodriguez Sanchez Schmidt Schneider Scott Smith Taylor Thompson Torres
    Turner Wagner Walker Weber White Williams Wilson Wright Young""".split()
STREET_WORDS = "Street St Road Rd Avenue Ave Lane Ln Drive Dr Boulevard Blvd Court Ct Close Way Square Terrace Crescent Place".split()
PASSWORDS = "password qwerty letmein welcome admin iloveyou monkey dragon sunshine football changeme secret abc123".split()
# Capitalised words that neither names nor addresses hold.
OTHER_WORDS = """The This That These And Of Or In On At By To For With From It We You License Licence Public General
    University Company Inc Ltd Version Chapter Section January February March April June July August September October
    November December Monday Tuesday Wednesday Thursday Friday Saturday Sunday""".split()


def _words(words: list[str]) -> str:
    return r"\b(?:" + "|".join(words) + r")\b"


# Labelers of a candidate, by kind: (what they look at, pattern, vote where it is found).
CONTEXT = 24
LABELERS = {
    "secret": [
        ("hit", r"^(?=.*[0-9])(?=.*[A-Za-z])", 1),             # letters and digits mixed
        ("hit", r"^[0-9a-fA-F]{32,}$", 1),                     # a hexadecimal key
        ("hit", "(?i)" + "|".join(PASSWORDS), 1),
        ("hit", r"(.)\1\1\1|[-_]{2}", -1),                     # rules and fillers
        ("hit", r"^[A-Za-z_-]+$|^[0-9_-]+$", -1),              # a long word or number
        ("before", r"(?i)(?:token|secret|passw|pwd|api.?key|auth|bearer|credential)", 1),
        ("before", r"(?i)(?<!commit|sha-?\d{0,3}|md5|digest|checksum|isbn)[=:]\s*[\"']?$", 1),    # something is set to it
        ("before", r"(?i)(?:commit|sha-?\d*|md5|digest|checksum|isbn)\W*$", -1),
    ],
    "name": [
        ("hit", "^" + _words(GIVEN_NAMES), 1),
        ("hit", _words(SURNAMES) + "$", 1),
        ("before", r"(?i)\b(?:mr|mrs|ms|dr|prof|dear|herr|frau|se[nñ]ora?|monsieur|madame)\.? $", 1),
        ("before", r"(?i)(?:name is|name:|contact:?|signed:?|regards,|sincerely,|i am)\s$", 1),
        ("hit", _words(OTHER_WORDS + STREET_WORDS), -1),
        ("hit", r"\b(\p{L}+) \1\b", -1),                      # the same word twice
    ],
    "address": [
        ("hit", _words(STREET_WORDS) + "$", 1),
        ("before", r"(?i)(?:address:?|lives? at|living at|resid\w+ at|deliver\w* to|ship\w* to|home:?)\s$", 1),
        ("hit", _words(OTHER_WORDS), -1),
        ("hit", r"\b(\p{L}+) \1\b", -1),
    ],
}
# What the classifier of each kind sees of a candidate besides the votes.
FEATURES = {"secret": [("hit", "^.{16}", 0), ("hit", "^(?=.*[a-z])(?=.*[A-Z])", 0)], "name": [("hit", r"^\S+ \S+$", 0)],
            "address": [("hit", "^[0-9]{1,3}[A-Za-z]? ", 0)]}
#: A candidate counts from this probability on.
ACCEPT_FROM = 0.9
#: Pieces of a text whose spans are gathered at a time.
BLOCK = 256


def _prepared(text: Column, swaps: list[tuple[str, str]]) -> Column:
    for stand_in in (DOT, SPACE, DASH) if swaps else ():
        text = F.replace(text, F.lit(stand_in), F.lit(ODD))
    for pattern, stand_in in swaps:
        text = F.regexp_replace(text, pattern, stand_in)
    return text


def _restored(text: Column) -> Column:
    for stand_in, original in ((DOT, "."), (SPACE, " "), (DASH, "-")):
        text = F.replace(text, F.lit(stand_in), F.lit(original))
    return text


def _pieces(text: Column, kind: str) -> Column:
    """The text cut at each match: (text before, match), the last match being null."""
    swaps, needed, pattern = PATTERNS[kind]
    cut = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1)),
                     lambda gap, hit: F.struct(gap.alias("before"), hit.alias("hit")))
    return cut


def _needed(text: Column, kind: str) -> Column:
    return text.rlike(PATTERNS[kind][1])


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def add(total, i):
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(piece: Column, kind: str, weights: dict[str, list[float]]) -> Column:
    hit = piece["hit"]
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return hit.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.length(_digits(hit)).between(14, 19) & _luhn(_digits(hit))
    if kind == "phone":
        return F.length(_digits(hit)).between(10, 15)
    if kind in LABELERS:
        return _odds(piece, kind, weights[kind]) >= float(np.log(ACCEPT_FROM / (1 - ACCEPT_FROM)))
    return F.lit(True)


def _fires(piece: Column, labeler: tuple[str, str, int]) -> Column:
    source, pattern, _ = labeler
    return (piece["hit"] if source == "hit" else F.right(piece["before"], F.lit(CONTEXT))).rlike(pattern)


def _odds(piece: Column, kind: str, weights: list[float]) -> Column:
    total = F.lit(weights[-1])
    for labeler, weight in zip(LABELERS[kind] + FEATURES[kind], weights):
        total = total + F.when(_fires(piece, labeler), weight).otherwise(0.0)
    return total


def _seen(piece: Column, kind: str) -> Column:
    """Which labelers and features fire, as the bits of a number."""
    bits = F.lit(0)
    for i, labeler in enumerate(LABELERS[kind] + FEATURES[kind]):
        bits = bits + F.when(_fires(piece, labeler), 1 << i).otherwise(0)
    return F.struct(F.lit(kind).alias("kind"), bits.alias("code"))


def fit_classifiers(documents: DataFrame, text_column: str = "text") -> dict[str, list[float]]:
    """The weights of each kind's span classifier, and a bias, learned from all texts.

    Spark counts how often each combination of votes and features occurs, of which there are
    at most 2^10 for each kind. Nothing is labelled by hand: see ``learn_weights``.
    """
    codes = []
    for kind in LABELERS:
        text = F.col(text_column)
        hits = F.transform(F.filter(_pieces(text, kind), lambda piece: piece["hit"].isNotNull()), lambda piece: _seen(piece, kind))
        codes.append(F.when(_needed(text, kind), hits).otherwise(F.array().cast("array<struct<kind:string,code:int>>")))
    rows = documents.select(F.explode(F.concat(*codes)).alias("seen")).groupBy("seen.kind", "seen.code").count().collect()
    return {kind: learn_weights(kind, {r["code"]: r["count"] for r in rows if r["kind"] == kind}) for kind in LABELERS}


def learn_weights(kind: str, counts: dict[int, int], rounds: int = 50) -> list[float]:
    """Weights of a span classifier from the counts of vote and feature combinations.

    Expectation-maximisation finds how reliable the labelers are, starting from and held
    near the belief that their votes are right, so few texts do no harm. A logistic
    regression on votes and features is then trained on the posteriors. Every possible
    combination of votes takes part with a small weight, so it also knows those not seen.
    """
    labelers, width = len(LABELERS[kind]), len(LABELERS[kind] + FEATURES[kind])
    codes = np.array([*counts, *range(1 << labelers)], dtype=np.int64)
    count = np.array([*counts.values(), *[0] * (1 << labelers)], float)
    seen = (codes[:, None] >> np.arange(width) & 1).astype(float)
    votes = seen[:, :labelers]
    sign = np.array([vote for _, _, vote in LABELERS[kind]])
    believed, held = np.where(sign > 0, 0.7, 0.05), np.where(sign > 0, 0.15, 0.5)
    yes, no, share = believed, held, 0.5
    for _ in range(rounds):
        odds = np.log(share / (1 - share)) + votes @ np.log(yes / no) + (1 - votes) @ np.log((1 - yes) / (1 - no))
        posterior = 1 / (1 + np.exp(-odds))
        of_yes, of_no = count * posterior, count * (1 - posterior)
        trust = 20 + 0.2 * count.sum()
        yes = (of_yes @ votes + trust * believed) / (of_yes.sum() + trust)
        no = (of_no @ votes + trust * held) / (of_no.sum() + trust)
        share = (of_yes.sum() + 10) / (count.sum() + 20)

    inputs = np.column_stack((seen, np.ones(len(seen))))
    weight = count / max(1.0, count.sum()) + 1 / (1 << labelers)
    ridge = np.diag([1e-4] * labelers + [1e-2] * (width - labelers) + [1e-6])
    fitted = np.zeros(width + 1)
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-inputs @ fitted))
        slope = inputs.T @ (weight * (posterior - chance)) - ridge @ fitted
        bend = (inputs * (weight * np.maximum(chance * (1 - chance), 1e-3))[:, None]).T @ inputs + ridge
        fitted = fitted + np.linalg.solve(bend, slope)
    return [float(w) for w in fitted]


def _once(value: Column, use) -> Column:
    """``use(value)``, with the value computed once and written once into the plan."""
    return F.get(F.transform(F.array(value), use), 0)


def _spans(pieces: Column, number: int, valid) -> Column:
    """The valid hits among the pieces of a text, as (start, kind, end).

    They are gathered in blocks, since each addition to an array copies it.
    """
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,kind:int,end:int>>").alias("found"))

    def add(state, piece):
        start = state["at"] + F.length(piece["before"])
        end = start + F.coalesce(F.length(piece["hit"]), F.lit(0))
        one = F.array(F.struct(start.alias("start"), F.lit(number).alias("kind"), end.alias("end")))
        good = piece["hit"].isNotNull() & valid(piece)
        return F.struct(end.alias("at"), F.when(good, F.concat(state["found"], one)).otherwise(state["found"]).alias("found"))

    def append(state, block):
        moved = F.transform(block["found"], lambda s: F.struct(
            (s["start"] + state["at"]).alias("start"), s["kind"].alias("kind"), (s["end"] + state["at"]).alias("end")))
        return F.struct((state["at"] + block["at"]).alias("at"), F.concat(state["found"], moved).alias("found"))

    def whole(pieces):
        firsts = F.sequence(F.lit(1), F.size(pieces), F.lit(BLOCK))
        blocks = F.transform(firsts, lambda first: F.aggregate(F.slice(pieces, first, BLOCK), start, add))
        return F.aggregate(blocks, start, append, lambda state: state["found"])

    return _once(pieces, whole)


def find_personal_data(documents: DataFrame, text_column: str = "text", weights: dict[str, list[float]] | None = None) -> DataFrame:
    """Add ``spans``: array of (start, kind, end) of personal data in each whole text.

    Positions count code points and ``end`` is exclusive; ``kind`` is a position in ``KINDS``.
    Spans are ordered by start, then kind; those of different kinds may overlap. Missing and
    empty texts have none, repeated rows the same. ``weights`` are those of ``fit_classifiers``,
    fitted here if not given. A column named spans is replaced.
    """
    weights = weights or fit_classifiers(documents, text_column)
    span = "array<struct<start:int,kind:int,end:int>>"
    found = []
    for number, kind in enumerate(KINDS):
        text = F.coalesce(F.col(text_column), F.lit(""))
        pieces = _pieces(_prepared(text, PATTERNS[kind][0]), kind)
        spans = _spans(pieces, number, lambda piece: _valid(piece, kind, weights))
        found.append(F.when(_needed(text, kind), spans).otherwise(F.array().cast(span)))
    return documents.withColumn("spans", F.array_sort(F.concat(*found)))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts, all spans, and a digest of the pattern spans."""
    found = find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == i)).cast("long").alias(f"n_{kind}")
              for i, kind in enumerate(KINDS)]
    plain = F.filter("spans", lambda s: s["kind"] < KINDS.index("secret"))
    return found.select("doc_id", "spans").select(
        "doc_id", *counts, F.sha2(spans_text(plain), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"))


def mask_personal_data(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace personal data in the texts by its kind in brackets, such as ``[EMAIL]``.

    Each kind is replaced in turn, so of two overlapping spans the first kind wins. All
    other text, rows and columns stay as they are; a missing text stays missing.
    """
    weights = fit_classifiers(documents, text_column)
    text = F.col(text_column)
    for kind in ("email", "card", "phone", "ip", "secret", "address", "name"):
        text = _once(text, lambda text: _masked(text, kind, weights))
    return documents.withColumn(text_column, text)


def _masked(text: Column, kind: str, weights: dict[str, list[float]]) -> Column:
    def write(piece):
        hit = F.when(piece["hit"].isNull(), "").when(_valid(piece, kind, weights), f"[{kind.upper()}]").otherwise(piece["hit"])
        return F.concat(piece["before"], hit)

    masked = F.array_join(F.transform(_pieces(_prepared(text, PATTERNS[kind][0]), kind), write), "")
    return F.when(_needed(text, kind), _restored(masked) if PATTERNS[kind][0] else masked).otherwise(text)
