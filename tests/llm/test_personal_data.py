"""Personal data spans against a plain reading of the patterns; all data here is made up."""

from __future__ import annotations

import hashlib
import re
import time

import pytest

from ledgerspark.llm.personal_data import KINDS, find_personal_data, mask_personal_data, personal_data

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
         "card": r"[0-9](?:[ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_spans(text):
    found = []
    for number, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in m[0].split(".")),
                    "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]:
                found.append((m.start(), number, f"{kind}:{m.start()}:{m.end()}"))
    return [x[2] for x in sorted(found)]


# Invented contact data and deliberately broken text.
TEXTS = [None, "", "a@b.c_x@d.e é😀 q@r.s..t a@b@c.d x.y%z@-a.-b.", "1.2.3.4.5 256.1.1.1 007.1.2.255 1.2.3 9.9.9.9",
         "4111 1111-1111 1111 and 4111111111111112 4111  1111", "+1 (017) 555-7713 ) +12 +999 999 999 999 999 9 +1(((2",
         "é 4111111111111111 a@b.co 10.0.0.1 +44 20 7946 0958", "1 " * 20000, "a" * 10000 + "@", "9" * 100000,
         'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" end', "a@" + "b." * 20000 + "c", "sha256: " + "ab12" * 16]


def test_spans_of_made_up_texts(spark):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    from ledgerspark.llm.personal_data import spans_text
    got = {r.doc_id: [x for x in r.s.split(",") if x and x.split(":")[0] in PLAIN]
           for r in find_personal_data(rows).select("doc_id", spans_text("spans").alias("s")).collect()}
    assert got == {i: plain_spans(t) for i, t in enumerate(TEXTS)}


def test_masks_and_keeps_the_rest(spark):
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, spans string")
    got = {r.doc_id: r.text for r in mask_personal_data(rows).collect()}
    assert got[0] is None and got[1] == "" and got[6] == "é [CARD] [EMAIL] [IP] [PHONE]"
    assert got[4] == "[CARD] and 4111111111111112 4111  1111"
    assert got[10] == 'token = "[SECRET]" end' and got[7] == TEXTS[7]


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_digests_over_tables(spark, request, scale):
    folder = request.getfixturevalue(scale)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for r in personal_data(spark, folder).collect():
        spans = plain_spans(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert r.n_card == sum(s.startswith("card") for s in spans)


# Invented people, places and passwords; the second of each pair is harmless.
WEAK = [("secret", 'login with password: hunter2x9 now', "hunter2x9"), ("secret", "the model iphone12pro is new", None),
        ("secret", "sha256: " + "ab12" * 16, None), ("name", "Dear Mr. John Smith, thank you", "John Smith"),
        ("name", "my name is Maria Garcia and", "Maria Garcia"), ("name", "under the General Public License", None),
        ("name", "then Green Apple Trees grew", None), ("address", "my address: 12 Old Mill Road, Leeds", "12 Old Mill Road"),
        ("address", "on 12 March Monday", None)]


def test_names_addresses_and_short_credentials(spark):
    rows = spark.createDataFrame([(i, text) for i, (_, text, _) in enumerate(WEAK)], "doc_id long, text string")
    got = {r.doc_id: [(KINDS[s.kind], WEAK[r.doc_id][1][s.start:s.end]) for s in r.spans] for r in find_personal_data(rows).collect()}
    assert got == {i: [(kind, hit)] if hit else [] for i, (kind, _, hit) in enumerate(WEAK)}
    masked = {r.doc_id: r.text for r in mask_personal_data(rows).collect()}
    assert masked == {i: text.replace(hit, f"[{kind.upper()}]") if hit else text for i, (kind, text, hit) in enumerate(WEAK)}


def test_time_grows_with_the_text(spark):
    text = "ab@cd.ef " * 40_000
    # The second text is one that a plain search for addresses reads again from every letter.
    rows = spark.createDataFrame([(1, text), (2, "a" * 400_000 + "@")], "doc_id long, text string")
    began = time.monotonic()
    spans, none = (r.spans for r in find_personal_data(rows).orderBy("doc_id").collect())
    assert none == []
    assert [(s.start, s.end) for s in spans] == [(9 * i, 9 * i + 8) for i in range(40_000)]
    assert time.monotonic() - began < 30


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []
