"""The near-duplicate join against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from ledgerspark.llm.near_duplicates import can_link, keep_one_of_each, near_duplicate_groups, near_duplicates, parity_bits

SCHEMA = "doc_id long, text string, low string, component string"


def all_pairs(rows):
    """{doc_id: (set size, smallest reachable id)} by comparing every document with every other."""
    sets = {}
    for key, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()
    group = {key: key for key in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            same = len(sets[a] & sets[b])
            if a < b and same and 100 * same >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    return {key: (len(sets[key]), group[key]) for key in sets}


def made_up_documents():
    """Invented texts: families of edited copies, exact copies, short, empty and missing texts."""
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    rows, key = [], 0
    for size in (3, 4, 5, 6, 7, 8, 9, 12, 20, 60, 300, 2500):
        base = draw.choices(vocabulary, k=size)
        for edits in (0, 0, 1, 1, 2, 3, 5):
            copy = list(base)
            for _ in range(edits):
                copy[draw.randrange(size)] = draw.choice(vocabulary)
            rows.append((key, " ".join(copy)))
            key += 1
    rows += [(key, None), (key + 1, ""), (key + 2, " \t\n"), (key + 3, "W1\tw2"), (key + 4, "w1  W2"),
             (key + 5, "É w1 w2 w3 w4 w5"), (key + 6, "é w1 w2 w3 w4 w5"), (key + 7, "x" * 3_000_000)]
    return rows


def test_equals_comparison_of_all_pairs(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame([(k, t, "clash", "clash") for k, t in rows], SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert got == all_pairs(rows)


def test_links_inside_a_large_group_below_the_threshold(spark):
    """Invented texts on one template: all pairs just miss the threshold but for each two that share a little more."""
    template = " ".join(f"t{i}" for i in range(84))
    rows = [(k, f"{template} p{k // 2} q{k // 2} " + " ".join(f"u{k}x{i}" for i in range(13))) for k in range(120)]
    want = all_pairs(rows)
    assert {key: group for key, (_, group) in want.items()} == {k: k - k % 2 for k in range(120)}
    docs = spark.createDataFrame([(k, t, "", "") for k, t in rows], SCHEMA)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()} == want


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_equals_comparison_over_tables(spark, request, scale):
    folder = request.getfixturevalue(scale)
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(spark, folder).collect()}
    assert got == all_pairs(rows)


def test_empty_table_and_missing_ids(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert near_duplicate_groups(docs).collect() == []
    docs = spark.createDataFrame([(None, "a b c", "", ""), (1, "a b c", "", ""), (1, "a b c", "", ""),
                                  (2, "a b c", "", ""), (3, None, "", ""), (4, None, "", "")], SCHEMA)
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 4]


def test_parity_bits_leave_room_for_every_link(spark):
    draw = np.random.default_rng(6)
    rows, want = [], []
    for size in (3, 20, 63, 64, 65, 500, 3000):
        every = np.unique(draw.integers(0, 1 << 64, 2 * size, dtype=np.uint64))
        for kept in (0.3, 0.74, 0.8, 1.0):
            a, b = every[:size], every[int(size * (1 - kept)):size]
            rows.append((len(rows), len(a), parity_bits(a).view(np.int64).tolist(), len(b), parity_bits(b).view(np.int64).tolist()))
            want.append(4 * len(b) >= 3 * len(a))
    table = spark.createDataFrame(rows, "at int, n_a long, x array<long>, n_b long, y array<long>")
    found = [r[0] for r in table.orderBy("at").select(can_link("n_a", "x", "n_b", "y")).collect()]
    assert all(f for f, w in zip(found, want) if w)
    assert not any(f for f, r in zip(found, rows) if r[3] < 0.4 * r[1])


def test_rows_that_share_only_their_id_are_documents_of_their_own(spark):
    docs = spark.createDataFrame([(1, "a b c", "", ""), (1, "quite another text", "", ""), (1, "a b c", "", ""),
                                  (2, "quite another text", "", ""), (0, "a b c", "", "")], SCHEMA)
    kept = keep_one_of_each(docs)
    assert sorted(tuple(r)[:2] for r in kept.select("doc_id", "text").collect()) == [(0, "a b c"), (1, "quite another text")]
