"""Benchmark search against exact containment, packing as a round trip, and the whole pipeline."""

from __future__ import annotations

from collections import defaultdict

import pytest

import corpus_pipeline
from ledgerspark.llm.decontamination import contaminated, drop_contaminated
from ledgerspark.llm.packing import CAPACITIES, pack, plan_packing


def shingles(text, widths=None):
    """Runs of five words, or of all words of a shorter text; or runs of the given widths."""
    words = (text or "").lower().split()
    return {tuple(words[i:i + w]) for w in widths or [min(5, len(words))] if w for i in range(len(words) - w + 1)}


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_benchmark_items_found(spark, request, scale):
    folder = request.getfixturevalue(scale)
    docs, items = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    found = {(r.doc_id, r.item_id) for r in contaminated(docs, items).collect()}
    wanted = defaultdict(set)
    for r in items.collect():
        if r.item_id is not None:
            wanted[r.item_id] |= shingles(r.text)
    have = {r.doc_id: shingles(r.text, range(1, 6)) for r in docs.collect()}
    assert found == {(d, i) for d, own in have.items() for i, s in wanted.items() if s and len(own & s) >= 0.75 * len(s)}
    assert found


def test_benchmark_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (2, None, "x"), (None, "a b", "x"), (3, "", "x")],
                                 "doc_id long, text string, item_id string")
    items = spark.createDataFrame([(1, "A  b"), (2, ""), (3, None), (None, "c")], "item_id long, text string")
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns and sorted(r.doc_id or 0 for r in kept.collect()) == [0, 2, 3]
    assert drop_contaminated(docs, items.limit(0)).count() == 4
    assert drop_contaminated(docs.limit(0), items).count() == 0


def test_short_items_inside_long_documents(spark):
    """Items of one to four words are found anywhere, but alone they reject no longer document."""
    docs = spark.createDataFrame([(1, "w " * 300 + "blue Moon rises" + " w" * 300), (2, "moon blue rises"), (3, "Blue moon"),
                                  (4, "one two three four five six")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "blue moon"), (2, "rises"), (3, "one two three four five")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.incidental for r in contaminated(docs, items).collect()}
    assert found == {(1, 1): True, (1, 2): True, (2, 2): True, (3, 1): False, (4, 3): False}
    assert sorted(r.doc_id for r in drop_contaminated(docs, items).collect()) == [1, 2]


def test_every_byte_is_packed_once(spark):
    texts = {1: "é" * 9000, 2: None, 3: "", 4: "short", 5: "x" * 8191, 6: "y" * 8192, 7: "z" * 3000} | \
        {i: "w" * (i % 37 * 31) for i in range(10, 400)}
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()] + [(4, "short", 1)],
                                 "doc_id long, text string, length int")
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in pack(docs).collect():
        assert r.length == len(r.tokens) + 1
        sequences[r.sequence_id, r.capacity].append((r.position, r.length))
        pieces[r.doc_id].append((r.start, bytes(r.tokens)))
    assert len({s for s, _ in sequences}) == len(sequences)
    for (_, capacity), held in sequences.items():
        ends = [0] + [p + n for p, n in sorted(held)]
        assert [p for p, _ in sorted(held)] == ends[:-1] and ends[-1] <= capacity in CAPACITIES
        assert all(c >= capacity or c < ends[-1] for c in CAPACITIES)
    assert sorted(pieces.pop(4)) == [(0, b"short")] * 2
    assert all(b"".join(t for _, t in sorted(p)).decode() == (texts[i] or "") for i, p in pieces.items())
    assert len(pieces) == len(texts) - 1
    assert pack(docs.limit(0)).count() == 0


def test_plan_fills_sequences():
    plan = plan_packing({n: 1000 for n in range(10, 8192, 7)})
    used = (plan["length"] * plan["pieces"]).sum()
    ends = plan.assign(bins=plan.pieces // plan.per_bin).drop_duplicates("bin")
    assert used / (ends.bins * ends.capacity).sum() > 0.95


def test_pipeline_keeps_columns_and_clean_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    packed = {r.doc_id for r in corpus_pipeline.run(spark, sf001).select("doc_id").collect()}
    assert 0.75 * docs.count() < len(packed) < docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, sf001).columns == docs.columns
