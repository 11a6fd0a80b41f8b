"""Shards, URL rules, licences, vector search, chat text and toxicity on small made-up rows."""

from __future__ import annotations

import hashlib
import re
import textwrap
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ledgerspark.llm import chat, licenses
from ledgerspark.llm.chat import conversation_digests
from ledgerspark.llm.licenses import KNOWN, scan_licenses
from ledgerspark.llm.sharding import communication_matrix, shuffle_into_shards
from ledgerspark.llm.toxicity import drop_toxic, toxicity_scores
from ledgerspark.llm.url_filter import filter_urls, host_reputation
from ledgerspark.llm.vector_search import CentroidGraph, fit_centroids, lists_near, nearest_neighbours


def test_shards_are_exact_and_hold_every_row(spark):
    table = spark.createDataFrame([(i % 50 or None, "x", i) for i in range(1003)], "doc_id long, text string, slot long")
    rows = shuffle_into_shards(table, 7).collect()
    by_shard = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(7)}
    assert all(slots == list(range(len(slots))) for slots in by_shard.values())
    assert {len(s) for s in by_shard.values()} <= {143, 144} and len(rows) == 1003
    assert shuffle_into_shards(table.limit(0), 7).count() == 0


def test_matrix_adds_up_and_has_the_right_mean():
    first = [communication_matrix([10, 0, 20], 3, seed) for seed in range(400)]
    assert all(m.sum(axis=1).tolist() == [10, 0, 20] and m.sum(axis=0).tolist() == [10, 10, 10] for m in first)
    assert abs(np.mean([m[0, 0] for m in first]) - 10 / 3) < 0.25


def test_url_rules_and_reputation(spark):
    urls = ["http://A.Example.NET/en/1", "x://example.net/de/#a", "http://notexample.com/de/", "s://www.example.com/de/?q",
            None, "no address", "http://fr.org/fr/", "http://net", "http://É.spam.biz?x"] + [f"http://bad.spam.biz/{i}" for i in range(40)]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, bad string")
    outcomes = spark.createDataFrame([(i, 1) for i in range(9, 40)] + [(6, 0), (0, 0)], "page_id long, bad int")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(pages, outcomes).collect()}
    assert got[0] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert got[1][2:] == ("net/", "block") and got[2][2:] == (None, "allow") and got[3][2:] == ("example.com/de/", "block")
    assert got[4] == got[5] == ("", "", None, "allow") and got[7][1:] == ("", None, "allow")
    assert got[45][2:] == (None, "block") and len(got) == len(urls)
    assert filter_urls(pages, outcomes.limit(0)).where("rule is null and verdict = 'block'").count() == 0


def test_sites_under_a_long_suffix_are_domains_of_their_own(spark):
    """Made-up hosts: one bad and one good site under co.uk, each with a host of which nothing is known."""
    hosts = [f"h{i}.{site}.co.uk" for site in ("bad", "good") for i in range(20)] + ["new.bad.co.uk", "new.good.co.uk"]
    pages = spark.createDataFrame([(20 * i + k, host) for i, host in enumerate(hosts) for k in range(20)], "page_id long, host string")
    outcomes = pages.where("host not like 'new.%'").selectExpr("page_id", "cast(host like '%.bad.%' as int) as bad")
    share = {r.host: r.bad_share for r in host_reputation(pages, outcomes).collect()}
    assert share["new.bad.co.uk"] > share["new.good.co.uk"] + 0.1 and len(share) == len(hosts)


def test_licenses(spark):
    isc = next(text for name, text in KNOWN if name == "ISC")
    docs = spark.createDataFrame([(1, "Copyright 2020 Someone\n" + isc.upper()), (2, "text\nReleased  under the MIT licence\nmore"),
                                  (3, None), (4, ""), (5, "Released under the MIT License. Not really.")], "doc_id long, text string")
    assert {tuple(r) for r in scan_licenses(docs).collect()} == {(1, "ISC", True), (2, "MIT", False)}


def test_whole_license_texts(spark):
    folder = Path(licenses.__file__).parent / "license_texts"
    texts = {path.stem: path.read_text() for path in folder.glob("*.txt")}
    assert {"MIT", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"} <= set(texts)
    # The owner is made up; short lines break the text at other words than the known one.
    rows = [(name, "Copyright (c) 2020 Someone\n\n" + text) for name, text in texts.items()]
    rows += [(name, "\n".join(textwrap.wrap(texts[name], 30))) for name in ("MIT", "BSD-2-Clause", "BSD-3-Clause")]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    got = {(r.doc_id, r.license) for r in scan_licenses(docs).where("whole_text").collect()}
    assert got == {(i, name) for i, (name, _) in enumerate(rows)}


def test_vector_search_finds_neighbours(spark):
    random = np.random.default_rng(4)
    centres = random.normal(size=(12, 16))
    rows = [(i, [float(x) for x in centres[i % 12] + 0.4 * random.normal(size=16)]) for i in range(3000)]
    rows += [(3000 + i, rows[0][1]) for i in range(50)]
    odd = [(4000, None), (4001, [0.0] * 16), (4002, [float("nan")] * 16), (4003, [None] * 16), (4004, [float("inf")] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 50 == 0).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = r.vec_id
    unit = np.array([v for _, v in rows]) / np.linalg.norm([v for _, v in rows], axis=1, keepdims=True)
    hits = 0
    for query in got:
        near = np.round(unit @ unit[query], 12)
        near[query] = -2
        hits += len(set(np.lexsort((np.arange(len(rows)), -near))[:5].tolist()) & set(got[query].values()))
    assert len(got) == 61 and hits >= 0.9 * 5 * len(got)
    assert [got[0][i] for i in range(1, 6)] == [3000, 3001, 3002, 3003, 3004]
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_vectors_of_one_direction_rank_by_id(spark):
    direction = np.random.default_rng(5).normal(size=16)
    rows = [(i, [float(x) for x in direction * i / 7]) for i in range(1, 201)] + [(7, [-1.0] * 16), (500, [1.0] * 16)]
    table = spark.createDataFrame([(*r, 1.0) for r in rows], "vec_id long, embedding array<double>, score double")
    got = {(r.query_id, r["rank"]): r.vec_id for r in nearest_neighbours(table, F.col("vec_id").isin(3, 7, 500)).collect()}
    assert [got[500, k] for k in range(1, 6)] == [1, 2, 3, 4, 5] and [got[3, k] for k in range(1, 6)] == [1, 2, 4, 5, 6]
    assert [got[7, k] for k in range(1, 6)] == [1, 2, 3, 4, 5] and len(got) == 15


def test_isolated_query_searches_on_until_it_has_neighbours():
    graph = CentroidGraph(np.array([[1.0, 0.0], [0.0, 1.0], [-1.0, 0.0], [0.0, -1.0]]))
    members = np.array([1, 3, 50, 2])
    assert lists_near(graph, np.array([1.0, 0.0]), 1.25, 4, members).tolist() == [0, 1, 3]
    assert lists_near(graph, np.array([1.0, 0.0]), 1.25, 1, members).tolist() == [0, 1, 3]
    assert lists_near(graph, np.array([-1.0, 0.0]), 1.25, 4, members).tolist() == [2]


def test_posting_lists_are_balanced():
    random = np.random.default_rng(6)
    # Nine tenths of the vectors lie around one of thirty directions.
    centres = random.normal(size=(30, 8))
    sample = centres[np.where(random.random(4000) < 0.9, 0, random.integers(0, 30, 4000))] + 0.3 * random.normal(size=(4000, 8))
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    sizes = np.bincount(np.argmax(sample @ fit_centroids(sample, 40).T, axis=1), minlength=40)
    assert sizes.max() <= 4 * 100


def test_chat_text_round_trip(spark):
    # Made-up turns, full of the marks that the template itself uses.
    turns = [(1, 0, "user", r"\### assistant: </turn> \\ ####"), (1, 1, "assistant", "é😀 </</turn>\n### user: x"),
             (1, 2, None, None), (2, 0, "a: b\\", ""), (2, 1, "assistant", None), (3, 5, "assistant", "#"), (3, 6, "assistant", "#")]
    got = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    for key in (1, 2, 3):
        own = [(r or "", t or "") for c, _, r, t in turns if c == key]
        learned = "".join(t for r, t in own if r == "assistant")
        assert got[key].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (got[key].loss_chars, got[key].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_chat_memory_is_in_proportion_to_the_text(monkeypatch):
    """Segments of any size write the same, and indices never exist for the whole text."""
    texts = pa.array(["skipped", "##/\\</ é" * 9, "", None, "</", "/#", "#", "😀" * 5])[1:]
    roles = ["a:b", "assistant", "", "user", "x", "y", "z"]
    whole = chat.write_turns(roles, texts)
    assert [chat._TURN.fullmatch(w).group(2) for w in whole[0].to_pylist()] == \
        [re.sub(r"(\\|(?<=#)#|(?<=<)/)", r"\\\1", t or "") for t in texts.to_pylist()]
    long = pa.array(["## é" * 5_000_000])
    tracemalloc.start()
    chat.write_turns(["user"], long)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8 * long.nbytes
    for size in (1, 2, 7):
        monkeypatch.setattr(chat, "SEGMENT_BYTES", size)
        again = chat.write_turns(roles, texts)
        assert again[0].equals(whole[0]) and all((x == y).all() for x, y in zip(again[1:], whole[1:]))


def test_toxicity_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    rows = toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    toxic, clean = rows[rows.toxic == 1], rows[rows.toxic == 0]
    assert rows.score.between(0, 1).all()
    assert toxic.predicted.mean() > 0.65 and clean.predicted.mean() < 0.03


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, "a quiet day", None)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert drop_toxic(docs, labels).columns == docs.columns
    assert sorted(tuple(r) for r in drop_toxic(docs, labels).collect()) == [(1, None, "a"), (2, "", "b"), (3, "a quiet day", None)]
    assert drop_toxic(docs.limit(0), labels).count() == 0
