"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter

from ledgerspark.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def by_comparing_all(texts):
    lower = {u: u + 32 for u in range(65, 91)}
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [o for o in words if one_edit(w, o)] for w in words}
    form = {}
    for w in words:
        best = min(near[w], key=lambda o: (-words[o], o), default=None)
        form[w] = best if best and words[best] >= 10 * words[w] else None

    def root(w):
        return root(form[w]) if form[w] else w
    return sorted((w, form[w] or "", root(w), words[w], len(near[w]), words[form[w]] if form[w] else 0) for w in words)


def found(spark, texts):
    docs = spark.createDataFrame([(t, "clash", 1) for t in texts], "text string, word string, n int")
    return sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in spelling.spelling_variants(docs).collect())


# Invented words, most of them misspellings of a few; frequencies rise tenfold along some chains.
def made_up_texts():
    draw = random.Random(3)
    letters = "abcdeinorstuéü×"
    words = ["".join(draw.choices(letters, k=k)) for k in (7, 7, 8, 9, 9, 12, 30) for _ in range(6)]
    texts = []
    for word in words:
        texts.append(" ".join([word] * 300))
        for _ in range(12):
            at = draw.randrange(len(word))
            other = draw.choice([word[:at] + word[at + 1:], word[:at] + draw.choice(letters) + word[at:], word[:at] + draw.choice(letters) + word[at + 1:]])
            texts.append(", ".join([other.title() if draw.random() < 0.3 else other] * draw.choice([1, 2, 3, 25])))
    chain = ["abcdefghij", "abcdefghi", "abcdefgh", "abcdefg"]
    texts += ["-".join([w] * n) for w, n in zip(chain, (2500, 240, 22, 2))]
    return texts + [None, "", "short words only", "q" * 5_000 + " " + "q" * 4_999, "q" * 5_000, "Q" * 4_999]


def test_equals_comparison_of_all_words(spark):
    texts = made_up_texts()
    assert found(spark, texts) == by_comparing_all(texts)


def test_small_blocks_and_segments_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK", 3)
    monkeypatch.setattr(spelling, "COMPARED", 5)
    monkeypatch.setattr(spelling, "SEGMENT", 11)
    monkeypatch.setattr(spelling, "COUNTED", 2)
    texts = made_up_texts()
    assert found(spark, texts) == by_comparing_all(texts)


def test_empty_table(spark):
    assert found(spark, []) == []
    assert found(spark, [None, "one word"]) == []
