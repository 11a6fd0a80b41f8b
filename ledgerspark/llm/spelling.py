"""Grouping spelling variants: words one edit apart, found by products of letter counts."""

from __future__ import annotations

import itertools
import math
import re
import sys
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.session import staged

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Shorter words have near words by chance, and rarer ones no known use.
MIN_LETTERS, MIN_COUNT = 7, 2
#: A word is a variant of a near word that is so many times as frequent.
DOMINANCE = 10
#: Words of one block, and words that a block is compared with at a time.
BLOCK, COMPARED = 4_000, 16_000
#: Groups of letters about equally common in text; all other letters are one more. Words are
#: compared only where these counts, and with them the lengths, can be one edit apart.
LETTER_GROUPS = ("e", "n", "a", "t", "i", "o")

#: Characters of text searched for words at a time, and distinct words counted in one go.
SEGMENT, COUNTED = 1 << 20, 200_000

_LETTERS = re.compile("[A-Za-zÀ-ÿ]*")
_LONG_WORD = re.compile(f"[A-Za-zÀ-ÿ]{{{MIN_LETTERS},}}")
_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()

    def counted() -> pa.RecordBatch:
        lower: Counter[str] = Counter()
        for word, count in counts.items():
            lower[word.lower() if word.isascii() else word.translate(_LOWER)] += count
        counts.clear()
        return pa.RecordBatch.from_arrays([pa.array(lower.keys(), pa.string()), pa.array(lower.values(), pa.int64())], ["word", "n"])

    for batch in batches:
        for value in batch.column(0):
            text, at = value.as_py() or "", 0
            while at < len(text):
                end = _LETTERS.match(text, min(at + SEGMENT, len(text))).end()
                counts.update(_LONG_WORD.findall(text, at, end))
                at = end
                if len(counts) > COUNTED:
                    yield counted()
    yield counted()


def vocabulary(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """The words of all texts with their occurrences: (word, n).

    A word is a run of Latin letters as long as possible, A-Z in lower case. Words of fewer
    than seven letters and words that occur once are left out, missing texts have none.
    """
    return documents.select(F.col(text_column).cast("string")).mapInArrow(_word_counts, "word string, n long") \
        .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def _letter_counts(letters: np.ndarray, used: np.ndarray) -> np.ndarray:
    column = np.cumsum(used) - 1
    at = np.arange(len(letters))[:, None] * used.sum() + column[letters]
    return np.bincount(at.ravel(), minlength=len(letters) * used.sum()).reshape(len(letters), -1)


def near_words(some: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which words of two blocks are exactly one edit apart.

    Blocks hold words of one length as rows of letters, those of ``others`` as long as those
    of ``some`` or one letter longer. One edit changes the squared distance of two words'
    letter counts by two at most; one matrix product gives all the distances, and what is
    near enough is compared letter by letter.
    """
    width = some.shape[1]
    used = np.bincount(some.ravel(), minlength=256) + np.bincount(others.ravel(), minlength=256) > 0
    a, b = _letter_counts(some, used), _letter_counts(others, used)
    exact = np.float32 if width < 2_000 else np.float64
    distance = np.column_stack([a, (a * a).sum(axis=1), np.ones(len(a))]).astype(exact) \
        @ np.column_stack([-2 * b, np.ones(len(b)), (b * b).sum(axis=1)]).astype(exact).T
    i, j = np.divmod(np.flatnonzero(distance.ravel() <= 2), len(others))
    near = np.zeros(len(i), dtype=bool)
    step = max(1, (1 << 24) // width)
    for at in range(0, len(i), step):
        x, y = some[i[at:at + step]], others[j[at:at + step]]
        if y.shape[1] == width:
            near[at:at + step] = (x != y).sum(axis=1) == 1
        else:
            before = np.cumprod(x == y[:, :-1], axis=1, dtype=np.uint8).sum(axis=1, dtype=np.int64)
            after = np.cumprod((x == y[:, 1:])[:, ::-1], axis=1, dtype=np.uint8).sum(axis=1, dtype=np.int64)
            near[at:at + step] = before + after >= width
    return i[near], j[near]


def _words(letters: np.ndarray) -> pa.Array:
    flat = np.ascontiguousarray(letters)
    return pa.Array.from_buffers(pa.binary(flat.shape[1]), len(flat), [None, pa.py_buffer(flat)]).cast(pa.binary())


def _near_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each block with those that follow it, which are gathered for fewer products."""
    some, some_n, waiting = None, None, {}

    def compared(width: int) -> pa.RecordBatch:
        others, n, first = (np.concatenate(part) for part in zip(*waiting.pop(width)))
        i, j = near_words(some, others)
        # Of the block itself, each pair counts once.
        i, j = i[first[j] < i], j[first[j] < i]
        return pa.RecordBatch.from_arrays(
            [pa.concat_arrays([_words(some[i]), _words(others[j])]), pa.concat_arrays([_words(others[j]), _words(some[i])]),
             pa.array(np.concatenate((n[j], some_n[i])))], ["word", "near", "near_n"])

    for batch in batches:
        for own, width, letters, counts in zip(*batch.columns):
            n, width = counts.values.to_numpy(), width.as_py()
            letters = np.frombuffer(letters.as_buffer(), np.uint8).reshape(-1, width)
            first = np.full(len(n), -1)
            if own.as_py():
                yield from [compared(w) for w in list(waiting)]
                some, some_n, first = letters, n, np.arange(len(n))
            waiting.setdefault(width, []).append((letters, n, first))
            if sum(len(part[1]) for part in waiting[width]) > COMPARED:
                yield compared(width)
    yield from [compared(w) for w in list(waiting)]


def _steps() -> list[list[int]]:
    """How one edit can change the counts of the letter groups, each pair of changes once."""
    groups = len(LETTER_GROUPS) + 1
    added = [[int(g == at) for g in range(groups)] for at in range(groups)]
    replaced = [[y - x for x, y in zip(a, b)] for a, b in itertools.combinations(added, 2)]
    return [[0] * groups, *added, *replaced]


def near_word_pairs(words: DataFrame) -> DataFrame:
    """All pairs of words (word, n) that are one edit apart, both ways: (word, near, near_n).

    Words are gathered into blocks with equal counts of the letter groups. A block meets only
    the blocks that one edit can lead to, and each block with those is a piece of work of its
    own. Words are in ISO-8859-1 here, a byte for each letter.
    """
    spark = words.sparkSession
    counts = [F.length(F.regexp_replace("word", f"[^{g}]", "")) for g in LETTER_GROUPS]
    placed = words.withColumn("counts", F.array(F.length("word") - sum(counts), *counts))
    parts = placed.groupBy("counts").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    gathered = placed.join(parts, "counts").withColumn("part", F.pmod(F.xxhash64("word"), F.col("parts"))) \
        .groupBy("counts", "part").agg(F.collect_list(F.struct("word", "n")).alias("words"))
    blocks = staged(gathered.select(
        "counts", "part", F.length(F.col("words.word")[0]).alias("width"),
        F.encode(F.array_join("words.word", ""), "ISO-8859-1").alias("letters"), F.col("words.n").alias("n")), "word-blocks")
    reached = F.array(*[F.array(*[F.get("counts", F.lit(g)) + F.lit(s) for g, s in enumerate(step)]) for step in _steps()])
    pairs = blocks.select(F.col("counts").alias("of"), F.col("part").alias("of_part"), F.explode(reached).alias("counts")) \
        .join(blocks, "counts").where("of <> counts or of_part <= part") \
        .withColumn("own", F.expr("of = counts and of_part = part"))
    tasks = max(4 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return pairs.repartition(tasks, "of", "of_part").sortWithinPartitions("of", "of_part", F.desc("own")) \
        .select("own", "width", "letters", "n").mapInArrow(_near_pairs, "word binary, near binary, near_n long")


def spelling_variants(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Lead each word of the texts to the spelling that it is a variant of.

    Returns (word, form, root, n, n_near, form_n) for every word of ``vocabulary``. ``form``
    is the most frequent word one inserted, deleted or replaced letter away, ties to the
    smallest, if it occurs at least ten times as often; else null. ``root`` follows forms to
    the last one and is the word itself without a form. ``n_near`` counts all near words,
    ``form_n`` the form's occurrences. Repeated documents count again; other columns are
    ignored.
    """
    words = staged(vocabulary(documents, text_column), "vocabulary")
    near = near_word_pairs(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")) \
        .select(F.decode("word", "ISO-8859-1").alias("word"), "n_near", F.col("best.less").alias("less"),
                F.decode("best.near", "ISO-8859-1").alias("near"))
    chosen = -F.col("less") >= DOMINANCE * F.col("n")
    forms = staged(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(chosen, F.col("near")).alias("form"), F.when(chosen, -F.col("less")).alias("form_n")), "spelling-forms")
    # Each form is ten times as frequent as its word, so the most frequent word bounds the way to a root.
    most = forms.agg(F.max("n")).head()[0] or 1
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(1 + math.log(most, DOMINANCE)))):
        above = roots.select(F.col("word").alias("root"), F.col("root").alias("above"))
        roots = staged(roots.join(above, "root", "left").select("word", F.coalesce("above", "root").alias("root")), "spelling-roots")
    return forms.join(roots, "word", "left") \
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
