"""Toxicity scores from weak supervision: many weak voters, a label model and a linear classifier."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.llm import words
from ledgerspark.session import staged
from ledgerspark.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Documents that the model is fitted on, drawn by a hash of their id.
SAMPLE_DOCUMENTS = 12_000
#: Voters taken from the labelled part of the sample, besides the lexicon.
LEARNED_VOTERS = 256
#: Documents are rejected from this score on.
REJECT_FROM = 0.7
#: Word beginnings of so many bytes are terms too, which covers inflected forms.
STEMS = (3, 4, 5, 6, 7, 8, 10)

#: How much a term that is missing counts; most terms belong to one language only.
SILENCE = 0.2
#: Log-odds by which a given label counts.
LABEL_ODDS = 5.0

#: Common insults, each a voter.
LEXICON = """asshole bastard bitch clown coward crap cretin damn dimwit disgusting dumb dumbass fool freak
    garbage hate idiot imbecile jerk kill loser moron pathetic pig retard scum shit slut stupid trash ugly
    vermin whore worthless idiota imbécil estúpido basura asco idioten arschloch dumm abschaum trottel
    connard imbécile ordure crétin salaud""".split()


def _term(word: str) -> int:
    return int(words.text_words(np.frombuffer(word.encode(), np.uint8), words.NON_LETTERS)[0])


@dataclass
class Model:
    """Terms and weights of the linear classifier."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, found: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[found].sum(), -30, 30))))


class TermFinder:
    """Which of some terms occur in a text."""

    def __init__(self, terms: np.ndarray):
        self.terms = np.sort(terms)
        self.maybe = np.zeros(1 << 16, dtype=bool)
        self.maybe[(self.terms >> np.uint64(48)).astype(np.int64)] = True

    def __call__(self, text: np.ndarray) -> np.ndarray:
        """Positions of the terms found, in the sorted terms."""
        hashed = words.text_words(text, words.NON_LETTERS, STEMS)
        hashed = hashed[self.maybe[(hashed >> np.uint64(48)).astype(np.int64)]]
        if not len(self.terms) or not len(hashed):
            return np.zeros(0, dtype=np.int64)
        at = np.minimum(np.searchsorted(self.terms, hashed), len(self.terms) - 1)
        return np.unique(at[self.terms[at] == hashed])


def _all_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.unique(words.text_words(t, words.NON_LETTERS, STEMS)) for t in words.texts(batch.column(0))]
        yield pa.RecordBatch.from_arrays([words.long_lists(found)], ["terms"])


def _known_terms(terms: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = TermFinder(terms)
        for batch in batches:
            found = [finder(t).astype(np.uint64) for t in words.texts(batch.column(0))]
            yield pa.RecordBatch.from_arrays([words.long_lists(found), batch.column(1)], ["found", "toxic"])
    return run


def _scores(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = TermFinder(model.terms)
        for batch in batches:
            scores = [model.score(finder(t)) for t in words.texts(batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array(scores, pa.float64()), *batch.columns[1:]],
                                             ["score", *batch.schema.names[1:]])
    return run


def _blocks(rows: int, size: int = 1_000) -> Iterator[slice]:
    """Pieces of the sample, which keep what is worked out from it small."""
    return (slice(at, at + size) for at in range(0, rows, size))


def label_model(votes: np.ndarray, given: np.ndarray, rounds: int = 40) -> np.ndarray:
    """The probability that each row is toxic, from voters of unknown accuracy.

    ``votes`` is 1 where a voter found its term; ``given`` holds labels (1, 0) or -1, and is
    one more voter, of known accuracy. Expectation-maximisation estimates how often each voter speaks up in
    toxic and in clean rows. Voters that agree more than their accuracies explain share
    their weight, so that spellings of one word don't count as independent witnesses.
    """
    known = given >= 0
    posterior = np.where(known, np.where(given == 1, 0.95, 0.02), np.where(votes.any(axis=1), 0.5, 0.02))
    weight = np.ones(votes.shape[1])
    for step in range(rounds):
        toxic, clean = posterior.sum(), (1 - posterior).sum()
        in_toxic = (posterior @ votes + 0.1) / (toxic + 1)
        in_clean = ((1 - posterior) @ votes + 0.1) / (clean + 1)
        if step == rounds // 2:
            together = np.zeros((votes.shape[1], votes.shape[1]))
            for part in _blocks(len(votes)):
                toxic_here = posterior[part, None]
                rest = votes[part] - toxic_here * in_toxic - (1 - toxic_here) * in_clean
                together += rest.T @ rest / len(votes)
            scale = np.sqrt(together.diagonal()) + 1e-9
            correlation = together / scale[:, None] / scale[None, :]
            weight = 1 / np.maximum(1, np.where(correlation > 0.2, correlation, 0).sum(axis=1))
        silent = SILENCE * weight * np.log((1 - in_toxic) / (1 - in_clean))
        odds = np.log((toxic + 1) / (clean + 1)) + silent.sum() + votes @ (weight * np.log(in_toxic / in_clean) - silent)
        odds += np.where(given == 1, LABEL_ODDS, 0) - np.where(given == 0, LABEL_ODDS, 0)
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior


def linear_classifier(votes: np.ndarray, target: np.ndarray, penalty: float = 0.02) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on soft labels."""
    ridge = np.full(votes.shape[1] + 1, penalty * 10)
    ridge[-1] = 1e-3
    weights = np.zeros(len(ridge))
    for _ in range(25):
        slope, curve = ridge * weights, np.diag(ridge)
        for part in _blocks(len(votes)):
            rows = np.hstack([votes[part], np.ones((len(votes[part]), 1))])
            guess = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
            slope += rows.T @ (guess - target[part])
            curve += (rows * (guess * (1 - guess) + 1e-6)[:, None]).T @ rows
        weights -= np.linalg.solve(curve, slope)
    return weights[:-1], float(weights[-1])


def fit(documents: DataFrame, labels: DataFrame, allowed: Column | None = None) -> Model:
    """Fit the model on a bounded sample of documents (doc_id, text) and their labels.

    ``allowed`` says which documents may be learned from; all may by default.
    """
    rows = documents.select("doc_id", "text").where(F.lit(True) if allowed is None else allowed)
    share = SAMPLE_DOCUMENTS / max(1, rows.count())
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1 << 62)) < int(min(share, 1) * (1 << 62))
    marks = labels.where("toxic is not null").where(drawn).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = staged(rows.where(drawn).join(marks, "doc_id", "left")
                    .select("text", F.coalesce("toxic", F.lit(-1)).cast("long").alias("toxic")), "toxicity-sample")
    often = sample.where("toxic = 1").select("text").mapInArrow(_all_terms, "terms array<long>") \
        .select(F.explode("terms").alias("term")).groupBy("term").count().where("count >= 3") \
        .orderBy(F.desc("count"), "term").limit(100_000).toPandas()
    lexicon = np.array([_term(w) for w in LEXICON], dtype=np.uint64)
    terms = np.unique(np.concatenate([lexicon, often["term"].to_numpy(np.int64).view(np.uint64)]))
    found = staged(sample.mapInArrow(_known_terms(terms), "found array<long>, toxic long"), "toxicity-votes")
    counts = found.where("toxic >= 0").select("toxic", F.explode("found").alias("at")).groupBy("at") \
        .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all")).toPandas()
    sizes = {r.toxic: r["count"] for r in found.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    in_toxic, in_clean = counts["toxic"].to_numpy(float), (counts["all"] - counts["toxic"]).to_numpy(float)
    lift = np.log((in_toxic + 0.5) / (toxic + 1)) - np.log((in_clean + 0.5) / (clean + 1))
    strength = np.where((lift > 2) & (in_toxic >= 3), lift * np.sqrt(in_toxic), 0)
    best = np.argsort(-strength, kind="stable")[:LEARNED_VOTERS]
    chosen = np.union1d(np.searchsorted(terms, lexicon), counts["at"].to_numpy(np.int64)[best[strength[best] > 0]])
    narrow = found.select("toxic", F.array_intersect("found", F.array(*[F.lit(int(i)) for i in chosen])).alias("found")).toPandas()
    votes = np.zeros((len(narrow), len(chosen)))
    for i, at in enumerate(narrow["found"]):
        votes[i, np.searchsorted(chosen, np.asarray(at, dtype=np.int64))] = 1
    posterior = label_model(votes, narrow["toxic"].to_numpy(np.int64)) if len(votes) else np.zeros(0)
    weights, bias = linear_classifier(votes, posterior)
    return Model(terms[chosen], weights, bias)


def score(documents: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """Add ``score``, the probability that the whole text is toxic, in place of the text."""
    others = [c for c in documents.columns if c not in (text_column, "score")]
    rows = documents.select(F.col(text_column).cast("string").alias("_text"), *others)
    schema = T.StructType([T.StructField("score", T.DoubleType()), *rows.schema.fields[1:]])
    return rows.mapInArrow(_scores(model), schema)


def held_out(id_column: str = "doc_id") -> Column:
    """A fixed third of the documents, kept for measuring the model."""
    return F.pmod(F.crc32(F.col(id_column).cast("string")), F.lit(3)) == 1


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, by a model that has not seen the held-out third."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit(documents, read_table(spark, tables_dir, "labels"), ~held_out())
    return score(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= REJECT_FROM).cast("int").alias("predicted"))


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose text scores below the rejection threshold, with all their columns.

    Empty and missing texts are scored like a text without any known term and stay. Without
    labels the lexicon alone decides.
    """
    model = fit(documents, labels)
    # The documents stay in a column of their own, so that one named score keeps its values.
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"), F.col("text").alias("_scored"))
    return score(rows, model, "_scored").where(F.col("score") < REJECT_FROM).select("document.*")
