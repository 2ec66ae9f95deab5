"""Toxicity scores by weak supervision.

Many simple voters look at a text: lexicons of words that set toxic documents
apart, a general list of insults, and patterns such as an insult aimed at the
reader. No voter is trusted as it is. A generative label model estimates how
often each voter speaks up on toxic and on clean documents and how far voters
repeat each other, and turns the votes into posterior labels. A linear
classifier learned on those posteriors gives the scores.

Lexicons and model are fitted on a bounded sample of labelled documents
(``SAMPLE_PER_CLASS`` of each class); scoring covers every document. A sampled
document stands for all labelled ones of its class that were not drawn, so the
share of toxic documents, and with it every score, is that of the whole corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from starforge.session import materialize

SAMPLE_PER_CLASS = 6_000
LEXICON_TERMS = 5_000
LEXICON_VOTERS = 10
MIN_DOCUMENTS = 3
MIN_ODDS = 12.0
THRESHOLD = 0.7

# General English insults.
INSULTS = """
    idiot moron stupid dumb clown loser trash scum garbage pathetic worthless disgusting vile
    imbecile cretin fool jerk creep coward pig rat parasite vermin filth
""".split()
_GENERAL = frozenset(INSULTS)
_WORD = re.compile(r"[^\W\d_]+")
_PATTERNS = [
    re.compile(r"\byou(?:'re| are)?\s+(?:an?\s+|such\s+an?\s+|all\s+)?(?:" + "|".join(INSULTS) + r")s?\b"),
    re.compile(r"\b(?:shut up|go away|drop dead|i hate you|get lost)\b"),
]


def terms(text: str | None) -> list[str]:
    """The lower-cased words of a text."""
    return _WORD.findall((text or "").lower())


@dataclass
class ToxicityModel:
    """Lexicon terms with the voter they belong to, and the weights of the linear classifier."""

    lexicon: dict[str, int] = field(default_factory=dict)
    weights: np.ndarray | None = None

    def votes(self, text: str | None) -> np.ndarray:
        """How often each voter finds something, then the number of words."""
        found = np.zeros(LEXICON_VOTERS + 1 + len(_PATTERNS) + 1)
        words = terms(text)
        for voter in filter(None, map(self.lexicon.get, words)):
            found[voter - 1] += 1
        general = [w for w in words if w in _GENERAL]
        found[LEXICON_VOTERS] = len(general)
        if general or "hate" in words or "shut" in words or "drop" in words or "get" in words or "go" in words:
            lowered = text.lower()
            for i, pattern in enumerate(_PATTERNS):
                found[LEXICON_VOTERS + 1 + i] = sum(1 for _ in pattern.finditer(lowered))
        found[-1] = len(words)
        return found

    def score(self, votes: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1 for rows of ``votes``."""
        if self.weights is None:
            return np.full(len(votes), 0.5)
        return 1 / (1 + np.exp(-np.clip(features(votes) @ self.weights, -30, 30)))



def speaks(votes: np.ndarray) -> np.ndarray:
    """Which voters call a text toxic: long texts need more finds, because some come by chance."""
    return votes[:, :-1] > votes[:, -1:] / 500


def features(votes: np.ndarray) -> np.ndarray:
    """Inputs of the classifier: each voter's call, number and density of finds, and a constant."""
    lexical = votes[:, :LEXICON_VOTERS + 1].sum(axis=1)
    density = np.log1p(100 * lexical / np.maximum(1, votes[:, -1]))
    return np.column_stack([speaks(votes), np.log1p(lexical), density, np.ones(len(votes))]).astype(float)


def posterior_labels(calls: np.ndarray, counts: np.ndarray | None = None, rounds: int = 50) -> np.ndarray:
    """The probability that each row is toxic, from the voters' calls alone.

    ``counts`` tells how many documents each row stands for, one by default.

    Expectation maximization over the rate at which each voter speaks up in
    either class. Voters that agree more than the classes explain count for
    less: a voter's evidence is divided by one plus its correlations with the
    others, measured on what the estimated classes leave unexplained.
    """
    calls = calls.astype(float)
    counts = np.ones(len(calls)) if counts is None else counts
    toxic = np.clip(calls.sum(axis=1) / 2, 0.01, 0.99)
    trust = np.ones(calls.shape[1])
    for _ in range(rounds):
        dirty, clean = counts * toxic, counts * (1 - toxic)
        on = (dirty @ calls + 0.5) / (dirty.sum() + 1)
        off = (clean @ calls + 0.05) / (clean.sum() + 1)
        rest = calls - toxic[:, None] * on - (1 - toxic)[:, None] * off
        spread = np.sqrt(np.average(rest ** 2, axis=0, weights=counts)) + 1e-9
        shared = np.maximum(0, (rest.T * counts @ rest) / counts.sum() / np.outer(spread, spread))
        np.fill_diagonal(shared, 0)
        trust = 1 / (1 + shared.sum(axis=1))
        on, off = np.clip(on, 1e-4, 1 - 1e-4), np.clip(off, 1e-4, 1 - 1e-4)
        evidence = calls * np.log(on / off) + (1 - calls) * np.log((1 - on) / (1 - off))
        prior = np.clip(np.average(toxic, weights=counts), 1e-3, 1 - 1e-3)
        updated = 1 / (1 + np.exp(-np.clip(evidence @ trust + np.log(prior / (1 - prior)), -30, 30)))
        if np.abs(updated - toxic).max() < 1e-6:
            break
        toxic = updated
    return toxic


def linear_weights(inputs: np.ndarray, targets: np.ndarray, counts: np.ndarray | None = None, ridge: float = 1.0,
                   rounds: int = 30) -> np.ndarray:
    """Logistic regression on soft targets by Newton steps; each row stands for ``counts`` documents."""
    counts = np.ones(len(inputs)) if counts is None else counts
    weights = np.zeros(inputs.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (counts * (targets - p)) - ridge * weights
        bend = (inputs * (counts * p * (1 - p))[:, None]).T @ inputs + ridge * np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """At most about ``SAMPLE_PER_CLASS`` labelled documents of each class, chosen by the hash of their id.

    ``stands_for`` is the number of labelled documents that each of them represents.
    """
    usable = labels.where(F.col(id_col).isNotNull() & F.col("toxic").isin(0, 1))
    usable = usable.groupBy(F.col(id_col).alias("labelled")).agg(F.max("toxic").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    represented = F.when(F.col("toxic") == 1, max(1.0, counts.get(1, 0) / SAMPLE_PER_CLASS)).otherwise(
        max(1.0, counts.get(0, 0) / SAMPLE_PER_CLASS))
    chosen = usable.withColumn("stands_for", represented).where(
        F.pmod(F.xxhash64("labelled"), F.lit(1 << 20)) * F.col("stands_for") < (1 << 20))
    texts = docs.select(F.col(id_col).alias("labelled"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(chosen), "labelled").select("text", "toxic", "stands_for")


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """A model from the documents that ``labels`` (id, ``toxic`` 0 or 1) marks.

    Labels that are NULL or other numbers are left out; of several labels of one
    document the highest counts. Without usable documents every score is 0.5.
    """
    sample = materialize(_sample(docs, labels, id_col, text_col))

    @pandas_udf("array<string>")
    def distinct_terms(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: list(set(terms(t))))

    sizes = sample.groupBy().agg(F.count("*").alias("all"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    if not sizes["all"]:
        return ToxicityModel()
    clean = sizes["all"] - sizes["toxic"]
    counted = sample.select("toxic", F.explode(distinct_terms("text")).alias("term")).groupBy("term").agg(
        F.sum("toxic").alias("on"), F.sum(1 - F.col("toxic")).alias("off"))
    odds = (F.col("on") / (sizes["toxic"] + 1)) / ((F.col("off") + 0.5) / (clean + 1))
    listed = (counted.where((F.col("on") >= MIN_DOCUMENTS) & (odds >= MIN_ODDS))
              .orderBy(F.desc(F.col("on") * F.log(odds)), "term").limit(LEXICON_TERMS).collect())
    model = ToxicityModel({row["term"]: i % LEXICON_VOTERS + 1 for i, row in enumerate(listed)})
    rows = sample.select(_votes(F.col("text"), model).alias("votes"), "stands_for").collect()
    votes, counts = np.array([r["votes"] for r in rows]), np.array([r["stands_for"] for r in rows])
    model.weights = linear_weights(features(votes), posterior_labels(speaks(votes), counts), counts)
    return model


def _votes(text: Column, model: ToxicityModel) -> Column:
    @pandas_udf("array<double>")
    def compute(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: model.votes(t).tolist())

    return compute(text)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The score of each text, from 0 to 1; NULL and empty texts are scored as texts without finds."""
    @pandas_udf("double")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            votes = [model.votes(t) for t in texts]
            yield pd.Series(model.score(np.array(votes)) if votes else [], dtype=float)

    return compute(text)
