"""Toxicity by a chain of linear classifiers.

The categories are predicted one after another, and each model also sees the
probabilities of the categories before it.  In training those come from models
that did not see the row (out of fold), so that a later model learns how far to
trust them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm.text import add_columns, alphanumeric_words
from ledgerloom.sources.tables import read_table

BUCKETS = 1 << 17
SAMPLE = 10_000  # labelled documents that the chain learns from
FOLDS = 3


def word_buckets(text: bytes) -> np.ndarray:
    """The distinct hash buckets of a text's words."""
    words = set(alphanumeric_words(text))
    return np.unique(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)) % np.uint64(BUCKETS)
                     ).astype(np.int64)


def chance(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


class Rows:
    """Sparse rows of word buckets, each followed by the probabilities of earlier categories."""

    def __init__(self, buckets: list[np.ndarray], earlier: np.ndarray):
        self.sizes = np.array([len(b) for b in buckets])
        self.words = np.concatenate([*buckets, np.empty(0, np.int64)])
        self.row = np.repeat(np.arange(len(buckets)), self.sizes)
        self.earlier = earlier

    def scores(self, weights: np.ndarray, extra: np.ndarray) -> np.ndarray:
        words = np.bincount(self.row, weights[self.words], len(self.sizes))
        return words + self.earlier @ extra[1:] + extra[0]


def fit_logistic(rows: Rows, target: np.ndarray, use: np.ndarray, rounds: int = 80, prior: float = 10.0,
                 decay: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Logistic regression on the rows in ``use``: word weights, then the bias and the weights of earlier categories.

    A word enters with the log ratio of its frequency in positive and negative
    rows, shrunk towards none by ``prior`` rows, so that telling words outweigh
    the many that single texts happen to hold.
    """
    share = (target * use).sum() / max(1, use.sum())
    hits = np.bincount(rows.words, (target * use)[rows.row], BUCKETS)
    misses = np.bincount(rows.words, ((1 - target) * use)[rows.row], BUCKETS)
    expected = prior * np.clip(np.array([share, 1 - share]), 1e-3, 1)
    ratio = np.log1p(hits / expected[0]) - np.log1p(misses / expected[1])
    values = ratio[rows.words]
    size = np.bincount(rows.row, values ** 2, len(target)) + rows.earlier.shape[1] + 1
    step = 4 / max(1.0, float(np.quantile(size, 0.99)))
    given = np.hstack([np.ones((len(target), 1)), rows.earlier])
    weights, extra = np.zeros(BUCKETS), np.zeros(given.shape[1])
    ahead, ahead_extra = weights, extra
    for n in range(rounds):
        score = np.bincount(rows.row, ahead[rows.words] * values, len(target)) + given @ ahead_extra
        error = (chance(score) - target) * use / max(1, use.sum())
        new = ahead - step * (np.bincount(rows.words, error[rows.row] * values, BUCKETS) + decay * ahead)
        new_extra = ahead_extra - step * (error @ given)
        push = n / (n + 3)
        ahead, ahead_extra = new + push * (new - weights), new_extra + push * (new_extra - extra)
        weights, extra = new, new_extra
    return weights * ratio, extra


@dataclass(frozen=True)
class ClassifierChain:
    """One linear model for each category, in order, and the probability from which a category is assigned."""

    categories: list[str]
    models: list[tuple[np.ndarray, np.ndarray]]
    levels: list[float]

    @classmethod
    def train(cls, buckets: list[np.ndarray], fold: np.ndarray, labels: np.ndarray, categories: list[str],
              folds: int = FOLDS) -> ClassifierChain:
        """``labels`` has a row for each text and a 0/1 column for each category; ``buckets`` are the texts' words."""
        # Words of a single training text say nothing about other texts.
        common = np.bincount(np.concatenate([*buckets, np.empty(0, np.int64)]), minlength=BUCKETS) > 2
        buckets = [b[common[b]] for b in buckets]
        earlier = np.empty((len(buckets), 0))
        models, levels = [], []
        for c in range(len(categories)):
            rows, target = Rows(buckets, earlier), labels[:, c]
            unseen = np.zeros(len(buckets))
            for f in range(folds):
                model = fit_logistic(rows, target, fold != f)
                unseen[fold == f] = chance(rows.scores(*model))[fold == f]
            models.append(fit_logistic(rows, target, np.ones(len(buckets), bool)))
            levels.append(cls._level(unseen, target))
            earlier = np.column_stack([earlier, unseen])
        return cls(categories, models, levels)

    @staticmethod
    def _level(found: np.ndarray, target: np.ndarray) -> float:
        """The probability with the best balance of precision and recall on unseen rows."""
        levels = np.linspace(0.2, 0.9, 15)
        balance = [2 * (target * (found >= x)).sum() / max(1, target.sum() + (found >= x).sum()) for x in levels]
        return float(np.median(levels[np.array(balance) >= max(balance) - 1e-3]))

    def predict(self, texts: list[bytes]) -> list[np.ndarray]:
        """The probability of each category for each text."""
        buckets = [word_buckets(t) for t in texts]
        earlier = np.empty((len(texts), 0))
        for model in self.models:
            earlier = np.column_stack([earlier, chance(Rows(buckets, earlier).scores(*model))])
        return list(earlier.T)


def _features(texts: list[bytes]) -> list[list]:
    """The word buckets and the fold of each text."""
    # Copies of a text share a fold; otherwise a model would have seen its test rows.
    return [[word_buckets(t).astype("<i4").tobytes() for t in texts],
            [xxhash.xxh3_64_intdigest(t) % FOLDS for t in texts]]


def train_on(docs: DataFrame, labels: DataFrame, categories: list[str], sample: int = SAMPLE) -> ClassifierChain:
    """A chain for the 0/1 columns ``categories`` of ``labels``, matched to ``docs`` by doc_id.

    At most ``sample`` labelled documents are used, chosen by a hash of their
    id, with the words of their whole texts.  Rows with a null label are left
    out; repeated rows count once.  Without any labelled row no text is in a category.
    """
    known = labels.select("doc_id", *categories).dropna().distinct()
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    fields = [T.StructField("_buckets", T.BinaryType()), T.StructField("_fold", T.LongType())]
    rows = add_columns(texts, lambda: _features, fields, keep=categories).toArrow().to_pydict()
    if not rows["_fold"]:
        never = [(np.zeros(BUCKETS), np.append(-30.0, np.zeros(n))) for n in range(len(categories))]
        return ClassifierChain(categories, never, [0.5] * len(categories))
    given = np.array([rows[c] for c in categories], float).reshape(len(categories), -1).T
    buckets = [np.frombuffer(b, "<i4").astype(np.int64) for b in rows["_buckets"]]
    return ClassifierChain.train(buckets, np.array(rows["_fold"], np.int64), given, categories)


def score(docs: DataFrame, chain: ClassifierChain, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with a column for each category: its probability, judged from the whole text.

    Null and empty texts have no words and get the probability of the bias alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chain)
    fields = [T.StructField(c, T.DoubleType()) for c in chain.categories]
    return add_columns(docs, lambda: shared.value.predict, fields, keep=keep)


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each document is toxic, with the chain's probabilities of poor quality and of toxicity."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select(
        "doc_id", (1 - F.col("quality")).alias("poor_quality"), F.col("toxic").alias("toxicity"))
    chain = train_on(docs, labels, ["poor_quality", "toxicity"])
    return score(docs, chain, keep=["doc_id"]).select(
        "doc_id", (F.col("toxicity") >= chain.levels[-1]).alias("toxic"), "toxicity", "poor_quality")
