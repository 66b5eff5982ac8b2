"""Quality of texts, judged by a factorisation machine.

A text is its hashed words, its structure (such as the share of symbols or of
repeated lines, each in one of a few bins) and its metadata.  Each feature has a
weight and a short vector, and each pair of features adds the product of their
vectors: a mark that is harmless in a list can count against running text.  The
sum over all pairs equals half of the squared sum less the sum of squares, so a
score takes time in proportion to the number of features, not of their pairs.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm.text import add_columns, alphanumeric_words
from ledgerloom.sources.tables import read_table

SAMPLE = 10_000     # about how many labelled documents the model learns from, at most
WORDS = 1 << 16     # buckets of words and of metadata
BINS = 12           # bins of each structure statistic
RANK = 6
BYTES_AT_ONCE = 8_000_000

STATISTICS = ["words", "distinct", "word_length", "lines", "repeated_lines", "symbols", "digits", "capitals", "spaces",
              "most_used_symbol", "marked_words"]
FEATURES = WORDS + BINS * len(STATISTICS)

_KINDS = np.full(256, 4)                # letters, also bytes of other scripts
_KINDS[33:127] = 3                      # symbols
_KINDS[48:58] = 1                       # digits
_KINDS[65:91] = 2                       # capitals
_KINDS[97:123] = 4
_KINDS[:33] = 0                         # white space and control characters
_SENTENCE_MARKS = b".,;:!?'\"()-"


def structure(text: bytes, words: list[bytes]) -> list[float]:
    """The structure statistics of a text; an empty one has zeros."""
    size = len(text) or 1
    used = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    kinds = np.bincount(_KINDS, used, 5) / size
    lines = text.splitlines()
    symbols = np.where(_KINDS == 3, used, 0)
    symbols[list(_SENTENCE_MARKS)] = 0
    count = len(words) or 1
    return [float(len(words)), len(set(words)) / count, sum(map(len, words)) / count, float(len(lines)),
            1 - len(set(lines)) / (len(lines) or 1), kinds[3], kinds[1], kinds[2], kinds[0], symbols.max() / size,
            symbols.sum() / count]


def describe(texts: list[bytes], *metadata: list) -> tuple[list[bytes], list[list[float]]]:
    """The distinct buckets of each text's words and metadata (32-bit integers), and its structure."""
    buckets, measures = [], []
    for i, text in enumerate(texts):
        words = alphanumeric_words(text)
        measures.append(structure(text, words))
        keys = {*words, *(f"{n} {values[i]}".encode() for n, values in enumerate(metadata))}
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys)) % np.uint64(WORDS)
        buckets.append(np.unique(hashes).astype("<i4").tobytes())
    return buckets, measures


def chance(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


class Rows:
    """Sparse rows: the columns and values of each text's features, one text after another."""

    def __init__(self, buckets: list[bytes], measures: np.ndarray, edges: np.ndarray, known: np.ndarray):
        words = [b[known[b]] for b in (np.frombuffer(b, "<i4") for b in buckets)]
        first = WORDS + BINS * np.arange(len(STATISTICS))
        bins = [first + (row[:, None] > edges).sum(axis=1) for row in measures]
        self.columns = np.concatenate([np.append(b, w) for b, w in zip(bins, words, strict=True)])
        # Words share one unit of length, so that a long text doesn't outweigh its structure.
        self.values = np.concatenate([np.append(np.ones(len(b)), np.full(len(w), 1 / np.sqrt(len(w) or 1)))
                                      for b, w in zip(bins, words, strict=True)])
        self.starts = np.cumsum([0, *(len(b) + len(w) for b, w in zip(bins, words, strict=True))])

    def part(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Columns, values and row starts of some rows."""
        sizes = self.starts[rows + 1] - self.starts[rows]
        starts = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) - np.repeat(starts - self.starts[rows], sizes)
        return self.columns[at], self.values[at], starts


def pair_scores(columns: np.ndarray, values: np.ndarray, starts: np.ndarray, bias: float, weights: np.ndarray,
                vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's score; also the vectors times their values, and the rows' sums of these."""
    scaled = vectors[columns] * values[:, None]
    sums = np.add.reduceat(scaled, starts)
    pairs = (sums ** 2 - np.add.reduceat(scaled ** 2, starts)).sum(axis=1) / 2
    return bias + np.add.reduceat(weights[columns] * values, starts) + pairs, scaled, sums


@dataclass(frozen=True)
class FactorisationMachine:
    """Bin edges of the structure statistics, the buckets that occur in training, and the weights."""

    edges: np.ndarray
    known: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    @classmethod
    def train(cls, buckets: list[bytes], measures: list[list[float]], good: list[int], epochs: int = 30, batch: int = 128,
              rate: float = 0.05, decay: float = 2e-4) -> FactorisationMachine:
        """Logistic loss with adaptive steps; a fifth of the rows decides after which pass to stop.

        Without rows every text gets one half.
        """
        rng = np.random.default_rng(11)
        weights, vectors, bias = np.zeros(FEATURES), rng.normal(0, 0.05, (FEATURES, RANK)), 0.0
        if not good:
            return cls(np.zeros((len(STATISTICS), BINS - 1)), np.zeros(WORDS, bool), bias, weights, np.zeros((FEATURES, RANK)))
        table, target = np.array(measures), np.array(good, float)
        edges = np.quantile(table, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
        # A word of one or two texts says nothing about others.
        known = np.bincount(np.frombuffer(b"".join(buckets), "<i4"), minlength=WORDS) > 2
        rows = Rows(buckets, table, edges, known)
        held = np.array([zlib.crc32(b) % 5 == 0 for b in buckets]) & (len(good) >= 50)
        fit, unseen = np.flatnonzero(~held), np.flatnonzero(held)
        seen_w, seen_v, seen_b = np.full(FEATURES, 1e-6), np.full((FEATURES, RANK), 1e-6), 1e-6
        best = (np.inf, bias, weights, vectors)
        for _ in range(epochs):
            order = rng.permutation(fit)
            for low in range(0, len(order), batch):
                some = order[low:low + batch]
                columns, values, starts = rows.part(some)
                score, scaled, sums = pair_scores(columns, values, starts, bias, weights, vectors)
                error = (chance(score) - target[some]) / len(some)
                sizes = np.diff(np.append(starts, len(columns)))
                pull = np.repeat(error, sizes) * values
                step = np.bincount(columns, pull, FEATURES) + decay * weights / len(some)
                seen_w += step ** 2
                weights = weights - rate * step / np.sqrt(seen_w)
                apart = pull[:, None] * (np.repeat(sums, sizes, axis=0) - scaled)
                step = np.stack([np.bincount(columns, apart[:, k], FEATURES) for k in range(RANK)], 1)
                step += decay * vectors / len(some)
                seen_v += step ** 2
                vectors = vectors - rate / 4 * step / np.sqrt(seen_v)
                seen_b += error.sum() ** 2
                bias -= rate * error.sum() / np.sqrt(seen_b)
            judged = unseen if len(unseen) else fit
            sure = chance(pair_scores(*rows.part(judged), bias, weights, vectors)[0])
            loss = -np.log(np.where(target[judged] == 1, sure, 1 - sure) + 1e-9).mean()
            if loss < best[0]:
                best = (loss, bias, weights, vectors)
        return cls(edges, known, *best[1:])

    def predict(self, texts: list[bytes], *metadata: list) -> list[np.ndarray]:
        """The probability that each text is good."""
        buckets, measures = describe(texts, *metadata)
        rows = Rows(buckets, np.array(measures), self.edges, self.known)
        return [chance(pair_scores(rows.columns, rows.values, rows.starts[:-1], self.bias, self.weights, self.vectors)[0])]


def train_on(docs: DataFrame, labels: DataFrame, label: str, metadata: Sequence[str] = (),
             sample: int = SAMPLE) -> FactorisationMachine:
    """A model of the 0/1 column ``label`` of ``labels``, matched to ``docs`` by doc_id.

    Of many labelled rows about ``sample`` are used, chosen by a hash of their id,
    with their whole texts.  Rows with a null id or label are left out; an id with
    two labels counts with both.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("_good")).dropna().distinct()
    usable = docs.select("doc_id", "text", *metadata).join(known, "doc_id")
    parts = -(-usable.count() // sample) or 1
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) == 0)
    fields = [T.StructField("_buckets", T.BinaryType()), T.StructField("_measures", T.ArrayType(T.DoubleType()))]
    rows = add_columns(chosen, lambda: describe, fields, keep=["doc_id", "_good"], inputs=metadata,
                       bytes_at_once=BYTES_AT_ONCE).toArrow()
    rows = rows.sort_by([("doc_id", "ascending"), ("_good", "ascending"), ("_buckets", "ascending")]).to_pydict()
    return FactorisationMachine.train(rows["_buckets"], rows["_measures"], rows["_good"])


def score(docs: DataFrame, model: FactorisationMachine, metadata: Sequence[str] = (),
          keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with ``score``, the probability that a text is good, judged from the whole text.

    ``metadata`` names the columns that the model was trained with, in that order.
    Null and empty texts have no words and are judged by structure and metadata.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return add_columns(docs, lambda: shared.value.predict, [T.StructField("score", T.DoubleType())], keep=keep,
                       inputs=metadata, bytes_at_once=BYTES_AT_ONCE)


def quality_report(spark: SparkSession, tables_dir: str, folds: int = 4, held_fold: int = 2, least: float = 0.7) -> DataFrame:
    """The quality of each document, from a model that never saw the labels of one fold."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "text", F.floor(F.log2(F.col("n_chars") + 1)).alias("length_class"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == held_fold, F.lit(False))
    labels = read_table(spark, tables_dir, "labels")
    model = train_on(docs.where(~held_out), labels, "quality", ["length_class"])
    return score(docs, model, ["length_class"], keep=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))
