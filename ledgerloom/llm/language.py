"""Language identification from averaged subword embeddings.

A text is the mean embedding of its hashed character n-grams, followed by a
linear softmax; both are trained in numpy by stochastic gradient descent on a
bounded sample for each language.  Since all is linear up to the softmax, a
trained model is one row of language scores for each hash bucket.  Held-back
sample rows calibrate the probabilities and set the level below which a
prediction is rejected.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm.text import add_columns
from ledgerloom.sources.tables import read_table

UNKNOWN = "und"
PER_LANGUAGE = 1_000     # sample rows for each language
LEAST_STEPS = 600        # of training; with few rows they are gone through more often
BUCKETS = 1 << 14
GRAMS = (2, 3, 4)
LETTER = regex.compile(r"\p{L}")

# Digits, punctuation and white space separate words; A-Z are lower-cased.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))

FIELDS = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
          T.StructField("rejected", T.BooleanType())]


def gram_counts(text: bytes) -> np.ndarray:
    """How often each bucket's character n-grams occur; n-grams of blanks alone don't count."""
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(text), 1 << 20):
        raw = b" " + text[max(0, start - 3):start + (1 << 20)].translate(_LETTERS) + b" "
        code = np.frombuffer(raw, np.uint8).astype(np.uint32)
        code = code[np.concatenate([[True], (code[1:] != 32) | (code[:-1] != 32)])]
        gram = code
        for n in range(2, max(GRAMS) + 1):
            gram = (gram[:-1] * np.uint32(0x01000193)) ^ code[n - 1:]
            if n in GRAMS and len(gram):
                counts += np.bincount((gram * np.uint32(2654435769)) >> np.uint32(18), minlength=BUCKETS)
    return counts


def pack_counts(counts: np.ndarray) -> bytes:
    """Counts in as few bytes each as the largest needs, compressed; most are 0."""
    return zlib.compress(counts.astype(np.min_scalar_type(int(counts.max()))).tobytes(), 1)


def unpack_counts(data: bytes) -> np.ndarray:
    raw = zlib.decompress(data)
    return np.frombuffer(raw, f"u{len(raw) // BUCKETS}")


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """Language scores of each bucket, the languages, and the calibration."""

    table: np.ndarray
    languages: list[str]
    scale: float
    least: float

    @classmethod
    def train(cls, packed: list[bytes], labels: list[str], size: int = 16, epochs: int = 12, rate: float = 4.0,
              batch: int = 64) -> LanguageModel:
        """Fit on four fifths of the rows, given as packed n-gram counts, and calibrate on the rest."""
        languages = sorted(set(labels))
        rng = np.random.default_rng(7)
        # Most rows need one byte a count, which keeps the sample small.
        grams = [unpack_counts(p) for p in packed]
        sizes = np.array([max(1, g.sum(dtype=np.int64)) for g in grams])[:, None]
        target = np.searchsorted(languages, labels)
        order = rng.permutation(len(grams))
        fit, held = order[len(order) // 5:], order[:len(order) // 5]
        embed = rng.normal(0, 0.1, (BUCKETS, size)).astype(np.float32)
        out = np.zeros((size, len(languages)), np.float32)
        epochs = max(epochs, -(-LEAST_STEPS * batch // max(1, len(fit))))
        for epoch in range(epochs):
            step = rate * (1 - epoch / epochs)
            for low in range(0, len(fit), batch):
                rows = fit[low:low + batch]
                counts = (np.stack([grams[i] for i in rows]) / sizes[rows]).astype(np.float32)
                mean = counts @ embed
                error = softmax(mean @ out)
                error[np.arange(len(rows)), target[rows]] -= 1
                back = error @ out.T
                out -= step / len(rows) * (mean.T @ error)
                # An embedding's gradient is tiny, since each n-gram is a small part of its text.
                embed -= 20 * step / len(rows) * (counts.T @ back)
        table = embed @ out
        scores = np.stack([grams[i] @ table / sizes[i] for i in held]) if len(held) else np.empty((0, len(languages)))
        scales = 2.0 ** np.arange(-3, 7)
        truth = np.arange(len(held)), target[held]
        loss = [-np.log(softmax(scores * s)[truth] + 1e-9).mean() for s in scales] if len(held) else [0.0]
        scale = float(scales[int(np.argmin(loss))])
        sure = softmax(scores * scale).max(axis=1)[scores.argmax(axis=1) == target[held]] if len(held) else []
        # Reject only what is less certain than nearly all right predictions.
        least = min(0.5, float(np.quantile(sure, 0.001))) if len(sure) else 0.0
        return cls(table, languages, scale, least)

    def predict(self, texts: list[bytes]) -> tuple[list, list, list]:
        """Language, its probability, and whether it is rejected; without a letter the language is unknown."""
        names, sure = [], []
        for text in texts:
            if not self.languages or not LETTER.search(text.decode("utf-8", "replace")):
                names.append(UNKNOWN)
                sure.append(0.0)
                continue
            counts = gram_counts(text)
            chance = softmax((counts @ self.table / max(1, counts.sum()) * self.scale)[None])[0]
            names.append(self.languages[int(chance.argmax())])
            sure.append(float(chance.max()))
        return names, sure, [n == UNKNOWN or s < self.least for n, s in zip(names, sure, strict=True)]


def train_on(docs: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """A model of the languages in ``lang``, from at most ``per_language`` rows of each.

    Rows are chosen by a hash of their id and count with their whole texts.  Rows without text or language are left out; without any
    others the model knows no language.
    """
    usable = docs.where("text IS NOT NULL AND lang IS NOT NULL")
    order = Window.partitionBy("lang").orderBy("_h")
    chosen = (usable.select("lang", F.xxhash64("doc_id").alias("_h"))
              .withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= per_language)
              .groupBy("lang").agg(F.max("_h").alias("_last")))
    texts = usable.join(F.broadcast(chosen), "lang").where(F.xxhash64("doc_id") <= F.col("_last"))
    rows = add_columns(texts, lambda: lambda batch: [[pack_counts(gram_counts(t)) for t in batch]],
                       [T.StructField("_grams", T.BinaryType())], keep=["lang"]).toArrow().to_pydict()
    if not rows["lang"]:
        return LanguageModel(np.zeros((BUCKETS, 1)), [], 1.0, 0.0)
    return LanguageModel.train(rows["_grams"], rows["lang"])


def identify(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with lang_pred, score and rejected, judged from each whole text.

    Null texts and texts without a letter are ``und``, score 0 and rejected.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return add_columns(docs, lambda: shared.value.predict, FIELDS, keep=keep)


def _fold(folds: int):
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def language_report(spark: SparkSession, tables_dir: str, folds: int = 5) -> DataFrame:
    """The language of each document, from a model that never saw one fold of them."""
    docs = read_table(spark, tables_dir, "documents")
    found = identify(docs, train_on(docs.where(_fold(folds) != 0)), keep=["doc_id"])
    return found.select("doc_id", F.coalesce(_fold(folds) == 0, F.lit(False)).alias("held_out"), "lang_pred", "score",
                        "rejected")


def with_known_language(docs: DataFrame) -> DataFrame:
    """The documents whose language the model is certain of."""
    return identify(docs, train_on(docs)).where("NOT rejected").select(*docs.columns)
