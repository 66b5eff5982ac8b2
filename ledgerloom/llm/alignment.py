"""Aligns the tokens of two tokenizers over the same texts.

Both token sequences cover the same bytes.  Wherever a token of each ends at the
same byte, a group ends; inside a group, tokens of either side that share bytes
are linked.  Over a corpus the links show which token of B stands for a token of A.

Most groups are one token of A and the token of B with the same bytes.  An array
from A's ids to those of B, made once, recognises them, so they are counted in one
vector as long as A's vocabulary.  Only other links are shuffled as pairs of ids.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer

from ledgerloom.llm.byte_pairs import Vocabulary, tokenizer_path
from ledgerloom.llm.text import add_columns
from ledgerloom.session import work_folder
from ledgerloom.sources.tables import read_table

BYTES_AT_ONCE = 4_000_000       # texts that are aligned together in a task
KNOWN_WORDS = 400_000           # words whose alignment a task remembers
PART = 20_000                   # about how many characters of words are encoded together
MOST_PAIRS = 4_000_000          # id pairs that are sent to all tasks (64 MB); more are joined instead

BLANK = "\u2581"  # how pieces write a space
EDGES = (" ", BLANK)
# A space between two other characters; no token of either vocabulary reaches across it from the left.
WORD_START = re.compile(rf"(?<=[^\s{BLANK}]) (?=[^\s{BLANK}])")

FIELDS = [T.StructField(name, T.LongType()) for name in ("n_a", "n_b", "n_groups", "n_links")] + [
    T.StructField("groups", T.StringType()),            # ids of A and of B in each group: 1,2|3;4|5,6
    T.StructField("same", T.ArrayType(T.IntegerType())),        # distinct ids of A linked to the B token with the same bytes
    T.StructField("same_links", T.ArrayType(T.IntegerType())),  # how often
    T.StructField("pairs", T.ArrayType(T.LongType())),          # other distinct links: A's id << 32 | B's id
    T.StructField("pair_links", T.ArrayType(T.IntegerType())),
]
LISTS = ["same", "same_links", "pairs", "pair_links"]
RATINGS = ["n_best", "count_sum"]


@dataclass(frozen=True)
class TokenizerPair:
    """Definitions of a byte-level BPE tokenizer (A) and of a piece model (B)."""

    definition: str
    model: bytes

    @classmethod
    def read(cls, a_path: str, b_path: str) -> TokenizerPair:
        with open(a_path, encoding="utf-8") as a, open(b_path, "rb") as b:
            return cls(a.read(), b.read())

    def __getstate__(self) -> dict:
        return {"definition": self.definition, "model": self.model}

    @cached_property
    def a(self) -> Tokenizer:
        # Each task has one core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def b(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def a_bytes(self) -> list[bytes]:
        return Vocabulary(self.definition).pieces

    @cached_property
    def b_bytes(self) -> list[bytes]:
        ids = range(self.b.get_piece_size())
        return [bytes([int(self.b.id_to_piece(i)[3:-1], 16)]) if self.b.is_byte(i)
                else self.b.id_to_piece(i).replace(BLANK, " ").encode() for i in ids]

    @cached_property
    def same_bytes(self) -> np.ndarray:
        """For each id of A the id of B with the same bytes, or -1."""
        ids = {piece: i for i, piece in reversed(list(enumerate(self.b_bytes))) if not self.b.is_byte(i)}
        return np.array([ids.get(piece, -1) for piece in self.a_bytes])

    @cached_property
    def splits_at_words(self) -> bool:
        """Whether no piece reaches from a character across a space, so that words can be encoded apart."""
        return not any(re.search(rf"[^{BLANK}]{BLANK}", self.b.id_to_piece(i)) for i in range(self.b.get_piece_size()))


class Aligner:
    """Aligns texts word by word; what it found for recent words is remembered, up to a fixed number of words."""

    def __init__(self, tokenizers: TokenizerPair):
        self.tokenizers = tokenizers
        self.a_sizes = np.array([len(p) for p in tokenizers.a_bytes])
        self.b_sizes = np.array([len(p) for p in tokenizers.b_bytes])
        # Ids as text with what follows them: first of A, inside and at the end of a group, then of B.
        self.names = [f"{i}{mark}" for sizes, marks in ((self.a_sizes, ",|"), (self.b_sizes, ",;"))
                      for i in range(len(sizes)) for mark in marks]
        self._forget()

    def _forget(self) -> None:
        self.rows: dict[str, int] = {}              # a word's place in what follows
        self.groups: list[str | None] = []          # None for a word that a tokenizer changes
        self.counts = np.empty((0, 4), np.int64)    # tokens of A and of B, groups, links
        self.links = np.empty(0, np.int64)          # of all words, one after another: A's id * size of B + B's id

    def _encode(self, parts: list[list[str]]) -> Iterator[tuple[list[str], list[int] | None, list[int] | None]]:
        """The token ids of words joined by spaces, with a space before each part; None where a tokenizer changes a word."""
        joined = [" ".join(p) for p in parts]
        found_a = self.tokenizers.a.encode_batch_fast([" " + t for t in joined], add_special_tokens=False)
        found_b = self.tokenizers.b.encode(joined, num_threads=1)
        for part, text, encoded, b in zip(parts, joined, found_a, found_b, strict=True):
            a, expected = encoded.ids, f" {text}".encode()
            if (b"".join(map(self.tokenizers.a_bytes.__getitem__, a)) == expected
                    and b"".join(map(self.tokenizers.b_bytes.__getitem__, b)) == expected):
                yield part, a, b
            elif len(part) > 1:
                yield from self._encode([[word] for word in part])
            else:
                yield part, None, None

    def _learn(self, words: set[str]) -> None:
        """Encode and align words that aren't remembered."""
        parts: list[list[str]] = []
        size = PART
        for word in words:
            # Only a space between two other characters surely separates words.
            alone = not word or word[0] in EDGES or word[-1] in EDGES or word[0].isspace() or word[-1].isspace()
            if alone or size >= PART:
                parts.append([])
                size = 0
            parts[-1].append(word)
            size = PART if alone else size + len(word)
        a, b, sizes = [], [], []
        for part, part_a, part_b in self._encode(parts):
            for word in part:
                self.rows[word] = len(self.groups) + len(sizes)
                sizes.append(0 if part_a is None else len(word.encode()) + 1)
            a += part_a or []
            b += part_b or []
        self._align(np.array(a, np.int64), np.array(b, np.int64), np.array(sizes))

    def _align(self, a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> None:
        """Add groups and links of words that lie one after another; both sides' tokens end with each word."""
        word_ends = np.cumsum(sizes)
        ends_a, ends_b = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        ends = np.sort(np.concatenate([ends_a, ends_b]))
        common = np.append(ends[1:] == ends[:-1], False)
        groups, cuts = ends[common], ends[~common]
        # Between two neighbouring cuts lies exactly one token of each side: a link.
        links = a[np.searchsorted(ends_a, cuts)] * len(self.b_sizes) + b[np.searchsorted(ends_b, cuts)]
        counts = np.stack([np.bincount(np.searchsorted(word_ends, e), minlength=len(sizes)) for e in (ends_a, ends_b, groups, cuts)], 1)

        group_a, group_b = np.searchsorted(groups, ends_a), np.searchsorted(groups, ends_b)
        per_a, per_b = np.bincount(group_a, minlength=len(groups)), np.bincount(group_b, minlength=len(groups))
        names = np.empty(len(a) + len(b), np.int64)
        names[np.arange(len(a)) + (np.cumsum(per_b) - per_b)[group_a]] = 2 * a + (groups[group_a] == ends_a)
        names[np.arange(len(b)) + np.cumsum(per_a)[group_b]] = 2 * (len(self.a_sizes) + b) + (groups[group_b] == ends_b)
        flat = list(map(self.names.__getitem__, names.tolist()))
        at = np.cumsum([0, *(counts[:, 0] + counts[:, 1])]).tolist()
        self.groups += [None if low == high else "".join(flat[low:high]) for low, high in zip(at, at[1:], strict=False)]
        self.counts, self.links = np.concatenate([self.counts, counts]), np.concatenate([self.links, links])

    def align(self, texts: list[bytes]) -> list:
        """One array or list for each of ``FIELDS``."""
        split = WORD_START.split if self.tokenizers.splits_at_words else lambda text: [text]
        words = [split(t.decode()) if t else [] for t in texts]
        used = {w for text in words for w in text}
        if len(self.rows) > KNOWN_WORDS:
            self._forget()
        if new := used - self.rows.keys():
            self._learn(new)
        rows = [list(map(self.rows.__getitem__, text)) for text in words]
        groups = [list(map(self.groups.__getitem__, text)) for text in rows]
        changed = [None in text for text in groups]
        rows = [[] if c else text for c, text in zip(changed, rows, strict=True)]
        text_of_word = np.repeat(np.arange(len(texts)), [len(text) for text in rows])
        word = np.array([r for text in rows for r in text], np.int64)
        totals = [np.bincount(text_of_word, self.counts[word, k], len(texts)).astype(np.int64) for k in range(4)]

        sizes = self.counts[word, 3]
        first = np.cumsum(self.counts[:, 3]) - self.counts[:, 3]
        links = self.links[np.arange(sizes.sum()) + np.repeat(first[word] - (np.cumsum(sizes) - sizes), sizes)]
        kinds = len(self.a_sizes) * len(self.b_sizes)
        found = np.sort(np.repeat(text_of_word, sizes) * kinds + links)
        at = np.flatnonzero(np.append(True, found[1:] != found[:-1])[:len(found)])
        times = np.diff(np.append(at, len(found)))
        text, (a, b) = found[at] // kinds, np.divmod(found[at] % kinds, len(self.b_sizes))
        same = self.tokenizers.same_bytes[a] == b
        lists = []
        for chosen, ids in ((same, a.astype(np.int32)), (~same, a << 32 | b)):
            ends = pa.array(np.cumsum([0, *np.bincount(text[chosen], minlength=len(texts))]), pa.int32())
            lists += [pa.ListArray.from_arrays(ends, pa.array(values[chosen])) for values in (ids, times.astype(np.int32))]
        return [*totals, ["" if c else "".join(text)[:-1] for c, text in zip(changed, groups, strict=True)], *lists]


def align(docs: DataFrame, tokenizers: TokenizerPair, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the aligned groups and links of each whole text; see ``FIELDS``.

    Strings of special tokens in a text are ordinary text.  Null and empty texts,
    and those that a tokenizer changes, have no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizers)
    return add_columns(docs, lambda: Aligner(shared.value).align, FIELDS, text, keep, bytes_at_once=BYTES_AT_ONCE)


def same_token_counts(aligned: DataFrame, size: int) -> np.ndarray:
    """For each id of A, how many texts link it to the token of B with the same bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "texts"])

    found = aligned.select("same").mapInArrow(run, "id long, texts long").groupBy("id").agg(F.sum("texts").alias("texts")).toPandas()
    counts = np.zeros(size, np.int64)
    counts[found["id"].to_numpy(np.int64)] = found["texts"]
    return counts


def other_pair_counts(aligned: DataFrame) -> DataFrame:
    """For each other linked pair of ids, how many texts link it: pair (A's id << 32 | B's id) and texts."""
    return aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("texts"))


def best_counts(same: np.ndarray, others: DataFrame) -> np.ndarray:
    """For each id of A the number of texts that link it to its most frequent partner."""
    found = others.groupBy(F.shiftright("pair", 32).alias("id")).agg(F.max("texts").alias("texts")).toPandas()
    best = same.copy()
    ids = found["id"].to_numpy(np.int64)
    best[ids] = np.maximum(best[ids], found["texts"])
    return best


def _rate_known(aligned: DataFrame, same: np.ndarray, best: np.ndarray, pairs: np.ndarray, texts: np.ndarray) -> DataFrame:
    """``aligned`` with the ratings of its links between same tokens and of those in ``pairs``, which are sorted."""
    shared = aligned.sparkSession.sparkContext.broadcast((same, best, pairs, texts))
    kept = [c for c in aligned.columns if c not in (*RATINGS, *LISTS)]
    schema = T.StructType([*(aligned.schema[c] for c in kept), *(T.StructField(c, T.LongType()) for c in RATINGS)])
    types = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        same, best, pairs, texts = shared.value
        for batch in batches:
            column = dict(zip(batch.schema.names, batch.columns, strict=True))
            ids, codes = (column[c].flatten().to_numpy() for c in ("same", "pairs"))
            at = np.minimum(np.searchsorted(pairs, codes), max(0, len(pairs) - 1))
            known = pairs[at] == codes if len(pairs) else np.zeros(len(codes), bool)
            counts = np.concatenate([same[ids], np.where(known, texts[at] if len(pairs) else 0, 0)])
            row = np.concatenate([np.repeat(np.arange(len(batch)), column[c].value_lengths().to_numpy()) for c in ("same", "pairs")])
            links = np.concatenate([column[c].flatten().to_numpy() for c in ("same_links", "pair_links")])
            leading = (counts == best[np.concatenate([ids, codes >> 32])]) * links
            rated = [pa.array(np.bincount(row, weights, len(batch)).astype(np.int64)) for weights in (leading, counts * links)]
            yield pa.RecordBatch.from_arrays([*(column[c] for c in kept), *rated], schema=types)

    return aligned.select(*kept, *LISTS).mapInArrow(run, schema)


def rate_links(aligned: DataFrame, same: np.ndarray, others: DataFrame, most_pairs: int = MOST_PAIRS) -> DataFrame:
    """``aligned`` without its lists, but with two ratings of each text's links.

    A link counts as many texts as hold its pair of ids.  ``n_best`` is the number
    of links that no other partner of their A token outdoes, ``count_sum`` the sum
    of the counts.  ``row`` must tell the rows of ``aligned`` apart.  Up to
    ``most_pairs`` pair counts go to every task; beyond that they are joined.
    """
    best = best_counts(same, others)
    if others.count() <= most_pairs:
        table = others.orderBy("pair").toArrow()
        return _rate_known(aligned, same, best, table["pair"].to_numpy(), table["texts"].to_numpy())
    none = np.empty(0, np.int64)
    leaders = aligned.sparkSession.createDataFrame(pa.table({"id": np.arange(len(best)), "most": best}))
    counted = others.join(F.broadcast(leaders), F.shiftright("pair", 32) == F.col("id")).select(
        "pair", "texts", (F.col("texts") == F.col("most")).cast("long").alias("leads"))
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "pair_links")).alias("link"))
    rated = links.join(counted, F.col("link.pairs") == F.col("pair")).groupBy("row").agg(
        F.sum(F.col("link.pair_links") * F.col("leads")).alias("_best"),
        F.sum(F.col("link.pair_links") * F.col("texts")).alias("_sum"))
    total = _rate_known(aligned, same, best, none, none).join(rated, "row", "left")
    return total.withColumns({"n_best": F.col("n_best") + F.coalesce("_best", F.lit(0)),
                              "count_sum": F.col("count_sum") + F.coalesce("_sum", F.lit(0))}).drop("_best", "_sum")


def alignment_report(spark: SparkSession, tables_dir: str, a_path: str | None = None, b_path: str | None = None,
                     most_pairs: int = MOST_PAIRS) -> DataFrame:
    """How the tokens of two tokenizers align in each document, and how usual its links are in the corpus."""
    tokenizers = TokenizerPair.read(a_path or tokenizer_path(), b_path or tokenizer_path("piece_bpe_32k.model"))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    folder = work_folder(spark, "alignment")
    (align(docs, tokenizers, keep=["doc_id"]).withColumns({"groups_sha256": digest, "row": F.monotonically_increasing_id()})
     .drop("groups").write.parquet(f"{folder}/documents"))
    aligned = spark.read.parquet(f"{folder}/documents")
    other_pair_counts(aligned).write.parquet(f"{folder}/pairs")
    same = same_token_counts(aligned, len(tokenizers.a_bytes))
    return rate_links(aligned, same, spark.read.parquet(f"{folder}/pairs"), most_pairs).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
