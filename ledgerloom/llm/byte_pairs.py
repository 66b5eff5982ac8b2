"""Byte-pair encoding and decoding with the vocabulary of a public tokenizer file.

A word's adjacent pairs are the leaves of a segment tree of minima.  Its root is
the leftmost pair of the lowest rank, which is merged next; the merge changes
three leaves, each updated along one path to the root, until no pair in the
vocabulary remains.  A word of n bytes takes O(n log n) steps however long it is.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm.text import add_columns
from ledgerloom.sources.tables import read_table

# How the byte-level vocabularies split a text into words before merging.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
# Coarser runs that no word crosses; most texts repeat them, so that each is split and merged once.
RUNS = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
NO_PAIR = 1 << 62

# Space for the place in a word shorter than this in the codes of pairs.
SHORT_BITS = 6
SHORT = (1 << SHORT_BITS) - 1
NO_CODE = (1 << 31) - 1

SIZES = [(0, 5), (5, 9), (9, 17), (17, 33), (33, SHORT + 1)]

# No token id has these bytes.
RUN_END = b"\xff\xff\xff\xff"
CACHED_CHARS = 4_000_000  # of runs whose tokens are remembered
BYTES_AT_ONCE = 2_000_000


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file, and that byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class Vocabulary:
    """Merges, token bytes and special tokens of a byte-level BPE tokenizer file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, letters = spec["model"], _byte_letters()
        ids = model["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pieces = [b""] * (max([*ids.values(), *special.values()]) + 1)
        for token, i in ids.items():
            self.pieces[i] = bytes(letters[c] for c in token)
        for token, i in special.items():
            self.pieces[i] = token.encode()
        self.special = special
        self.byte_ids = [ids[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])]
        self.pairs: dict[tuple[int, int], int] = {}
        self.merged: list[int] = []
        for merge in model["merges"]:
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            self.pairs.setdefault((ids[a], ids[b]), len(self.merged))
            self.merged.append(ids[a + b])
        self.merged_ids = np.array(self.merged, np.int32)
        self.pair_keys, self.pair_ranks = map(np.array, zip(*sorted(
            (a << 32 | b, rank) for (a, b), rank in self.pairs.items()), strict=True))

    def codes(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Rank and place of pairs of tokens, where -1 is no token."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at] << SHORT_BITS | place, NO_CODE)

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as f:
            return cls(f.read())


def merge_word(word: bytes, vocabulary: Vocabulary) -> list[int]:
    """The token ids of one word."""
    ids = [vocabulary.byte_ids[b] for b in word]
    n = len(ids)
    if n < 2:
        return ids
    pairs, merged = vocabulary.pairs.get, vocabulary.merged
    leaves = 1 << (n - 2).bit_length()
    # A leaf is its pair's rank, then its place, so that the least one is the leftmost of the lowest rank.
    tree = [NO_PAIR] * (2 * leaves)
    for i in range(n - 1):
        rank = pairs((ids[i], ids[i + 1]))
        if rank is not None:
            tree[leaves + i] = rank << 32 | i
    for i in range(leaves - 1, 0, -1):
        tree[i] = min(tree[2 * i], tree[2 * i + 1])

    def put(place: int, right: int) -> None:
        """Set the pair at ``place``; its right symbol stands at ``right``, or there is none."""
        rank = pairs((ids[place], ids[right])) if right < n else None
        node = leaves + place
        tree[node] = NO_PAIR if rank is None else rank << 32 | place
        while node > 1:
            node >>= 1
            a, b = tree[2 * node], tree[2 * node + 1]
            least = a if a < b else b
            if tree[node] == least:
                break
            tree[node] = least

    after, before = list(range(1, n + 1)), list(range(-1, n))
    while (best := tree[1]) < NO_PAIR:
        i = best & 0xFFFFFFFF
        gone = after[i]
        right = after[gone]
        ids[i], ids[gone] = merged[best >> 32], -1
        after[i], before[right] = right, i
        if gone < n - 1:
            put(gone, n)
        if i < n - 1:
            put(i, right)
        if before[i] >= 0:
            put(before[i], i)
    return [i for i in ids if i >= 0]


def merge_words(words: list[bytes], vocabulary: Vocabulary) -> list[bytes]:
    """The token ids of many short words, as 32-bit integers; one segment tree a word, all merged in step."""
    sizes = np.array([len(w) for w in words])
    leaves = 1 << max(0, int(sizes.max()) - 2).bit_length()
    ids = np.full((len(words), leaves + 2), -1, np.int32)
    ids[np.arange(leaves + 2) < sizes[:, None]] = np.array(vocabulary.byte_ids, np.int32)[
        np.frombuffer(b"".join(words), np.uint8)]
    tree = np.full((len(words), 2 * leaves), NO_CODE, np.int32)
    tree[:, leaves:] = vocabulary.codes(ids[:, :leaves], ids[:, 1:leaves + 1], np.arange(leaves))
    level = leaves
    while level > 1:
        level //= 2
        tree[:, level:2 * level] = np.minimum(tree[:, 2 * level:4 * level:2], tree[:, 2 * level + 1:4 * level:2])
    # From here on all words lie in flat arrays; ``at`` and ``top`` are where a word and its tree begin.
    after = np.tile(np.arange(1, leaves + 3, dtype=np.int32), len(words))
    before = after - np.int32(2)
    flat, nodes, merged = ids.reshape(-1), tree.reshape(-1), vocabulary.merged_ids
    rows = np.arange(len(words))
    while True:
        best = nodes[rows * (2 * leaves) + 1]
        rows, best = rows[best < NO_CODE], best[best < NO_CODE]
        if not len(rows):
            break
        at, top = rows * (leaves + 2), rows * (2 * leaves)
        i = best & SHORT
        gone = after[at + i]
        right = after[at + gone]
        token = merged[best >> SHORT_BITS]
        flat[at + i], flat[at + gone] = token, -1
        after[at + i], before[at + right] = right, i
        left = before[at + i]
        # The last symbol begins no pair and has no leaf; the first has no left neighbour.
        for place, code, exists in ((gone, NO_CODE, gone < leaves), (i, vocabulary.codes(token, flat[at + right], i), None),
                                    (left, vocabulary.codes(flat[at + left], token, left), left >= 0)):
            base, node = top, leaves + place
            if exists is not None:
                base, node = top[exists], node[exists]
                code = code if np.isscalar(code) else code[exists]
            nodes[base + node] = code
            for _ in range(leaves.bit_length() - 1):
                node = node >> 1
                nodes[base + node] = np.minimum(nodes[base + 2 * node], nodes[base + 2 * node + 1])
    kept = ids >= 0
    out, ends = ids[kept].tobytes(), (4 * np.cumsum(kept.sum(axis=1))).tolist()
    return [out[a:b] for a, b in zip([0, *ends], ends, strict=False)]


class Encoder:
    """Encodes texts; the tokens of recent runs are remembered, up to a fixed number of characters."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[str, bytes] = {}
        self.known_chars = 0
        self.special = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")")

    def _learn(self, runs: set[str]) -> None:
        """Find the tokens of runs that are not remembered."""
        if self.known_chars > CACHED_CHARS:
            self.known.clear()
            self.known_chars = 0
        runs = runs - self.known.keys()
        self.known_chars += sum(map(len, runs))
        blank = {r for r in runs if r.isspace()}
        runs = list(runs - blank)
        # A line break between two runs is always a word of its own, and here it marks where a run ends.
        words = WORDS.findall("".join(r + "\n" for r in runs))
        tokens = self._merged(blank.union(words))
        self.known.update((r, tokens[r]) for r in blank)
        tokens["\n"] = RUN_END
        self.known.update(zip(runs, b"".join(map(tokens.__getitem__, words)).split(RUN_END), strict=False))

    def _merged(self, words: set[str]) -> dict[str, bytes]:
        """The tokens of distinct words; short words of similar length are merged together."""
        ordered = list(words)
        raw = [w.encode() for w in ordered]
        tokens: dict[str, bytes] = {}
        for low, high in SIZES:
            some = [i for i, w in enumerate(raw) if low < len(w) <= high]
            if some:
                tokens.update(zip([ordered[i] for i in some],
                                  merge_words([raw[i] for i in some], self.vocabulary), strict=True))
        for word, r in zip(ordered, raw, strict=True):
            if len(r) > SIZES[-1][1]:
                tokens[word] = np.array(merge_word(r, self.vocabulary), np.int32).tobytes()
        return tokens

    def encode(self, texts: list[str]) -> list[bytes]:
        """The token ids of each text, as consecutive 32-bit integers."""
        special = self.vocabulary.special
        parts = [self.special.split(t) if special else [t] for t in texts]
        runs = [[[p] if i % 2 else RUNS.findall(p) for i, p in enumerate(text)] for text in parts]
        self._learn({run for text in runs for part in text[::2] for run in part})
        known = self.known.__getitem__
        return [b"".join(np.int32(special[part[0]]).tobytes() if i % 2 else b"".join(map(known, part))
                         for i, part in enumerate(text)) for text in runs]


def joined_text(ids: list[int], pieces: list[bytes]) -> str:
    """The text of token ids; bytes that are no valid UTF-8 become replacement characters."""
    return b"".join(map(pieces.__getitem__, ids)).decode("utf-8", "replace")


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", keep: list[str] | None = None,
           decoded: str | None = None) -> DataFrame:
    """``docs`` with ``token_ids``, the tokens of each whole text.

    The strings of special tokens in a text become those tokens, and none are
    added.  Null and empty texts have no tokens.  ``decoded`` names a further column
    for the text that the tokens give back, so that a round trip takes one pass.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def prepare():
        encoder = Encoder(shared.value)

        def run(texts: list[bytes]) -> list:
            rows = encoder.encode([t.decode() for t in texts])
            ends = np.cumsum([0, *map(len, rows)]) // 4
            columns = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(rows), np.int32)))]
            if decoded:
                columns.append([joined_text(np.frombuffer(r, np.int32).tolist(), shared.value.pieces) for r in rows])
            return columns

        return run

    fields = [T.StructField("token_ids", T.ArrayType(T.IntegerType()))]
    fields += [T.StructField(decoded, T.StringType())] if decoded else []
    return add_columns(docs, prepare, fields, text, keep, bytes_at_once=BYTES_AT_ONCE)


def decode(docs: DataFrame, vocabulary: Vocabulary, tokens: str = "token_ids", into: str = "decoded") -> DataFrame:
    """``docs`` with the text of a column of token ids; null has an empty text.

    Bytes that are no valid UTF-8 become replacement characters.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary.pieces)

    @F.pandas_udf(T.StringType())
    def texts(rows):
        return rows.map(lambda ids: "" if ids is None else joined_text(ids.tolist(), shared.value))

    return docs.withColumn(into, texts(tokens))


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _joined(ids: str) -> Column:
    return F.array_join(F.col(ids).cast("array<string>"), ",")


def encoding_report(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    vocabulary = Vocabulary.read(tokenizer or tokenizer_path())
    docs = read_table(spark, tables_dir, "documents")
    coded = encode(docs, vocabulary, keep=["doc_id"], decoded="decoded")
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(_joined("token_ids"), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
