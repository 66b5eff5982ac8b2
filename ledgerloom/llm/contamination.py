"""Benchmark decontamination with suffix arrays over the training documents.

Each batch of documents is a shard with its own suffix array.  Every suffix of
the benchmark items is binary-searched in every shard; the range that shares
its first words gives all places where the passage stands verbatim.

A match needs ``window`` words in a row, so only stretches of that many words
that all occur in the benchmark can hold one, and only those are indexed.
Items are broadcast in slices of bounded size; with several slices the
documents are searched once for each.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm.text import add_columns, alphanumeric_words
from ledgerloom.session import checkpoint_root
from ledgerloom.sources.tables import read_table

WINDOW = 10
SLICE_BYTES = 16_000_000

FIELDS = [
    T.StructField("n_words", T.LongType()),
    T.StructField("hit_spans", T.ArrayType(T.ArrayType(T.IntegerType()))),
    T.StructField("item_ids", T.ArrayType(T.StringType())),
    T.StructField("longest_match", T.IntegerType()),
]


class SuffixArray:
    """The suffixes of a token sequence in order, compared by their first ``depth`` tokens."""

    def __init__(self, tokens: np.ndarray, depth: int):
        self.tokens = np.concatenate([tokens, np.zeros(depth, tokens.dtype)])
        self.order = self._sorted(tokens.astype(np.int64), depth)

    @staticmethod
    def _sorted(rank: np.ndarray, depth: int) -> np.ndarray:
        """Prefix doubling: ranks by 1, 2, 4, ... tokens, until all differ or ``depth`` is reached."""
        step = 1
        while step < depth and len(rank):
            after = np.zeros_like(rank)
            after[:-step] = rank[step:] + 1
            distinct, rank = np.unique(rank * (int(rank.max()) + int(after.max()) + 2) + after, return_inverse=True)
            step *= 2
            if len(distinct) == len(rank):
                break
        return np.argsort(rank, kind="stable")

    def _search(self, patterns: np.ndarray, after_equal: bool) -> np.ndarray:
        """The first place in the order whose suffix is not below (or is above) each pattern."""
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), len(self.order))
        reach = np.arange(patterns.shape[1])
        rows = np.arange(len(patterns))
        while (open_ := low < high).any():
            middle = (low + high) // 2
            found = self.tokens[self.order[np.minimum(middle, len(self.order) - 1)][:, None] + reach]
            first = (found != patterns).argmax(axis=1)
            a, b = found[rows, first], patterns[rows, first]
            right = open_ & ((a <= b) if after_equal else (a < b))
            low = np.where(right, middle + 1, low)
            high = np.where(open_ & ~right, middle, high)
        return low

    def ranges(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range [start, end) of the order whose suffixes start with each of equally long patterns."""
        return self._search(patterns, False), self._search(patterns, True)

    def places(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(pattern index, token position) of every verbatim occurrence of equally long patterns."""
        start, end = self.ranges(patterns)
        count = end - start
        which = np.repeat(np.arange(len(patterns)), count)
        offset = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
        return which, self.order[start[which] + offset]


class Items:
    """Benchmark items as token ids, with the passages to search, grouped by length.

    Each passage has the range of ``order``, all suffixes of the items sorted,
    that continue it; a whole item shorter than the window has none.
    """

    def __init__(self, rows: list[tuple[str, bytes]], window: int):
        self.ids: dict[bytes, int] = {}
        self.tokens = [0]
        owners: dict[tuple[int, ...], set[str]] = {}
        most = 0
        for item, text in rows:
            found = [self.ids.setdefault(w, len(self.ids) + 1) for w in alphanumeric_words(text)]
            size = min(window, len(found))
            for i in range(len(found) - size + 1 if found else 0):
                owners.setdefault(tuple(found[i:i + size]), set()).add(item)
            self.tokens += [*found, 0]
            most = max(most, len(found))
        self.tokens = np.array(self.tokens, np.int32)
        suffixes = SuffixArray(self.tokens, most + 1)
        self.order = suffixes.order
        self.groups = []
        by_size = defaultdict(list)
        for passage, items in owners.items():
            by_size[len(passage)].append((passage, items))
        for size, group in by_size.items():
            patterns = np.array([g[0] for g in group], np.int32)
            low, high = suffixes.ranges(patterns) if size == window else np.zeros((2, len(group)), np.int64)
            self.groups.append((patterns, low, high, [g[1] for g in group]))
        self.shortest = min(by_size, default=0)
        self.longest = max(by_size, default=0)


def _stretches(known: np.ndarray, least: int) -> np.ndarray:
    """Positions inside runs of at least ``least`` true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], known, [False]]).astype(np.int8)))
    start, end = edges[::2], edges[1::2]
    long = end - start >= least
    marks = np.zeros(len(known) + 1, np.int32)
    np.add.at(marks, start[long], 1)
    np.add.at(marks, end[long], -1)
    return np.flatnonzero(np.cumsum(marks[:-1]))


def _match_lengths(a: np.ndarray, at: np.ndarray, b: np.ndarray, bt: np.ndarray) -> np.ndarray:
    """How many tokens agree from ``at`` in ``a`` and ``bt`` in ``b``; 0 ends a text."""
    length = np.zeros(len(at), np.int32)
    live = np.arange(len(at))
    k = 0
    while len(live):
        x, y = a[np.minimum(at[live] + k, len(a) - 1)], b[np.minimum(bt[live] + k, len(b) - 1)]
        live = live[(x == y) & (x > 0)]
        k += 1
        length[live] = k
    return length


def _longest_matches(tokens: np.ndarray, at: np.ndarray, items: Items, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The most tokens from ``at`` that any suffix in the range [low, high) of the items' order starts with.

    The best one stands next to where the text itself would be sorted in, and a
    binary search for that place looks at both neighbours.
    """
    longest = np.zeros(len(at), np.int32)
    low, high = low.copy(), high.copy()
    while len(open_ := np.flatnonzero(low < high)):
        middle = (low[open_] + high[open_]) // 2
        here, there = at[open_], items.order[middle]
        length = _match_lengths(tokens, here, items.tokens, there)
        longest[open_] = np.maximum(longest[open_], length)
        right = items.tokens[there + length] < tokens[here + length]
        low[open_] = np.where(right, middle + 1, low[open_])
        high[open_] = np.where(right, high[open_], middle)
    return longest


def search_shard(texts: list[bytes], items: Items) -> tuple[list, list, list, list]:
    """Word count, matched spans [start, end), matched items and longest match of each text."""
    lookup = items.ids.get
    words = [np.array([lookup(w, 0) for w in alphanumeric_words(t)] + [0], np.int32) for t in texts]
    sizes = np.array([len(w) for w in words], np.int64)
    first = np.cumsum(sizes) - sizes
    spans: list[list] = [[] for _ in texts]
    found: list[set] = [set() for _ in texts]
    longest = np.zeros(len(texts), np.int32)
    tokens = np.concatenate(words) if words else np.zeros(0, np.int32)
    where = _stretches(tokens > 0, items.shortest) if items.groups else np.zeros(0, np.int64)
    if len(where):
        # A zero between stretches keeps a match from running over their border.
        gap = np.flatnonzero(np.diff(where) > 1) + 1
        index = SuffixArray(np.insert(tokens[where], gap, 0), items.longest)
        back = np.insert(where, gap, -1)
        covered = np.zeros(len(tokens) + 1, np.int32)
        for patterns, low, high, owners in items.groups:
            which, at = index.places(patterns)
            at = back[at]
            np.add.at(covered, at, 1)
            np.add.at(covered, at + patterns.shape[1], -1)
            doc = np.searchsorted(first, at, side="right") - 1
            length = np.maximum(_longest_matches(tokens, at, items, low[which], high[which]), patterns.shape[1])
            np.maximum.at(longest, doc, length)
            for d, w in np.unique(np.stack([doc, which], 1), axis=0).tolist():
                found[d] |= owners[w]
        hit = np.cumsum(covered[:-1]) > 0
        edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8))).reshape(-1, 2)
        for d, (start, end) in zip(np.searchsorted(first, edges[:, 0], side="right") - 1, edges, strict=True):
            spans[d].append([int(start - first[d]), int(end - first[d])])
    return (sizes - 1).tolist(), spans, [sorted(f) for f in found], longest.tolist()


def _merge_spans(a: list, b: list) -> list:
    merged: list[list[int]] = []
    for start, end in sorted([*map(list, a), *map(list, b)]):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _merge(old: tuple | None, new: tuple) -> tuple:
    if old is None:
        return new
    return (new[0], _merge_spans(old[1] or [], new[1]), sorted({*(old[2] or []), *new[2]}), max(old[3] or 0, new[3]))


def find_passages(spark: SparkSession, docs: DataFrame, items: DataFrame, window: int = WINDOW,
                  keep: list[str] | None = None, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``docs`` with the places where passages of benchmark items stand verbatim.

    ``items`` has item_id and text.  A passage is ``window`` consecutive words
    of an item; an item with fewer words is one passage.  New columns:
    n_words; hit_spans, the matched word ranges [start, end); item_ids, the
    items found, sorted as strings; longest_match, the most words in a row that
    a match shares with any one item.  Null or empty
    texts have no words and match nothing, as do items without words; repeated
    rows give repeated results.
    """
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = -(-size // slice_bytes) or 1
    kept = [c for c in (docs.columns if keep is None else keep) if c not in {f.name for f in FIELDS}]
    out = None
    for n in range(slices):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == n) if slices > 1 else items
        rows = [("" if r[0] is None else str(r[0]), (r[1] or "").encode()) for r in part.select("item_id", "text").toLocalIterator()]
        shared = spark.sparkContext.broadcast(Items(rows, window))

        def prepare(shared=shared):
            return lambda texts: search_shard(texts, shared.value)

        if slices == 1:
            return add_columns(docs, prepare, FIELDS, keep=kept)
        source = docs.select(*{*kept, "text"}) if out is None else out
        renamed = [T.StructField(f"_{f.name}", f.dataType) for f in FIELDS]
        out = add_columns(source, prepare, renamed)
        if n:
            merge = F.udf(_merge, T.StructType(FIELDS))
            before, now = (F.struct(*[f"{p}{f.name}" for f in FIELDS]) for p in ("", "_"))
            out = out.withColumn("_all", merge(before, now)).select(*{*kept, "text"}, "_all.*")
        else:
            out = out.withColumnsRenamed({f"_{f.name}": f.name for f in FIELDS})
        checkpoint_root(spark)
        out = out.checkpoint()
    return out.select(*kept, *[f.name for f in FIELDS])


def passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which benchmark items each document contains, and how many of its words they cover."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_passages(spark, docs, read_table(spark, tables_dir, "benchmark"), keep=["doc_id"])
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda total, s: total + s[1] - s[0])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.size("hit_spans") > 0).alias("contaminated"),
        "longest_match")


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that share no passage with the benchmark."""
    found = find_passages(spark, docs, read_table(spark, tables_dir, "benchmark"), keep=docs.columns)
    return found.where(F.size("hit_spans") == 0).select(*docs.columns)
