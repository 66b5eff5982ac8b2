"""Language-model scores from a weighted backoff automaton.

States are the words that can precede, up to one less than the model's order.
A state has an arc for each word seen after it, weighted with the smoothed log
probability and leading to the next state, and a failure arc to the state without
its first word; the last one leads to the root, whose arcs hold the smoothed word
frequencies.  A text is scored in one pass from left to right: the state is carried
from word to word, and failure arcs are taken until an arc fits.

The counts behind the arcs grow with the corpus, so there is no single copy of
the automaton.  Each block of documents asks for the counts of its own n-grams
and builds the parts of the automaton that its texts can reach, one after another.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from ledgerloom.llm.blocks import bucket_slices, columns, in_blocks, pack, pack_sorted, table, unpack, unpack_sorted
from ledgerloom.llm.text import hash_windows, hash_words, lower_spaced_words, slices_by_size, text_bytes
from ledgerloom.sources.tables import read_table

# The end of a text is a token too, and the state in which the next one starts; no word holds a blank.
END = np.uint64(xxhash.xxh3_64_intdigest(b" end "))

# The longest n-grams, in words.
ORDER = 3

# How many observations a state's failure arc is worth against those after the state.
BACKOFF = 400.0

# N-grams of two words and more are told apart by so many bits more than the number of learned tokens has.
# One that was never learned is then taken for a learned one at most once in 2 ** 20 times.
MARGIN_BITS = 20

BLOCK_BYTES = 8_000_000

# An automaton is built for texts of so many tokens at once; a longer text has one of its own.
PART_TOKENS = 200_000

ASKED = columns("bucket int32, block int32, keys binary, counts binary")
ANSWER = columns("block int32, bucket int32, totals binary")
DISTINCT = columns("bucket int32, tokens int64, keys binary")
SIZE = columns("tokens int64, words int64")


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and ends, and the number of tokens of each text."""
    parts = [np.append(hash_words(lower_spaced_words(t)), END) for t in texts]
    return np.concatenate([*parts, np.empty(0, np.uint64)]), np.array([len(p) for p in parts], np.int64)


def _firsts(keys: np.ndarray) -> np.ndarray:
    """Where sorted keys differ from the one before."""
    return np.append(True, keys[1:] != keys[:-1])[:len(keys)]


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys in order, a place of each, and the number of the key at every place."""
    places = np.argsort(keys)
    keys = keys[places]
    new = _firsts(keys)
    numbers = np.empty(len(keys), np.int32)
    numbers[places] = np.cumsum(new, dtype=np.int32) - 1
    return keys[new], places[new], numbers


def _grams(tokens: np.ndarray, sizes: np.ndarray, order: int, spare: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length up to ``order``: where in ``tokens`` an n-gram ends, and its hash.

    A text's n-grams start with the end before it at the earliest.  From two words on,
    the lowest ``spare`` bits of a hash are 0.
    """
    used = ~np.uint64((1 << spare) - 1)
    place = np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    yield np.arange(len(tokens)), tokens
    for n in range(2, order + 1):
        at = np.flatnonzero(place >= n - 2)
        yield at, hash_windows(np.concatenate([np.full(n - 1, END), tokens]), n)[at] & used


def _ask(buckets: int, order: int, spare: int):
    def run(key: tuple, group: pa.Table) -> pa.Table:
        tokens, sizes = _tokens(text_bytes(group["text"]))
        learn = np.repeat(group["learn"].to_numpy().astype(np.uint8), sizes)
        rows = []
        for n, (at, grams) in enumerate(_grams(tokens, sizes, order, spare)):
            places = np.argsort(grams)
            keys = grams[places]
            first = _firsts(keys)
            counts = np.add.reduceat(learn[at][places], np.flatnonzero(first), dtype=np.uint64) if len(keys) else keys
            keys = keys[first]
            del places, first
            sent = keys >> np.uint64(spare if n else 0)
            rows += [(n * buckets + b, key[0].as_py(), pack_sorted(sent[s]), pack(counts[s]))
                     for b, s in bucket_slices(keys, buckets)]
        return table(rows, ASKED)

    return run


def _answer(key: tuple, group: pa.Table) -> pa.Table:
    """The corpus counts of the n-grams that each block asked for."""
    parts = [unpack_sorted(k) for k in group["keys"].to_pylist()]
    counts = np.concatenate([unpack(c) for c in group["counts"].to_pylist()])
    _, inverse = np.unique(np.concatenate(parts), return_inverse=True)
    totals = np.bincount(inverse, counts)[inverse].astype(np.uint64)
    cuts = np.cumsum([len(p) for p in parts])[:-1]
    return table([(block, key[0].as_py(), pack(t)) for block, t in
                  zip(group["block"].to_pylist(), np.split(totals, cuts), strict=True)], ANSWER)


@dataclass(frozen=True)
class Automaton:
    """States and arcs by number; state 0 is the root, and the next ones are the single words.

    The arcs of state s are those from ``first[s]`` up to ``first[s + 1]``, sorted by
    word; the root has one for each word.  Weights are in log10.
    """

    n_words: int
    first: array
    labels: array     # of arcs: state * n_words + word
    weights: array
    targets: array
    failures: array   # weight of each state's failure arc
    fallbacks: array  # and the state that it leads to

    @classmethod
    def build(cls, counts: list[np.ndarray], words: list[np.ndarray], prefixes: list[np.ndarray],
              suffixes: list[np.ndarray], total: int, distinct: int, backoff: float) -> Automaton:
        """From the counts of distinct n-grams by length.

        For each length from two on, the other lists have the last word of each n-gram
        and the numbers of the n-grams without the last and without the first word.
        """
        order, n_words = len(counts), np.arange(len(counts[0]), dtype=np.int32)
        states = np.cumsum([1, *map(len, counts)]).tolist()
        chance = (counts[0] + 1) / (total + distinct + 1)
        arcs = [(np.zeros_like(n_words), n_words, np.log10(chance), n_words + 1 if order > 1 else np.zeros_like(n_words))]
        failures, fallbacks = [np.zeros(1)], [np.zeros(1, np.int32)]
        for n, (seen, before, word, prefix, suffix) in enumerate(zip(counts[1:], counts, words, prefixes, suffixes, strict=False)):
            failures.append(np.log10(backoff / (before + backoff)))
            fallbacks.append(suffixes[n - 1] + states[n - 1] if n else np.zeros(len(before), np.int32))
            chance = (seen + backoff * chance[suffix]) / (before[prefix] + backoff)
            # The longest n-grams are no states; their arcs lead to what they end with.
            target = suffix + states[n] if n == order - 2 else np.arange(len(seen), dtype=np.int32) + states[n + 1]
            known = seen > 0
            arcs.append((prefix[known] + states[n], word[known], np.log10(chance[known]), target[known]))
        source, word, weight, target = (np.concatenate(parts) for parts in zip(*arcs, strict=True))
        del arcs, chance
        first = np.append(0, np.cumsum(np.bincount(source, minlength=states[order - 1])))
        labels = source.astype(np.int64) * len(n_words) + word
        del source, word
        place = np.argsort(labels)
        return cls(len(n_words), array("i", first.astype(np.int32).tobytes()), array("q", labels[place].tobytes()),
                   array("d", weight[place].tobytes()), array("i", target[place].tobytes()),
                   array("d", np.concatenate(failures).tobytes()), array("i", np.concatenate(fallbacks).tobytes()))

    def traverse(self, words: list[int], state: int) -> float:
        """The log10 probability of the words that follow a state."""
        total, n_words, first, labels, weights, targets = 0.0, self.n_words, self.first, self.labels, self.weights, self.targets
        for word in words:
            while state:
                label, arc, end = state * n_words + word, first[state], first[state + 1]
                # Most states have a single arc.
                if end - arc > 1:
                    arc = bisect_left(labels, label, arc, end)
                if arc < end and labels[arc] == label:
                    break
                total += self.failures[state]
                state = self.fallbacks[state]
            else:
                arc = word
            total += weights[arc]
            state = targets[arc]
        return total


def _score_part(tokens: np.ndarray, sizes: np.ndarray, order: int, spare: int, known: list[tuple[np.ndarray, np.ndarray]],
                total: int, distinct: int, backoff: float) -> list[np.ndarray]:
    """Number of learned tokens, base score and score of each text; ``known`` has n-grams by length and their counts."""
    ends = np.cumsum(sizes)
    begins = ends - sizes
    names, _, words = _distinct(tokens)
    end = int(np.searchsorted(names, END))
    shorter, parts = words, []
    counts = [known[0][1][np.searchsorted(known[0][0], names)].astype(float)]
    for (keys, seen), (at, grams) in zip(known[1:], islice(_grams(tokens, sizes, order, spare), 1, None), strict=True):
        grams, found, numbers = _distinct(grams)
        counts.append(seen[np.searchsorted(keys, grams)].astype(float))
        places = at[found]
        # The first text follows an end like all others.
        parts.append((words[places], np.where(places > 0, shorter[places - 1], end), shorter[places]))
        shorter = np.full(len(tokens), -1, np.int32)
        shorter[at] = numbers
    automaton = Automaton.build(counts, *([p[i] for p in parts] for i in range(3)), total, distinct, backoff)
    start = end + 1 if order > 1 else 0
    scores = [automaton.traverse(words[a:b].tolist(), start) for a, b in zip(begins, ends, strict=True)]
    base = np.log10((counts[0] + 1) / (total + distinct + 1))
    return [np.add.reduceat((counts[0][words] > 0).astype(np.int64), begins), np.add.reduceat(base[words], begins), np.array(scores)]


def _score(buckets: int, order: int, spare: int, total: int, distinct: int, backoff: float, kept: list[str], schema: pa.Schema):
    def run(key: tuple, group: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, sizes = _tokens(text_bytes(group["text"]))
        asked, totals = answers["bucket"].to_numpy(), answers["totals"]
        in_order = np.argsort(asked)
        known = []
        for n, (_, grams) in enumerate(_grams(tokens, sizes, order, spare)):
            grams = np.sort(grams)
            counts = [unpack(totals[i].as_py()) for i in in_order[asked[in_order] // buckets == n].tolist()]
            known.append((grams[_firsts(grams)], np.concatenate([np.empty(0, np.uint64), *counts])))
        # An automaton takes many times the memory of its texts, so each serves a part of the block.
        ends = np.append(0, np.cumsum(sizes))
        parts = [_score_part(tokens[ends[a]:ends[b]], sizes[a:b], order, spare, known, total, distinct, backoff)
                 for a, b in slices_by_size(sizes.tolist(), PART_TOKENS)]
        scored = [np.concatenate(p) for p in zip(*parts, strict=True)] or [np.empty(0)] * 3
        new = [sizes, scored[0], np.full(len(sizes), total), *scored[1:]]
        return pa.table([group[c].combine_chunks() for c in kept] + [
            pa.array(v, schema.field(len(kept) + i).type) for i, v in enumerate(new)], schema=schema)

    return run


def corpus_size(docs: DataFrame, buckets: int) -> tuple[int, int]:
    """The number of tokens and of distinct tokens in ``text``."""

    def send(batches):
        for batch in batches:
            tokens, _ = _tokens(text_bytes(batch.column(0)))
            keys = np.unique(tokens)
            rows = [(b, len(tokens) if n == 0 else 0, pack(keys[s])) for n, (b, s) in enumerate(bucket_slices(keys, buckets))]
            yield from table(rows, DISTINCT).to_batches()

    def count(key: tuple, group: pa.Table) -> pa.Table:
        words = len(np.unique(np.concatenate([unpack(k) for k in group["keys"].to_pylist()])))
        return table([(sum(group["tokens"].to_pylist()), words)], SIZE)

    sizes = docs.select("text").mapInArrow(send, from_arrow_schema(DISTINCT)).groupBy("bucket").applyInArrow(
        count, from_arrow_schema(SIZE))
    row = sizes.agg(F.sum("tokens"), F.sum("words")).first()
    return row[0] or 0, row[1] or 0


def score_texts(docs: DataFrame, backoff: float = BACKOFF, keep: list[str] | None = None,
                order: int = ORDER) -> DataFrame:
    """``docs`` with the probability of each whole text under a model of the rows where ``learn`` is true.

    Words are lower-cased (A-Z) and split at white space; the model's n-grams
    have up to ``order`` of them.  New columns:
    n_tokens, the words and the end; n_known, those seen in learning;
    train_tokens; base_score, from smoothed word frequencies alone; score, from
    the automaton.  Both are log10 probabilities.  A null or empty text is just
    an end, and a null ``learn`` is false.
    """
    new = [T.StructField("n_tokens", T.LongType()), T.StructField("n_known", T.LongType()),
           T.StructField("train_tokens", T.LongType()), T.StructField("base_score", T.DoubleType()),
           T.StructField("score", T.DoubleType())]
    kept = [c for c in (docs.columns if keep is None else keep) if c not in {"_block", *(f.name for f in new)}]
    docs = docs.select(*dict.fromkeys([*kept, "doc_id", "text", "learn"])).withColumn(
        "learn", F.coalesce("learn", F.lit(False)))
    docs, buckets = in_blocks(docs, BLOCK_BYTES)
    total, distinct = corpus_size(docs.where("learn"), buckets)
    spare = max(0, 64 - MARGIN_BITS - total.bit_length())
    blocks = docs.groupBy("_block")
    answers = blocks.applyInArrow(_ask(buckets, order, spare), from_arrow_schema(ASKED)).groupBy("bucket").applyInArrow(
        _answer, from_arrow_schema(ANSWER))
    schema = T.StructType([docs.schema[c] for c in kept] + new)
    return blocks.cogroup(answers.groupBy("block")).applyInArrow(
        _score(buckets, order, spare, total, distinct, backoff, kept, to_arrow_schema(schema)), schema)


def model_report(spark: SparkSession, tables_dir: str, folds: int = 7, held_out: int = 2) -> DataFrame:
    """The log probability of each document, from a model that never saw one fold of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    held = F.coalesce(fold == held_out, F.lit(False))
    found = score_texts(docs.select("*", held.alias("held_out"), (~held).alias("learn")), keep=["doc_id", "held_out"])
    return found
