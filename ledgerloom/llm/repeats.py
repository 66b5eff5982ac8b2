"""Removal of passages that stand earlier in the corpus.

Hashing every window of every document would be a row for each word.  Only
anchors are hashed instead: short windows whose position modulo 13 is in a
difference cover.  The differences of {0, 1, 3, 9} give every number modulo 13,
so whatever the positions of two equal passages, within 13 words there is an
offset at which both have an anchor.  Anchors that occur once are dropped; the
windows around the others are then compared as a whole, which decides exactly
which words repeat.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from ledgerloom.llm.blocks import bucket_slices, columns, in_blocks, pack, table, unpack
from ledgerloom.llm.text import hash_windows, hash_words, spaced_words, text_bytes
from ledgerloom.sources.tables import read_table

WINDOW = 20
PERIOD = 13
COVER = (0, 1, 3, 9)
LAST = np.iinfo(np.int64).max

ANCHORS = columns("bucket int32, block int32, keys binary, twice binary")
SHARED = columns("block int32, bucket int32, shared binary")
WINDOWS = columns("bucket int32, block int32, keys binary, docs binary, starts binary, twice binary")
REPEATED = columns("block int32, keys binary, first binary")


def _documents(group: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    """Document ids, with null as the last of all, and the word hashes of each document."""
    ids = group["doc_id"].combine_chunks().cast(pa.int64()).fill_null(LAST).to_numpy()
    return ids, [hash_words(spaced_words(t)) for t in text_bytes(group["text"])]


def _anchors(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of a document's anchors."""
    found = hash_windows(hashes, window - PERIOD + 1)
    at = np.flatnonzero(np.isin(np.arange(len(found)) % PERIOD, COVER))
    return at, found[at]


def _join(parts: list[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate([*parts, np.empty(0, kind)])


def _first_places(keys: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted distinct keys: the row of the first place of each, and how often it occurs."""
    order = np.lexsort((starts, docs, keys))
    new = np.concatenate([[True], np.diff(keys[order]) != 0]) if len(keys) else np.empty(0, bool)
    at = np.flatnonzero(new)
    return order[at], np.diff(np.append(at, len(keys)))


def _send_anchors(buckets: int, window: int):
    def run(key: tuple, group: pa.Table) -> pa.Table:
        _, docs = _documents(group)
        keys, counts = np.unique(_join([_anchors(d, window)[1] for d in docs], np.uint64), return_counts=True)
        twice = (counts > 1).astype(np.uint8)
        return table([(b, key[0].as_py(), pack(keys[s]), twice[s].tobytes()) for b, s in bucket_slices(keys, buckets)],
                     ANCHORS)

    return run


def _share_anchors(key: tuple, group: pa.Table) -> pa.Table:
    """Which of the keys that each block sent occur more than once in the corpus."""
    parts = [unpack(k) for k in group["keys"].to_pylist()]
    twice = np.frombuffer(b"".join(group["twice"].to_pylist()), np.uint8)
    _, inverse = np.unique(np.concatenate(parts), return_inverse=True)
    shared = (np.bincount(inverse, 1 + twice)[inverse] > 1).astype(np.uint8)
    cuts = np.cumsum([len(p) for p in parts])[:-1]
    return table([(block, key[0].as_py(), s.tobytes()) for block, s in
                  zip(group["block"].to_pylist(), np.split(shared, cuts), strict=True)], SHARED)


def _send_windows(buckets: int, window: int):
    def run(key: tuple, group: pa.Table, answers: pa.Table) -> pa.Table:
        if not group.num_rows or not answers.num_rows:
            return table([], WINDOWS)
        ids, docs = _documents(group)
        anchors = [_anchors(d, window) for d in docs]
        _, place = np.unique(_join([a[1] for a in anchors], np.uint64), return_inverse=True)
        ordered = sorted(zip(answers["bucket"].to_pylist(), answers["shared"].to_pylist(), strict=True))
        repeats = np.frombuffer(b"".join(s for _, s in ordered), np.uint8)[place] > 0
        keys, owners, starts = [], [], []
        for doc, hashes, (at, _), some in zip(
                ids, docs, anchors, np.split(repeats, np.cumsum([len(a[0]) for a in anchors])[:-1]), strict=True):
            at = at[some]
            if len(at) and len(hashes) >= window:
                # A window that holds a shared anchor starts at most PERIOD - 1 words before it.
                begin = np.unique((at[:, None] - np.arange(PERIOD)).ravel())
                begin = begin[(begin >= 0) & (begin <= len(hashes) - window)]
                keys.append(hash_windows(hashes, window)[begin])
                owners.append(np.full(len(begin), doc))
                starts.append(begin)
        keys, owners, starts = _join(keys, np.uint64), _join(owners, np.int64), _join(starts, np.int64)
        first, counts = _first_places(keys, owners, starts)
        keys, owners, starts = keys[first], owners[first], starts[first].astype(np.int32)
        twice = (counts > 1).astype(np.uint8)
        return table([(b, key[0].as_py(), pack(keys[s]), owners[s].tobytes(), starts[s].tobytes(), twice[s].tobytes())
                      for b, s in bucket_slices(keys, buckets)], WINDOWS)

    return run


def _share_windows(key: tuple, group: pa.Table) -> pa.Table:
    """For each block its windows that occur more than once, and whether the corpus's first place is there."""
    parts = [unpack(k) for k in group["keys"].to_pylist()]
    keys = np.concatenate(parts)
    docs, starts, twice = (np.frombuffer(b"".join(group[c].to_pylist()), kind) for c, kind in
                           (("docs", np.int64), ("starts", np.int32), ("twice", np.uint8)))
    first, _ = _first_places(keys, docs, starts)
    _, inverse = np.unique(keys, return_inverse=True)
    repeated = np.bincount(inverse, 1 + twice)[inverse] > 1
    leads = ((docs == docs[first][inverse]) & (starts == starts[first][inverse])).astype(np.uint8)
    rows, low = [], 0
    for block, part in zip(group["block"].to_pylist(), parts, strict=True):
        some = np.flatnonzero(repeated[low:low + len(part)]) + low
        if len(some):
            rows.append((block, pack(keys[some]), leads[some].tobytes()))
        low += len(part)
    return table(rows, REPEATED)


def _remove(window: int, kept: list[str], schema: pa.Schema, as_is: bool):
    def run(key: tuple, group: pa.Table, answers: pa.Table) -> pa.Table:
        raw, missing = text_bytes(group["text"]), group["text"].is_null().to_pylist()
        ids, docs = _documents(group)
        known = _join([unpack(k) for k in answers["keys"].to_pylist()], np.uint64)
        order = np.argsort(known, kind="stable")
        known = known[order]
        leads = np.frombuffer(b"".join(answers["first"].to_pylist()), np.uint8)[order] > 0
        at, starts = [], []
        for hashes in docs:
            found = hash_windows(hashes, window)
            place = np.minimum(np.searchsorted(known, found), max(0, len(known) - 1))
            start = np.flatnonzero(known[place] == found) if len(known) else np.empty(0, np.int64)
            at.append(place[start] if len(start) else start)
            starts.append(start)
        owners = np.repeat(ids, [len(s) for s in starts])
        places, begins = _join(at, np.int64).astype(np.int64), _join(starts, np.int64)
        first, _ = _first_places(places, owners, begins)
        home = np.full(len(known), -1)
        home[places[first]] = first
        lead = home[places]
        gone = ~(leads[places] & (owners == owners[lead]) & (begins == begins[lead]))
        texts, counts, removed = [], [], []
        low = 0
        for text, null, hashes, start in zip(raw, missing, docs, starts, strict=True):
            covered = np.zeros(len(hashes) + 1, np.int64)
            begin = start[gone[low:low + len(start)]]
            low += len(start)
            np.add.at(covered, begin, 1)
            np.add.at(covered, np.minimum(begin + window, len(hashes)), -1)
            drop = np.cumsum(covered[:-1]) > 0
            counts.append(len(hashes))
            if as_is and not len(begin):
                texts.append(None if null else text)
            else:
                words = spaced_words(text)
                texts.append(b" ".join([w for w, d in zip(words, drop.tolist(), strict=True) if not d] if len(begin) else words))
            removed.append(int(drop.sum()))
        out = [group[c].combine_chunks() for c in kept]
        out += [pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())]
        return pa.table(out, schema=schema)

    return run


def without_repeats(docs: DataFrame, window: int = WINDOW, keep: list[str] | None = None, as_is: bool = False) -> DataFrame:
    """``docs`` without the words of passages that also start earlier in the corpus.

    ``docs`` has an integer doc_id and text.  A passage is ``window``
    consecutive words between white space; a word goes if it lies in one that
    also starts in a document with a smaller id, or earlier in its own.  New
    columns: kept_text, the other words joined by single spaces; n_words;
    n_removed.  Null and empty texts have no words.  Rows that repeat an id
    count as the same document, and a null id as the last one.  With ``as_is``, a
    text that loses nothing stays as it is.
    """
    if window < PERIOD:
        raise ValueError(f"a passage needs at least {PERIOD} words")
    new = [T.StructField("kept_text", T.StringType()), T.StructField("n_words", T.LongType()),
           T.StructField("n_removed", T.LongType())]
    kept = [c for c in (docs.columns if keep is None else keep) if c not in {"_block", *(f.name for f in new)}]
    docs, buckets = in_blocks(docs.select(*dict.fromkeys([*kept, "doc_id", "text"])))
    blocks = docs.groupBy("_block")
    shared = blocks.applyInArrow(_send_anchors(buckets, window), from_arrow_schema(ANCHORS)).groupBy("bucket").applyInArrow(
        _share_anchors, from_arrow_schema(SHARED))
    repeated = blocks.cogroup(shared.groupBy("block")).applyInArrow(_send_windows(buckets, window), from_arrow_schema(WINDOWS)).groupBy(
        "bucket").applyInArrow(_share_windows, from_arrow_schema(REPEATED))
    schema = T.StructType([docs.schema[c] for c in kept] + new)
    return blocks.cogroup(repeated.groupBy("block")).applyInArrow(_remove(window, kept, to_arrow_schema(schema), as_is), schema)


def repeat_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat earlier passages, and a digest of what is left."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return without_repeats(docs, keep=["doc_id"]).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """The documents without repeated passages; those that lose all their words go.

    All columns but ``text`` stay as they are, whatever their names.
    """
    names = {c: f"_column{i}" for i, c in enumerate(docs.columns) if c != "text"}
    given = docs.select("doc_id", "text", *[F.col(f"`{c}`").alias(name) for c, name in names.items()])
    found = without_repeats(given, keep=list(names.values()), as_is=True).where("n_removed = 0 OR n_removed < n_words")
    return found.select(*[F.col(names.get(c, "kept_text")).alias(c) for c in docs.columns])
