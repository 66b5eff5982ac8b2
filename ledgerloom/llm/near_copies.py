"""Near copies by a Jaccard join on word n-grams with adaptive multi-match prefixes.

With the n-grams of all documents in one order, rarest first, two similar
documents must share one of their first few; if the prefixes are longer by
m - 1, they must share m.  Each document takes the length that promises the
fewest comparisons, from the frequencies of its own n-grams.

Work that no link can come from is avoided without losing one:

* documents with equal sets are one class, and only one member is compared;
* a document with too many n-grams that no other document has can't reach the
  threshold, which rules out most of a corpus after one count;
* each prefix n-gram names one of its documents as hub, the one with the fewest
  n-grams of its own; a document is first compared with the best of its hubs, so
  that a large group of copies is joined by as many comparisons as it has
  members; only documents that are still apart are then compared with their
  other hubs and with one another;
* two of these are only paired if few enough n-grams can differ, by those that no
  other document has and by a digest of the rest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerloom.functions.components import component_labels
from ledgerloom.llm.blocks import block_count, bucket_slices, columns, pack, table, unpack
from ledgerloom.llm.text import add_columns, hash_windows, hash_words, lower_spaced_words
from ledgerloom.session import checkpoint_root
from ledgerloom.sources.tables import read_table

PERCENT = 90      # two documents link when the common n-grams are at least this part of all
WORDS = 3
MOST_MATCHES = 8  # longest prefix extension that is considered
FIRST_BITS = 40   # of an n-gram's hash in the first count; n-grams taken for equal only keep a document longer
CHECK_COST = 10   # of comparing two whole sets, in units of reading one entry of the index

# The ids of so few documents are broadcast (24 bytes each).
BROADCAST_ROWS = 400_000

ASKED = columns("bucket int32, block int32, keys binary, counts binary")
ANSWER = columns("block int32, bucket int32, totals binary")
KEPT = columns("doc_id int64, print binary")
MARKS = [f"marks_{i}" for i in range(4)]
PREFIXES = columns("doc_id int64, size int32, own int32, rest int32, grams binary, " + ", ".join(f"{m} int64" for m in MARKS))
PRINT = T.StructField("print", T.BinaryType())


def gram_set(text: bytes, words: int) -> np.ndarray:
    """Hashes of the distinct word n-grams, sorted; a shorter text is one n-gram, and one without words has none."""
    hashes = hash_words(lower_spaced_words(text))
    if not len(hashes):
        return hashes
    grams = np.sort(hash_windows(hashes, min(words, len(hashes))))
    return grams[np.concatenate([[True], grams[1:] != grams[:-1]])]


def _print(grams: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(grams.tobytes())


def first_look(percent: int) -> int:
    """The first count takes one in so many n-grams: enough to hold more of a document's own ones than a copy may have."""
    return max(1, 60 // max(1, 100 - percent))


def set_prints(docs: DataFrame, words: int, part: int) -> DataFrame:
    """doc_id, n_shingles, a digest that equal sets share, and one in ``part`` of the n-grams."""

    used = ~np.uint64((1 << 64 - FIRST_BITS) - 1)

    def measure(texts: list[bytes]) -> list[list]:
        sets = [gram_set(t, words) for t in texts]
        return [[len(s) for s in sets], [_print(s) for s in sets], [pack(s[s % np.uint64(part) == 0] & used) for s in sets]]

    fields = [T.StructField("n_shingles", T.LongType()), PRINT, T.StructField("grams", T.BinaryType())]
    return add_columns(docs, lambda: measure, fields, keep=["doc_id"])


def whole_sets(docs: DataFrame, kept: DataFrame, words: int) -> DataFrame:
    """doc_id and all n-grams of the documents in ``kept``, each once."""

    def measure(texts: list[bytes]) -> list[list]:
        sets = [gram_set(t, words) for t in texts]
        return [[_print(s) for s in sets], [pack(s) for s in sets]]

    if kept.count() <= BROADCAST_ROWS:
        kept = F.broadcast(kept)
    fields = [PRINT, T.StructField("grams", T.BinaryType())]
    sets = add_columns(docs.join(kept, "doc_id", "left_semi"), lambda: measure, fields, keep=["doc_id"])
    return sets.join(kept, ["doc_id", "print"], "left_semi").dropDuplicates(["doc_id", "print"]).select("doc_id", "grams")


def _split(group: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    return group["doc_id"].to_numpy(), [unpack(g) for g in group["grams"].to_pylist()]


def _ask(buckets: int):
    def run(key: tuple, group: pa.Table) -> pa.Table:
        keys, counts = np.unique(np.concatenate(_split(group)[1]), return_counts=True)
        return table([(b, key[0].as_py(), pack(keys[s]), pack(counts[s].astype(np.uint64)))
                      for b, s in bucket_slices(keys, buckets)], ASKED)

    return run


def _answer(key: tuple, group: pa.Table) -> pa.Table:
    """In how many documents each of the asked n-grams stands."""
    parts = [unpack(k) for k in group["keys"].to_pylist()]
    counts = np.concatenate([unpack(c) for c in group["counts"].to_pylist()])
    _, inverse = np.unique(np.concatenate(parts), return_inverse=True)
    totals = np.bincount(inverse, counts)[inverse].astype(np.uint64)
    cuts = np.cumsum([len(p) for p in parts])[:-1]
    return table([(block, key[0].as_py(), pack(t)) for block, t in
                  zip(group["block"].to_pylist(), np.split(totals, cuts), strict=True)], ANSWER)


def _frequencies(sets: list[np.ndarray], answers: pa.Table) -> list[np.ndarray]:
    """The number of documents of each n-gram, set by set."""
    _, inverse = np.unique(np.concatenate([*sets, np.empty(0, np.uint64)]), return_inverse=True)
    ordered = sorted(zip(answers["bucket"].to_pylist(), answers["totals"].to_pylist(), strict=True))
    totals = np.concatenate([np.empty(0, np.uint64), *[unpack(t) for _, t in ordered]])
    return np.split(totals[inverse], np.cumsum([len(s) for s in sets])[:-1]) if sets else []


def _keep_shared(percent: int):
    """Documents of which enough n-grams may stand in another one."""
    def run(key: tuple, group: pa.Table, answers: pa.Table) -> pa.Table:
        ids, sets = _split(group)
        rows = [(i, p, 100 * (n - (f == 1).sum()) >= percent * n) for i, p, n, f in zip(
            ids.tolist(), group["print"].to_pylist(), group["n_shingles"].to_pylist(), _frequencies(sets, answers), strict=True)]
        return table([r[:2] for r in rows if r[2]], KEPT)

    return run


def choose_prefix(grams: np.ndarray, counts: np.ndarray, percent: int) -> tuple[int, np.ndarray]:
    """How many n-grams follow the prefix, and the prefix without those that no other document has."""
    order = np.lexsort((grams, counts))
    grams, counts = grams[order], counts[order].astype(np.int64)
    own = int((counts == 1).sum())
    shortest = len(grams) - -(-percent * len(grams) // 100)
    entries = np.cumsum(counts - 1)
    best = min(range(1, MOST_MATCHES + 1), key=lambda m: (1 + CHECK_COST / m) * entries[min(shortest + m, len(grams)) - 1])
    length = min(shortest + best, len(grams))
    return len(grams) - length, grams[own:max(own, length)]


def odd_bins(grams: np.ndarray) -> list[int]:
    """Which of 64 bins for each of ``MARKS`` hold an odd number of the n-grams, as bits.

    One n-gram more or less changes one bit, so two sets differ in as many n-grams as bits, or more.
    """
    bins = 64 * len(MARKS)
    odd = np.bincount((grams % np.uint64(bins)).astype(np.int64), minlength=bins) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def _prefixes(percent: int):
    def run(key: tuple, group: pa.Table, answers: pa.Table) -> pa.Table:
        ids, sets = _split(group)
        rows = []
        for i, s, counts in zip(ids.tolist(), sets, _frequencies(sets, answers), strict=True):
            own = int((counts == 1).sum())
            if 100 * (len(s) - own) >= percent * len(s):
                rest, grams = choose_prefix(s, counts, percent)
                if len(grams):
                    rows.append((i, len(s), own, rest, pack(grams), *odd_bins(s[counts > 1])))
        return table(rows, PREFIXES)

    return run


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether the sizes, less the n-grams that only one document has, allow a link."""
    common = F.least(F.col(f"{a}.size") - F.col(f"{a}.own"), F.col(f"{b}.size") - F.col(f"{b}.own"))
    return common * 100 >= (F.col(f"{a}.size") + F.col(f"{b}.size") - common) * percent


def _few_differ(a: str, b: str, percent: int) -> Column:
    """Whether the n-grams that surely stand in only one of the two are few enough for a link."""
    differ = F.col(f"{a}.own") + F.col(f"{b}.own")
    for marks in MARKS:
        differ += F.bit_count(F.col(f"{a}.{marks}").bitwiseXOR(F.col(f"{b}.{marks}")))
    sizes = F.col(f"{a}.size") + F.col(f"{b}.size")
    return (sizes - differ) * 100 >= (sizes + differ) * percent


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""

    @F.pandas_udf(T.BooleanType())
    def linked(left, right):
        def one(x: bytes, y: bytes) -> bool:
            s, t = unpack(x), unpack(y)
            common = len(np.intersect1d(s, t, assume_unique=True))
            return 100 * common >= percent * (len(s) + len(t) - common)
        return left.combine(right, one)

    left = sets.select(F.col("doc_id").alias("a"), F.col("grams").alias("_left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("grams").alias("_right"))
    return pairs.join(left, "a").join(right, "b").where(linked("_left", "_right")).select("a", "b")


def _with_counts(sets: DataFrame, buckets: int, use, schema: pa.Schema) -> DataFrame:
    """What ``use`` makes of each block of sets and the frequencies of their n-grams."""
    blocks = sets.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).cast("int")).groupBy("block")
    answers = blocks.applyInArrow(_ask(buckets), from_arrow_schema(ASKED)).groupBy("bucket").applyInArrow(
        _answer, from_arrow_schema(ANSWER))
    return blocks.cogroup(answers.groupBy("block")).applyInArrow(use, from_arrow_schema(schema))


def _apart(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """The pairs (a, b) that no links join yet."""
    for end in ("a", "b"):
        pairs = pairs.join(labels.select(F.col("node").alias(end), F.col("label").alias(f"_{end}")), end, "left")
    return pairs.where("coalesce(_a, a) <> coalesce(_b, b)").select("a", "b")


def link_classes(docs: DataFrame, firsts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links that join all similar sets; each stands for its documents by their smallest id, as ``firsts`` has them."""
    buckets = block_count(docs)
    kept = _with_counts(firsts, buckets, _keep_shared(percent), KEPT).checkpoint()
    sets = whole_sets(docs, kept, words).checkpoint()
    prefixes = _with_counts(sets, buckets, _prefixes(percent), PREFIXES).checkpoint()

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def keys(packed):
        return packed.map(lambda p: unpack(p).view(np.int64))

    index = prefixes.select(F.explode(keys("grams")).alias("gram"), F.struct("own", "doc_id", "size", "rest").alias("doc"))
    hubs = index.groupBy("gram").agg(F.min("doc").alias("hub"))
    near = (index.join(hubs, "gram").where("doc.doc_id <> hub.doc_id").where(_may_link("doc", "hub", percent))
            .groupBy(F.col("doc.doc_id").alias("b"))
            .agg(F.min("hub").alias("best"), F.collect_set("hub.doc_id").alias("hubs"))
            .checkpoint())
    # Each document is compared with its best hub first, then with the other ones that are still apart from it.
    links = _links(near.select(F.col("best.doc_id").alias("a"), "b"), sets, percent).checkpoint()
    labels = component_labels(links).checkpoint()
    others = _apart(near.select(F.explode("hubs").alias("a"), "b"), labels)
    links = links.unionByName(_links(others, sets, percent)).checkpoint()
    labels = component_labels(links).checkpoint()
    # What is left to compare: documents of different components that share enough of their prefixes.
    placed = prefixes.join(labels, F.col("doc_id") == F.col("node"), "left").select(
        F.explode(keys("grams")).alias("gram"), F.struct("doc_id", "size", "own", "rest", *MARKS).alias("doc"),
        F.coalesce("label", "doc_id").alias("label"))
    mixed = placed.groupBy("gram").agg(F.min("label").alias("_low"), F.max("label").alias("_high")).where("_low < _high")
    placed = placed.join(mixed.select("gram"), "gram")
    other = placed.select("gram", F.col("doc").alias("other"), F.col("label").alias("other_label"))
    apart = (placed.join(other, (placed["gram"] == other["gram"]) & (F.col("doc.doc_id") < F.col("other.doc_id"))
                         & (F.col("label") != F.col("other_label")) & _may_link("doc", "other", percent)
                         & _few_differ("doc", "other", percent))
             .groupBy(F.col("doc.doc_id").alias("a"), F.col("other.doc_id").alias("b"))
             .agg(F.count("*").alias("common"), F.first(F.greatest("doc.rest", "other.rest")).alias("rest"),
                  F.first(F.col("doc.size") + F.col("other.size")).alias("sizes"))
             # The prefix that ends first shares all it can; at most the n-grams after it are common too.
             .where((F.col("common") + F.col("rest")) * (100 + percent) >= F.col("sizes") * percent).select("a", "b"))
    return links.unionByName(_links(apart, sets, percent))


def near_copy_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Each document's doc_id, n_shingles and component_id, the smallest doc_id that links lead to.

    Two documents link when their common word n-grams are at least ``percent``
    hundredths of all their n-grams.  Null and empty texts have none and link
    with nothing.  ``docs`` has an integer doc_id and text; rows without an id
    are in no group and keep a null component_id.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    prints = set_prints(docs, words, first_look(percent)).checkpoint()
    with_words = prints.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = with_words.groupBy("print").agg(F.min("doc_id").alias("first")).checkpoint()
    firsts = with_words.join(classes.select("print", F.col("first").alias("doc_id")), ["print", "doc_id"], "left_semi").dropDuplicates(
        ["print", "doc_id"])
    labels = component_labels(link_classes(docs, firsts, words, percent))
    groups = classes.join(labels, F.col("first") == F.col("node"), "left").select(
        "print", F.coalesce("label", "first").alias("label"))
    alone = F.when(F.col("doc_id").isNull() | (F.col("n_shingles") == 0), F.col("doc_id"))
    return prints.join(groups, "print", "left").select(
        "doc_id", "n_shingles", F.coalesce(alone, F.when(F.col("doc_id").isNotNull(), F.col("label"))).alias("component_id"))


def near_copy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copy_groups(read_table(spark, tables_dir, "documents"))


def one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of near copies, and all rows that belong to none.

    Rows are told apart by id and text together, so an id may repeat or be null: of
    rows that are equal in both one stays, and a different text under the same id is
    judged by itself.  Texts without words are in no group and all stay.
    """
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    found = near_copy_groups(keyed.select(F.col("_key").alias("doc_id"), "text"), words, percent).where("n_shingles > 0")
    rows = found.groupBy(F.col("doc_id").alias("_key")).agg(
        (F.min("component_id") == F.col("doc_id")).alias("_stays"), (F.count("*") > 1).alias("_repeated")).checkpoint()
    kept = keyed.join(rows.where("NOT _stays OR _repeated").select("_key"), "_key", "left_anti")
    repeated = keyed.join(rows.where("_stays AND _repeated").select("_key"), "_key", "left_semi").dropDuplicates(["_key"])
    return kept.unionByName(repeated).select(*docs.columns)
