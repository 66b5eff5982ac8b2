"""A sketch of the keys on one side of a join, to leave out rows without a partner before they are shuffled.

The sketch is a Bloom filter kept as rows: each key falls on one 64-bit word and
sets a few of its bits.  Words are combined before the shuffle and there are at
most ``WORDS`` of them, so a sketch is small enough to broadcast however many keys
it stands for.  A key that was added is always found.  Of others, about one in a
hundred passes at five million keys and one in three at 25 million; with far more
keys nearly all pass, and the join after it sorts them out as it would have anyway.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 8 MB of bits; as broadcast rows, about 40 MB.
WORDS = 1 << 20


def key_word(key: Sequence[Column]) -> Column:
    """The number of the word that a key falls on."""
    return F.pmod(F.xxhash64(*key), F.lit(WORDS)).cast("int")


def key_bits(key: Sequence[Column]) -> Column:
    """The bits that a key sets in its word."""
    mixed = F.xxhash64(F.lit("bits"), *key)
    one = F.lit(1).cast("long")
    # Long shifts take the lowest six bits of the distance, here from three parts of the hash.
    parts = [F.call_function("shiftleft", one, F.shiftrightunsigned(mixed, n).bitwiseAND(63).cast("int")) for n in (0, 6, 12)]
    return parts[0].bitwiseOR(parts[1]).bitwiseOR(parts[2])


def holds(bits: Column, key: Sequence[Column]) -> Column:
    """Whether a word of a sketch may hold the key; false where there is no such word."""
    return F.coalesce(bits.bitwiseAND(key_bits(key)) == key_bits(key), F.lit(False))


def sketch_keys(rows: DataFrame, key: Sequence[Column]) -> DataFrame:
    """The sketch of all keys of ``rows``: _word and _bits."""
    return rows.select(key_word(key).alias("_word"), key_bits(key).alias("_set")).groupBy("_word").agg(
        F.bit_or("_set").alias("_bits"))


def sift(rows: DataFrame, key: Sequence[Column], sketch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose key may be in the sketch, and those whose key surely isn't."""
    marked = rows.join(F.broadcast(sketch), key_word(key) == F.col("_word"), "left").withColumn(
        "_held", holds(F.col("_bits"), key))
    return marked.where("_held").select(*rows.columns), marked.where("NOT _held").select(*rows.columns)
