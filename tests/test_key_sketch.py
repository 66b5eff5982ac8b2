"""The sketch of join keys: it never loses a partner, and keeps most other rows out of the shuffle."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerloom.functions.key_sketch import sift, sketch_keys
from ledgerloom.operators.matching import Rule, apply_rule
from ledgerloom.schemas import CONFORMED_SCHEMA


def test_every_key_is_found_and_few_others_pass(spark):
    key = [F.col("card"), F.col("amount")]
    rows = spark.range(40_000).select("id", F.concat(F.lit("c"), "id").alias("card"), (F.col("id") % 7).alias("amount"))
    possible, alone = sift(rows, key, sketch_keys(rows.where("id < 20000"), key))
    assert possible.where("id < 20000").count() == 20_000
    assert possible.where("id >= 20000").count() < 100
    assert possible.count() + alone.count() == 40_000


def test_rows_without_key_or_partner_stay_open(spark):
    rows = lambda *given: spark.createDataFrame(
        [(i, card, None, None, None, None) for i, card in given], CONFORMED_SCHEMA).withColumn(
        "amount", F.when(F.col("id") != 4, F.lit(5)).cast(CONFORMED_SCHEMA["amount"].dataType))
    left, right = rows((1, "x"), (2, None), (3, "y"), (4, "x")), rows((11, "x"), (12, "x"), (13, "z"), (14, None))
    result = apply_rule(left, right, Rule("undated", same_date=False))
    assert sorted((r["a_id"], r["b_id"]) for r in result.pairs.collect()) == [(1, 11), (1, 12)]
    assert sorted(r["id"] for r in result.open_left.collect()) == [2, 3, 4]
    assert sorted(r["id"] for r in result.open_right.collect()) == [13, 14]
    # Without dates a dated rule pairs nothing.
    assert apply_rule(left, right, Rule("dated")).pairs.count() == 0


def test_an_empty_side_leaves_the_other_open(spark):
    left = spark.createDataFrame([(1, "x", None, None, None, None)], CONFORMED_SCHEMA)
    result = apply_rule(left, left.limit(0), Rule("undated", same_date=False))
    assert (result.pairs.count(), result.open_left.count(), result.open_right.count()) == (0, 1, 0)
