"""What is left out of the later steps of a close, and how far late rows reach."""

from __future__ import annotations

import uuid
from decimal import Decimal

from pyspark.sql import functions as F

import golden as g
from ledgerloom.operators.settling import entering, pair_counts, reached_items, settle
from ledgerloom.plans.close import CloseStore
from ledgerloom.schemas import CONFORMED_SCHEMA
from ledgerloom.session import work_folder


def _entering(spark, a, b):
    return entering(spark.createDataFrame(a, CONFORMED_SCHEMA), "A", F.lit(g.D1), True).unionByName(
        entering(spark.createDataFrame(b, CONFORMED_SCHEMA), "B", F.lit(g.D1), True))


def test_rows_that_the_first_rule_pairs_take_no_further_step(spark):
    # Made-up rows: two pair at once, two pair by a covering card, and the rest have no partner.
    a = [(1, "c1", g.D1, Decimal(5), None, None), (2, "x", g.D1, Decimal(6), None, "c2"), (3, "c3", g.D1, Decimal(7), None, None)]
    b = [(11, "c1", g.D1, Decimal(5), None, None), (12, "c2", g.D1, Decimal(6), None, None), (13, "c3", g.D1, Decimal(8), None, None)]
    folder = work_folder(spark, f"test-{uuid.uuid4().hex}")
    fates, pairs = settle(_entering(spark, a, b), g.DEFAULT_RULES, [g.D1], folder)
    assert sorted((r["rule"], r["left_id"], r["right_id"]) for r in pairs.collect()) == [
        ("TFV_INICIAL", 1, 11), ("TFV_TARJETA_AMPARADA_EC", 2, 12)]
    assert {r["id"]: r["status"] for r in fates.collect()} == {
        1: "matched", 2: "matched", 3: "open", 11: "matched", 12: "matched", 13: "open"}
    assert {r["card"] for r in spark.read.parquet(f"{folder}/entries").select("key.card").collect()} == {"c2"}


def test_a_late_row_reaches_the_end_of_a_long_chain(spark):
    # Made-up rows: each A row shares its card with one B row and its covering card with the next.
    n = 12
    a = [(i, f"c{i}", g.D1, Decimal(5), None, f"c{i + 1}") for i in range(n)] + [(99, "d", g.D1, Decimal(5), None, None)]
    b = [(100 + i, f"c{i}", g.D1, Decimal(5), None, None) for i in range(n)] + [(199, "d", g.D1, Decimal(5), None, None)]
    late = spark.createDataFrame([("B", 100)], "feed string, id long")
    found = reached_items(_entering(spark, a, b), late, g.DEFAULT_RULES, work_folder(spark, f"test-{uuid.uuid4().hex}"))
    assert sorted(r["item"]["id"] for r in found.collect()) == [*range(n), *range(100, 100 + n)]


def test_equal_rows_of_a_card_are_stored_once_each_however_many_pairs_they_make(spark):
    # Made-up rows: one card with 30 equal rows on either side.
    n = 30
    a, b = ([(first + i, "c", g.D1, Decimal("5.00"), None, None) for i in range(n)] for first in (1, 1000))
    store = CloseStore(spark, work_folder(spark, f"test-groups-{uuid.uuid4().hex}"))
    path = store.new_attempt()
    fates, _ = settle(_entering(spark, a, b), g.DEFAULT_RULES, [g.D1], path)
    store.write(path, fates, g.DEFAULT_RULES, [g.D1])
    stored = spark.read.parquet(f"{store.root}/pairs")
    assert stored.count() == 2 * n
    assert {(r["left_id"], r["right_id"]) for r in store.pairs().collect()} == {(i, 1000 + j) for i in range(1, n + 1) for j in range(n)}
    assert store.pairs().count() == n * n
    assert [r["pairs"] for r in pair_counts(store.paired()).collect()] == [n * n]
