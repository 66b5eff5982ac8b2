"""Work for the team that clears exceptions, from what the closes of a span stored.

Pairs are never expanded here: a group of copies that share a key is counted on
either side, so a card with very many rows costs as much as its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.operators.matching import Rule, load_rules, rules_between, usable_key
from ledgerloom.operators.settling import GROUP, of_rule, paired_copies
from ledgerloom.plans.jobs import SPAN_END, span_store, unpaired_items
from ledgerloom.plans.reports import alike, near_misses
from ledgerloom.schemas import TOTAL_TYPE
from ledgerloom.session import work_folder
from ledgerloom.sources.feeds import load_feed

CARD_KEYS = ("card", "reissued_card", "parent_card")


# --------------------------------------------------------------------------
# settled groups


def group_surplus(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Groups of rows settled together that hold more ids on one side than on the other.

    ``rows`` are stored row copies.  A group shares run date, rule, card, amount and,
    for dated rules, transaction date.  An id delivered twice counts once.
    """
    ids = paired_copies(rows, rules).select(*GROUP, "left", "id").distinct()
    groups = ids.withColumnRenamed("day", "txn_date").groupBy("run_date", "rule", "card", "txn_date", "amount").agg(
        F.count_if("left").alias("left_ids"), F.count_if(~F.col("left")).alias("right_ids"))
    surplus = F.col("amount") * (F.col("left_ids") - F.col("right_ids")).cast("decimal(12,0)")
    return groups.where("left_ids <> right_ids").withColumn("surplus_amount", surplus.cast(TOTAL_TYPE))


def hidden_surplus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settled groups whose two sides don't cancel out, with the amount that many-to-many matching hides."""
    return group_surplus(span_store(spark, tables_dir).rows(), load_rules(spark, tables_dir))


# --------------------------------------------------------------------------
# open movements


def movement_causes(rows: DataFrame, feed_b: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Each open movement copy with what feed B tells about it.

    settled_rows and rule: rows of B loaded on its date with its card and amount that
    were paired with A, so that none was left for the movement.  nearest_days: the
    distance to the nearest date on which B has this card and amount at all.
    """
    open_m = rows.where("feed = 'M' AND status = 'open'").select(
        F.col("entered").alias("run_date"), F.col("id").alias("m_id"), "txn_date", "card", "amount")
    ordered = rules_between(rules, {"A", "B"})
    order = of_rule(ordered, lambda r: F.struct(F.lit(r.order).alias("order"), F.lit(r.name).alias("name")))
    settled = (rows.where("feed = 'B' AND status = 'matched' AND closed = entered AND txn_date = entered")
               .where(F.col("rule").isin([r.name for r in ordered]))
               .groupBy(F.col("closed").alias("run_date"), "card", "amount")
               .agg(F.count("*").alias("settled_rows"), F.min(order)["name"].alias("rule")))
    # A key has at most one row for each date on either side.
    dates = feed_b.where("txn_date IS NOT NULL").select("card", "amount", F.col("txn_date").alias("b_date")).distinct()
    nearest = (open_m.select("card", "amount", "txn_date").distinct().join(dates, ["card", "amount"])
               .groupBy("card", "amount", "txn_date")
               .agg(F.min(F.abs(F.datediff("txn_date", "b_date"))).alias("nearest_days")))
    return (open_m.join(settled, ["run_date", "card", "amount"], "left").join(nearest, ["card", "amount", "txn_date"], "left")
            .select("run_date", "m_id", F.coalesce("settled_rows", F.lit(0)).cast("long").alias("settled_rows"), "rule", "nearest_days"))


def open_movement_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why each movement stayed open: settled against A already, reported for another date, or unknown to B."""
    return movement_causes(span_store(spark, tables_dir).rows(), load_feed(spark, tables_dir, "B"), load_rules(spark, tables_dir))


# --------------------------------------------------------------------------
# rules that could be added


def try_rules(a: DataFrame, b: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """What each pair of card columns, with and without equal dates, would match between A and B rows.

    Each side is summed up by key first, so that pairs are counted without being made.
    """
    def keyed(rows: DataFrame, name: str) -> DataFrame:
        tries = [F.when(usable_key(k) & (F.col("txn_date").isNotNull() if dated else F.lit(True)), F.struct(
            F.lit(k).alias(name), F.lit(dated).alias("same_date"), F.col(k).alias("value"),
            (F.col("txn_date") if dated else F.lit(None).cast("date")).alias("day"))) for k in CARD_KEYS for dated in (True, False)]
        entries = rows.where("amount IS NOT NULL").select("amount", F.explode(F.array_compact(F.array(*tries))).alias("key"))
        return entries.groupBy("key", "amount").agg(F.count("*").alias(f"{name}_rows")).select("key.*", "amount", f"{name}_rows")

    left, right = keyed(a, "left_key").alias("l"), keyed(b, "right_key").alias("r")
    same = [F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")) for c in ("same_date", "value", "amount", "day")]
    # For one try, a key stands once on either side, so no row is counted twice.
    found = left.join(right, same).groupBy("left_key", "right_key", "l.same_date").agg(
        F.sum(F.col("left_key_rows") * F.col("right_key_rows")).alias("pairs"),
        F.sum("left_key_rows").alias("a_rows"), F.sum("right_key_rows").alias("b_rows"),
        F.sum(F.col("l.amount") * F.col("left_key_rows").cast("decimal(12,0)")).cast(TOTAL_TYPE).alias("a_amount"))
    used = {(r.key_for("A"), r.key_for("B"), r.same_date) for r in rules_between(rules, {"A", "B"}) if r.enabled}
    grid = a.sparkSession.createDataFrame(
        [(x, y, dated, (x, y, dated) in used) for x in CARD_KEYS for y in CARD_KEYS for dated in (True, False)],
        "left_key string, right_key string, same_date boolean, in_use boolean")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("pairs", "a_rows", "b_rows")]
    return grid.join(found, ["left_key", "right_key", "same_date"], "left").select(
        "left_key", "right_key", "same_date", "in_use", *counts, F.coalesce("a_amount", F.lit(0).cast(TOTAL_TYPE)).alias("a_amount"))


def rule_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What new match rules would pair among the items that the present ones left over."""
    store = span_store(spark, tables_dir)
    left = store.open_on(SPAN_END)
    expired = store.rows().where("feed = 'B' AND status = 'expired'").select(*left.columns)
    return try_rules(left.where("feed = 'A'"), left.where("feed = 'B'").unionByName(expired), load_rules(spark, tables_dir))


# --------------------------------------------------------------------------
# proposals


def _next_proposals(links: DataFrame, a: DataFrame, b: DataFrame) -> DataFrame:
    """Near misses that surely are accepted next: a_id, b_id and their difference.

    ``links`` holds the near misses between groups of equal items, ``a`` and ``b`` the
    items that are left.  Where some groups of A are the closest to some of B and the
    other way round, each with each, their items are paired in the order of their ids,
    all at once.  Elsewhere a pair is accepted if it comes first for both of its items.
    """
    heads = [side.groupBy(F.col("group").alias(name)).agg(F.min("id").alias(f"{name}_head")) for name, side in (("a", a), ("b", b))]
    order = F.struct("level", "a_head", "b_head")
    links = links.join(heads[0], "a").join(heads[1], "b").withColumn("order", order).withColumns(
        {f"{n}_first": F.min("order").over(Window.partitionBy(n)) for n in ("a", "b")})
    # The closest partners of each group.
    near = links.where("level = a_first.level OR level = b_first.level").withColumns({
        "of_a": F.sort_array(F.collect_set(F.when(F.col("level") == F.col("a_first.level"), F.col("b"))).over(Window.partitionBy("a"))),
        "of_b": F.sort_array(F.collect_set(F.when(F.col("level") == F.col("b_first.level"), F.col("a"))).over(Window.partitionBy("b")))})
    mutual = near.where("level = a_first.level AND level = b_first.level")
    for own, partners, theirs in (("a", "of_a", "of_b"), ("b", "of_b", "of_a")):
        group = Window.partitionBy(own)
        mutual = mutual.withColumn(f"{own}_whole", (F.count("*").over(group) == F.size(partners))
                                   & (F.min(theirs).over(group) == F.max(theirs).over(group)))
    mutual = mutual.withColumns({"whole": F.col("a_whole") & F.col("b_whole"), "set": F.col("of_b")[0]}).select(
        "a", "b", "a_head", "b_head", "difference", "whole", "set", F.expr("order = a_first AND order = b_first").alias("first")).checkpoint()
    whole = mutual.where("whole")
    numbered = [whole.select("set", F.col(name).alias("group")).distinct().join(side, "group").select(
        "set", F.row_number().over(Window.partitionBy("set").orderBy("id")).alias("n"), F.col("group").alias(name), F.col("id").alias(f"{name}_id"))
        for name, side in (("a", a), ("b", b))]
    together = numbered[0].join(numbered[1], ["set", "n"]).join(whole.select("a", "b", "difference"), ["a", "b"])
    return together.select("a_id", "b_id", "difference").unionByName(mutual.where("first AND NOT whole").select(
        F.col("a_head").alias("a_id"), F.col("b_head").alias("b_id"), "difference"))


def one_to_one(near: DataFrame, a: DataFrame | None = None, b: DataFrame | None = None) -> DataFrame:
    """At most one counterpart for each item: the closest near misses first, each unless one of its items is taken.

    Closer means a smaller difference of amounts, then of dates, then the same card,
    then smaller ids.  ``a`` and ``b`` may say which items are equal (see
    :func:`reports.alike`); ``near`` then names groups, and the near misses between
    their items aren't made.  Equal items are settled together, so the number of
    rounds doesn't grow with them.
    """
    folder, number = work_folder(near.sparkSession, "proposals"), 0
    level = F.struct(F.abs("amount_diff").alias("amount"), F.abs("day_diff").alias("days"), (~F.col("same_card")).alias("other_card"))
    links = near.groupBy(F.col("a_id").alias("a"), F.col("b_id").alias("b")).agg(
        F.min(F.struct(level.alias("level"), "amount_diff", "day_diff")).alias("difference")).select(
        "a", "b", "difference.level", "difference").checkpoint()
    left = [side.checkpoint() if side is not None else links.select(F.col(name).alias("group"), F.col(name).alias("id")).distinct().checkpoint()
            for name, side in (("a", a), ("b", b))]
    while True:
        _next_proposals(links, *left).write.parquet(f"{folder}/round={number}")
        taken = near.sparkSession.read.parquet(f"{folder}/round={number}")
        left = [side.join(taken.select(F.col(f"{name}_id").alias("id")), "id", "left_anti").checkpoint()
                for name, side in zip("ab", left, strict=True)]
        for name, side in zip("ab", left, strict=True):
            links = links.join(side.select(F.col("group").alias(name)).distinct(), name, "left_semi")
        links = links.checkpoint()
        if links.isEmpty():
            break
        number += 1
    return near.sparkSession.read.parquet(folder).select(
        "a_id", "b_id", "difference.day_diff", "difference.amount_diff", (~F.col("difference.level.other_card")).alias("same_card"))


def proposed_settlements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One likely counterpart at most for each item that no rule paired."""
    (a, a_rows), (b, b_rows) = (alike(rows) for rows in unpaired_items(spark, tables_dir))
    return one_to_one(near_misses(a_rows, b_rows), a, b)
