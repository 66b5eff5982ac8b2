"""Settles the closes of many dates at once.

Closing a month date by date means hundreds of small dependent steps.  But a
row's fate hangs only on rows that share a key with it, so most steps don't
depend on one another.  Every row copy is live for a known range of dates under
each rule: an A row from its date on, a B row on its date and the next, an M row
on its date.  The closes are settled in rounds over all dates together:

0. loaded rows that the first rule pairs leave at once, as nothing can come before it;
   of the others, only those whose card and amount stand on the other side of a rule,
   too, are looked at;
1. for each key of each rule, the dates on which either side has live rows are
   gathered as bits (one small row per key, combined before the shuffle);
2. each row finds the first step (date, then rule) at which the other side of one
   of its keys is live;
3. where all rows that a key has on a date come to their first step there, nothing
   can take any of them away earlier: they pair and leave.

Rows without any step left can never pair and leave too.  The earliest open step
is always settled, so rounds end; usually a few settle a whole month.  The result
is the one that closes in date order give.

Each row copy is stored once with the date it entered and the date it was closed,
so a lasting open item isn't copied from day to day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.components import component_labels
from ledgerloom.operators.matching import Rule, rules_between, usable_key
from ledgerloom.schemas import CONFORMED_COLUMNS, OPEN_ITEMS_SCHEMA
from ledgerloom.session import by_size, checkpoint_root, stored

# Dates are bits of a 64-bit number while they are settled; longer spans are closed in several parts.
MOST_DATES = 60

# What the copies that were paired with one another have in common.
GROUP = ["run_date", "rule", "card", "day", "amount"]


def entering(rows: DataFrame, feed: str, entered: Column, loaded: bool | Column, keep: Sequence[str] = ()) -> DataFrame:
    """Rows of a feed with the close that they enter; only loaded rows take part in its first rule."""
    alternates = [F.lit(None).cast("string").alias(c) for c in CONFORMED_COLUMNS if c not in rows.columns]
    return rows.select("*", *alternates).select(
        F.lit(feed).alias("feed"), *CONFORMED_COLUMNS, entered.cast("date").alias("entered"),
        (F.lit(loaded) if isinstance(loaded, bool) else loaded).alias("loaded"), *keep)


def _live_dates(rule: Rule, first_rule: bool, n_dates: int) -> Column:
    """The dates on which a row takes part in a rule, as bits from the first date on."""
    own = F.expr("shiftleft(1L, _date_no)")
    none = F.lit(0).cast("long")
    current = F.col("txn_date").eqNullSafe(F.col("entered"))
    if "M" in rule.feeds:
        return F.when((F.col("feed") == "M") | current, own).otherwise(none)
    if first_rule:
        return F.when(F.col("loaded"), own).otherwise(none)
    next_too = F.when(current & (F.col("_date_no") + 1 < n_dates), own * 3).otherwise(own)
    return F.when(F.col("feed") == "A", F.lit(1 << n_dates) - own).otherwise(next_too)


def _uses(rows: DataFrame, rules: Sequence[Rule], keep: Sequence[str]) -> tuple[DataFrame, dict[tuple[str, str], int]]:
    """One row for each card of a row that a rule may pair, where one has its other side; and the bit of each feed and column.

    ``_there`` holds the bits of all feeds and columns that have this card and amount.
    """
    sides = [((r.left_feed, r.left_key), (r.right_feed, r.right_key)) for r in rules]
    bits = {use: 1 << n for n, use in enumerate(dict.fromkeys(use for side in sides for use in side))}
    wanted = {use: sum({bits[y if x == use else x] for x, y in sides if use in (x, y)}) for use in bits}
    found = [F.when((F.col("feed") == feed) & usable_key(column), F.struct(
        F.col(column).alias("card"), F.lit(bits[feed, column]).cast("long").alias("bit"),
        F.lit(wanted[feed, column]).cast("long").alias("wanted"))) for feed, column in bits]
    if not found:
        found = [F.lit(None).cast("struct<card: string, bit: bigint, wanted: bigint>")]
    uses = rows.where("card IS NOT NULL AND amount IS NOT NULL").select(
        *keep, "amount", F.explode(F.array_compact(F.array(*found))).alias("use")).select(*keep, "amount", "use.*")
    there = uses.groupBy(F.col("card").alias("_card"), F.col("amount").alias("_amount")).agg(
        F.bit_or("bit").alias("_there"), F.bit_or("wanted").alias("_wanted")).where("(_there & _wanted) <> 0").drop("_wanted")
    met = uses.join(there, (F.col("card") == F.col("_card")) & (F.col("amount") == F.col("_amount")))
    return met.where("(wanted & _there) <> 0").drop("_card", "_amount", "wanted"), bits


def _entries(rows: DataFrame, rules: Sequence[Rule], enabled: Sequence[int], n_dates: int) -> DataFrame:
    """One entry for each row and rule that it may take part in: the key it needs and its live dates."""
    uses, bits = _uses(rows, [rules[n] for n in enabled], ["_row", "feed", "txn_date", "entered", "loaded", "_date_no"])
    found = []
    for order in enabled:
        rule = rules[order]
        left, right = bits[rule.left_feed, rule.left_key], bits[rule.right_feed, rule.right_key]
        for own, other in ((left, right), (right, left)):
            usable = (F.col("bit") == own) & (F.col("_there").bitwiseAND(F.lit(other).cast("long")) != 0)
            if rule.same_date:
                usable = usable & F.col("txn_date").isNotNull()
            found.append(F.when(usable, F.struct(
                F.struct(F.lit(order).alias("rule"), F.col("card").alias("card"), F.col("amount").alias("amount"),
                         (F.col("txn_date") if rule.same_date else F.lit(None).cast("date")).alias("day")).alias("key"),
                F.lit(own == left).alias("left"), _live_dates(rule, order == 0, n_dates).alias("dates"))))
    if not found:
        return rows.sparkSession.createDataFrame(
            [], "_row long, key struct<rule: int, card: string, amount: decimal(18,2), day: date>, left boolean, dates long")
    one = F.explode(F.filter(F.array(*found), lambda e: e.isNotNull() & (e.dates != 0)))
    return uses.select("_row", one.alias("e")).select("_row", "e.key", "e.left", "e.dates")


def _first_rule_keys(rule: Rule) -> list[Column]:
    """Card, amount and dates by which loaded rows pair under the first rule; without a card where a row takes no part."""
    card = F.when(F.col("feed") == rule.left_feed, F.when(usable_key(rule.left_key), F.col(rule.left_key))).when(
        F.col("feed") == rule.right_feed, F.when(usable_key(rule.right_key), F.col(rule.right_key)))
    day = F.col("txn_date") if rule.same_date else F.col("entered")
    takes = F.col("loaded") & F.col("card").isNotNull() & card.isNotNull() & F.col("amount").isNotNull() & day.isNotNull()
    # Rows that take no part are dealt by their ids, so that they don't all meet in one task.
    return [F.when(takes, card), F.when(takes, F.col("amount")), F.when(takes, day),
            F.when(takes, F.col("_date_no").cast("long")).otherwise(F.xxhash64("feed", "id"))]


def _pair_loaded(rows: DataFrame, rule: Rule) -> DataFrame:
    """Rows with ``_first``: whether the first rule of a close pairs them.

    Nothing comes before it on the date that a row enters, so a row pairs wherever the
    other side has its key, whatever happens to others.
    """
    keys = _first_rule_keys(rule)
    is_left = F.col("feed") == rule.left_feed
    both = rows.select(*[k.alias(f"_key{n}") for n, k in enumerate(keys)], is_left.alias("_left")).where("_key0 IS NOT NULL").groupBy(
        *[f"_key{n}" for n in range(len(keys))]).agg(
        F.bool_or("_left").alias("_lefts"), F.bool_or(~F.col("_left")).alias("_rights")).where("_lefts AND _rights")
    return rows.join(both, [k == F.col(f"_key{n}") for n, k in enumerate(keys)], "left").select(
        *rows.columns, F.col("_lefts").isNotNull().alias("_first"))


def _first_pairs(rows: DataFrame, rule: Rule) -> DataFrame:
    """All pairs of rows that the first rule pairs."""
    sides = []
    for side, feed in (("left", rule.left_feed), ("right", rule.right_feed)):
        keys = [k.alias(f"{side}{n}") for n, k in enumerate(_first_rule_keys(rule))]
        sides.append(rows.where(F.col("feed") == feed).select(
            *keys, F.col("id").alias(f"{side}_id"), F.col("txn_date").alias(f"{side}_date"), F.col("entered").alias(f"{side}_entered")))
    return sides[0].join(sides[1], [F.col(f"left{n}") == F.col(f"right{n}") for n in range(4)]).select(
        F.col("left_entered").alias("run_date"), F.lit(rule.name).alias("rule"), F.lit(rule.left_feed).alias("left_feed"),
        "left_id", "left_date", "right_id", "right_date", F.col("left1").alias("amount"))


def _first_steps(entries: DataFrame, n_rules: int) -> DataFrame:
    """Each row's first possible step and its key there, and whether the row surely pairs then."""
    sides = (entries.groupBy(F.col("key").alias("_key"))
             .agg(F.bit_or(F.when(F.col("left"), F.col("dates"))).alias("_left"),
                  F.bit_or(F.when(~F.col("left"), F.col("dates"))).alias("_right")).where("(_left & _right) <> 0"))
    other = F.when(F.col("left"), F.col("_right")).otherwise(F.col("_left"))
    met = F.col("dates").bitwiseAND(other)
    met = entries.join(sides, F.col("key") == F.col("_key")).select("_row", "key", "left", "dates", met.alias("met")).where("met <> 0")
    step = F.expr("bit_count((met & -met) - 1)") * n_rules + F.col("key.rule")
    steps = met.withColumn("step", step.cast("int")).withColumn(
        "first", F.min("step").over(Window.partitionBy("_row")))
    # A row holds up its keys on all dates after its first step, as it may be gone by then.
    after = F.expr(f"shiftleft(-1L, CAST(floor(first / {n_rules}) AS INT) + IF(key.rule > first % {n_rules}, 0, 1))")
    held = steps.groupBy(F.col("key").alias("_key")).agg(F.bit_or(F.col("dates").bitwiseAND(after)).alias("_held"))
    date = F.expr(f"shiftleft(1L, CAST(floor(step / {n_rules}) AS INT))")
    return steps.where("step = first").join(held, F.col("key") == F.col("_key")).select(
        "_row", F.struct("step", "key").alias("at"), "left", (F.col("_held").bitwiseAND(date) == 0).alias("pairs"))


def _in_order(rules: Sequence[Rule]) -> tuple[list[Rule], list[int]]:
    """The rules in the order of a close, and the places of those that are switched on."""
    ordered = [*rules_between(rules, {"A", "B"}), *rules_between(rules, {"B", "M"})]
    return ordered, [number for number, rule in enumerate(ordered) if rule.enabled]


def of_rule(rules: Sequence[Rule], value: Callable[[Rule], Column]) -> Column:
    """``value(rule)`` for the rule that settled a row; NULL without one."""
    return F.coalesce(*[F.when(F.col("rule") == r.name, value(r)) for r in rules], F.lit(None))


def paired_copies(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Settled row copies that were paired, each with its side and the ``GROUP`` that it belongs to.

    All copies on the left of a group are paired with all on its right.  So these rows
    hold every pair, while their number doesn't grow with that of the pairs.
    """
    left = of_rule(rules, lambda r: F.col("feed") == r.left_feed)
    card = of_rule(rules, lambda r: F.when(F.col("feed") == r.left_feed, F.col(r.left_key)).otherwise(F.col(r.right_key)))
    day = of_rule(rules, lambda r: F.col("txn_date") if r.same_date else F.lit(None).cast("date"))
    return rows.where("status = 'matched'").select(
        F.col("closed").alias("run_date"), "rule", card.cast("string").alias("card"), day.cast("date").alias("day"), "amount",
        left.cast("boolean").alias("left"), "feed", "id", "txn_date")


def across(copies: DataFrame, *columns: str) -> DataFrame:
    """Every left row of a group with every right one: its run date, rule and amount, and ``columns`` of both sides."""
    lefts, rights = [copies.where(F.col("left") == F.lit(side == "left")).select(
        *[F.col(c).alias(f"_{side}_{c}") for c in GROUP], *[F.col(c).alias(f"{side}_{c}") for c in columns])
        for side in ("left", "right")]
    # Rules without dates leave the day empty.
    same = [F.col(f"_left_{c}").eqNullSafe(F.col(f"_right_{c}")) if c == "day" else F.col(f"_left_{c}") == F.col(f"_right_{c}")
            for c in GROUP]
    return lefts.join(rights, same).select(
        *[F.col(f"_left_{c}").alias(c) for c in ("run_date", "rule", "amount")], *[f"{side}_{c}" for side in ("left", "right") for c in columns])


def pair_counts(copies: DataFrame) -> DataFrame:
    """Run date, rule, amount and number of pairs of each group, counted without making the pairs."""
    return copies.groupBy(*GROUP).agg((F.count_if("left") * F.count_if(~F.col("left"))).alias("pairs")).select(
        "run_date", "rule", "amount", "pairs")


def reached_items(rows: DataFrame, changed: DataFrame, rules: Sequence[Rule], folder: str) -> DataFrame:
    """The items (feed and id, as ``item``) whose close may differ once the ``changed`` ones enter on other dates.

    A row's fate hangs only on rows that share a card and amount with it, so what a
    change can reach are the rows linked to it in this way, step by step.  All rows of
    an id go together.  Most items have one card and amount; only the others link
    groups, and just those links are followed.  ``folder`` is a new shared folder.
    """
    checkpoint_root(rows.sparkSession)
    ordered, enabled = _in_order(rules)
    placed = rows.withColumn("item", F.struct("feed", "id"))
    uses, _ = _uses(placed, [ordered[n] for n in enabled], ["item"])
    # Should two keys have one number, more items are settled again, with the same result.
    uses = stored(uses.select("item", F.xxhash64("card", "amount").alias("key")), f"{folder}/uses")
    several = uses.groupBy("item").agg(F.min("key").alias("a"), F.max("key").alias("b")).where("a <> b")
    links = uses.join(several.select("item", "a"), "item").select("a", F.col("key").alias("b")).distinct()
    labels = stored(component_labels(links), f"{folder}/labels")
    items = changed.select(F.struct("feed", "id").alias("item")).distinct()
    keys = uses.join(items, "item", "left_semi").select("key").distinct()
    groups = keys.join(labels, F.col("key") == F.col("node")).select("label").distinct()
    linked = labels.join(groups, "label", "left_semi").select(F.col("node").alias("key"))
    found = uses.join(keys.unionByName(linked).distinct(), "key", "left_semi").select("item")
    return stored(found.unionByName(items).distinct(), f"{folder}/reached")


def settle(rows: DataFrame, rules: Sequence[Rule], days: Sequence[dt.date], folder: str) -> tuple[DataFrame, DataFrame]:
    """Close ``days`` for rows made by :func:`entering`: what became of each row, and all pairs.

    ``folder`` is a new shared folder for the steps between.  Further columns of
    ``rows`` are kept.
    """
    if len(days) > MOST_DATES:
        raise ValueError(f"at most {MOST_DATES} dates can be settled together")
    spark = rows.sparkSession
    checkpoint_root(spark)
    extra = [c for c in rows.columns if c not in (*OPEN_ITEMS_SCHEMA.fieldNames(), "entered", "loaded")]
    # A rule that is switched off keeps its place, so the next one doesn't become the first.
    ordered, enabled = _in_order(rules)
    names = F.array(*[F.lit(r.name) for r in ordered])
    rows = rows.withColumn("_date_no", F.datediff("entered", F.lit(days[0])))
    first = ordered[0] if 0 in enabled and "M" not in ordered[0].feeds else None
    rows = _pair_loaded(rows, first) if first else by_size(rows).withColumn("_first", F.lit(False))
    rows = stored(rows.select("*", F.monotonically_increasing_id().alias("_row")), f"{folder}/rows")
    others = rows.where("NOT _first")
    entries = stored(_entries(others, ordered, [n for n in enabled if n or not first], len(days)), f"{folder}/entries")
    left, number = entries, 0
    while True:
        path = f"{folder}/rounds/round={number}"
        _first_steps(left, len(ordered)).write.parquet(path)
        found = spark.read.parquet(path)
        waiting = found.where("NOT pairs").select("_row")
        if waiting.isEmpty():
            break
        left, number = entries.join(waiting, "_row", "left_semi"), number + 1
    pairing = spark.read.parquet(f"{folder}/rounds").where("pairs").select("_row", "at", "left")
    run_date = F.date_add(F.lit(days[0]), F.floor(F.col("at.step") / len(ordered)).cast("int"))
    rule = F.when(F.col("at").isNotNull(), F.element_at(names, F.col("at.key.rule") + 1))

    last = F.lit(days[-1])
    expiry = F.when(F.col("txn_date").eqNullSafe(F.col("entered")), F.date_add("entered", 1)).otherwise(F.col("entered"))
    expired = (F.col("feed") == "B") & (expiry <= last)
    status = (F.when(F.col("card").isNull(), "rejected").when(F.col("at").isNotNull(), "matched")
              .when(expired, "expired").otherwise("open"))
    closed = (F.when(F.col("card").isNull(), F.col("entered")).when(F.col("at").isNotNull(), run_date)
              .when(expired, expiry))
    columns = [*OPEN_ITEMS_SCHEMA.fieldNames(), "entered"]
    fates = others.join(pairing, "_row", "left").select(
        *columns, closed.alias("closed"), status.alias("status"), rule.alias("rule"), last.alias("until"), *extra)

    paired = others.select("_row", "feed", "id", "txn_date").join(pairing, "_row")
    lefts = paired.where("left").select(
        "at", F.col("feed").alias("left_feed"), F.col("id").alias("left_id"), F.col("txn_date").alias("left_date"))
    rights = paired.where("NOT left").select(
        F.col("at").alias("_right_at"), F.col("id").alias("right_id"), F.col("txn_date").alias("right_date"))
    pairs = lefts.join(rights, F.col("at") == F.col("_right_at")).select(
        run_date.alias("run_date"), rule.alias("rule"), "left_feed", "left_id", "left_date", "right_id", "right_date",
        F.col("at.key.amount").alias("amount"))
    if first:
        at_once = rows.where("_first")
        fates = fates.unionByName(at_once.select(
            *columns, F.col("entered").alias("closed"), F.lit("matched").alias("status"), F.lit(first.name).alias("rule"),
            last.alias("until"), *extra))
        pairs = pairs.unionByName(_first_pairs(at_once, first))
    return fates, pairs
