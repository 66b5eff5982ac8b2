"""Match rules and one-rule passes.

A rule pairs a row of one feed with a row of another when a key column of
each is exactly equal (no trimming; NULL never matches; '' is a value of a
primary card but a blank alternate card never matches), the amounts are equal
and not NULL, and, for dated rules, the transaction dates are equal.  Matching
is many-to-many: every qualifying pair of row copies is a pair.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.key_sketch import sift, sketch_keys
from ledgerloom.schemas import ALTERNATE_CARD_COLUMNS, CONFORMED_COLUMNS
from ledgerloom.sources.feeds import with_alternates
from ledgerloom.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """One match rule: ``left_feed.left_key`` = ``right_feed.right_key`` and equal amounts."""

    name: str
    left_feed: str = "A"
    left_key: str = "card"
    right_feed: str = "B"
    right_key: str = "card"
    same_date: bool = True
    enabled: bool = True
    order: int = 0

    def key_for(self, feed: str) -> str:
        if feed == self.left_feed:
            return self.left_key
        if feed == self.right_feed:
            return self.right_key
        raise KeyError(f"rule {self.name} does not involve feed {feed}")

    @property
    def feeds(self) -> frozenset[str]:
        return frozenset({self.left_feed, self.right_feed})

    def disabled(self) -> Rule:
        return replace(self, enabled=False)


def load_rules(spark: SparkSession, tables_dir: str) -> list[Rule]:
    """The ordered rules of the ``match_rules`` configuration table (fixed and tiny)."""
    rows = read_table(spark, tables_dir, "match_rules").orderBy("rule_order").collect()
    return [
        Rule(name=r["rule_name"], left_feed=r["left_feed"], left_key=r["left_key"],
             right_feed=r["right_feed"], right_key=r["right_key"],
             same_date=bool(r["same_date"]), enabled=bool(r["enabled"]), order=int(r["rule_order"]))
        for r in rows
    ]


def rules_between(rules: Iterable[Rule], feeds: set[str]) -> list[Rule]:
    """Rules pairing exactly the given two feeds, in rule order."""
    return sorted((r for r in rules if r.feeds == frozenset(feeds)), key=lambda r: r.order)


def without(rules: Iterable[Rule], names: Iterable[str]) -> list[Rule]:
    """The rules with the named ones switched off (they pair and remove nothing)."""
    off = set(names)
    return [r.disabled() if r.name in off else r for r in rules]


# --------------------------------------------------------------------------
# keys


def usable_key(column: str) -> Column:
    """A key value that may match: not NULL, and not '' for an alternate card."""
    col = F.col(column)
    cond = col.isNotNull()
    if column in ALTERNATE_CARD_COLUMNS:
        cond = cond & (col != F.lit(""))
    return cond


# --------------------------------------------------------------------------
# passes


@dataclass
class PassResult:
    """Pairs of a pass plus both sides' rows left open."""

    pairs: DataFrame
    open_left: DataFrame
    open_right: DataFrame
    rejected: DataFrame | None = None  # rows without a card and their feed, where the pass splits them off


def apply_rule(left: DataFrame, right: DataFrame, rule: Rule) -> PassResult:
    """One rule alone on two frames; pairs are (txn_date, <left>_id, <right>_id).

    Rows whose key is missing from a sketch of the other side's keys stay where they
    are: they can't pair, so they are open without being shuffled.  The others are
    joined once for the pairs, and stay open where no distinct key of the other side
    fits, so neither open side multiplies rows.
    """
    sides = [with_alternates(df).select(*CONFORMED_COLUMNS) for df in (left, right)]
    feeds = (rule.left_feed, rule.right_feed)
    names = [[rule.key_for(feed), "amount", *(["txn_date"] if rule.same_date else [])] for feed in feeds]
    keys = [[F.col(n) for n in side] for side in names]

    def usable(side: int) -> Column:
        whole = usable_key(names[side][0]) & F.col("amount").isNotNull()
        return whole & F.col("txn_date").isNotNull() if rule.same_date else whole

    sketches = [sketch_keys(sides[n].where(usable(n)), keys[n]) for n in (0, 1)]
    sifted = [sift(sides[n], keys[n], sketches[1 - n]) for n in (0, 1)]

    def candidates(side: int, prefix: str) -> DataFrame:
        return sifted[side][0].where(usable(side)).select(
            *[F.col(n).alias(f"{prefix}{i}") for i, n in enumerate(names[side])],
            F.col("txn_date").alias(f"{prefix}date"), F.col("id").alias(f"{prefix}id"))

    same = reduce(Column.__and__, [F.col(f"_l{i}") == F.col(f"_r{i}") for i in range(len(names[0]))])
    pairs = candidates(0, "_l").join(candidates(1, "_r"), same).select(
        F.col("_ldate" if feeds[0] == "B" else "_rdate").alias("txn_date"),
        F.col("_lid").alias(f"{feeds[0].lower()}_id"), F.col("_rid").alias(f"{feeds[1].lower()}_id"))

    def unpaired(side: int) -> DataFrame:
        possible, alone = sifted[side]
        other = candidates(1 - side, "_r").drop("_rdate", "_rid").distinct()
        fits = reduce(Column.__and__, [k == F.col(f"_r{i}") for i, k in enumerate(keys[side])])
        return possible.join(other, fits & usable(side), "left_anti").unionByName(alone)

    return PassResult(pairs, unpaired(0), unpaired(1))


def first_pass(left: DataFrame, right: DataFrame, rule: Rule) -> PassResult:
    """The rule that starts a close: rows without a card are rejected, the others paired or left open."""
    frames = [with_alternates(df) for df in (left, right)]
    rejected = [df.where("card IS NULL").select(F.lit(feed).alias("feed"), "*")
                for df, feed in zip(frames, (rule.left_feed, rule.right_feed), strict=True)]
    result = apply_rule(*[df.where("card IS NOT NULL") for df in frames], rule)
    return replace(result, rejected=rejected[0].unionByName(rejected[1]))


@dataclass
class AltKeyPass:
    """An alternate-card pass split the way a ledger stores it."""

    pairs: DataFrame
    open_a: DataFrame
    open_b: DataFrame
    parked: DataFrame


def alt_key_pass(a: DataFrame, b: DataFrame, rule: Rule) -> AltKeyPass:
    """Pass on an alternate card of one side, parking rows whose alternate is blank.

    Rows of the alternate-card side with a NULL or '' alternate are parked:
    they take no part and come back unchanged with that side's open rows.
    Usable rows are joined; rows without a partner stay open only when their
    primary card is present (a NULL primary card has no place in a ledger).
    """
    alt_feed = next(f for f in (rule.left_feed, rule.right_feed)
                    if rule.key_for(f) in ALTERNATE_CARD_COLUMNS)
    frames = {"A": a, "B": b}
    alt_col = rule.key_for(alt_feed)
    blank = F.col(alt_col).isNull() | (F.col(alt_col) == F.lit(""))
    parked = frames[alt_feed].filter(blank)
    frames[alt_feed] = frames[alt_feed].filter(~blank)
    result = apply_rule(frames[rule.left_feed], frames[rule.right_feed], rule)
    opened = {rule.left_feed: result.open_left, rule.right_feed: result.open_right}
    present = {f: df.filter(F.col("card").isNotNull()) for f, df in opened.items()}
    present[alt_feed] = parked.unionByName(present[alt_feed])
    return AltKeyPass(result.pairs, present["A"], present["B"], parked)
