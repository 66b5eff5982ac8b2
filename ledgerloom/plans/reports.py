"""Reports over feeds and close results.

Every report is one or two grouped aggregates: the map-side partial
aggregate bounds what a hot group (the corporate card, a busy date) costs,
and nothing is collected to the driver.  Top-k reports use ``orderBy`` +
``limit`` (a per-partition top-k merged once), which is the feature, not a
cap on the work: every input row is aggregated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.operators.settling import GROUP, across, pair_counts
from ledgerloom.schemas import CONFORMED_COLUMNS, LOAD_TIME_COLUMN, TOTAL_TYPE
from ledgerloom.sources.feeds import ColumnMapping, DateLike, as_date

def zero_total():
    """0.00 as a total (DECIMAL(28,2))."""
    return F.lit(0).cast(TOTAL_TYPE)


def _total(col: str = "amount"):
    return F.sum(col).cast(TOTAL_TYPE)


def date_grid(spark: SparkSession, start: DateLike, end: DateLike, column: str = "run_date") -> DataFrame:
    """One row per date of a span, generated by Spark (no driver-side list)."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(as_date(start)), F.lit(as_date(end)))).alias(column))


def label_grid(base: DataFrame, column: str, labels: Sequence[str]) -> DataFrame:
    """Every row of ``base`` once per label (labels are a short fixed list)."""
    return base.select("*", F.explode(F.array(*[F.lit(x) for x in labels])).alias(column))


# --------------------------------------------------------------------------
# over closing open items


def backlog_aging(open_items: DataFrame, as_of: DateLike) -> DataFrame:
    """Rows and amount per feed and age bucket (days from txn_date to ``as_of``)."""
    age = F.datediff(F.lit(as_date(as_of)), F.col("txn_date"))
    bucket = (F.when(age <= 1, "0-1").when(age <= 7, "2-7").when(age <= 30, "8-30").otherwise("31+"))
    return (open_items.filter(F.col("txn_date").isNotNull())
            .groupBy("feed", bucket.alias("age_bucket"))
            .agg(F.count(F.lit(1)).alias("rows"), _total().alias("amount_total")))


def unmatched_amount_by_date(open_items: DataFrame) -> DataFrame:
    """Rows and amount per feed and transaction date (NULL date is its own group)."""
    return open_items.groupBy("feed", "txn_date").agg(
        F.count(F.lit(1)).alias("rows"), _total().alias("amount_total"))


def top_open_cards(open_items: DataFrame, n: int = 20) -> DataFrame:
    """The n cards with the largest open amount; ties by card (byte order)."""
    per_card = (open_items.filter(F.col("card").isNotNull() & F.col("amount").isNotNull())
                .groupBy("card").agg(_total().alias("amount_total"), F.count(F.lit(1)).alias("rows")))
    top = per_card.orderBy(F.desc("amount_total"), F.asc("card")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("amount_total"), F.asc("card")))
    return top.select(rank.cast("int").alias("rank"), "card", "amount_total", "rows")


def approx_amount_quantiles(open_items: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90, p99 of amount per feed (rank error about 1/accuracy)."""
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (open_items.filter(F.col("amount").isNotNull()).groupBy("feed").agg(q.alias("q"))
            .select("feed", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def audit_sample(open_items: DataFrame, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """A reproducible sample of open items within every (feed, txn_date).

    Each row is kept when a hash of the seed and its values falls below the
    fraction: the same inputs always give the same sample, whatever the
    partitioning, and every stratum is sampled at the same rate with no
    per-group state.  Identical row copies are kept or dropped together.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in ["feed", *CONFORMED_COLUMNS]])
    u = (F.abs(h % F.lit(1 << 30))).cast("double") / float(1 << 30)
    return (open_items.withColumn("sample_key", u).filter(F.col("sample_key") < fraction)
            .select("feed", *CONFORMED_COLUMNS, "sample_key"))


def open_items_by_channel(open_b: DataFrame, raw_b: DataFrame, id_column: str = "idconsecutivo",
                          channel_column: str = "canal") -> DataFrame:
    """Open B rows and amount per channel; one channel per id, from any of its copies."""
    channel = raw_b.groupBy(F.col(id_column).alias("id")).agg(F.max(channel_column).alias("canal"))
    return (open_b.join(channel, "id", "left").groupBy("canal")
            .agg(F.count(F.lit(1)).alias("rows"), _total().alias("amount_total")))


# --------------------------------------------------------------------------
# over pairs and exceptions


def match_rate_by_rule(paired: DataFrame, rule_names: Sequence[str]) -> DataFrame:
    """Pairs and distinct left / right ids per rule, every rule listed (zeros kept)."""
    made = pair_counts(paired).groupBy("rule").agg(F.sum("pairs").alias("pairs"))
    ids = paired.select("rule", "left", "id").distinct().groupBy("rule").agg(
        F.count_if("left").alias("left_ids"), F.count_if(~F.col("left")).alias("right_ids"))
    stats = made.join(ids, "rule")
    names = paired.sparkSession.createDataFrame([(n,) for n in rule_names], "rule string")
    return names.join(stats, "rule", "left").select(
        "rule", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("pairs", "left_ids", "right_ids")])


def many_to_many_pairs(trace: DataFrame) -> DataFrame:
    """A ids paired more than once on one run date, with their partner counts."""
    return (trace.groupBy("run_date", "a_id")
            .agg(F.count(F.lit(1)).alias("partners"), F.countDistinct("b_id").alias("distinct_b"),
                 F.min("rule").alias("rule"))
            .filter(F.col("partners") > 1))


def expired_by_card(exceptions: DataFrame, n: int = 50) -> DataFrame:
    """Cards whose B rows expired most often (top n, ties by card)."""
    per_card = (exceptions.filter((F.col("reason") == "expired") & F.col("card").isNotNull())
                .groupBy("card").agg(F.count(F.lit(1)).alias("expired"), _total().alias("amount_total")))
    return per_card.orderBy(F.desc("expired"), F.asc("card")).limit(n)


# --------------------------------------------------------------------------
# over feeds


def feed_quality_report(conformed: DataFrame) -> DataFrame:
    """Per feed and txn_date: rows, missing / blank / padded cards, missing amounts, repeats.

    Two aggregates: identical rows collapse first (counted), then each date
    sums them, so ``repeated`` = rows minus distinct rows without a distinct
    count over wide keys.
    """
    copies = conformed.groupBy("feed", *CONFORMED_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    card = F.col("card")
    return copies.groupBy("feed", "txn_date").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum(F.when(card.isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("null_card"),
        F.sum(F.when(card == "", F.col("n")).otherwise(0)).cast("bigint").alias("blank_card"),
        F.sum(F.when(card != F.trim(card), F.col("n")).otherwise(0)).cast("bigint").alias("padded_card"),
        F.sum(F.when(F.col("amount").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("null_amount"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("repeated"),
    )


def duplicate_deliveries(raw: DataFrame, feed: str, id_column: str = "idconsecutivo") -> DataFrame:
    """Ids delivered more than once, with copies and whether all copies agree (NULLs equal)."""
    row = F.struct(*[F.col(f"`{c}`") for c in raw.columns])
    return (raw.groupBy(F.col(id_column).alias("id"))
            .agg(F.count(F.lit(1)).alias("copies"), F.min(row).alias("lo"), F.max(row).alias("hi"))
            .filter(F.col("copies") > 1)
            .select(F.lit(feed).alias("feed"), "id", "copies", (F.col("lo") == F.col("hi")).alias("identical")))


def late_arrivals(raw: DataFrame, feed: str, mapping: ColumnMapping) -> DataFrame:
    """Rows per whole-day lag between transaction date and load time."""
    txn = F.col(f"`{mapping.source_for('txn_date')}`")
    lag = F.datediff(F.to_date(F.col(LOAD_TIME_COLUMN)), txn).cast("int")
    return (raw.filter(txn.isNotNull() & F.col(LOAD_TIME_COLUMN).isNotNull())
            .groupBy(lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(feed).alias("feed"), "lag_days", "rows"))


def control_totals_by_date(conformed: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Count and amount per feed for every date of the span, and A minus B."""
    first, last = as_date(start), as_date(end)
    in_span = conformed.filter(F.col("txn_date").between(F.lit(first), F.lit(last)))

    def rows(feed):
        return F.count(F.when(F.col("feed") == feed, F.lit(1)))

    def amount(feed):
        return F.sum(F.when(F.col("feed") == feed, F.col("amount"))).cast(TOTAL_TYPE)

    totals = in_span.groupBy("txn_date").agg(
        rows("A").alias("a_rows"), rows("B").alias("b_rows"), rows("M").alias("m_rows"),
        amount("A").alias("a_amount"), amount("B").alias("b_amount"), amount("M").alias("m_amount"))
    grid = date_grid(conformed.sparkSession, first, last, "txn_date")
    out = grid.join(totals, "txn_date", "left").select(
        "txn_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("a_rows", "b_rows", "m_rows")],
        *[F.coalesce(F.col(c), zero_total()).alias(c) for c in ("a_amount", "b_amount", "m_amount")])
    return out.withColumn("diff_ab", (F.col("a_amount") - F.col("b_amount")).cast(TOTAL_TYPE))


def hot_key_fanout(a: DataFrame, b: DataFrame, n: int = 100) -> DataFrame:
    """The (card, txn_date, amount) groups that make the most same-key pairs.

    One partially aggregated count per side over the union, so the hot key
    itself is counted, never expanded.
    """
    keys = ["card", "txn_date", "amount"]
    both = (a.select(*keys, F.lit(1).alias("is_a")).unionByName(b.select(*keys, F.lit(0).alias("is_a")))
            .filter(F.col("card").isNotNull() & F.col("txn_date").isNotNull() & F.col("amount").isNotNull()))
    counts = both.groupBy(*keys).agg(F.sum("is_a").cast("bigint").alias("a_rows"),
                                      F.sum(1 - F.col("is_a")).cast("bigint").alias("b_rows"))
    return (counts.filter((F.col("a_rows") > 0) & (F.col("b_rows") > 0))
            .withColumn("pairs", F.col("a_rows") * F.col("b_rows"))
            .orderBy(F.desc("pairs"), *[F.asc(k) for k in keys]).limit(n))


def approx_distinct_cards(conformed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-NULL cards per feed and non-NULL date (HyperLogLog++)."""
    return (conformed.filter(F.col("txn_date").isNotNull())
            .groupBy("feed", "txn_date").agg(F.approx_count_distinct("card", rsd).cast("bigint").alias("cards")))


def card_sketches(conformed: DataFrame) -> DataFrame:
    """A mergeable sketch of the distinct cards of each feed and date, small however many rows there are."""
    # The mark in front lets an empty card count, too.
    return conformed.where("txn_date IS NOT NULL AND card IS NOT NULL").groupBy("feed", "txn_date").agg(
        F.hll_sketch_agg(F.concat(F.lit("="), "card"), F.lit(14)).alias("cards"))


def distinct_cards(sketches: DataFrame, *keys: str | Column) -> DataFrame:
    """Distinct cards per group of ``keys``, merged from daily sketches without reading the feeds."""
    return sketches.groupBy(*keys).agg(F.hll_sketch_estimate(F.hll_union_agg("cards")).alias("cards"))


def card_edges(frames: Sequence[DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Nodes (every usable card value) and edges (card to reissued / covering card) of the frames."""
    def usable(c):
        return F.col(c).isNotNull() & (F.col(c) != "")

    nodes = None
    edges = None
    for df in frames:
        for col in ("card", "reissued_card", "parent_card"):
            part = df.filter(usable(col)).select(F.col(col).alias("node"))
            nodes = part if nodes is None else nodes.unionByName(part)
        for col in ("reissued_card", "parent_card"):
            part = df.filter(usable("card") & usable(col)).select(F.col("card").alias("src"), F.col(col).alias("dst"))
            edges = part if edges is None else edges.unionByName(part)
    return nodes.distinct(), edges.distinct()


# --------------------------------------------------------------------------
# over the rows and pairs of closes


def paired_amounts(paired: DataFrame, rows: DataFrame, grid: DataFrame, movement_rules: Sequence[str]) -> DataFrame:
    """Pairs and paired amounts per run date and rule; each paired row copy counts once for its side.

    ``grid`` holds the run_date and rule of every result row.
    """
    made = pair_counts(paired).groupBy("run_date", "rule").agg(
        F.sum(F.col("amount") * F.col("pairs").cast("decimal(18,0)")).cast(TOTAL_TYPE).alias("pair_amount"), F.sum("pairs").alias("pairs"))
    left = (F.col("feed") == "A") | ((F.col("feed") == "B") & F.col("rule").isin(list(movement_rules)))
    sides = rows.where("status = 'matched'").groupBy(F.col("closed").alias("run_date"), "rule").agg(
        F.sum(F.when(left, F.col("amount"))).cast(TOTAL_TYPE).alias("left_amount"),
        F.sum(F.when(~left, F.col("amount"))).cast(TOTAL_TYPE).alias("right_amount"))
    keys = ["run_date", "rule"]
    return grid.join(made, keys, "left").join(sides, keys, "left").select(
        *keys, F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"),
        *[F.coalesce(c, zero_total()).alias(c) for c in ("pair_amount", "left_amount", "right_amount")])


def age_at_match(paired: DataFrame) -> DataFrame:
    """Pairs per rule and days from either row's transaction date to the close that paired them."""
    dates = paired.groupBy(*GROUP, "left", "txn_date").agg(F.count("*").alias("copies"))
    return across(dates, "txn_date", "copies").groupBy(
        "rule", F.datediff("run_date", "left_txn_date").alias("left_days"), F.datediff("run_date", "right_txn_date").alias("right_days")
    ).agg(F.sum(F.col("left_copies") * F.col("right_copies")).alias("pairs"))


def near_misses(a: DataFrame, b: DataFrame, days: int = 3, amount: int = 1) -> DataFrame:
    """Rows of A and B whose cards agree without outer blanks, and whose dates and amounts differ slightly.

    Dates and amounts are cut into steps as wide as the tolerance, so that likely
    partners lie in the same or a neighbouring step and meet in an equi-join.
    """
    def steps(rows: DataFrame, side: str) -> DataFrame:
        found = rows.select(
            F.trim("card").alias(f"{side}_key"), F.col("card").alias(f"{side}_card"), F.col("id").alias(f"{side}_id"),
            F.col("txn_date").alias(f"{side}_date"), F.col("amount").alias(f"{side}_amount"),
            F.floor(F.datediff("txn_date", F.lit("1970-01-01").cast("date")) / days).cast("long").alias(f"{side}_when"),
            F.floor(F.col("amount") / amount).cast("long").alias(f"{side}_much"))
        return found.where(f"{side}_key <> '' AND {side}_date IS NOT NULL AND {side}_amount IS NOT NULL").distinct()

    around = steps(a, "a")
    for column in ("a_when", "a_much"):
        around = around.withColumn(column, F.explode(F.sequence(F.col(column) - 1, F.col(column) + 1)))
    joined = around.join(steps(b, "b"), (F.col("a_key") == F.col("b_key")) & (F.col("a_when") == F.col("b_when"))
                         & (F.col("a_much") == F.col("b_much")))
    return joined.select(
        "a_id", "b_id", F.datediff("b_date", "a_date").alias("day_diff"),
        (F.col("b_amount") - F.col("a_amount")).cast("decimal(18,2)").alias("amount_diff"),
        (F.col("a_card") == F.col("b_card")).alias("same_card"),
    ).where((F.abs("day_diff") <= days) & (F.abs("amount_diff") <= amount)).distinct()


def alike(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Items in groups of equal ones: each id with the smallest id of its group, and the rows of those smallest ids.

    Items are equal if their rows agree in card, date and amount.
    """
    items = rows.groupBy("id").agg(F.sort_array(F.collect_set(F.struct("card", "txn_date", "amount"))).alias("kinds"))
    items = items.withColumn("group", F.min("id").over(Window.partitionBy("kinds")))
    return items.select("group", "id"), items.where("id = group").select("id", F.explode("kinds").alias("kind")).select("id", "kind.*")


def near_misses_of_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """The near misses of all items, found between groups of equal ones and only then written out for each pair of items."""
    (a_items, a_rows), (b_items, b_rows) = alike(a), alike(b)
    near = near_misses(a_rows, b_rows).withColumnsRenamed({"a_id": "a", "b_id": "b"})
    return (near.join(a_items.select(F.col("group").alias("a"), F.col("id").alias("a_id")), "a")
            .join(b_items.select(F.col("group").alias("b"), F.col("id").alias("b_id")), "b")
            .select("a_id", "b_id", "day_diff", "amount_diff", "same_card"))


def rollforward(movements: DataFrame, totals: DataFrame, grid: DataFrame) -> DataFrame:
    """Rows and amount per run date, feed and movement; ``grid`` holds every combination.

    ``movements`` has one row for each item, ``totals`` has rows and amounts already summed up.
    """
    keys = ["run_date", "feed", "movement"]
    sums = movements.groupBy(*keys).agg(F.count("*").alias("rows"), _total().alias("amount")).unionByName(totals)
    return grid.join(sums, keys, "left").select(
        *keys, F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), F.coalesce("amount", zero_total()).alias("amount"))
