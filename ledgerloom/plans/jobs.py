"""Runnable jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds one parquet file per source table (``feed_a.parquet`` and
so on).  Business dates are keyword parameters; their defaults are the span
the ledger tables cover (closes run from 2026-03-02 through 2026-04-01).

Jobs over the whole span share one close store per application, kept under
``spark.checkpoint.dir``: the first job closes the dates, later ones only read
the results.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import audit, joins, matching, transforms
from ledgerloom.operators.settling import MOST_DATES, entering, pair_counts, settle
from ledgerloom.plans import late, named_tables, reports
from ledgerloom.plans.close import CloseStore, Ledger, ab_pairs, close_span, daily_close, date_span
from ledgerloom.schemas import CONFORMED_COLUMNS, MOVEMENT_COLUMNS, OPEN_ITEMS_SCHEMA
from ledgerloom.functions.components import component_labels
from ledgerloom.session import Scratch, work_folder
from ledgerloom.sinks.tables import Database, Output, route_outputs
from ledgerloom.sources import tables as source_tables
from ledgerloom.sources.feeds import as_date, union_feeds
from ledgerloom.sources.views import StageViews

SPAN_START = dt.date(2026, 3, 2)
SPAN_END = dt.date(2026, 4, 1)
RUN_DATE = dt.date(2026, 3, 10)
RECON_KEYS = [("card", "card"), ("txn_date", "txn_date"), ("amount", "amount")]


def _ledger(spark: SparkSession, tables_dir: str) -> Ledger:
    return Ledger.open(spark, tables_dir)


def _rule(ledger: Ledger, name: str) -> matching.Rule:
    for rule in ledger.rules:
        if rule.name == name:
            return rule
    raise KeyError(f"no match rule named {name}")


def _ab_rules(ledger: Ledger) -> list[matching.Rule]:
    return matching.rules_between(ledger.rules, {"A", "B"})


def _new_database(spark: SparkSession, label: str) -> Database:
    """A database of its own for one run of a job, in the shared work folder."""
    folder = work_folder(spark, label)
    return Database(spark, folder.rsplit("/", 1)[1].replace("-", "_"), folder)


# --------------------------------------------------------------------------
# conforming and scans


def conform_feed_a(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """Feed A rows of one transaction date in the conformed six-column layout."""
    return _ledger(spark, tables_dir).loaded(run_date)["A"]


def conform_feed_b(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """Feed B rows of one transaction date in the conformed six-column layout."""
    return _ledger(spark, tables_dir).loaded(run_date)["B"]


def conform_feed_m(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """Movement rows of one date with a usable card (neither NULL nor ''), four columns."""
    return _ledger(spark, tables_dir).loaded(run_date)["M"]


def conform_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed B row through the column map: renamed, ordered, other columns dropped."""
    ledger = _ledger(spark, tables_dir)
    return transforms.conform_columns(ledger.raw["B"], ledger.maps["B"])


def scan_table(spark: SparkSession, tables_dir: str, name: str = "FEED_B") -> DataFrame:
    """All rows and columns of a source table, looked up by name in any letter case."""
    source_tables.register_tables(spark, tables_dir, ["feed_a", "feed_b", "feed_m"])
    return source_tables.scan_table(spark, name)


def scan_relation(spark: SparkSession, tables_dir: str, threshold: str = "1000.00") -> DataFrame:
    """An aliased subquery as a source: feed A rows whose amount exceeds a threshold."""
    source_tables.register_tables(spark, tables_dir, ["feed_a"])
    return source_tables.scan_relation(
        spark, f"(SELECT * FROM feed_a WHERE valorok > CAST({threshold} AS DECIMAL(18,2))) AS big_amounts")


def stage_view(spark: SparkSession, tables_dir: str, name: str = "staged_b") -> DataFrame:
    """Conformed B kept as a named, cached view until the next stage begins."""
    return StageViews.begin(spark).register(name, _ledger(spark, tables_dir).feed("B")).select(*CONFORMED_COLUMNS)


# --------------------------------------------------------------------------
# filters and layouts


def filter_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed A rows passing an ordered list of predicates (NULL fails a predicate)."""
    return transforms.filter_chain(_ledger(spark, tables_dir).feed("A"), [
        "amount > CAST(100.00 AS DECIMAL(18,2))",
        "card <> ''",
        "txn_date BETWEEN DATE'2026-03-05' AND DATE'2026-03-11'",
    ])


def filter_run_date(spark: SparkSession, tables_dir: str, run_date=dt.date(2026, 3, 15)) -> DataFrame:
    """Conformed A rows of the run date."""
    return transforms.filter_run_date(_ledger(spark, tables_dir).feed("A"), run_date)


def split_blank_key(spark: SparkSession, tables_dir: str, column: str = "parent_card") -> DataFrame:
    """Every conformed B row tagged 'blank' (NULL or '') or 'usable' by an alternate card."""
    return transforms.tag_blank_key(_ledger(spark, tables_dir).feed("B"), column)


def prefix_columns(spark: SparkSession, tables_dir: str, prefix: str = "m_") -> DataFrame:
    """Conformed M with every column renamed to prefix plus name."""
    return transforms.prefix_columns(_ledger(spark, tables_dir).feed("M"), prefix)


def unprefix_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Side A of the full outer reconciliation join, back in its own layout."""
    return transforms.unprefix_side(join_full_outer(spark, tables_dir), "a_", CONFORMED_COLUMNS)


def union_mapped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed A, B and M in one layout with the feed letter; M has NULL alternates."""
    ledger = _ledger(spark, tables_dir)
    columns = ["feed", *CONFORMED_COLUMNS]
    sources = []
    for feed in ("A", "B", "M"):
        df = ledger.feed(feed).withColumn("feed", F.lit(feed))
        mapping = {c: (c if c in df.columns else None) for c in columns}
        sources.append((df, mapping))
    out = transforms.union_mapped(sources, columns)
    return out.select(*[F.col(f.name).cast(f.dataType) for f in OPEN_ITEMS_SCHEMA.fields])


def tag_stage(spark: SparkSession, tables_dir: str, run_date=RUN_DATE, stage: str = "TFV_INICIAL") -> DataFrame:
    """Conformed B rows of the run date with the stage name on every row."""
    return transforms.tag_stage(_ledger(spark, tables_dir).loaded(run_date)["B"], stage)


# --------------------------------------------------------------------------
# joins


def _day_ab(spark: SparkSession, tables_dir: str, run_date) -> tuple[DataFrame, DataFrame]:
    loaded = _ledger(spark, tables_dir).loaded(run_date)
    return loaded["A"], loaded["B"]


def join_full_outer(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """Full outer join of the day's A and B on card, date and amount, prefixed a_ / b_."""
    a, b = _day_ab(spark, tables_dir, run_date)
    return joins.prefixed_join(a, b, RECON_KEYS, "full")


def join_inner(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """Inner join of the day's A and B on card, date and amount, prefixed a_ / b_."""
    a, b = _day_ab(spark, tables_dir, run_date)
    return joins.prefixed_join(a, b, RECON_KEYS, "inner")


def join_left(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """Left outer join of the day's A with B on card, date and amount."""
    a, b = _day_ab(spark, tables_dir, run_date)
    return joins.prefixed_join(a, b, RECON_KEYS, "left")


def join_right(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """Right outer join of the day's A with B on card, date and amount."""
    a, b = _day_ab(spark, tables_dir, run_date)
    return joins.prefixed_join(a, b, RECON_KEYS, "right")


def recon_matched(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """Every pair of the day's A and B rows agreeing on card, date and amount."""
    a, b = _day_ab(spark, tables_dir, run_date)
    return joins.recon_split(a, b, RECON_KEYS).matched


def recon_left_only(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """The day's A rows without a B partner on card, date and amount."""
    a, b = _day_ab(spark, tables_dir, run_date)
    return joins.recon_split(a, b, RECON_KEYS).left_only


def recon_right_only(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """The day's B rows without an A partner on card, date and amount."""
    a, b = _day_ab(spark, tables_dir, run_date)
    return joins.recon_split(a, b, RECON_KEYS).right_only


def match_pairs(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """Matched A-B rows of the day reduced to (txn_date, a_id, b_id)."""
    return transforms.match_pairs(recon_matched(spark, tables_dir, run_date))


def _alt_pass(spark: SparkSession, tables_dir: str, rule_name: str) -> matching.AltKeyPass:
    ledger = _ledger(spark, tables_dir)
    return matching.alt_key_pass(ledger.feed("A"), ledger.feed("B"), _rule(ledger, rule_name))


def recon_alt_key(spark: SparkSession, tables_dir: str,
                  rule_name: str = "TFV_TARJETA_REEXPEDIDA_CE") -> DataFrame:
    """Pairs of B's reissued card with A's card, parking B rows with a blank reissued card."""
    return _alt_pass(spark, tables_dir, rule_name).pairs


def restore_parked(spark: SparkSession, tables_dir: str,
                   rule_name: str = "TFV_TARJETA_REEXPEDIDA_CE") -> DataFrame:
    """Open B after the reissued-card pass: parked rows plus usable rows left unpaired."""
    return _alt_pass(spark, tables_dir, rule_name).open_b


# --------------------------------------------------------------------------
# passes


def pass_exact(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """First rule of a close on the run date's A and B: pairs (txn_date, a_id, b_id)."""
    ledger = _ledger(spark, tables_dir)
    loaded = ledger.loaded(run_date)
    return matching.first_pass(loaded["A"], loaded["B"], _ab_rules(ledger)[0]).pairs


def _single_rule(spark: SparkSession, tables_dir: str, rule_name: str) -> DataFrame:
    ledger = _ledger(spark, tables_dir)
    return matching.apply_rule(ledger.feed("A"), ledger.feed("B"), _rule(ledger, rule_name)).pairs


def pass_b_reissued(spark: SparkSession, tables_dir: str) -> DataFrame:
    """B's reissued card equals A's card, same date and amount, over all rows."""
    return _single_rule(spark, tables_dir, "TFV_TARJETA_REEXPEDIDA_CE")


def pass_b_parent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """B's covering card equals A's card, same date and amount, over all rows."""
    return _single_rule(spark, tables_dir, "TFV_TARJETA_AMPARADA")


def pass_a_parent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A's covering card equals B's card, same date and amount, over all rows."""
    return _single_rule(spark, tables_dir, "TFV_TARJETA_AMPARADA_EC")


def pass_undated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A's card equals B's card and amounts match, any dates."""
    return _single_rule(spark, tables_dir, "TV_INICIAL")


def pass_undated_b_reissued(spark: SparkSession, tables_dir: str) -> DataFrame:
    """B's reissued card equals A's card and amounts match, any dates."""
    return _single_rule(spark, tables_dir, "TV_TARJETA_REEXPEDIDA")


def pass_undated_b_parent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """B's covering card equals A's card and amounts match, any dates."""
    return _single_rule(spark, tables_dir, "TV_TARJETA_AMPARADA")


def pass_undated_a_parent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A's covering card equals B's card and amounts match, any dates."""
    return _single_rule(spark, tables_dir, "TV_TARJETA_AMPARADA_EC")


def pass_movements(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """The run date's B rows paired with its usable movement rows: (txn_date, b_id, m_id)."""
    ledger = _ledger(spark, tables_dir)
    loaded = ledger.loaded(run_date)
    rule = matching.rules_between(ledger.rules, {"B", "M"})[0]
    return matching.apply_rule(loaded["B"], loaded["M"], rule).pairs


def recon_cascade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ordered A-B rules over all A and B rows with a card: every pair with its rule."""
    ledger = _ledger(spark, tables_dir)
    rows = entering(ledger.feed("A"), "A", F.lit(SPAN_START), True).unionByName(
        entering(ledger.feed("B"), "B", F.lit(SPAN_START), True))
    _, pairs = settle(rows, _ab_rules(ledger), [SPAN_START], work_folder(spark, "cascade"))
    return ab_pairs(pairs).drop("run_date")


# --------------------------------------------------------------------------
# the daily close and the span


def daily_close_job(spark: SparkSession, tables_dir: str, run_date=SPAN_START) -> DataFrame:
    """Close one date from the stored backlogs and store its results like a ledger does.

    Appends A-B and B-M pairs (each with a trace copy naming its rule),
    replaces the stored open items and appends the day's exceptions, then
    returns one status row per handled row copy: feed, id, txn_date, status,
    rule.
    """
    ledger = _ledger(spark, tables_dir)
    store = _new_database(spark, "daily-close")
    close = daily_close(ledger, run_date)
    run = F.lit(as_date(run_date))
    store.append("ab_match", close.ab_pairs.select(run.alias("run_date"), "txn_date", "a_id", "b_id", "rule"),
                 stage=F.col("rule"))
    store.append("bm_match", close.bm_pairs.select(run.alias("run_date"), "txn_date", "b_id", "m_id", "rule"),
                 stage=F.col("rule"))
    store.replace("open_items", close.open_items)
    store.append("exceptions", close.exceptions.withColumn("run_date", run))
    return close.status()


def span_store(spark: SparkSession, tables_dir: str, start=SPAN_START, end=SPAN_END, root: str | None = None) -> CloseStore:
    """Close the dates of the span that the store at ``root`` lacks.

    A lasting root lets a later session go on with the same ledger.  Without one,
    jobs of an application share a store for as long as the tables stay the same.
    """
    if root is None:
        state = source_tables.tables_state(spark, tables_dir, source_tables.LEDGER_TABLES)
        root = work_folder(spark, "span-close", key=f"{tables_dir}|{as_date(start)}|{as_date(end)}|{state}")
    store = CloseStore(spark, root)
    if as_date(end) not in store.committed_dates():
        close_span(_ledger(spark, tables_dir), start, end, store)
    return store


def _dates_and_feeds(spark: SparkSession, start, end) -> DataFrame:
    return reports.label_grid(reports.date_grid(spark, start, end), "feed", ["A", "B", "M"])


def close_date_range(spark: SparkSession, tables_dir: str, start=SPAN_START, end=SPAN_END,
                     root: str | None = None) -> DataFrame:
    """Close every date of the span in order; 14 counts per date (pairs per rule, open, exceptions).

    With ``root``, a later run goes on at the first date that isn't closed there.
    """
    store = span_store(spark, tables_dir, start, end, root)
    rule_names = [r.name for r in _ledger(spark, tables_dir).rules]
    marks = (pair_counts(store.paired()).select("run_date", F.col("rule").alias("measure"), F.col("pairs").alias("n"))
             .unionByName(store.results("exception").select("run_date", F.col("reason").alias("measure"), F.lit(1).cast("long").alias("n"))))
    counts = marks.groupBy("run_date", "measure").agg(F.sum("n").alias("value")).unionByName(
        store.open_totals(_dates_and_feeds(spark, start, end)).select(
            "run_date", F.concat(F.lit("open_"), F.lower("feed")).alias("measure"), F.col("rows").alias("value")))
    grid = reports.label_grid(reports.date_grid(spark, start, end), "measure",
                              rule_names + ["open_a", "open_b", "open_m", "rejected", "expired"])
    return grid.join(counts, ["run_date", "measure"], "left").select(
        "run_date", "measure", F.coalesce(F.col("value"), F.lit(0)).cast("bigint").alias("value"))


def match_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every A-B pair made over the span with its rule and run date."""
    return span_store(spark, tables_dir).results("ab_pair").select("run_date", "rule", "txn_date", "a_id", "b_id")


def bm_match_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every B-M pair made by the movements rule over the span, with run date."""
    return span_store(spark, tables_dir).results("bm_pair").select("run_date", "txn_date", "b_id", "m_id")


def _closing(spark: SparkSession, tables_dir: str, end=SPAN_END) -> DataFrame:
    return span_store(spark, tables_dir).open_on(as_date(end))


def closing_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open items of A, B and M after the last close of the span."""
    return _closing(spark, tables_dir)


def _exceptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return span_store(spark, tables_dir).results("exception")


def close_exceptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows rejected (NULL card) or expired (B left open past its date) over the span."""
    return _exceptions(spark, tables_dir).select("run_date", "feed", "id", "txn_date", "reason")


def backlog_merge(spark: SparkSession, tables_dir: str, run_date=SPAN_START) -> DataFrame:
    """Store one close's open items as the new backlog (staged replace) and read it back."""
    ledger = _ledger(spark, tables_dir)
    store = _new_database(spark, "backlog-merge")
    store.replace("backlog", ledger.backlog()["A"].withColumn("feed", F.lit("A"))
                  .unionByName(ledger.backlog()["B"].withColumn("feed", F.lit("B")))
                  .select(*OPEN_ITEMS_SCHEMA.fieldNames()))
    stored = store.read("backlog")
    opening = {f: stored.filter(F.col("feed") == f).select(*CONFORMED_COLUMNS) for f in ("A", "B")}
    close = daily_close(ledger, run_date, opening)
    store.replace("backlog", close.open_items)
    return store.read("backlog")


def rerun_same_date(spark: SparkSession, tables_dir: str, run_date=SPAN_START) -> DataFrame:
    """Close one date twice against stored tables, appending pairs and open items each time.

    Appending is not idempotent: the second run pairs the date's rows again
    and its pairs are appended a second time.  Returns the appended pairs with
    the run number.
    """
    ledger = _ledger(spark, tables_dir)
    store = _new_database(spark, "rerun")
    opening = ledger.backlog()
    for run_no in (1, 2):
        close = daily_close(ledger, run_date, opening)
        store.append("ab_match", close.ab_pairs.select(F.lit(run_no).alias("run_no"), F.lit(as_date(run_date))
                                                       .alias("run_date"), "rule", "txn_date", "a_id", "b_id"))
        store.append("open_items", close.open_items.withColumn("run_no", F.lit(run_no)))
        stored = store.read("open_items").filter(F.col("run_no") == run_no)
        opening = {f: stored.filter(F.col("feed") == f).select(*CONFORMED_COLUMNS) for f in ("A", "B")}
    return store.read("ab_match")


# --------------------------------------------------------------------------
# reports over the span


def match_rate_by_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs and distinct ids per rule over the span, every rule listed."""
    store = span_store(spark, tables_dir)
    names = [r.name for r in _ledger(spark, tables_dir).rules]
    return reports.match_rate_by_rule(store.paired(), names)


def backlog_aging(spark: SparkSession, tables_dir: str, as_of=SPAN_END) -> DataFrame:
    """Closing open items per feed and age bucket."""
    return reports.backlog_aging(_closing(spark, tables_dir), as_of)


def unmatched_amount_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closing open rows and amount per feed and transaction date."""
    return reports.unmatched_amount_by_date(_closing(spark, tables_dir))


def top_open_cards(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The cards with the largest closing open amount."""
    return reports.top_open_cards(_closing(spark, tables_dir), n)


def many_to_many_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A rows paired with several B rows in one close."""
    return reports.many_to_many_pairs(match_trace(spark, tables_dir))


def backlog_trend(spark: SparkSession, tables_dir: str, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Open rows and amount per feed after each close of the span."""
    return span_store(spark, tables_dir, start, end).open_totals(_dates_and_feeds(spark, start, end)).select(
        "run_date", "feed", F.col("rows").alias("open_rows"), F.col("amount").alias("open_amount"))


def approx_open_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50 / p90 / p99 of closing open amounts per feed."""
    return reports.approx_amount_quantiles(_closing(spark, tables_dir))


def audit_sample_open_items(spark: SparkSession, tables_dir: str, fraction: float = 0.1,
                            seed: int = 7) -> DataFrame:
    """A reproducible sample of closing open items within each feed and date."""
    return reports.audit_sample(_closing(spark, tables_dir), fraction, seed)


def open_items_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closing open B rows and amount per channel of feed B."""
    closing_b = _closing(spark, tables_dir).filter(F.col("feed") == "B")
    return reports.open_items_by_channel(closing_b, _ledger(spark, tables_dir).raw["B"])


def expired_by_card(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    """Cards whose B rows expired most often over the span."""
    return reports.expired_by_card(_exceptions(spark, tables_dir), n)


def rule_ablation(spark: SparkSession, tables_dir: str, run_date=SPAN_START) -> DataFrame:
    """Pairs per rule of one close with each alternate or undated rule switched off in turn."""
    ledger = _ledger(spark, tables_dir)
    names = [r.name for r in ledger.rules]
    switchable = [r.name for r in _ab_rules(ledger)[1:]]
    results = None
    for off in switchable:
        variant = Ledger(spark, tables_dir, matching.without(ledger.rules, [off]), ledger.maps,
                         ledger.raw, ledger.backlogs)
        close = daily_close(variant, run_date)
        pairs = close.ab_pairs.select("rule").unionByName(close.bm_pairs.select("rule"))
        counts = (spark.createDataFrame([(n,) for n in names], "rule string")
                  .join(pairs.groupBy("rule").agg(F.count(F.lit(1)).alias("pairs")), "rule", "left")
                  .select(F.lit(off).alias("disabled_rule"), "rule",
                          F.coalesce(F.col("pairs"), F.lit(0)).cast("bigint").alias("pairs")))
        counts = Scratch(spark).materialize(counts, "ablation")
        results = counts if results is None else results.unionByName(counts)
    return results


# --------------------------------------------------------------------------
# audits of the span


def close_status_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every close of the span did with each row copy it handled."""
    return span_store(spark, tables_dir).statuses()


def paired_amount_by_rule(spark: SparkSession, tables_dir: str, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Pairs and paired amounts per run date and rule."""
    store, rules = span_store(spark, tables_dir, start, end), _ledger(spark, tables_dir).rules
    grid = reports.label_grid(reports.date_grid(spark, start, end), "rule", [r.name for r in rules])
    return reports.paired_amounts(store.paired(), store.rows(), grid, [r.name for r in rules if "M" in r.feeds])


def open_item_age_at_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long rows had waited when a close paired them, per rule."""
    return reports.age_at_match(span_store(spark, tables_dir).paired())


def unpaired_items(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The A and the B rows that no rule paired over the span: still open, or expired."""
    left = _closing(spark, tables_dir)
    expired = _exceptions(spark, tables_dir).where("reason = 'expired'").select(*left.columns)
    return left.where("feed = 'A'"), left.where("feed = 'B'").unionByName(expired)


def near_miss_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likely counterparts of A and B rows that no rule paired, for those who clear exceptions."""
    return reports.near_misses_of_all(*unpaired_items(spark, tables_dir))


def ledger_rollforward(spark: SparkSession, tables_dir: str, start=SPAN_START, end=SPAN_END,
                       root: str | None = None) -> DataFrame:
    """Opening, loaded, matched, rejected, expired and closing items per run date and feed.

    Loaded items are counted in the feeds and the others in the stored ledger, so
    that an error on either side shows as a difference.  With ``root``, a later
    session goes on with the same ledger.
    """
    ledger, store = _ledger(spark, tables_dir), span_store(spark, tables_dir, start, end, root)
    found = store.open_on(store.last_before(as_date(start))).where("feed <> 'M'").select(F.lit(as_date(start)).alias("run_date"), "feed", "amount")
    moves = (found.withColumn("movement", F.lit("opening"))
             .unionByName(ledger.arrivals(as_date(start), as_date(end)).select(
                 F.col("entered").alias("run_date"), "feed", F.lit("loaded").alias("movement"), "amount"))
             .unionByName(store.rows().where("closed IS NOT NULL").select(
                 F.col("closed").alias("run_date"), "feed", F.col("status").alias("movement"), "amount")))
    closing = store.open_totals(_dates_and_feeds(spark, start, end))
    opening = closing.where((F.col("feed") != "M") & (F.col("run_date") < F.lit(as_date(end)))).withColumn(
        "run_date", F.date_add("run_date", 1))
    totals = opening.withColumn("movement", F.lit("opening")).unionByName(closing.withColumn("movement", F.lit("closing")))
    grid = reports.label_grid(_dates_and_feeds(spark, start, end), "movement",
                              ["opening", "loaded", "matched", "rejected", "expired", "closing"])
    return reports.rollforward(moves, totals, grid)


def ledger_tables(spark: SparkSession, tables_dir: str, start=SPAN_START, end=SPAN_END, database: str | None = None,
                  dates_at_once: int = MOST_DATES) -> DataFrame:
    """Close the span against named tables and return what each of them holds afterwards.

    ``database`` names an existing ledger to go on with; without it the tables are new.
    """
    found = Database(spark, database) if database else _new_database(spark, "ledger-tables")
    named_tables.close_into_tables(found, _ledger(spark, tables_dir), start, end, dates_at_once)
    return named_tables.contents(found)


def late_row_outcomes(spark: SparkSession, tables_dir: str, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """What became of rows that were loaded after their date had been closed."""
    return late.late_row_outcomes(_ledger(spark, tables_dir), date_span(start, end), work_folder(spark, "late-rows"))


def restate_late_closes(spark: SparkSession, tables_dir: str, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Pairs that change when the span is closed again with all late rows on their own dates."""
    return late.restate(_ledger(spark, tables_dir), date_span(start, end), CloseStore(spark, work_folder(spark, "restated")))


# --------------------------------------------------------------------------
# reports over feeds


def _conformed_all(ledger: Ledger) -> DataFrame:
    return union_feeds({f: ledger.feed(f) for f in ("A", "B", "M")})


def feed_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and date: rows, missing / blank / padded cards, missing amounts, repeated rows."""
    return reports.feed_quality_report(_conformed_all(_ledger(spark, tables_dir)))


def duplicate_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids delivered more than once per raw feed, and whether their copies agree."""
    ledger = _ledger(spark, tables_dir)
    parts = [reports.duplicate_deliveries(ledger.raw[f], f) for f in ("A", "B", "M")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per feed and whole days between transaction date and load time."""
    ledger = _ledger(spark, tables_dir)
    parts = [reports.late_arrivals(ledger.raw[f], f, ledger.maps[f]) for f in ("A", "B", "M")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def control_totals_by_date(spark: SparkSession, tables_dir: str, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Daily count and amount per feed over the span, and A minus B."""
    return reports.control_totals_by_date(_conformed_all(_ledger(spark, tables_dir)), start, end)


def hot_key_fanout(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The first rule's key groups with the most A x B pairs."""
    ledger = _ledger(spark, tables_dir)
    return reports.hot_key_fanout(ledger.feed("A"), ledger.feed("B"), n)


def approx_distinct_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct cards per feed and date."""
    return reports.approx_distinct_cards(_conformed_all(_ledger(spark, tables_dir)))


def weekly_active_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct cards per feed and week, from daily sketches kept in a table.

    A day's sketch is made once; weeks, months and any other span are merged from them.
    """
    database = _new_database(spark, "card-sketches")
    database.append("card_sketches", reports.card_sketches(_conformed_all(_ledger(spark, tables_dir))))
    return reports.distinct_cards(database.read("card_sketches"), "feed",
                                  F.date_trunc("week", "txn_date").cast("date").alias("week"))


def card_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every card with its family: the smallest card linked to it by reissue or covering relations."""
    ledger = _ledger(spark, tables_dir)
    frames = [ledger.feed("A"), ledger.feed("B"), ledger.backlogs["A"], ledger.backlogs["B"]]
    nodes, edges = reports.card_edges(frames)
    alone = nodes.select(F.col("node").alias("a"), F.col("node").alias("b"))
    labels = component_labels(edges.select(F.col("src").alias("a"), F.col("dst").alias("b")).unionByName(alone))
    return labels.select(F.col("node").alias("card"), F.col("label").alias("family"))


# --------------------------------------------------------------------------
# sinks


def create_empty_like(spark: SparkSession, tables_dir: str, name: str = "open_a_store") -> DataFrame:
    """Create an empty table with conformed A's schema and read it back."""
    store = _new_database(spark, "create-empty")
    return store.create_empty_like(name, _ledger(spark, tables_dir).feed("A"))


def write_replace(spark: SparkSession, tables_dir: str, first=dt.date(2026, 3, 5),
                  second=dt.date(2026, 3, 6)) -> DataFrame:
    """Write one date's A rows to a table, replace them with another date's, read back."""
    ledger = _ledger(spark, tables_dir)
    store = _new_database(spark, "write-replace")
    store.replace("replaced_a", ledger.loaded(first)["A"])
    store.replace("replaced_a", ledger.loaded(second)["A"])
    return store.read("replaced_a")


def write_replace_staged(spark: SparkSession, tables_dir: str, keep_from=dt.date(2026, 2, 15)) -> DataFrame:
    """Replace a stored table with a filter of its own rows (new rows written before the swap)."""
    store = _new_database(spark, "replace-staged")
    store.replace("open_a", _ledger(spark, tables_dir).backlogs["A"])
    store.replace("open_a", store.read("open_a").filter(F.col("txn_date") >= F.lit(keep_from)))
    return store.read("open_a")


def write_append(spark: SparkSession, tables_dir: str, first=dt.date(2026, 3, 5),
                 second=dt.date(2026, 3, 6)) -> DataFrame:
    """Append one date's M rows twice and another's once to a new table, read back."""
    ledger = _ledger(spark, tables_dir)
    store = _new_database(spark, "write-append")

    def day(d: dt.date) -> DataFrame:
        return ledger.feed("M").filter(F.col("txn_date") == F.lit(d)).select(*MOVEMENT_COLUMNS)

    store.append("appended_m", day(first))
    store.append("appended_m", day(first))
    store.append("appended_m", day(second))
    return store.read("appended_m")


def write_append_traced(spark: SparkSession, tables_dir: str, first=dt.date(2026, 3, 5),
                        second=dt.date(2026, 3, 6)) -> DataFrame:
    """Append two dates' B rows under two stage names; return the trace table."""
    ledger = _ledger(spark, tables_dir)
    store = _new_database(spark, "append-traced")
    store.append("appended_b", ledger.loaded(first)["B"], stage="S1")
    store.append("appended_b", ledger.loaded(second)["B"], stage="S2")
    return store.read("appended_b_trace")


def route_outputs_job(spark: SparkSession, tables_dir: str, hot_card: str = "9700123400005678") -> DataFrame:
    """Route conformed B to three outputs with their own filters; each output in its own table."""
    store = _new_database(spark, "routes")
    outputs = [
        Output("no_reissue", ["reissued_card IS NULL OR reissued_card = ''"]),
        Output("big", ["amount >= CAST(1000.00 AS DECIMAL(18,2))"]),
        Output("hot_card", [F.col("card") == F.lit(hot_card)]),
    ]
    routed = route_outputs(_ledger(spark, tables_dir).feed("B"), outputs, store)
    parts = [df.select(F.lit(name).alias("output"), *CONFORMED_COLUMNS) for name, df in routed.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# --------------------------------------------------------------------------
# audits


def row_count(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """Number of conformed A rows of the run date."""
    return audit.row_count(_ledger(spark, tables_dir).loaded(run_date)["A"])


def filter_funnel(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """Rows reaching and passing each filter of the close's B load chain."""
    return audit.filter_funnel(_ledger(spark, tables_dir).feed("B"), [
        F.col("txn_date") == F.lit(as_date(run_date)),
        F.col("card").isNotNull(),
        F.col("card") != F.lit(""),
        F.col("amount").isNotNull(),
    ])


def table_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of every source table, zero counts kept."""
    names = ["feed_a", "feed_b", "feed_m", "backlog_a", "backlog_b"]
    return audit.table_census({n: source_tables.read_table(spark, tables_dir, n) for n in names})
