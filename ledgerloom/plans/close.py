"""The daily close and the multi-date close with a resumable store.

A close of run date D
---------------------
* Loaded rows: conformed A and B rows dated D, and M rows dated D whose card
  is neither NULL nor ''.  A or B rows with a NULL card are rejected.
* The first A-B rule pairs loaded A with loaded B only (a same-day match wins
  over an older open row).  Unpaired loaded rows join the opening open items.
* The remaining A-B rules run in order over the open A and open B rows.
* B rows not dated D that are still open expire; the movements rule then pairs
  the open B rows dated D with the loaded M rows.
* Closing open items: open A (never expires), open B dated D, open M.

All of it is settled by :mod:`ledgerloom.operators.settling`, for one date or for
many at once.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.operators.matching import Rule, load_rules
from ledgerloom.operators.settling import MOST_DATES, across, entering, paired_copies, settle
from ledgerloom.schemas import AMOUNT_TYPE, CONFORMED_COLUMNS, FEED_TABLES, OPEN_ITEMS_SCHEMA, TOTAL_TYPE
from ledgerloom.session import Scratch
from ledgerloom.sources.feeds import DateLike, as_date, load_backlog, load_column_maps, load_feed
from ledgerloom.sources.tables import read_table

ROW_SCHEMA = T.StructType([
    *OPEN_ITEMS_SCHEMA.fields,
    T.StructField("entered", T.DateType()),   # the close that first handled the row
    T.StructField("closed", T.DateType()),    # the close that settled it; NULL while it is open
    T.StructField("status", T.StringType()),  # matched, rejected, expired or open
    T.StructField("rule", T.StringType()),
    T.StructField("until", T.DateType()),     # the last date closed together with this row
])
PAIRED_SCHEMA = T.StructType([
    T.StructField("run_date", T.DateType()),
    T.StructField("rule", T.StringType()),
    T.StructField("card", T.StringType()),    # by which the rule paired the row
    T.StructField("day", T.DateType()),       # NULL for a rule without dates
    T.StructField("amount", AMOUNT_TYPE),
    T.StructField("left", T.BooleanType()),
    T.StructField("feed", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("txn_date", T.DateType()),
])
COMMIT_SCHEMA = T.StructType([
    T.StructField("run_date", T.DateType()),
    T.StructField("attempt", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
])


def date_span(start: DateLike, end: DateLike) -> list[dt.date]:
    first, last = as_date(start), as_date(end)
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def all_pairs(paired: DataFrame) -> DataFrame:
    """The pairs that groups of paired copies stand for."""
    return across(paired, "feed", "id", "txn_date").select(
        "run_date", "rule", "left_feed", "left_id", F.col("left_txn_date").alias("left_date"),
        "right_id", F.col("right_txn_date").alias("right_date"), "amount")


def ab_pairs(pairs: DataFrame) -> DataFrame:
    """A-B pairs: run_date, rule, B's txn_date, a_id, b_id."""
    return pairs.where("left_feed = 'A'").select(
        "run_date", "rule", F.col("right_date").alias("txn_date"), F.col("left_id").alias("a_id"), F.col("right_id").alias("b_id"))


def bm_pairs(pairs: DataFrame) -> DataFrame:
    """B-M pairs: run_date, rule, B's txn_date, b_id, m_id."""
    return pairs.where("left_feed = 'B'").select(
        "run_date", "rule", F.col("left_date").alias("txn_date"), F.col("left_id").alias("b_id"), F.col("right_id").alias("m_id"))


def exceptions(rows: DataFrame) -> DataFrame:
    """Rejected and expired rows with their run_date and reason."""
    return rows.where("status IN ('rejected', 'expired')").select(
        F.col("closed").alias("run_date"), *OPEN_ITEMS_SCHEMA.fieldNames(), F.col("status").alias("reason"))


@dataclass
class DayClose:
    """What one close produces."""

    run_date: dt.date
    rows: DataFrame            # every handled row copy and its fate
    pairs: DataFrame

    @property
    def ab_pairs(self) -> DataFrame:
        return ab_pairs(self.pairs)

    @property
    def bm_pairs(self) -> DataFrame:
        return bm_pairs(self.pairs)

    @property
    def open_items(self) -> DataFrame:
        return self.rows.where("status = 'open'").select(*OPEN_ITEMS_SCHEMA.fieldNames())

    @property
    def exceptions(self) -> DataFrame:
        return exceptions(self.rows).drop("run_date")

    def status(self) -> DataFrame:
        """One row per handled row copy: feed, id, txn_date, status, and the rule that paired it."""
        return self.rows.select("feed", "id", "txn_date", "status", "rule")


def opening_rows(opening: dict[str, DataFrame], day: dt.date) -> DataFrame:
    """The open A and B rows that the close of ``day`` starts from."""
    a, b = (entering(opening[f], f, F.lit(day), False) for f in ("A", "B"))
    return a.unionByName(b)


def close_day(run_date: DateLike, loaded: dict[str, DataFrame], opening: dict[str, DataFrame], rules: list[Rule],
              scratch: Scratch) -> DayClose:
    """Close one run date from loaded rows (A, B, M) and opening open items (A, B)."""
    day = as_date(run_date)
    rows = opening_rows(opening, day)
    for feed, frame in loaded.items():
        rows = rows.unionByName(entering(frame, feed, F.lit(day), True))
    fates, pairs = settle(rows, rules, [day], f"{scratch.folder}/close-{uuid.uuid4().hex}")
    return DayClose(day, fates.checkpoint(), pairs)


# --------------------------------------------------------------------------
# inputs


@dataclass
class Ledger:
    """Where a close reads from: the tables folder, its configuration and open scans.

    Each source table is opened once (file listing and footer reads happen
    here), and every close filters those scans by its run date.
    """

    spark: SparkSession
    tables_dir: str
    rules: list[Rule]
    maps: dict
    raw: dict
    backlogs: dict

    @classmethod
    def open(cls, spark: SparkSession, tables_dir: str, rules: list[Rule] | None = None) -> Ledger:
        raw = {f: read_table(spark, tables_dir, FEED_TABLES[f]) for f in ("A", "B", "M")}
        backlogs = {f: load_backlog(spark, tables_dir, f) for f in ("A", "B")}
        return cls(spark, tables_dir, rules if rules is not None else load_rules(spark, tables_dir),
                   load_column_maps(spark, tables_dir), raw, backlogs)

    def loaded(self, run_date: DateLike) -> dict[str, DataFrame]:
        """Conformed rows of the run date: A and B as delivered, M with a usable card."""
        return {
            f: load_feed(self.spark, self.tables_dir, f, run_date, self.maps[f],
                         usable_card_only=(f == "M"), raw=self.raw[f])
            for f in ("A", "B", "M")
        }

    def feed(self, feed: str) -> DataFrame:
        """All conformed rows of one feed."""
        return load_feed(self.spark, self.tables_dir, feed, None, self.maps[feed], raw=self.raw[feed])

    def arrivals(self, first: dt.date, last: dt.date) -> DataFrame:
        """Rows of the feeds, each entering the close of its transaction date; M rows need a card."""
        parts = []
        for feed in ("A", "B", "M"):
            rows = self.feed(feed).where(F.col("txn_date").between(F.lit(first), F.lit(last)))
            parts.append(entering(rows.where("card <> ''") if feed == "M" else rows, feed, F.col("txn_date"), True))
        return parts[0].unionByName(parts[1]).unionByName(parts[2])

    def backlog(self) -> dict[str, DataFrame]:
        return dict(self.backlogs)


def daily_close(ledger: Ledger, run_date: DateLike, opening: dict[str, DataFrame] | None = None,
                scratch: Scratch | None = None) -> DayClose:
    """Close one date from the given opening open items (default: the stored backlogs)."""
    return close_day(run_date, ledger.loaded(run_date), opening if opening is not None else ledger.backlog(),
                     ledger.rules, scratch or Scratch(ledger.spark))


# --------------------------------------------------------------------------
# the store


@dataclass(frozen=True)
class Attempt:
    """What one call stored, as far as it still holds."""

    name: str
    last: dt.date        # the last date that it still holds
    whole: bool          # whether that is the last one it was written for
    opening: bool        # the items that a ledger began with


class CloseStore:
    """Closed dates: the fate of every row copy, and the pairs.

    Pairs are stored as groups: one row for each paired copy, with what its group
    shares.  A card with n equal rows on either side takes 2n rows, not n * n.

    ``rows/attempt=X`` and ``pairs/attempt=X`` hold what one call wrote for one or
    more dates, rows partitioned by the date that closed them and pairs by run date;
    ``commits`` is an append-only log that names the attempt of each closed date and
    is written last.  Readers see committed dates only, and nothing is overwritten.

    Closing a date again withdraws it and all later dates, whose opening items it
    may change.  An earlier attempt then holds up to the date before, and what it
    settled later counts as open.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _attempts(self) -> dict[dt.date, Attempt]:
        """The attempt that holds each closed date, and that of the items that the ledger began with."""
        try:
            log = self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.root}/commits").collect()
        except AnalysisException:
            return {}
        written: dict[str, list] = {}
        for row in sorted(log, key=lambda r: r["committed_at"]):
            written.setdefault(row["attempt"], []).append(row["run_date"])
        holds: dict[dt.date, str] = {}
        for attempt, days in written.items():
            holds = {d: a for d, a in holds.items() if d < min(days)} | dict.fromkeys(days, attempt)
        last = {a: d for d, a in sorted(holds.items())}
        found = {a: Attempt(a, last[a], last[a] == max(written[a]), a.startswith("opening"))
                 for a in last}
        return {d: found[a] for d, a in sorted(holds.items())}

    def committed_dates(self) -> list[dt.date]:
        return [d for d, attempt in self._attempts().items() if not attempt.opening]

    def new_attempt(self, kind: str = "close") -> str:
        """A folder for the steps of one call, whose name also names its results."""
        return f"{self.root}/closes/attempt={kind}-{uuid.uuid4().hex}"

    def write(self, path: str, fates: DataFrame, rules: Sequence[Rule], days: Sequence[dt.date]) -> None:
        """Store what ``rules`` made of each row under a path from :meth:`new_attempt`, then commit the dates together."""
        name = path.rsplit("=", 1)[1]
        # Rows already come in partitions of a fair size; dealing them by date would shuffle the whole ledger once more.
        fates.write.partitionBy("closed").parquet(f"{self.root}/rows/attempt={name}")
        written = self.spark.read.schema(ROW_SCHEMA).parquet(f"{self.root}/rows/attempt={name}")
        paired_copies(written, rules).write.partitionBy("run_date").parquet(f"{self.root}/pairs/attempt={name}")
        (self.spark.createDataFrame([(d, name) for d in days], "run_date date, attempt string")
         .withColumn("committed_at", F.current_timestamp()).coalesce(1)
         .write.mode("append").json(f"{self.root}/commits"))

    def begin(self, backlog: dict[str, DataFrame], first: dt.date) -> None:
        """Store the open items that the close of ``first`` starts from, as the state after the day before."""
        before = first - dt.timedelta(days=1)
        rows = opening_rows(backlog, before).select(
            *OPEN_ITEMS_SCHEMA.fieldNames(), "entered", F.lit(None).cast("date").alias("closed"), F.lit("open").alias("status"),
            F.lit(None).cast("string").alias("rule"), F.lit(before).alias("until"))
        self.write(self.new_attempt("opening"), rows, [], [before])

    def _read(self, name: str, schema: T.StructType, attempts: Iterable[Attempt]) -> DataFrame:
        """Stored rows or paired copies of some attempts, each up to its last valid date."""

        def stored(some: list[Attempt]) -> DataFrame:
            reader = self.spark.read.schema(schema).option("basePath", f"{self.root}/{name}")
            return reader.parquet(*[f"{self.root}/{name}/attempt={a.name}" for a in some]).drop("attempt")

        attempts = list(dict.fromkeys(attempts))
        parts = []
        if whole := [a for a in attempts if a.whole]:
            parts.append(stored(whole).select(*schema.fieldNames()))
        for attempt in attempts:
            if not attempt.whole:
                found, last = stored([attempt]), F.lit(attempt.last)
                if name == "pairs":
                    parts.append(found.where(F.col("run_date") <= last).select(*schema.fieldNames()))
                    continue
                later = F.coalesce(F.col("closed") > last, F.lit(False))
                parts.append(found.where(F.col("entered") <= last).withColumns({
                    "closed": F.when(~later, F.col("closed")), "status": F.when(later, "open").otherwise(F.col("status")),
                    "rule": F.when(~later, F.col("rule")), "until": last}).select(*schema.fieldNames()))
        return reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], schema)

    def rows(self) -> DataFrame:
        """Every row copy with the closes that it entered and left; an open one appears again in the next part."""
        return self._read("rows", ROW_SCHEMA, (a for a in self._attempts().values() if not a.opening))

    def paired(self) -> DataFrame:
        """Every paired row copy with its side and group; all lefts of a group are paired with all its rights."""
        return self._read("pairs", PAIRED_SCHEMA, (a for a in self._attempts().values() if not a.opening))

    def pairs(self) -> DataFrame:
        """Every pair with its rule, run date and common amount."""
        return all_pairs(self.paired())

    def stored_with(self, date: dt.date) -> tuple[DataFrame, DataFrame]:
        """The rows and pairs that were stored together with one closed date."""
        attempt = self._attempts()[date]
        return self._read("rows", ROW_SCHEMA, [attempt]), all_pairs(self._read("pairs", PAIRED_SCHEMA, [attempt]))

    def final_rows(self) -> DataFrame:
        """Every row copy once, with its state after the last close."""
        attempts = self._attempts()
        last = max(attempts, default=None)
        return self.rows().where((F.col("status") != "open") | (F.col("feed") == "M") | (F.col("until") == F.lit(last)))

    def last_before(self, date: dt.date) -> dt.date | None:
        """The last date before ``date`` whose open items are stored."""
        return max((d for d in self._attempts() if d < date), default=None)

    def open_on(self, date: dt.date) -> DataFrame:
        """Open items after the close of one date; reads only what was open then, of the attempt that closed it."""
        attempt = self._attempts().get(date)
        rows = self._read("rows", ROW_SCHEMA, [attempt] if attempt else [])
        day = F.lit(date)
        left = (F.col("entered") <= day) & (F.col("closed").isNull() | (F.col("closed") > day))
        return rows.where(left & ((F.col("feed") != "M") | ((F.col("status") == "open") & (F.col("entered") == day)))).select(
            *OPEN_ITEMS_SCHEMA.fieldNames())

    def _lasting(self) -> DataFrame:
        """Rows that were open after a close, with ``until``, the last close after which they were."""
        until = (F.when(F.col("feed") == "M", F.col("entered"))
                 .otherwise(F.coalesce(F.date_sub("closed", 1), F.col("until"))))
        rows = self.rows().where((F.col("feed") != "M") | (F.col("status") == "open"))
        return rows.withColumn("until", until).where("until >= entered")

    def open_totals(self, grid: DataFrame) -> DataFrame:
        """Number and amount of open items after each close: run_date, feed, rows, amount.

        ``grid`` has the dates and feeds to report.  Rows are counted where they enter
        and leave; running sums over the dates do the rest.
        """
        moves = self._lasting().select("feed", F.explode(F.array(
            F.struct(F.col("entered").alias("day"), F.lit(1).alias("n"), F.col("amount").cast(TOTAL_TYPE).alias("amount")),
            F.struct(F.date_add("until", 1).alias("day"), F.lit(-1).alias("n"), (-F.col("amount")).cast(TOTAL_TYPE).alias("amount")),
        )).alias("move")).groupBy("feed", F.col("move.day").alias("day")).agg(
            F.sum("move.n").alias("n"), F.sum("move.amount").alias("amount"))
        asked = grid.select("feed", F.col("run_date").alias("day"), F.lit(0).cast("long").alias("n"),
                            F.lit(0).cast(TOTAL_TYPE).alias("amount"), F.lit(True).alias("asked"))
        so_far = Window.partitionBy("feed").orderBy("day")
        return moves.withColumn("asked", F.lit(False)).unionByName(asked).select(
            F.col("day").alias("run_date"), "feed", F.sum("n").over(so_far).alias("rows"),
            F.sum("amount").over(so_far).cast(TOTAL_TYPE).alias("amount"), "asked").where("asked").drop("asked")

    def open_after(self) -> DataFrame:
        """Open items after each close: run_date and the row."""
        return self._lasting().select(F.explode(F.sequence("entered", "until")).alias("run_date"), *OPEN_ITEMS_SCHEMA.fieldNames())

    def statuses(self) -> DataFrame:
        """What each close did with each row copy it handled: run_date, feed, id, txn_date, status, rule."""
        settled = self.rows().where("closed IS NOT NULL").select(
            F.col("closed").alias("run_date"), "feed", "id", "txn_date", "status", "rule")
        return settled.unionByName(self.open_after().select(
            "run_date", "feed", "id", "txn_date", F.lit("open").alias("status"), F.lit(None).cast("string").alias("rule")))

    def results(self, kind: str) -> DataFrame:
        """Results of one kind (ab_pair, bm_pair, open or exception) of all dates, with their run_date."""
        if kind == "open":
            return self.open_after()
        if kind == "exception":
            return exceptions(self.rows())
        return ab_pairs(self.pairs()) if kind == "ab_pair" else bm_pairs(self.pairs())

    def open_items(self, run_date: dt.date) -> dict[str, DataFrame]:
        """Open A and B after the close of a date."""
        rows = self.open_on(run_date)
        return {f: rows.where(F.col("feed") == f).select(*CONFORMED_COLUMNS) for f in ("A", "B")}


def close_span(ledger: Ledger, start: DateLike, end: DateLike, store: CloseStore,
               dates_at_once: int = MOST_DATES, again: bool = False) -> CloseStore:
    """Close every date of the span in order, carrying open items from day to day.

    Dates already committed in ``store`` are skipped, so a stopped run resumes at
    the first unclosed date; with ``again`` they are closed anew, from the open items
    stored before ``start``.  ``dates_at_once`` sets after how many dates results are
    stored.
    """
    dates = date_span(start, end)
    held = store.committed_dates()
    todo = [d for d in dates if again or not held or d > held[-1]]
    if todo and store.last_before(todo[0]) is None:
        store.begin(ledger.backlog(), todo[0])
    for at in range(0, len(todo), min(dates_at_once, MOST_DATES)):
        days = todo[at:at + min(dates_at_once, MOST_DATES)]
        opening = store.open_items(store.last_before(days[0]))
        rows = opening_rows(opening, days[0]).unionByName(ledger.arrivals(days[0], days[-1]))
        path = store.new_attempt()
        fates, _ = settle(rows, ledger.rules, days, path)
        store.write(path, fates, ledger.rules, days)
    return store
