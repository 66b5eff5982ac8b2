"""The ledger as a database of named tables, for teams that query it with SQL.

``ec_match`` and ``cm_match`` collect the pairs of A with B and of B with movements;
``nm_experto``, ``nm_cdav`` and ``nm_mov`` hold the open items of A, B and movements.
What is appended also goes to a trace table, named like its table plus ``_trace``,
with the rule that ran.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.matching import rules_between
from ledgerloom.operators.settling import MOST_DATES, settle
from ledgerloom.plans.close import Ledger, ab_pairs, bm_pairs, date_span, opening_rows
from ledgerloom.schemas import CONFORMED_COLUMNS, MOVEMENT_COLUMNS
from ledgerloom.session import stored, work_folder
from ledgerloom.sinks.tables import Database
from ledgerloom.sources.feeds import DateLike

OPEN_TABLES = {"A": "nm_experto", "B": "nm_cdav", "M": "nm_mov"}
OPEN_COLUMNS = {"A": CONFORMED_COLUMNS, "B": CONFORMED_COLUMNS, "M": MOVEMENT_COLUMNS}
PAIR_TABLES = {"ec_match": ("a_id", "b_id"), "cm_match": ("b_id", "m_id")}
TRACE = "_trace"


def create_tables(database: Database, ledger: Ledger) -> None:
    """Create what is missing; new tables of open A and B start with the backlogs."""
    for feed, table in OPEN_TABLES.items():
        if not database.exists(table):
            found = ledger.feed(feed).limit(0) if feed == "M" else ledger.backlog()[feed]
            database.replace(table, found.select(*OPEN_COLUMNS[feed]))
    for table, (left, right) in PAIR_TABLES.items():
        database.create_empty_like(table, database.spark.createDataFrame([], f"txn_date date, {left} long, {right} long"))


def close_into_tables(database: Database, ledger: Ledger, start: DateLike, end: DateLike,
                      dates_at_once: int = MOST_DATES) -> None:
    """Close the dates from the open items that the tables hold, and bring all tables up to date.

    Tables are written after every ``dates_at_once`` dates; their final rows don't
    depend on that.  Appending isn't idempotent: closing a date twice keeps its pairs
    twice.
    """
    create_tables(database, ledger)
    first_rule = rules_between(ledger.rules, {"A", "B"})[0].name
    dates = date_span(start, end)
    for at in range(0, len(dates), dates_at_once):
        days = dates[at:at + dates_at_once]
        opening = {feed: database.read(OPEN_TABLES[feed]) for feed in ("A", "B")}
        rows = opening_rows(opening, days[0]).unionByName(ledger.arrivals(days[0], days[-1]))
        folder = work_folder(database.spark, "tables")
        fates, pairs = settle(rows.withColumn("arrived", F.col("loaded")), ledger.rules, days, folder)
        # Each table below reads them.
        fates = stored(fates, f"{folder}/fates")
        database.append("ec_match", ab_pairs(pairs), stage=F.col("rule"))
        database.append("cm_match", bm_pairs(pairs), stage=F.col("rule"))
        for feed, table in OPEN_TABLES.items():
            of_feed = fates.where(F.col("feed") == feed)
            if feed != "M":
                left = of_feed.where(F.col("arrived") & F.col("card").isNotNull() & ~F.col("rule").eqNullSafe(F.lit(first_rule)))
                database.append(table, left.select(*OPEN_COLUMNS[feed]), stage=first_rule)
            # Open movements aren't retried, so only those of the last date are kept.
            still = of_feed.where("status = 'open'").where((F.col("feed") != "M") | (F.col("entered") == F.lit(days[-1])))
            database.replace(table, still.select(*OPEN_COLUMNS[feed]))


def contents(database: Database) -> DataFrame:
    """All rows of all tables of the ledger: table_name, txn_date, id, right_id, stage."""
    found = []
    for table in [*PAIR_TABLES, *OPEN_TABLES.values()]:
        left, right = PAIR_TABLES.get(table, ("id", None))
        for name in (table, f"{table}{TRACE}"):
            if database.exists(name):
                rows = database.read(name)
                found.append(rows.select(
                    F.lit(name).alias("table_name"), "txn_date", F.col(left).alias("id"),
                    (F.col(right) if right else F.lit(None).cast("long")).alias("right_id"),
                    (F.col("stage") if name.endswith(TRACE) else F.lit(None).cast("string")).alias("stage")))
    return reduce(DataFrame.unionByName, found)
