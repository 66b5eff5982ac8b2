"""Closes as rows really arrived, and what a restatement changes.

A row is late when it was loaded more than a day after its transaction date.
Its date is closed by then, so it joins the open items of the first close after
its arrival; late movements take part in no close.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.settling import reached_items, settle
from ledgerloom.plans.close import CloseStore, Ledger, opening_rows
from ledgerloom.schemas import CONFORMED_COLUMNS, LOAD_TIME_COLUMN, OPEN_ITEMS_SCHEMA


def with_entry(rows: DataFrame, last: dt.date) -> DataFrame:
    """Conformed rows with feed and loaded_on, ready to be settled; ``entered`` is the close that they join.

    It is NULL where no close up to ``last`` takes the row: a late movement, one
    without a card, or a row that arrived after the turn of the last close.  Late
    rows also have their load_date.
    """
    late = F.coalesce(F.datediff("loaded_on", "txn_date") > 1, F.lit(False))
    next_close = F.date_sub("loaded_on", 1)
    joins = F.when((next_close <= F.lit(last)) & (F.col("feed") != "M"), next_close)
    own = F.when((F.col("feed") != "M") | (F.col("card") != ""), F.col("txn_date"))
    return rows.select(*OPEN_ITEMS_SCHEMA.fieldNames(), F.when(late, joins).otherwise(own).alias("entered"),
                       (~late).alias("loaded"), F.when(late, F.col("loaded_on")).alias("load_date"))


def arrived_rows(ledger: Ledger, days: Sequence[dt.date]) -> DataFrame:
    """Feed rows of the dates with the close that they enter and, if late, their load_date."""
    parts = []
    for feed in ("A", "B", "M"):
        mapped = {name: F.col(f"`{source}`") for source, name in ledger.maps[feed].pairs}
        parts.append(ledger.raw[feed].select(
            F.lit(feed).alias("feed"), *[mapped.get(c, F.lit(None).cast("string")).alias(c) for c in CONFORMED_COLUMNS],
            F.to_date(LOAD_TIME_COLUMN).alias("loaded_on")))
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return with_entry(rows.where(F.col("txn_date").between(F.lit(days[0]), F.lit(days[-1]))), days[-1])


def close_as_arrived(ledger: Ledger, days: Sequence[dt.date], opening: dict[str, DataFrame],
                     folder: str) -> tuple[DataFrame, DataFrame]:
    """Close the dates with late rows joining later closes: the fate of each row, and the pairs."""
    rows = arrived_rows(ledger, days).where("entered IS NOT NULL")
    opened = opening_rows(opening, days[0]).withColumn("load_date", F.lit(None).cast("date"))
    return settle(opened.unionByName(rows), ledger.rules, days, folder)


def late_row_outcomes(ledger: Ledger, days: Sequence[dt.date], folder: str) -> DataFrame:
    """Each late row copy and its state after the last close; 'missed' if no close took it."""
    fates, _ = close_as_arrived(ledger, days, ledger.backlog(), folder)
    columns = ["feed", "id", "txn_date", "load_date", "status", "rule"]
    missed = arrived_rows(ledger, days).where("entered IS NULL AND load_date IS NOT NULL").select(
        "*", F.lit("missed").alias("status"), F.lit(None).cast("string").alias("rule"))
    return fates.where("load_date IS NOT NULL").select(*columns).unionByName(missed.select(*columns))


def _named(pairs: DataFrame, first: int, restated: int) -> DataFrame:
    date = F.when(F.col("left_feed") == "A", F.col("right_date")).otherwise(F.col("left_date"))
    return pairs.select("run_date", "rule", date.alias("txn_date"), "left_id", "right_id",
                        F.lit(first).alias("first"), F.lit(restated).alias("restated"))


def close_reached_again(ledger: Ledger, days: Sequence[dt.date], store: CloseStore) -> DataFrame:
    """Close dates that were stored together again, with late rows on their own dates, and return the items concerned.

    Only items that late rows can reach through shared keys are settled anew; all
    others keep the rows and pairs they have.  The result is that of closing all
    rows of the dates again, and takes the place of the stored one.
    """
    rows = opening_rows(store.open_items(store.last_before(days[0])), days[0]).unionByName(ledger.arrivals(days[0], days[-1]))
    late = arrived_rows(ledger, days).where("load_date IS NOT NULL")
    item = F.struct("feed", "id")
    path = store.new_attempt()
    reached = reached_items(rows, late, ledger.rules, f"{path}/reach")
    fates, _ = settle(rows.withColumn("item", item).join(reached, "item", "left_semi").drop("item"), ledger.rules, days, path)
    old_fates, _ = store.stored_with(days[-1])
    kept = old_fates.withColumn("item", item).join(reached, "item", "left_anti").drop("item")
    store.write(path, kept.unionByName(fates), ledger.rules, days)
    return reached


def restate(ledger: Ledger, days: Sequence[dt.date], store: CloseStore) -> DataFrame:
    """Close the dates as rows arrived, then again with all rows on their own dates, and compare the pairs.

    Both versions start from the open items stored before the first date.  The second
    one replaces the first in ``store``, whose open items are then the restated ones.
    Returns the pairs that the versions hold in different numbers.
    """
    if store.last_before(days[0]) is None:
        store.begin(ledger.backlog(), days[0])
    path = store.new_attempt()
    fates, _ = close_as_arrived(ledger, days, store.open_items(store.last_before(days[0])), path)
    store.write(path, fates.drop("load_date"), ledger.rules, days)
    _, before = store.stored_with(days[-1])
    close_reached_again(ledger, days, store)
    _, after = store.stored_with(days[-1])
    return (_named(before, 1, 0).unionByName(_named(after, 0, 1))
            .groupBy("run_date", "rule", "txn_date", "left_id", "right_id")
            .agg(F.sum("first").alias("pairs_first"), F.sum("restated").alias("pairs_restated"))
            .where("pairs_first <> pairs_restated"))
