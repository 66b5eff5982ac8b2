"""Feeds prepared for others: clean tables with a quarantine, and masked copies for auditors."""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.plans.close import Ledger
from ledgerloom.schemas import CONFORMED_COLUMNS, FEED_TABLES
from ledgerloom.session import work_folder
from ledgerloom.sinks.tables import Database
from ledgerloom.sources.feeds import ColumnMapping, conform, with_alternates

QUARANTINE = "quarantine"

# The setting that holds the secret behind masked cards; Spark hides settings of such names in its logs.
SECRET_SETTING = "spark.ledgerloom.mask.secret"
HASH_BLOCK = 64  # bytes that SHA-256 reads at once


def reasons(feed: str, mapping: ColumnMapping) -> Column:
    """Why no close can ever pair a source row, as a list; it is empty for clean rows."""
    date, amount, card = (F.col(f"`{mapping.source_for(c)}`") for c in ("txn_date", "amount", "card"))
    no_card = card.isNull() | (card == "") if feed == "M" else card.isNull()
    return F.array_compact(F.array(F.when(date.isNull(), "no_date"), F.when(amount.isNull(), "no_amount"),
                                   F.when(no_card, "no_card")))


def load_clean(database: Database, ledger: Ledger) -> None:
    """Write the rows of each feed that a close can use to a table of the feed's name, and all others to ``quarantine``.

    Clean tables keep the source columns, so a ledger can read them like the feeds.
    The quarantine has the columns of all feeds, the feed and the reasons.
    """
    refused = []
    for feed, table in FEED_TABLES.items():
        rows = ledger.raw[feed].withColumn("_reasons", reasons(feed, ledger.maps[feed]))
        database.replace(table, rows.where(F.size("_reasons") == 0).drop("_reasons"))
        refused.append(rows.where(F.size("_reasons") > 0).select(F.lit(feed).alias("feed"), "*").withColumnRenamed("_reasons", "reasons"))
    database.replace(QUARANTINE, reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), refused))


def quarantined(database: Database, ledger: Ledger) -> DataFrame:
    """One row for each quarantined row copy and reason: feed, id, txn_date, reason."""
    rows = database.read(QUARANTINE)
    parts = []
    for feed in FEED_TABLES:
        mapping = ledger.maps[feed]
        parts.append(rows.where(F.col("feed") == feed).select(
            "feed", *[F.col(f"`{mapping.source_for(c)}`").alias(c) for c in ("id", "txn_date")], F.explode("reasons").alias("reason")))
    return reduce(DataFrame.unionByName, parts)


def quarantine_load(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Load the feeds into clean tables, and report the rows that no close could ever pair.

    ``database`` names where the tables go; without it they are new.
    """
    ledger = Ledger.open(spark, tables_dir)
    if database is None:
        folder = work_folder(spark, "clean-load")
        found = Database(spark, folder.rsplit("/", 1)[1].replace("-", "_"), folder)
    else:
        found = Database(spark, database)
    load_clean(found, ledger)
    return quarantined(found, ledger)


def card_token(card: Column, secret: str) -> Column:
    """A keyed digest (HMAC-SHA256) of a card number; NULL and '' stay as they are."""
    key = secret.encode()
    if len(key) > HASH_BLOCK:
        raise ValueError(f"the secret may have at most {HASH_BLOCK} bytes")
    key = key.ljust(HASH_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(k ^ pad for k in key)) for pad in (0x36, 0x5C))
    digest = F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, card.cast("binary")), 256))), 256)
    return F.when(card == "", card).otherwise(F.concat(F.lit("card-"), digest))


def masked_copy(ledger: Ledger, secret: str) -> DataFrame:
    """All feeds and stored open items in the conformed layout, with every card number replaced by its token.

    Equal strings have equal tokens everywhere, so closes of the copy pair the same
    rows.  Whoever knows the secret can find out cards by trying numbers; Spark's
    query plans hold it, so keep those from the readers of the copy.
    """
    sources = {table: conform(ledger.raw[feed], ledger.maps[feed]) for feed, table in FEED_TABLES.items()}
    sources |= {"backlog_a": ledger.backlogs["A"], "backlog_b": ledger.backlogs["B"]}
    plain = ["id", "txn_date", "amount"]
    cards = [c for c in CONFORMED_COLUMNS if c not in plain]
    return reduce(DataFrame.unionByName, [with_alternates(rows).select(
        F.lit(name).alias("source"), *plain, *[card_token(F.col(c), secret).alias(c) for c in cards]) for name, rows in sources.items()])


def masked_audit_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A copy of the ledger's inputs for outside auditors, who can repeat the closes without seeing cards.

    The secret comes from the setting ``spark.ledgerloom.mask.secret``; the same one
    gives the same tokens again.  Without it each run draws a new one.
    """
    return masked_copy(Ledger.open(spark, tables_dir), spark.conf.get(SECRET_SETTING, None) or secrets.token_hex(HASH_BLOCK // 2))
