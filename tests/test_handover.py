"""Clean tables and masked copies: the same closes as from the feeds."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
from collections import Counter
from dataclasses import replace

from pyspark.sql import functions as F

from ledgerloom.plans import handover
from ledgerloom.plans.close import Ledger, daily_close
from ledgerloom.schemas import CONFORMED_COLUMNS, FEED_TABLES
from ledgerloom.session import work_folder
from ledgerloom.sinks.tables import Database
from ledgerloom.sources.feeds import ColumnMapping

DAY = dt.date(2026, 3, 2)


def pairs(ledger):
    return Counter(tuple(r) for r in daily_close(ledger, DAY).pairs.drop("amount").collect())


def test_clean_and_quarantined_rows_are_all_rows(spark, odd_tables):
    ledger = Ledger.open(spark, odd_tables)
    database = Database(spark, "clean_test", work_folder(spark, "clean-test"))
    handover.load_clean(database, ledger)
    want = Counter()
    for feed, table in FEED_TABLES.items():
        for r in ledger.feed(feed).collect():
            why = [name for name, bad in (("no_date", r["txn_date"] is None), ("no_amount", r["amount"] is None),
                                          ("no_card", r["card"] is None or feed == "M" and r["card"] == "")) if bad]
            want.update((feed, r["id"], r["txn_date"], name) for name in why)
        refused = database.read("quarantine").where(F.col("feed") == feed)
        assert database.read(table).count() + refused.count() == ledger.raw[feed].count()
        assert set(ledger.raw[feed].columns) < set(refused.columns)
    assert want
    assert Counter(map(tuple, handover.quarantined(database, ledger).collect())) == want
    clean = replace(ledger, raw={feed: database.read(table) for feed, table in FEED_TABLES.items()})
    assert pairs(clean) == pairs(ledger)


def test_masked_copy_closes_like_the_feeds(spark, odd_tables):
    secret = "made up for the test"
    ledger = Ledger.open(spark, odd_tables)
    copy = handover.masked_copy(ledger, secret).checkpoint()
    sources = {name: copy.where(F.col("source") == name).select(*CONFORMED_COLUMNS) for name in ("feed_a", "feed_b", "feed_m", "backlog_a", "backlog_b")}
    same = {feed: ColumnMapping(feed, tuple((c, c) for c in (CONFORMED_COLUMNS[:4] if feed == "M" else CONFORMED_COLUMNS))) for feed in "ABM"}
    masked = replace(ledger, maps=same, raw={f: sources[t] for f, t in FEED_TABLES.items()},
                     backlogs={"A": sources["backlog_a"], "B": sources["backlog_b"]})
    assert pairs(masked) == pairs(ledger)

    def token(card):
        return card and "card-" + hmac.new(secret.encode(), card.encode(), hashlib.sha256).hexdigest()

    want = Counter((r["id"], token(r["card"]), token(r["reissued_card"])) for r in ledger.feed("A").collect())
    assert Counter((r["id"], r["card"], r["reissued_card"]) for r in sources["feed_a"].collect()) == want
