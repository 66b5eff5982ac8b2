"""Streaming ingestion lands every feed row exactly once, and a restart adds nothing."""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter

from pyspark.sql import functions as F

from ledgerloom.plans import jobs
from ledgerloom.plans.close import Ledger
from ledgerloom.session import work_folder
from ledgerloom.streaming.feeds import ContinuousClose, close_continuously, ingest_feeds, read_landing
from ledgerloom.streaming.jobs import close_on_arrival, streaming_close


def test_ingest_lands_each_row_once_and_restarts_cleanly(spark, small_tables):
    ledger = Ledger.open(spark, small_tables)
    root = work_folder(spark, f"test-ingest-{uuid.uuid4().hex}")
    ingest_feeds(spark, small_tables, ledger.maps, f"{root}/landing", f"{root}/checkpoint")
    ingest_feeds(spark, small_tables, ledger.maps, f"{root}/landing", f"{root}/checkpoint")
    landed = Counter(tuple(r) for r in read_landing(spark, f"{root}/landing").collect())
    expected = Counter(tuple(r) for r in jobs.union_mapped(spark, small_tables).collect())
    assert landed == expected


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_streamed_closes_treat_late_rows_like_closes_as_they_arrived(spark, small_tables, tmp_path):
    start, end = dt.date(2026, 3, 2), dt.date(2026, 3, 9)
    want = jobs.late_row_outcomes(spark, small_tables, start, end)
    whole = close_on_arrival(spark, small_tables, start, end)
    late = want.select("feed", "id", "txn_date", "status", "rule")
    assert not _bag(late) - _bag(whole.select(*late.columns))
    ledger = Ledger.open(spark, small_tables)
    copies = sum(ledger.feed(f).where(F.col("txn_date").between(start, end)).count() for f in "ABM")
    assert whole.count() == copies + sum(ledger.backlogs[f].count() for f in "AB")

    # The same rows in files that come out of order, so that closed dates get further rows; then a restart.
    for name in ("feed_a", "feed_b", "feed_m"):
        feed = spark.read.parquet(f"{small_tables}/{name}.parquet")
        for part in (0, 1):
            feed.where(F.col("idconsecutivo") % 2 == part).coalesce(1).write.parquet(f"{tmp_path}/{name}_{part}.parquet")
    root = work_folder(spark, f"test-batches-{uuid.uuid4().hex}")
    closer = ContinuousClose(spark, ledger.rules, ledger.backlogs, root, start, end)
    close_continuously(closer, str(tmp_path), ledger.maps, max_files_per_trigger=1)
    closed = closer.store.committed_dates()
    assert closed[0] == start and len(closer.store.spark.read.json(f"{root}/batches").select("batch_id").distinct().collect()) == 2
    again = ContinuousClose(spark, ledger.rules, ledger.backlogs, root, start, end)
    assert _bag(close_continuously(again, str(tmp_path), ledger.maps, input_ended=True).outcomes()) == _bag(whole)


def test_streamed_closes_with_rows_on_their_own_dates_equal_the_span_close(spark, small_tables):
    start, end = dt.date(2026, 3, 2), dt.date(2026, 3, 6)
    want = jobs.span_store(spark, small_tables, start, end).results("ab_pair")
    found = streaming_close(spark, small_tables, start, end)
    assert _bag(found) == _bag(want.select(*found.columns))
