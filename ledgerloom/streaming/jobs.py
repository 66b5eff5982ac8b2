"""Streaming jobs over a tables folder: each takes ``(spark, tables_dir)``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.plans.close import Ledger
from ledgerloom.plans.jobs import SPAN_END, SPAN_START
from ledgerloom.session import work_folder
from ledgerloom.streaming.feeds import ContinuousClose, close_continuously, ingest_feeds, read_landing


def stream_ingest_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the three raw feeds into one conformed landing table and read it back."""
    ledger = Ledger.open(spark, tables_dir)
    root = work_folder(spark, "stream-ingest")
    ingest_feeds(spark, tables_dir, ledger.maps, f"{root}/landing", f"{root}/checkpoint")
    return read_landing(spark, f"{root}/landing")


def _closer(spark: SparkSession, ledger: Ledger, root: str | None, start, end, **options) -> ContinuousClose:
    return ContinuousClose(spark, ledger.rules, ledger.backlogs, root or work_folder(spark, "stream-close"), start, end, **options)


def streaming_close(spark: SparkSession, tables_dir: str, start=SPAN_START, end=SPAN_END, root: str | None = None) -> DataFrame:
    """Close the span while streaming the feeds, late rows on their own dates; every A-B pair with rule and run date.

    With ``root``, a later call goes on where this one ended.
    """
    ledger = Ledger.open(spark, tables_dir)
    closer = _closer(spark, ledger, root, start, end, late_rows_join_later=False, lateness=dt.timedelta(days=12))
    close_continuously(closer, tables_dir, ledger.maps, input_ended=True)
    return closer.store.results("ab_pair").select("run_date", "rule", "txn_date", "a_id", "b_id")


def close_on_arrival(spark: SparkSession, tables_dir: str, start=SPAN_START, end=SPAN_END, root: str | None = None,
                     files_at_once: int | None = None) -> DataFrame:
    """Close each date on time while the feeds stream in; what finally became of every row.

    Late rows join the next close.  With ``root``, a later call goes on where this one ended.
    """
    ledger = Ledger.open(spark, tables_dir)
    closer = _closer(spark, ledger, root, start, end)
    return close_continuously(closer, tables_dir, ledger.maps, files_at_once, input_ended=True).outcomes()
