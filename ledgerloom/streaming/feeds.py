"""Structured Streaming over the raw feeds.

Feeds arrive as parquet files in a folder.  Each feed is read as a file
stream with its declared schema, conformed with the column map and tagged
with its feed letter.

* :func:`ingest_feeds` appends the conformed rows to one landing table
  partitioned by transaction date.  The file sink and the stream checkpoint
  give exactly-once delivery: a restarted stream neither loses nor repeats a
  file's rows.
* :func:`close_continuously` closes business dates as rows arrive.  Each
  micro-batch is stored with its rows partitioned by the close that they join, and
  each date is closed, in order, once every feed has delivered what was loaded up to
  the day after it.  Later rows of a closed date join the next close.  Should files
  come out of order, so that a date is closed before rows that belong to it, it is
  closed again together with the dates after it.  The result therefore doesn't depend
  on how the rows are cut into batches, and no row is lost.  Open items, pairs and the
  log of stored batches all lie under one root, where a restarted stream goes on.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.operators.matching import Rule
from ledgerloom.plans.close import CloseStore, close_span
from ledgerloom.plans.late import with_entry
from ledgerloom.schemas import FEED_TABLES, LOAD_TIME_COLUMN, OPEN_ITEMS_SCHEMA, SOURCE_SCHEMAS
from ledgerloom.session import by_size
from ledgerloom.sources.feeds import ColumnMapping, DateLike, as_date

ARRIVED = T.StructType([
    *OPEN_ITEMS_SCHEMA.fields,
    T.StructField("entered", T.DateType()),    # the close that the row joins; NULL for none
    T.StructField("loaded", T.BooleanType()),  # whether it takes part in the first rule
    T.StructField("load_date", T.DateType()),  # of a late row
])
BATCH_LOG = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("part", T.StringType()),          # NULL in the entry that says its rows are closed
    T.StructField("first_close", T.DateType()),     # the first close that its rows join
    T.StructField("latest", T.MapType(T.StringType(), T.DateType())),  # each feed's latest load date
])


def feed_stream(spark: SparkSession, folder: str, feed: str, mapping: ColumnMapping,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """One raw feed as a stream of conformed rows with its feed letter and load time."""
    table = FEED_TABLES[feed]
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The pattern names files and folders of part files alike.
    raw = reader.parquet(f"{folder.rstrip('/')}/{table}*.parquet")
    mapped = {dst: F.col(f"`{src}`") for src, dst in mapping.pairs}
    return raw.select(
        F.lit(feed).alias("feed"),
        *[(mapped[f.name] if f.name in mapped else F.lit(None)).cast(f.dataType).alias(f.name)
          for f in OPEN_ITEMS_SCHEMA.fields if f.name != "feed"],
        F.col(LOAD_TIME_COLUMN).alias("loaded_at"),
    )


def all_feeds_stream(spark: SparkSession, folder: str, maps: dict[str, ColumnMapping],
                     max_files_per_trigger: int | None = None) -> DataFrame:
    streams = [feed_stream(spark, folder, f, maps[f], max_files_per_trigger) for f in ("A", "B", "M")]
    return streams[0].unionByName(streams[1]).unionByName(streams[2])


def ingest_feeds(spark: SparkSession, folder: str, maps: dict[str, ColumnMapping], landing: str,
                 checkpoint: str) -> None:
    """Append every feed row, conformed and tagged, to a landing table partitioned by txn_date.

    Runs until the files present have been processed (``availableNow``);
    run it again, with the same checkpoint, to pick up new files.
    """
    query = (all_feeds_stream(spark, folder, maps).drop("loaded_at")
             .writeStream.format("parquet").option("path", landing).option("checkpointLocation", checkpoint)
             .partitionBy("txn_date").trigger(availableNow=True).start())
    query.awaitTermination()


def read_landing(spark: SparkSession, landing: str) -> DataFrame:
    """The landing table's committed rows in the open-items layout."""
    return spark.read.schema(OPEN_ITEMS_SCHEMA).parquet(landing).select(*OPEN_ITEMS_SCHEMA.fieldNames())


@dataclass(frozen=True)
class Arrivals:
    """What a close needs: rules, the first opening items, and the stored rows that join each date."""

    rows: DataFrame
    rules: list[Rule]
    backlogs: dict[str, DataFrame]

    def backlog(self) -> dict[str, DataFrame]:
        return self.backlogs

    def arrivals(self, first: dt.date, last: dt.date) -> DataFrame:
        return self.rows.where(F.col("entered").between(F.lit(first), F.lit(last))).drop("load_date")


class ContinuousClose:
    """Closes dates of a span as micro-batches of feed rows arrive."""

    def __init__(self, spark: SparkSession, rules: list[Rule], backlogs: dict[str, DataFrame], root: str, start: DateLike,
                 end: DateLike, late_rows_join_later: bool = True, lateness: dt.timedelta = dt.timedelta(0)):
        """``late_rows_join_later`` is off for a ledger whose late rows belong to their own date, closed again if need be.

        ``lateness`` lets closes wait longer, so that fewer dates are closed again.
        """
        self.spark = spark
        self.rules = rules
        self.backlogs = backlogs
        self.root = root.rstrip("/")
        self.store = CloseStore(spark, f"{self.root}/closes")
        self.start, self.end = as_date(start), as_date(end)
        self.late_rows_join_later = late_rows_join_later
        self.lateness = lateness

    def _log(self) -> list:
        """One entry for each stored batch, and a second one once its rows are closed."""
        try:
            return self.spark.read.schema(BATCH_LOG).json(f"{self.root}/batches").collect()
        except AnalysisException:
            return []

    def _add_to_log(self, **entry) -> None:
        row = tuple(entry.get(name) for name in BATCH_LOG.fieldNames())
        self.spark.createDataFrame([row], BATCH_LOG).coalesce(1).write.mode("append").json(f"{self.root}/batches")

    def arrived(self) -> DataFrame:
        """All rows of the span that have arrived, with the close that they join."""
        paths = [f"{self.root}/arrived/batch={e['part']}" for e in self._log() if e["part"]]
        if not paths:
            return self.spark.createDataFrame([], ARRIVED)
        rows = self.spark.read.schema(ARRIVED).option("basePath", f"{self.root}/arrived").parquet(*paths)
        return rows.select(*ARRIVED.fieldNames())

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """Store one micro-batch, unless an earlier run did, and close the dates that are now complete."""
        if all(e["batch_id"] != batch_id for e in self._log()):
            self._land(batch, batch_id)
        latest = {}
        for entry in self._log():
            for feed, date in (entry["latest"] or {}).items():
                latest[feed] = max(date, latest.get(feed, date))
        if len(latest) == len(FEED_TABLES):
            # Rows of a date count as on time until the day after it is over.
            self._close_until(min(latest.values()) - dt.timedelta(days=2) - self.lateness)

    def _land(self, batch: DataFrame, batch_id: int) -> None:
        dated = batch.withColumn("loaded_on", F.to_date("loaded_at")).where(
            F.col("txn_date").between(F.lit(self.start), F.lit(self.end)))
        if not self.late_rows_join_later:
            dated = dated.withColumn("loaded_on", F.lit(None).cast("date"))
        part = f"{batch_id}-{uuid.uuid4().hex}"
        batch = batch.persist()
        by_size(with_entry(dated, self.end), "entered").write.partitionBy("entered").parquet(f"{self.root}/arrived/batch={part}")
        latest = {r["feed"]: r["day"] for r in batch.groupBy("feed").agg(F.to_date(F.max("loaded_at")).alias("day")).collect()
                  if r["day"]}
        batch.unpersist()
        stored = self.spark.read.schema(ARRIVED).parquet(f"{self.root}/arrived/batch={part}")
        self._add_to_log(batch_id=batch_id, part=part, first_close=stored.agg(F.min("entered")).first()[0], latest=latest)

    def _close_until(self, last: dt.date) -> None:
        """Close the open dates up to ``last``, and closed ones again from the first that got further rows."""
        log, closed = self._log(), self.store.committed_dates()
        done = {e["batch_id"] for e in log if not e["part"]}
        waiting = [e for e in log if e["part"] and e["batch_id"] not in done]
        first = closed[-1] + dt.timedelta(days=1) if closed else self.start
        first = min([first, *(e["first_close"] for e in waiting if e["first_close"])])
        last = min(self.end, max([last, *closed[-1:]]))
        if first <= last:
            close_span(Arrivals(self.arrived(), self.rules, self.backlogs), first, last, self.store, again=True)
        for entry in waiting:
            self._add_to_log(batch_id=entry["batch_id"])

    def finish(self) -> CloseStore:
        """Close every remaining date of the span (the input has ended)."""
        self._close_until(self.end)
        return self.store

    def outcomes(self) -> DataFrame:
        """Every row copy of the span and of the first opening items once, with what finally became of it.

        ``missed`` rows took part in no close.
        """
        settled = self.store.final_rows().select("feed", "id", "txn_date", F.col("closed").alias("run_date"), "status", "rule")
        return settled.unionByName(self.arrived().where("entered IS NULL").select(
            "feed", "id", "txn_date", F.lit(None).cast("date").alias("run_date"), F.lit("missed").alias("status"),
            F.lit(None).cast("string").alias("rule")))


def close_continuously(closer: ContinuousClose, folder: str, maps: dict[str, ColumnMapping],
                       max_files_per_trigger: int | None = None, input_ended: bool = False) -> ContinuousClose:
    """Stream the feeds in ``folder`` and close the dates of ``closer`` as their rows arrive.

    Runs until the files present have been processed; run it again for new files.
    Dates that on-time rows may still arrive for stay open, unless ``input_ended``
    says that there will be none.
    """
    query = (all_feeds_stream(closer.spark, folder, maps, max_files_per_trigger)
             .writeStream.foreachBatch(closer.handle)
             .option("checkpointLocation", f"{closer.root}/stream-checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if input_ended:
        closer.finish()
    return closer
