"""Feed loading: column maps, conforming, and date-filtered loads.

Every feed is read with its declared schema, filtered on its raw date column
(so the filter reaches the parquet scan), then renamed into the conformed
layout.  Values are never trimmed or rewritten: ``''`` stays ``''`` and NULL
stays NULL.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.schemas import (
    BACKLOG_TABLES,
    CONFORMED_COLUMNS,
    CONFORMED_SCHEMA,
    FEED_TABLES,
    MOVEMENT_COLUMNS,
    OPEN_ITEMS_SCHEMA,
)
from ledgerloom.sources.tables import read_table

DateLike = dt.date | str


def as_date(value: DateLike) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


@dataclass(frozen=True)
class ColumnMapping:
    """Ordered (source column, target column) pairs of one feed."""

    feed: str
    pairs: tuple[tuple[str, str], ...]

    def source_for(self, target: str) -> str:
        for source, tgt in self.pairs:
            if tgt == target:
                return source
        raise KeyError(f"feed {self.feed} maps no column to {target}")

    @property
    def targets(self) -> list[str]:
        return [t for _, t in self.pairs]


def load_column_maps(spark: SparkSession, tables_dir: str) -> dict[str, ColumnMapping]:
    """Read the column map configuration (a fixed, tiny table) into mappings.

    Repeated rows of the same (feed, position) are copies and collapse to one.
    """
    rows = (
        read_table(spark, tables_dir, "column_map")
        .dropDuplicates(["feed", "position"])
        .orderBy("feed", "position")
        .collect()
    )
    grouped: dict[str, list[tuple[str, str]]] = {}
    for row in rows:
        grouped.setdefault(row["feed"], []).append((row["source_column"], row["target_column"]))
    return {feed: ColumnMapping(feed, tuple(pairs)) for feed, pairs in grouped.items()}


def conform(df: DataFrame, mapping: ColumnMapping | list[tuple[str, str]]) -> DataFrame:
    """Select, rename and order columns into the mapped layout.

    Mapping entries are column names (not expressions); a mapped source column
    the input lacks raises ``ValueError``.  Unmapped columns are dropped.
    """
    pairs = mapping.pairs if isinstance(mapping, ColumnMapping) else tuple(mapping)
    present = set(df.columns)
    missing = [src for src, _ in pairs if src not in present]
    if missing:
        raise ValueError(f"mapped source column(s) missing: {', '.join(missing)}")
    return df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in pairs])


def _typed(df: DataFrame) -> DataFrame:
    """Cast conformed columns to the conformed types (no-op when already equal)."""
    types = {f.name: f.dataType for f in CONFORMED_SCHEMA.fields}
    return df.select(
        *[
            F.col(c).cast(types[c]).alias(c) if c in types and df.schema[c].dataType != types[c] else F.col(c)
            for c in df.columns
        ]
    )


def load_feed(spark: SparkSession, tables_dir: str, feed: str, run_date: DateLike | None = None,
              mapping: ColumnMapping | None = None, usable_card_only: bool = False,
              raw: DataFrame | None = None) -> DataFrame:
    """Conformed rows of one feed ('A', 'B' or 'M'), optionally of one run date.

    The date filter is written on the raw column before renaming so that it is
    pushed into the parquet scan.  ``usable_card_only`` keeps rows whose card
    is neither NULL nor ''; this is how movements are loaded for a close.
    ``raw`` reuses an already opened scan of the feed's table.
    """
    if mapping is None:
        mapping = load_column_maps(spark, tables_dir)[feed]
    if raw is None:
        raw = read_table(spark, tables_dir, FEED_TABLES[feed])
    if run_date is not None:
        raw = raw.filter(F.col(f"`{mapping.source_for('txn_date')}`") == F.lit(as_date(run_date)))
    if usable_card_only:
        card = F.col(f"`{mapping.source_for('card')}`")
        raw = raw.filter(card.isNotNull() & (card != F.lit("")))
    return _typed(conform(raw, mapping))


def load_backlog(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    """Opening open items of feed 'A' or 'B' (already in the conformed layout)."""
    return read_table(spark, tables_dir, BACKLOG_TABLES[feed]).select(*CONFORMED_COLUMNS)


def with_alternates(df: DataFrame) -> DataFrame:
    """Pad a four-column movement frame with NULL alternate cards."""
    out = df
    for name in CONFORMED_COLUMNS[len(MOVEMENT_COLUMNS):]:
        if name not in out.columns:
            out = out.withColumn(name, F.lit(None).cast("string"))
    return out.select(*CONFORMED_COLUMNS)


def union_feeds(frames: dict[str, DataFrame]) -> DataFrame:
    """All feeds in one frame with the feed letter first; M gets NULL alternates."""
    parts = [with_alternates(df).select(F.lit(feed).alias("feed"), *CONFORMED_COLUMNS)
             for feed, df in frames.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(*[F.col(f.name).cast(f.dataType) for f in OPEN_ITEMS_SCHEMA.fields])
