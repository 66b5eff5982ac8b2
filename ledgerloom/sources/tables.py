"""Scans: read a named table with its declared schema, or any SQL relation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.schemas import SOURCE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Location of one table: ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def enforce_schema(df: DataFrame, schema: T.StructType, what: str = "table") -> DataFrame:
    """Select exactly the declared columns, in order, with the declared types.

    A declared column that the data lacks is an error (no silent NULL column);
    extra columns are dropped.  Types already equal are left untouched, so the
    projection is free.
    """
    present = {f.name.lower(): f for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise ValueError(f"{what} lacks declared column(s): {', '.join(missing)}")
    cols = []
    for field in schema.fields:
        actual = present[field.name.lower()]
        col = F.col(f"`{actual.name}`")
        if actual.dataType != field.dataType:
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one table of ``tables_dir`` and enforce its declared schema.

    Filters and projections applied later still reach the parquet scan
    (``PushedFilters`` / ``ReadSchema``), because enforcing the schema is only
    a projection.
    """
    declared = schema if schema is not None else SOURCE_SCHEMAS.get(name)
    df = spark.read.parquet(table_path(tables_dir, name))
    return enforce_schema(df, declared, name) if declared is not None else df


def register_tables(spark: SparkSession, tables_dir: str, names: Iterable[str]) -> None:
    """Register tables as session views under their names, for SQL and scans."""
    for name in names:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """All rows and columns of a named table or view; names ignore letter case."""
    return spark.table(name)


def scan_relation(spark: SparkSession, relation: str) -> DataFrame:
    """A source given as SQL text: a table name or an aliased subquery.

    ``relation`` is what would follow ``FROM`` in ``SELECT * FROM <relation>``.
    """
    return spark.sql(f"SELECT * FROM {relation}")


#: The tables that closes read.
LEDGER_TABLES = ["feed_a", "feed_b", "feed_m", "backlog_a", "backlog_b", "match_rules", "column_map"]


def tables_state(spark: SparkSession, tables_dir: str, names: list[str]) -> int:
    """A number that changes when a file of the tables is added, removed or replaced; no file is read."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load([table_path(tables_dir, n) for n in names]))
    return files.agg(F.sum(F.xxhash64("path", "modificationTime", "length") % 1_000_000_007)).first()[0]
