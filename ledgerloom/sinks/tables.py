"""Sinks: replace, append, traced append, empty tables and routing, all by table name in Spark's catalog.

* A first write creates the table and fixes its schema; later writes are aligned
  to it by column name and cast to its types.
* :meth:`Database.replace` writes the new rows to a table of their own and then
  swaps the names, so the new rows may come from the table that they replace, and
  a failed write leaves it as it was.
* The replaced rows are dropped if this session wrote them; those of earlier
  sessions stay in the database as ``<name>_before_<hex>``, for their owner to drop.
* Writes return how many rows they wrote, counted on the way without another scan.

A table has one writer at a time.  A frame that was read before its table was
replaced can't be computed afterwards.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.operators.transforms import Predicate, filter_chain
from ledgerloom.session import by_size
from ledgerloom.sources.views import StageViews

WRITE_MODES = ("replace", "append")


def align(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` taken from ``df`` by name (any letter case) and cast to its types."""
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise ValueError(f"input lacks column(s) of the table: {', '.join(missing)}")
    return df.select(*[F.col(f"`{present[f.name.lower()]}`").cast(f.dataType).alias(f.name) for f in schema.fields])


class Database:
    """The tables of one database in Spark's catalog."""

    def __init__(self, spark: SparkSession, name: str, location: str | None = None, fmt: str = "parquet"):
        """Use the database ``name``; create it if needed, at ``location`` or in the warehouse."""
        self.spark = spark
        self.name = name
        self.fmt = fmt
        self._written: set[str] = set()
        place = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{place}")

    def full_name(self, table: str) -> str:
        return f"`{self.name}`.`{table.lower()}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.full_name(table))

    def tables(self) -> list[str]:
        return sorted(t.name for t in self.spark.catalog.listTables(self.name) if not t.isTemporary)

    def read(self, table: str) -> DataFrame:
        """The table's current rows; names ignore letter case."""
        return self.spark.table(self.full_name(table))

    def create_empty_like(self, table: str, df: DataFrame) -> DataFrame:
        """Create ``table`` with ``df``'s schema and no rows, unless it exists; return it."""
        if not self.exists(table):
            self._create(table, self.spark.createDataFrame([], df.schema))
        return self.read(table)

    def _create(self, table: str, df: DataFrame) -> int:
        counted, rows = self._counted(df)
        counted.write.format(self.fmt).saveAsTable(self.full_name(table))
        self._written.add(table.lower())
        return rows.get.get("rows", 0)

    def _insert(self, table: str, df: DataFrame) -> int:
        counted, rows = self._counted(df)
        counted.write.insertInto(self.full_name(table))
        return rows.get.get("rows", 0)

    @staticmethod
    def _counted(df: DataFrame) -> tuple[DataFrame, Observation]:
        rows = Observation()
        return by_size(df).observe(rows, F.count(F.lit(1)).alias("rows")), rows

    def _rename(self, table: str, new: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.full_name(table)} RENAME TO {self.full_name(new)}")
        if table.lower() in self._written:
            self._written.remove(table.lower())
            self._written.add(new.lower())

    def replace(self, table: str, df: DataFrame) -> int:
        """Replace all rows, also by rows of the table itself; create the table when absent."""
        if not self.exists(table):
            return self._create(table, df)
        new, old = (f"{table}_{state}_{uuid.uuid4().hex[:12]}" for state in ("next", "before"))
        count = self._create(new, align(df, self.read(table).schema))
        self._rename(table, old)
        self._rename(new, table)
        if old.lower() in self._written:
            self.spark.sql(f"DROP TABLE {self.full_name(old)}")
            self._written.remove(old.lower())
        return count

    def append(self, table: str, df: DataFrame, stage: str | Column | None = None, trace_suffix: str = "_trace") -> int:
        """Append rows without removing duplicates; create the table when absent, also for no rows.

        With ``stage``, a name or a column of ``df``, each appended row is also kept
        in ``<table><trace_suffix>`` with its stage.
        """
        schema = self.create_empty_like(table, df).schema
        if stage is None:
            return self._insert(table, align(df, schema))
        staged = df.withColumn("_stage", F.lit(stage) if isinstance(stage, str) else stage.cast("string"))
        staged = staged.persist()
        try:
            count = self._insert(table, align(staged, schema))
            traced = T.StructType([*schema.fields, T.StructField("stage", T.StringType())])
            rows = align(staged.drop("stage").withColumnRenamed("_stage", "stage"), traced)
            self.create_empty_like(f"{table}{trace_suffix}", rows)
            self._insert(f"{table}{trace_suffix}", rows)
            return count
        finally:
            staged.unpersist()

    def write(self, table: str, df: DataFrame, mode: str) -> int:
        """Write with an explicit mode; unknown modes are an error, never a silent no-op."""
        if mode == "replace":
            return self.replace(table, df)
        if mode == "append":
            return self.append(table, df)
        raise ValueError(f"unknown write mode {mode!r}; use one of {WRITE_MODES}")


# --------------------------------------------------------------------------
# routing


@dataclass
class Output:
    """One routed output: a name, its filters and where its rows go."""

    name: str
    predicates: Sequence[Predicate] = field(default_factory=list)
    mode: str = "replace"             # replace, append or view
    table: str | None = None          # defaults to the output name


def route_outputs(df: DataFrame, outputs: Sequence[Output], database: Database | None = None,
                  stage: StageViews | None = None) -> dict[str, DataFrame]:
    """Send one result to several outputs, each through its own filters.

    A row may reach several outputs or none.  Tables go to ``database``, views to
    ``stage``, which refuses names of permanent tables.  The input is computed once
    and released after the last write.  Returns each output read back by its name.
    """
    for out in outputs:
        if out.mode not in (*WRITE_MODES, "view"):
            raise ValueError(f"output {out.name}: unknown mode {out.mode!r}")
        if (stage if out.mode == "view" else database) is None:
            raise ValueError(f"output {out.name} has mode {out.mode}, but there is nothing to hold it")
    cached = df.persist()
    try:
        result = {}
        for out in outputs:
            rows, target = filter_chain(cached, out.predicates), out.table or out.name
            if out.mode == "view":
                result[out.name] = stage.register(target, rows)
                result[out.name].count()  # the view keeps its rows before the input is released
            else:
                database.write(target, rows, out.mode)
                result[out.name] = database.read(target)
        return result
    finally:
        cached.unpersist()
