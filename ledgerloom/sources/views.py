"""Session views that live for one stage of work."""

from __future__ import annotations

from collections.abc import Sequence
from typing import ClassVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


class StageViews:
    """Named, cached views of one stage; released together when the stage ends.

    A view may not take the name of a permanent table of the current database or
    of ``databases``, in any letter case; registering a name again replaces the
    earlier view.  A stage ends with its ``with`` block, or when the next one begins::

        with StageViews(spark) as stage:
            b = stage.register("staged_b", conformed_b)
            ...

        stage = StageViews.begin(spark)     # ends the stage begun before, if any
    """

    _begun: ClassVar[dict[str, StageViews]] = {}

    def __init__(self, spark: SparkSession, databases: Sequence[str] = ()):
        self.spark = spark
        self.databases = list(databases)
        self._views: dict[str, DataFrame] = {}

    @classmethod
    def begin(cls, spark: SparkSession, databases: Sequence[str] = ()) -> StageViews:
        """Start a stage whose views last until the application begins its next one."""
        application = spark.sparkContext.applicationId
        if application in cls._begun:
            cls._begun[application].release()
        cls._begun[application] = cls(spark, databases)
        return cls._begun[application]

    def _permanent(self, name: str) -> bool:
        databases = {self.spark.catalog.currentDatabase(), *self.databases}
        return any(not t.isTemporary and t.name.lower() == name.lower()
                   for database in databases for t in self.spark.catalog.listTables(database))

    def register(self, name: str, df: DataFrame, cache: bool = True) -> DataFrame:
        """Keep ``df`` under ``name`` and return it read back by that name."""
        if self._permanent(name):
            raise ValueError(f"{name} is the name of a permanent table")
        previous = self._views.pop(name.lower(), None)
        if previous is not None:
            previous.unpersist()
        kept = df.persist(StorageLevel.MEMORY_AND_DISK) if cache else df
        kept.createOrReplaceTempView(name)
        self._views[name.lower()] = kept
        return self.spark.table(name)

    def release(self) -> None:
        """Drop this stage's views and free their cached rows."""
        for name, df in self._views.items():
            self.spark.catalog.dropTempView(name)
            df.unpersist()
        self._views.clear()

    def __enter__(self) -> StageViews:
        return self

    def __exit__(self, *exc) -> None:
        self.release()
