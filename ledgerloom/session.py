"""Session helpers: building a session, and the shared work folder.

Everything the library materializes (lineage cuts, close stores, sink tables
created by the bundled jobs) lives under the folder the cluster names in
``spark.checkpoint.dir``.  That folder must be on shared storage on a real
cluster; the library never falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app_name: str = "ledgerloom",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings the library is tuned for (AQE, UTC, no UI)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        # Skip capturing Python call sites for every Column call: iterative
        # plans build many expressions and the capture costs JVM round trips.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (per-application subfolder)."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder before running a job"
    )


def work_folder(spark: SparkSession, label: str, key: str | None = None) -> str:
    """A folder under the checkpoint root.

    With ``key`` the folder is stable for the application, so a job called
    twice with the same key finds its earlier results; without it the folder
    is new for every call.
    """
    suffix = hashlib.sha1(key.encode()).hexdigest()[:16] if key is not None else uuid.uuid4().hex
    return f"{checkpoint_root(spark)}/ledgerloom/{label}-{suffix}"


def by_size(df: DataFrame, *columns: str) -> DataFrame:
    """Let Spark choose the partitions of a frame by their size before it is stored.

    Unions add up their inputs' partitions, so iterative plans would otherwise
    multiply tiny ones; large or skewed partitions are split.  Rows that agree in
    ``columns`` stay together as far as size allows.
    """
    return df.hint("rebalance", *columns)


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write a frame to a new shared folder and read it back: a lineage cut in fewer bytes than a checkpoint."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Cuts lineage with a reliable checkpoint into ``spark.checkpoint.dir``.

    Used between the steps of iterative plans (one rule of a cascade, one day
    of a close), so plans stay linear in the number of steps and a lost
    executor only recomputes from the last written step.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or work_folder(spark, "scratch")
        self._n = 0

    def materialize(self, df: DataFrame, label: str = "step") -> DataFrame:
        """Compute ``df`` once, store it reliably, and return a frame reading the stored copy."""
        self._n += 1
        checkpoint_root(self.spark)
        return by_size(df).checkpoint(eager=True)
