"""Session helpers: a configured local session for tests and tools, and the shared folder."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_STEPS: ContextVar[list[DataFrame] | None] = ContextVar("steps", default=None)


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "ohlcspark") -> SparkSession:
    """A local session with the settings the library relies on (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", os.environ.get("OHLCSPARK_DRIVER_MEMORY", "12g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Tables that cut lineage or that jobs publish are written here, never to a machine-local
    temporary folder, so that they survive the loss of an executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return "/".join([base.rstrip("/"), *parts])


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Use the session's checkpoint folder; set ``default`` only where none is configured."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        base = default
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of each query at its end, not when the driver happens to collect its garbage.

    Jobs that write one wide table after the other would otherwise need disk for the shuffles of all of them.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` as written to the checkpoint folder; inside :func:`brief_steps` it is there until the block ends."""
    kept, steps = df.checkpoint(eager=True), _STEPS.get()
    if steps is not None:
        steps.append(kept)
    return kept


@contextmanager
def brief_steps(spark: SparkSession) -> Iterator[None]:
    """Remove what was checkpointed inside the block at its end, when the table made from it is written.

    Nothing made inside the block may be read after it, except from the tables that it wrote.
    """
    steps: list[DataFrame] = []
    token = _STEPS.set(steps)
    try:
        yield
    finally:
        _STEPS.reset(token)
        for df in steps:
            path = spark._jvm.org.apache.hadoop.fs.Path(df._jdf.queryExecution().logical().rdd().getCheckpointFile().get())
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
