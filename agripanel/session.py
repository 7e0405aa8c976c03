"""Session helpers: shared work folders and a session builder for command-line use."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Intermediate tables, fitted models and streaming state are written below it,
    so they survive the loss of an executor.  The setting is read from the
    session; a job never invents a machine-local folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach (for example an object-store or HDFS path)"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, e.g. ``work_path(spark, "models", "forest")``."""
    return "/".join([shared_dir(spark), *[p.strip("/") for p in parts]])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path below the shared folder for a one-off intermediate table."""
    return work_path(spark, *parts, uuid.uuid4().hex)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet below the shared folder and return the written table.

    Used where a table is read several times by later steps (for example by the
    sequential outlier trim).  Each later read takes only the columns it needs and
    filters while scanning, the planner knows the table's size, and a lost executor
    costs a re-read instead of the upstream joins.
    """
    path = fresh_path(df.sparkSession, "tables")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def finished_copies(spark: SparkSession, path: str) -> list[str]:
    """The folders below ``path`` that hold a completely written table, in the order of their names."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(str(f.getPath().getParent()) for f in found or [])


def finished_copy(spark: SparkSession, path: str) -> str | None:
    """The folder below ``path`` that an earlier call of :func:`written_once` finished writing, if any."""
    return next(iter(finished_copies(spark, path)), None)


def written_once(spark: SparkSession, path: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The table kept at ``path``; ``make`` is called only where no finished copy lies there yet.

    Every attempt writes a folder of its own, so one that was stopped half-way is passed over and the next starts clean.
    """
    if not finished_copy(spark, path):
        make().write.parquet(f"{path}/{uuid.uuid4().hex}")
    return spark.read.parquet(finished_copy(spark, path))


def export_path(spark: SparkSession, name: str, data_dir: str) -> str:
    """Where the export ``name`` of one source folder lies; other sources have folders of their own."""
    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return work_path(spark, "exports", name, source)


def build_session(app_name: str = "agripanel", master: str | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for (AQE, UTC, no UI)."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
