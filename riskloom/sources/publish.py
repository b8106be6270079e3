"""Audited full replacement of a Parquet table.

A table lives in ``<root>/<name>/`` as immutable versions ``v<stamp>-<id>/``.
``publish`` writes a new version beside the current one, runs the audit on
what was actually written, and only then creates the version's ``_COMMITTED``
marker (a single file creation, atomic on every Hadoop file system).  Readers
take the newest committed version, so a failed write or audit leaves the
previous table visible in full and no reader ever sees a partial table.
A version that fails its audit is removed again, as this run made it; older
versions are never removed here (retention is an operator decision).
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return fs.getFileStatus(p).isDirectory()


def _committed_versions(spark: SparkSession, table_dir: str) -> list[str]:
    fs, base, jvm = _fs(spark, table_dir)
    if not fs.exists(base):
        return []
    out = []
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v"):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), MARKER)):
                out.append(name)
    return sorted(out)


def _next_version(spark: SparkSession, table_dir: str) -> str:
    """A version name that sorts after every committed one, whatever the clock says."""
    newest = max((int(name[1:].split("-")[0]) for name in _committed_versions(spark, table_dir)), default=0)
    return f"v{max(time.time_ns(), newest + 1):020d}-{uuid.uuid4().hex[:8]}"


def current_version_path(spark: SparkSession, root: str, name: str) -> str | None:
    """Path of the newest committed version of a table, or None."""
    table_dir = f"{root.rstrip('/')}/{name}"
    versions = _committed_versions(spark, table_dir)
    return f"{table_dir}/{versions[-1]}" if versions else None


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the newest committed version of a published table."""
    path = current_version_path(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"no committed version of {name} under {root}")
    return spark.read.parquet(path)


def publish(
    df: DataFrame,
    root: str,
    name: str,
    audit: Callable[[DataFrame], None] | None = None,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
) -> DataFrame:
    """Write ``df`` as a new version of ``name``, audit it, then commit it.

    ``audit`` receives the written data and raises to reject it.  Returns the
    committed table as read back.  ``fmt`` is ``parquet`` or ``csv`` (headered).
    """
    spark = df.sparkSession
    version = _next_version(spark, f"{root.rstrip('/')}/{name}")
    path = f"{root.rstrip('/')}/{name}/{version}"
    if partition_by:
        # Rebalance on the partition columns: adaptive execution then writes
        # files of about the advisory partition size per folder, splitting a
        # hot partition value over several tasks instead of one.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        if fmt == "csv":
            writer.option("header", True).option("escape", '"').csv(path)
            written = spark.read.schema(df.schema).option("header", True).option("escape", '"').csv(path)
        else:
            writer.parquet(path)
            written = spark.read.parquet(path)
        if audit is not None:
            audit(written)
    except Exception:
        fs, p, _ = _fs(spark, path)
        if fs.exists(p):
            fs.delete(p, True)
        raise
    fs, p, jvm = _fs(spark, path)
    fs.create(jvm.org.apache.hadoop.fs.Path(p, MARKER), False).close()
    return written


def write_table(df: DataFrame, root: str, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Publish without an audit and return the table as read back."""
    return publish(df, root, name, None, partition_by)


def published_names(spark: SparkSession, root: str) -> list[str]:
    """Names of the tables below ``root`` that have a committed version."""
    fs, base, _ = _fs(spark, root)
    if not fs.exists(base):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(base) if st.isDirectory()]
    return sorted(n for n in names if _committed_versions(spark, f"{root.rstrip('/')}/{n}"))
