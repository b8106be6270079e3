"""Streaming jobs run over the stored tables: each call streams everything
available from the table's folder, in batches of a bounded size, to completion."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.session import output_root
from riskloom.sources.publish import is_folder, read_published
from riskloom.streaming import jobs

COLUMN_ORDER_HITS = ["complaint_id", "page_id", "fetched_at", "hit_rank"]


#: Stored size of the files that one batch reads.
BATCH_BYTES = 1 << 30


def table_stream(spark: SparkSession, data_dir: str, name: str, max_bytes: int = BATCH_BYTES) -> DataFrame:
    """A streaming read of ``<data_dir>/<name>.parquet`` with the table's own schema.

    A stream reads folders.  A table stored as a folder of part files is streamed by
    its own path, a table that is one file by its name within ``data_dir``.

    Every batch commits its progress, its state and its own table, whatever it
    holds, so batches are bounded by bytes: many small files share one.
    """
    folder = data_dir.rstrip("/")
    table = f"{folder}/{name}.parquet"
    stream = spark.readStream.schema(spark.read.parquet(table).schema).option("maxBytesPerTrigger", max_bytes)
    if is_folder(spark, table):
        return stream.parquet(table)
    return stream.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def _run_folder(spark: SparkSession, job: str) -> str:
    return f"{output_root(spark)}/streams/{job}-{uuid.uuid4().hex[:12]}"


def complaint_upsert_stream_table(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _run_folder(spark, "complaint_upsert")
    jobs.run_to_completion(jobs.complaint_upsert_stream(table_stream(spark, data_dir, "complaint_feed"), root, f"{root}/_checkpoint"))
    return jobs.read_upserted(spark, root)


def weekly_volume_stream_table(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _run_folder(spark, "weekly_volume")
    jobs.run_to_completion(jobs.weekly_volume_stream(table_stream(spark, data_dir, "complaint_feed"), root, f"{root}/_checkpoint"))
    return read_published(spark, root, jobs.WEEKLY_TABLE)


def urgent_complaint_alerts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _run_folder(spark, "urgent_alerts")
    stream = table_stream(spark, data_dir, "complaint_feed")
    jobs.run_to_completion(jobs.urgent_complaint_alerts_stream(stream, root, f"{root}/_checkpoint"))
    return jobs.read_alerts(spark, root)


def search_hits_stream_table(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _run_folder(spark, "search_hits")
    jobs.run_to_completion(jobs.search_hits_stream(table_stream(spark, data_dir, "search_pages"), root, f"{root}/_checkpoint"))
    hits = jobs.read_latest_hits(spark, root)
    return hits.select(*COLUMN_ORDER_HITS, *[c for c in hits.columns if c not in COLUMN_ORDER_HITS]).withColumn(
        "hit_rank", F.col("hit_rank").cast("int")
    )
