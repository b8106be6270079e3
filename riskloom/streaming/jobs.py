"""Streaming jobs: the complaint upsert table, weekly distinct volumes, urgent
alerts and the latest API hit per complaint.

Each ``*_stream`` function starts a query over a streaming DataFrame and
returns the ``StreamingQuery``; progress lives in ``checkpoint`` so a stopped
query resumes where it left off.  ``run_to_completion`` processes everything
available now and stops.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions import parse_day, strip_ws
from riskloom.operators.extract import drop_blank_ids, latest_per_key
from riskloom.operators.text import urgency_reason
from riskloom.schema import FEED_COLUMNS
from riskloom.sources.publish import publish
from riskloom.sources.search_api import HIT_COLUMNS, classify_pages, hit_rows, quarantined_pages
from riskloom.streaming.sinks import BatchFileSink, KeyedMergeSink, read_merged


def _start(df: DataFrame, sink: Callable, checkpoint: str, name: str, output_mode: str = "append") -> StreamingQuery:
    return (
        df.writeStream.queryName(name)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )


def run_to_completion(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Complaint upsert -----------------------------------------------------------

UPSERT_TABLE = "complaints_current"


def _upsert_rows(batch: DataFrame) -> DataFrame:
    rows = drop_blank_ids(batch.select(*FEED_COLUMNS))
    return rows.select(*FEED_COLUMNS, F.array(F.col("published_at")).alias("_versions"))


def _upsert_merge(rows: DataFrame) -> DataFrame:
    latest = latest_per_key(rows.select(*FEED_COLUMNS))
    versions = F.array_sort(F.array_distinct(F.flatten(F.collect_list("_versions")))).alias("_versions")
    return latest.join(rows.groupBy("complaint_id").agg(versions), "complaint_id")


def _rejected_rows(batch: DataFrame) -> DataFrame:
    blank = F.coalesce(strip_ws("complaint_id"), F.lit("")) == F.lit("")
    return batch.agg(F.count_if(blank).alias("rejected_rows"))


def complaint_upsert_stream(feed_stream: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Merge arriving feed rows into one current row per complaint ID.

    A row replaces the stored one only when its ``published_at`` is later
    (ties keep the greatest row, so copies change nothing); the distinct
    publication times seen per ID are kept for ``version_count``.  Rows with
    an empty ID are counted per batch in ``complaints_rejected``.
    """
    upsert = KeyedMergeSink(root, UPSERT_TABLE, _upsert_rows, _upsert_merge)
    rejected = BatchFileSink(root, "complaints_rejected", _rejected_rows)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        upsert(batch, batch_id)
        rejected(batch, batch_id)
        batch.unpersist()

    return _start(feed_stream, sink, checkpoint, "complaint_upsert")


def read_upserted(spark: SparkSession, root: str) -> DataFrame:
    table = read_merged(spark, root, UPSERT_TABLE, _upsert_merge)
    return table.select(*FEED_COLUMNS, F.size("_versions").cast("long").alias("version_count"))


# Weekly distinct volume -----------------------------------------------------

WEEKLY_TABLE = "weekly_volume"


def weekly_volume_stream(feed_stream: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Distinct complaints per received week (Monday start), exact under late and repeated rows.

    Structured Streaming's de-duplication state remembers every (week, ID)
    pair; no watermark is set, because the counts must accept rows however
    late.  The per-week counts (one row per week) are republished whole each
    batch, which a replayed batch simply repeats.
    """
    ids = F.nullif(strip_ws("complaint_id"), F.lit(""))
    week = F.date_trunc("week", parse_day("date_received")).cast("date")
    pairs = (
        feed_stream.select(week.alias("week_start"), ids.alias("complaint_id"))
        .filter(F.col("week_start").isNotNull() & F.col("complaint_id").isNotNull())
        .dropDuplicates(["week_start", "complaint_id"])
    )
    counts = pairs.groupBy("week_start").agg(F.count(F.lit(1)).alias("complaints"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        publish(batch.select("week_start", "complaints"), root, WEEKLY_TABLE)

    return _start(counts, sink, checkpoint, "weekly_volume", "complete")


# Urgent alerts --------------------------------------------------------------

ALERTS_TABLE = "urgent_alerts"


def _alert_rows(batch: DataFrame) -> DataFrame:
    """Urgent versions; the reason is a generated column, so that filtering on it does not match every text again."""
    narrative = strip_ws(F.coalesce(F.col("complaint_what_happened"), F.lit("")))
    return drop_blank_ids(batch).select(
        "complaint_id",
        F.col("published_at").alias("first_flagged_at"),
        F.explode(F.array(urgency_reason(narrative))).alias("urgency_reason"),
        "company",
    ).filter(F.col("urgency_reason").isNotNull())


def _alert_merge(rows: DataFrame) -> DataFrame:
    first = F.min(F.struct("first_flagged_at", "urgency_reason", "company"))
    return rows.groupBy("complaint_id").agg(first.alias("_f")).select(
        "complaint_id", "_f.first_flagged_at", "_f.urgency_reason", "_f.company"
    )


def urgent_complaint_alerts_stream(feed_stream: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """One alert per complaint: its earliest published version with an urgent narrative."""
    return _start(feed_stream, KeyedMergeSink(root, ALERTS_TABLE, _alert_rows, _alert_merge), checkpoint, "urgent_alerts")


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    return read_merged(spark, root, ALERTS_TABLE, _alert_merge)


# Search hits ------------------------------------------------------------------

HITS_TABLE = "search_hits_latest"


def _hit_rows(batch: DataFrame) -> DataFrame:
    return hit_rows(classify_pages(batch)).select(*HIT_COLUMNS)


def _hit_merge(rows: DataFrame) -> DataFrame:
    order = F.struct(F.col("fetched_at"), F.col("page_id"), (-F.col("hit_rank")).alias("neg_rank"))
    others = [c for c in HIT_COLUMNS if c != "complaint_id"]
    best = F.max_by(F.struct(*[F.col(c) for c in others]), order)
    return rows.groupBy("complaint_id").agg(best.alias("_b")).select(
        "complaint_id", *[F.col(f"_b.{c}").alias(c) for c in others]
    )


def search_hits_stream(pages_stream: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Latest hit per complaint from arriving API pages; bad pages go to ``search_pages_quarantine``."""
    hits = KeyedMergeSink(root, HITS_TABLE, _hit_rows, _hit_merge)
    quarantine = BatchFileSink(root, "search_pages_quarantine", lambda b: quarantined_pages(classify_pages(b)))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        hits(batch, batch_id)
        quarantine(batch, batch_id)
        batch.unpersist()

    return _start(pages_stream, sink, checkpoint, "search_hits")


def read_latest_hits(spark: SparkSession, root: str) -> DataFrame:
    return read_merged(spark, root, HITS_TABLE, _hit_merge)
