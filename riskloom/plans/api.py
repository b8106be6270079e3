"""Search-API jobs: ingest saved pages, profile the newest complaints, check hits against the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import quality
from riskloom.operators.topics import cut_lineage
from riskloom.plans.warehouse import current_complaints_table
from riskloom.session import output_root, read_table
from riskloom.sources.publish import write_table
from riskloom.sources.search_api import HIT_COLUMNS, ingest_pages, latest_hits


def ingest_search_pages(pages: DataFrame, root: str) -> DataFrame:
    """Parse saved pages, write quarantined pages and hit rows as tables, return the hits."""
    hits, quarantine = ingest_pages(pages)
    write_table(quarantine, root, "search_pages_quarantine")
    return write_table(hits, root, "search_hits").select(*HIT_COLUMNS)


def ingest_search_pages_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_search_pages(read_table(spark, data_dir, "search_pages"), output_root(spark))


def profile_api_sample(hits: DataFrame, newest: int = 100, top: int = 10) -> DataFrame:
    """Profile the ``newest`` complaints seen in the API hits.

    Rows ``(section, item, n)``: kept rows, duplicate IDs, NULLs per hit
    column and value frequencies of timely, submitted_via, has_narrative,
    product and company (the last two limited to ``top`` values).
    """
    latest = latest_hits(hits)
    kept = cut_lineage(latest.orderBy(F.col("date_received").desc(), F.col("complaint_id").desc()).limit(newest))
    sections = [
        kept.agg(
            F.lit("rows").alias("section"), F.lit(None).cast("string").alias("item"), F.count(F.lit(1)).alias("n")
        ),
        kept.agg(
            F.lit("duplicate_ids").alias("section"),
            F.lit(None).cast("string").alias("item"),
            (F.count("complaint_id") - F.count_distinct("complaint_id")).alias("n"),
        ),
    ]
    nulls = quality.null_profile(kept.select(*HIT_COLUMNS))
    sections.append(nulls.select(F.lit("nulls").alias("section"), F.col("column_name").alias("item"), F.col("null_count").alias("n")))
    for field, limit in (("timely", None), ("submitted_via", None), ("has_narrative", None), ("product", top), ("company", top)):
        counts = quality.value_frequencies(kept, field, limit)
        if field == "has_narrative":
            counts = counts.withColumn("value", F.lower("value"))
        sections.append(
            counts.select(F.lit(f"values:{field}").alias("section"), F.col("value").alias("item"), F.col("frequency").alias("n"))
        )
    out = sections[0]
    for s in sections[1:]:
        out = out.unionByName(s)
    return out


def profile_api_sample_table(spark: SparkSession, data_dir: str) -> DataFrame:
    hits, _ = ingest_pages(read_table(spark, data_dir, "search_pages"))
    return profile_api_sample(hits)


def check_relationship_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """API hit complaint IDs that have no current complaint in the feed."""
    hits, _ = ingest_pages(read_table(spark, data_dir, "search_pages"))
    return quality.check_relationship(hits, "complaint_id", current_complaints_table(spark, data_dir), "complaint_id")


def latest_snapshot_rows_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from riskloom.plans.warehouse import complaint_feed
    from riskloom.sources.snapshots import latest_snapshot_rows

    return latest_snapshot_rows(complaint_feed(spark, data_dir), read_table(spark, data_dir, "snapshot_files"))
