"""Warehouse jobs: current complaints through staging, the star schema, the marts
and the company risk score.

Each ``*_table`` function is a self-contained job over the complaint feed in
``data_dir``.  Within one job the enriched complaints feed several branches
(dimensions and fact); their identical de-duplication shuffle is planned once
and reused by Spark.  ``company_risk_report`` is the production path: it
writes every model once and reads the stored tables back, so later models
start from Parquet instead of recomputing the lineage.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import strip_ws
from riskloom.operators import marts, star
from riskloom.operators.extract import current_complaints, drop_blank_ids
from riskloom.operators.history import complaint_history
from riskloom.operators.staging import enrich_complaints, stage_complaints
from riskloom.schema import FEED_COLUMNS
from riskloom.session import output_root, read_table
from riskloom.sources.publish import write_table


def complaint_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "complaint_feed").select(*FEED_COLUMNS)


def drop_blank_ids_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows with stripped, non-blank complaint IDs (copies kept)."""
    return drop_blank_ids(complaint_feed(spark, data_dir))


def current_complaints_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per complaint: its most recently published version."""
    return current_complaints(complaint_feed(spark, data_dir))


def staged_complaints_table(spark: SparkSession, data_dir: str, quarantine_to: str | None = None) -> DataFrame:
    """Staged current complaints.  Rows with unparseable received dates are
    written to the ``stage_complaints_quarantine`` table below the output root."""
    staged, quarantine = stage_complaints(current_complaints_table(spark, data_dir))
    write_table(quarantine, quarantine_to or output_root(spark), "stage_complaints_quarantine")
    return staged


#: Source fields behind the measures, spreads and names of the scorecards and trends.
SCORED = ("company", "product", "sub_product", "issue", "sub_issue", "state", "timely")


def enriched_complaints(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Enriched current complaints, from the received date and the given source fields alone; all fields by default.

    Other fields are neither read nor shuffled when the newest versions are found; they are null.
    The field has_narrative stands for the narratives where only their presence matters.
    """
    feed = complaint_feed(spark, data_dir)
    if "has_narrative" in fields:
        feed = feed.withColumn("complaint_what_happened", F.when(strip_ws("complaint_what_happened") != "", "present"))
        fields = tuple("complaint_what_happened" if name == "has_narrative" else name for name in fields)
    if fields:
        feed = feed.select("complaint_id", "date_received", *fields, "published_at")
    unread = {name: F.lit(None).cast("string") for name in FEED_COLUMNS if name not in feed.columns}
    staged, _ = stage_complaints(current_complaints(feed).withColumns(unread))
    return enrich_complaints(staged)


def enriched_complaints_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged complaints with calendar parts, days to forward and 0/1 flags."""
    return enriched_complaints(spark, data_dir)


def dim_company_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_company(enriched_complaints(spark, data_dir, "company"))


def dim_product_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_product(enriched_complaints(spark, data_dir, "product", "sub_product"))


def dim_issue_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_issue(enriched_complaints(spark, data_dir, "issue", "sub_issue"))


def dim_geography_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_geography(enriched_complaints(spark, data_dir, "state"))


def dim_submission_channel_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_submission_channel(enriched_complaints(spark, data_dir, "submitted_via"))


def dim_date_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_date(enriched_complaints(spark, data_dir, "state"))


def fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.fct_complaints(enriched_complaints(spark, data_dir))


def fct_complaints_table(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the fact table partitioned by received month and return it as stored."""
    stored = write_table(fact(spark, data_dir), out_root or output_root(spark), "fct_complaints", ["received_month"])
    return stored.select(*star.FACT_COLUMNS)


def company_risk_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.company_risk_from_complaints(enriched_complaints(spark, data_dir, *SCORED))


def product_risk_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.product_risk_from_complaints(enriched_complaints(spark, data_dir, *SCORED))


def issue_risk_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.issue_risk_from_complaints(enriched_complaints(spark, data_dir, *SCORED))


def geography_risk_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.geography_risk_from_complaints(enriched_complaints(spark, data_dir, *SCORED))


def monthly_trend_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.monthly_trend(star.fct_complaints(enriched_complaints(spark, data_dir, *SCORED)))


def company_risk_score_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.company_risk_score(company_risk_table(spark, data_dir))


def company_product_risk_table(spark: SparkSession, data_dir: str) -> DataFrame:
    enriched = enriched_complaints(spark, data_dir, *SCORED)
    return marts.company_product_risk(star.fct_complaints(enriched), star.dim_company(enriched))


def product_monthly_trend_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.product_monthly_trend(enriched_complaints(spark, data_dir, *SCORED))


def issue_monthly_trend_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.issue_monthly_trend(enriched_complaints(spark, data_dir, *SCORED))


def highest_risk_combinations_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.highest_risk_combinations(enriched_complaints(spark, data_dir, *SCORED))


def complaint_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return complaint_history(complaint_feed(spark, data_dir))


def year_over_year_growth_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.year_over_year_growth(monthly_trend_table(spark, data_dir))


def build_star(enriched: DataFrame, root: str) -> dict[str, DataFrame]:
    """Write the six dimensions and the fact (partitioned by month); return the stored tables."""
    tables = {
        "dim_company": star.dim_company(enriched),
        "dim_product": star.dim_product(enriched),
        "dim_issue": star.dim_issue(enriched),
        "dim_geography": star.dim_geography(enriched),
        "dim_submission_channel": star.dim_submission_channel(enriched),
        "dim_date": star.dim_date(enriched),
    }
    # The dimensions are small, independent jobs: submit them together so
    # their tasks share the executors instead of queueing one job at a time.
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        futures = {name: pool.submit(write_table, df, root, name) for name, df in tables.items()}
        stored = {name: f.result() for name, f in futures.items()}
    stored["fct_complaints"] = write_table(star.fct_complaints(enriched), root, "fct_complaints", ["received_month"]).select(
        *star.FACT_COLUMNS
    )
    return stored


def company_risk_report(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Which companies are highest risk?  Raw feed to the stored risk-score table.

    Stages the current complaints once (written to Parquet, which also cuts
    the lineage), writes the dimensions and the fact, then the company
    scorecard and the risk score, each read back from storage.
    """
    root = out_root or output_root(spark)
    current = current_complaints_table(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    staged, quarantine = stage_complaints(current)
    write_table(quarantine, root, "stage_complaints_quarantine")
    enriched = write_table(enrich_complaints(staged), root, "int_complaints_enriched")
    tables = build_star(enriched, root)
    scorecard = write_table(marts.company_risk(tables["fct_complaints"], tables["dim_company"]), root, "mart_company_risk")
    scores = write_table(marts.company_risk_score(scorecard), root, "mart_company_risk_score")
    current.unpersist()
    return scores
