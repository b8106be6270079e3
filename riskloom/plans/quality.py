"""Data-quality jobs over the complaint feed and the warehouse models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import marts, quality, star
from riskloom.operators.staging import stage_complaints
from riskloom.plans.warehouse import SCORED, complaint_feed, current_complaints_table, enriched_complaints

#: Fields the source declares not null, checked on staged complaints.
REQUIRED_STAGED = ["product", "issue", "company", "received_at", "is_timely_response"]


def raw_quality_report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.raw_quality_report(complaint_feed(spark, data_dir))


def key_audit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.key_audit(complaint_feed(spark, data_dir), "complaint_id")


def null_profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_profile(complaint_feed(spark, data_dir))


def value_counts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.value_counts(complaint_feed(spark, data_dir))


def table_profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.table_profile(complaint_feed(spark, data_dir))


def check_not_null_table(spark: SparkSession, data_dir: str) -> DataFrame:
    staged, _ = stage_complaints(current_complaints_table(spark, data_dir))
    return quality.check_not_null(staged, "complaint_id", REQUIRED_STAGED)


def check_unique_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_unique(star.dim_product(enriched_complaints(spark, data_dir, "product", "sub_product")), "product_key")


def check_accepted_values_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_accepted_values(complaint_feed(spark, data_dir), "timely", ["Yes", "No"])


def _marts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    enriched = enriched_complaints(spark, data_dir, *SCORED)
    fact = star.fct_complaints(enriched)
    return fact, {
        "company": marts.company_risk_from_complaints(enriched),
        "product": marts.product_risk_from_complaints(enriched),
        "issue": marts.issue_risk_from_complaints(enriched),
        "geography": marts.geography_risk_from_complaints(enriched),
        "monthly": marts.monthly_trend(fact),
    }


def reconcile_mart_totals_table(spark: SparkSession, data_dir: str) -> DataFrame:
    fact, mart_tables = _marts(spark, data_dir)
    return quality.reconcile_mart_totals(fact, mart_tables)


def reconcile_score_rows_table(spark: SparkSession, data_dir: str) -> DataFrame:
    enriched = enriched_complaints(spark, data_dir, *SCORED)
    scorecard = marts.company_risk_from_complaints(enriched)
    return quality.reconcile_score_rows(scorecard, marts.company_risk_score(scorecard))


def check_trend_lag_continuity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_trend_lag_continuity(marts.monthly_trend(star.fct_complaints(enriched_complaints(spark, data_dir, *SCORED))))
