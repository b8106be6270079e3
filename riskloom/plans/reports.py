"""Report, approximate-aggregate and anomaly jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import anomalies, approx, entities, lateness, level_shifts, marts, overview, reports, star, uncertainty
from riskloom.plans.warehouse import SCORED, complaint_feed, current_complaints_table, enriched_complaints
from riskloom.session import output_root
from riskloom.sources.publish import write_table


def executive_overview_table(spark: SparkSession, data_dir: str) -> DataFrame:
    enriched = enriched_complaints(spark, data_dir, *SCORED, "has_narrative")
    fact = star.fct_complaints(enriched)
    return reports.executive_overview(fact, enriched, star.dim_date(enriched), marts.monthly_trend(fact))


def company_concentration_table(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    enriched = enriched_complaints(spark, data_dir, *SCORED)
    scores = marts.company_risk_score(marts.company_risk_from_complaints(enriched))
    return reports.company_concentration(scores, top)


def product_issue_drivers_table(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    return reports.product_issue_drivers(enriched_complaints(spark, data_dir, *SCORED), top)


def approx_monthly_distinct_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_monthly_distinct(complaint_feed(spark, data_dir))


def approx_top_companies_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_companies(current_complaints_table(spark, data_dir))


def approx_send_delay_quantiles_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_send_delay_quantiles(enriched_complaints(spark, data_dir, "product", "date_sent_to_company"))


def complaint_spikes_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.complaint_spikes(enriched_complaints(spark, data_dir, "company", "product"))


def emerging_issues_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.emerging_issues(enriched_complaints(spark, data_dir, "issue"))


def expected_monthly_volume_table(spark: SparkSession, data_dir: str, as_of: date | str = "2026-01-05") -> DataFrame:
    """Monthly volume corrected for complaints that are still to be published."""
    return lateness.expected_monthly_volume(complaint_feed(spark, data_dir), as_of)


def time_to_close_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long complaints about each product stay open."""
    return lateness.time_to_close(complaint_feed(spark, data_dir))


def company_entities_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company names linked to one entity each."""
    return entities.company_entities(enriched_complaints(spark, data_dir, "company"))


def period_overview_table(spark: SparkSession, data_dir: str, ranges: DataFrame | None = None, out_root: str | None = None) -> DataFrame:
    """Executive figures of every range of days, by default all ranges of whole months, from stored daily summaries."""
    enriched = enriched_complaints(spark, data_dir, "company", "timely", "date_sent_to_company", "has_narrative")
    summaries = write_table(overview.summarize_days(enriched), out_root or output_root(spark), "daily_summaries")
    return overview.period_overview(summaries, overview.month_ranges(summaries) if ranges is None else ranges)


def risk_score_intervals_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """How certain each company's risk score and rank are."""
    return uncertainty.risk_score_intervals(enriched_complaints(spark, data_dir, *SCORED))


def volume_level_shifts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """When the weekly volume of a company or product changed lastingly."""
    return level_shifts.volume_level_shifts(enriched_complaints(spark, data_dir, "company", "product"))
