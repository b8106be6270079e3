"""Star schema: six dimensions and the complaint fact.

Every dimension key is a deterministic hash of the natural key, so the fact
computes its keys with expressions instead of joining the dimensions.  A fact
key therefore always exists in its dimension, and building the fact needs no
shuffle at all: it is a narrow projection of the enriched complaints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import hashed_key

UNKNOWN = "UNKNOWN"


def company_key(company="company"):
    return hashed_key(company)


def product_key(product="product", sub_product="sub_product"):
    return hashed_key(product, sub_product)


def issue_key(issue="issue", sub_issue="sub_issue"):
    return hashed_key(issue, sub_issue)


def geography_key(state="state"):
    return hashed_key(F.coalesce(F.col(state), F.lit(UNKNOWN)))


def channel_key(channel="submitted_via"):
    return hashed_key(F.coalesce(F.col(channel), F.lit(UNKNOWN)))


def date_key(d="received_date"):
    c = F.col(d)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def dim_company(enriched: DataFrame) -> DataFrame:
    """One row per company ignoring case; the canonical name is the smallest spelling."""
    return (
        enriched.filter(F.col("company").isNotNull())
        .groupBy(F.lower("company").alias("company_lower"))
        .agg(F.min("company").alias("company_name"))
        .select(F.md5("company_lower").alias("company_key"), "company_name")
    )


def _pair_dimension(enriched: DataFrame, level: str, sub_level: str, key_name: str) -> DataFrame:
    return (
        enriched.filter(F.col(level).isNotNull())
        .select(F.col(level).alias(f"{level}_name"), F.col(sub_level).alias(f"{sub_level}_name"))
        .distinct()
        .select(hashed_key(f"{level}_name", f"{sub_level}_name").alias(key_name), f"{level}_name", f"{sub_level}_name")
    )


def dim_product(enriched: DataFrame) -> DataFrame:
    """Distinct exact (product, sub-product) pairs; case variants share one key."""
    return _pair_dimension(enriched, "product", "sub_product", "product_key")


def dim_issue(enriched: DataFrame) -> DataFrame:
    """Distinct exact (issue, sub-issue) pairs; case variants share one key."""
    return _pair_dimension(enriched, "issue", "sub_issue", "issue_key")


def _filled_dimension(enriched: DataFrame, source: str, name: str, key_name: str) -> DataFrame:
    return (
        enriched.select(F.coalesce(F.col(source), F.lit(UNKNOWN)).alias(name))
        .distinct()
        .select(hashed_key(name).alias(key_name), name)
    )


def dim_geography(enriched: DataFrame) -> DataFrame:
    """Distinct state codes, NULL as UNKNOWN; distinct by exact case."""
    return _filled_dimension(enriched, "state", "state_code", "geography_key")


def dim_submission_channel(enriched: DataFrame) -> DataFrame:
    """Distinct submission channels, NULL as UNKNOWN; distinct by exact case."""
    return _filled_dimension(enriched, "submitted_via", "submission_channel", "submission_channel_key")


def calendar_columns(day: str = "calendar_date") -> list:
    """The 13 calendar attribute columns of a date column."""
    d = F.col(day)
    weekday = F.weekday(d)  # Monday 0 .. Sunday 6
    return [
        date_key(day).alias("date_key"),
        d.alias("calendar_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month_number"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_short_name"),
        F.trunc(d, "month").alias("month_start_date"),
        F.weekofyear(d).alias("week_of_year"),
        F.dayofmonth(d).alias("day_of_month"),
        F.date_format(d, "EEEE").alias("day_name"),
        (weekday + 1).alias("day_of_week_number"),
        (weekday >= 5).alias("is_weekend"),
    ]


def dim_date(enriched: DataFrame) -> DataFrame:
    """Every day from the earliest to the latest received date, inclusive."""
    bounds = enriched.agg(F.min("received_date").alias("first"), F.max("received_date").alias("last"))
    days = bounds.filter(F.col("first").isNotNull()).select(
        F.explode(F.sequence("first", "last")).alias("calendar_date")
    )
    return days.select(*calendar_columns())


FACT_COLUMNS = [
    "complaint_id",
    "company_key",
    "product_key",
    "issue_key",
    "received_date_key",
    "geography_key",
    "submission_channel_key",
    "state",
    "zip_code",
    "submitted_via",
    "company_response",
    "company_public_response",
    "complaint_narrative",
    "tags",
    "has_narrative",
    "narrative_flag",
    "is_timely_response",
    "timely_response_flag",
    "untimely_response_flag",
    "received_at",
    "received_date",
    "received_month",
    "received_year",
    "received_month_number",
    "received_quarter",
    "sent_to_company_at",
    "sent_to_company_date",
    "days_to_send_to_company",
    "source_file",
    "published_at",
]


def fct_complaints(enriched: DataFrame) -> DataFrame:
    """The complaint fact: one row per enriched complaint with its six dimension keys."""
    keyed = enriched.select(
        "*",
        company_key().alias("company_key"),
        product_key().alias("product_key"),
        issue_key().alias("issue_key"),
        date_key().alias("received_date_key"),
        geography_key().alias("geography_key"),
        channel_key().alias("submission_channel_key"),
    )
    return keyed.select(*FACT_COLUMNS)
