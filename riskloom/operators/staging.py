"""Staging and enrichment: typed, cleaned complaints with calendar parts and flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import (
    blank_to_null,
    month_start,
    parse_day,
    parse_instant,
    strip_ws,
    trim_spaces,
    utc_date,
)

#: Free-text source fields that staging trims (spaces only) and blanks to NULL.
STAGED_TEXT_COLUMNS = [
    "product",
    "sub_product",
    "issue",
    "sub_issue",
    "company",
    "state",
    "zip_code",
    "submitted_via",
    "company_response",
    "company_public_response",
]

STAGED_COLUMNS = [
    "complaint_id",
    "product",
    "sub_product",
    "issue",
    "sub_issue",
    "company",
    "state",
    "zip_code",
    "submitted_via",
    "company_response",
    "company_public_response",
    "complaint_narrative",
    "tags",
    "has_narrative",
    "is_timely_response",
    "received_at",
    "sent_to_company_at",
    "source_file",
    "published_at",
]


def parse_yes_no(c, true_values=("yes",), false_values=("no",)):
    """Space-trimmed, case-folded yes/no text to a boolean; anything else is NULL."""
    v = F.lower(trim_spaces(c))
    return F.when(v.isin(*true_values), F.lit(True)).when(v.isin(*false_values), F.lit(False))


def stage_complaints(current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Type and clean current complaints.

    Returns ``(staged, quarantine)``.  Rows whose ``date_received`` does not
    parse by the date rule go to ``quarantine`` (the raw row plus a
    ``reason``) rather than the staged output.
    """
    received_at = parse_instant("date_received")
    good = current.filter(received_at.isNotNull())
    quarantine = current.filter(received_at.isNull()).withColumn(
        "reason", F.lit("unparseable date_received")
    )
    staged = good.select(
        F.col("complaint_id"),
        *[blank_to_null(c).alias(c) for c in STAGED_TEXT_COLUMNS],
        blank_to_null("complaint_what_happened").alias("complaint_narrative"),
        blank_to_null("tags").alias("tags"),
        (F.coalesce(strip_ws("complaint_what_happened"), F.lit("")) != F.lit("")).alias("has_narrative"),
        parse_yes_no("timely").alias("is_timely_response"),
        received_at.alias("received_at"),
        parse_instant("date_sent_to_company").alias("sent_to_company_at"),
        F.col("source_file"),
        F.col("published_at"),
    )
    return staged, quarantine


def enrich_complaints(staged: DataFrame) -> DataFrame:
    """Add UTC dates, month, year, quarter, days to forward and 0/1 flags."""
    received_date = utc_date("received_at")
    sent_date = utc_date("sent_to_company_at")
    return staged.select(
        *staged.columns,
        received_date.alias("received_date"),
        sent_date.alias("sent_to_company_date"),
        month_start(received_date).alias("received_month"),
        F.year(received_date).alias("received_year"),
        F.month(received_date).alias("received_month_number"),
        F.quarter(received_date).alias("received_quarter"),
        F.datediff(sent_date, received_date).alias("days_to_send_to_company"),
        F.when(F.col("has_narrative"), 1).otherwise(0).alias("narrative_flag"),
        F.when(F.col("is_timely_response") == F.lit(True), 1).otherwise(0).alias("timely_response_flag"),
        F.when(F.col("is_timely_response") == F.lit(False), 1).otherwise(0).alias("untimely_response_flag"),
    )


FEATURE_TEXT_COLUMNS = ["company", "product", "state"]


def coerce_feature_types(landed: DataFrame, loaded_at) -> DataFrame:
    """Type a landed text-feature file whose columns are all text.

    Dates use the date rule; whole numbers may end in ``.0`` (``'3.0'`` is the
    integer 3); anything not written as a number becomes NULL, except ``urgency_flag``,
    which becomes 0.  ``loaded_at`` is stamped on every row.
    """

    def whole_number(c: str):
        return F.when(F.col(c).rlike(r"^[+-]?[0-9]+(\.0*)?$"), F.col(c).try_cast("double").try_cast("int"))

    def number(c: str):
        return F.when(F.col(c).rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"), F.col(c).try_cast("double"))

    return landed.select(
        F.col("complaint_id"),
        parse_day("date_received").alias("date_received"),
        parse_day("month_start_date").alias("month_start_date"),
        F.col("company"),
        F.col("product"),
        F.col("state"),
        number("sentiment_score").alias("sentiment_score"),
        F.col("sentiment_label"),
        whole_number("topic_id").alias("topic_id"),
        F.col("topic_name"),
        F.col("topic_keywords"),
        F.coalesce(whole_number("urgency_flag"), F.lit(0)).alias("urgency_flag"),
        F.col("urgency_reason"),
        whole_number("narrative_word_count").alias("narrative_word_count"),
        F.lit(loaded_at).cast("timestamp").alias("loaded_at"),
    )


def stage_text_features(features: DataFrame) -> DataFrame:
    """Trim loaded features: company, product, state, keywords and reason blank to NULL;
    label and topic name trimmed only; numbers and dates unchanged."""
    return features.select(
        "complaint_id",
        "date_received",
        "month_start_date",
        *[blank_to_null(c).alias(c) for c in FEATURE_TEXT_COLUMNS],
        "sentiment_score",
        trim_spaces("sentiment_label").alias("sentiment_label"),
        "topic_id",
        trim_spaces("topic_name").alias("topic_name"),
        blank_to_null("topic_keywords").alias("topic_keywords"),
        "urgency_flag",
        blank_to_null("urgency_reason").alias("urgency_reason"),
        "narrative_word_count",
    )
