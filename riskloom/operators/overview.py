"""Executive figures for any period, from daily summaries that merge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import ratio_pct

#: Base-2 logarithm of the companies that a distinct count keeps: exact up to 16,384, within 2% beyond.
DISTINCT_SIZE = 14


def summarize_days(enriched: DataFrame) -> DataFrame:
    """One row per received day, from which any range of days can be answered.

    Sums hold counts; companies is a mergeable sketch of the day's companies, ignoring
    case; delays lists how many complaints took how many days to reach the company.
    A day's row depends on its own complaints alone, so new days are appended.
    """
    by_delay = enriched.groupBy("received_date", F.col("days_to_send_to_company").alias("days")).agg(
        F.count("*").alias("complaints"),
        F.sum("timely_response_flag").alias("timely"),
        F.sum("untimely_response_flag").alias("untimely"),
        F.sum("narrative_flag").alias("narratives"),
        F.theta_sketch_agg(F.lower("company"), DISTINCT_SIZE).alias("companies"),
    )
    return by_delay.groupBy("received_date").agg(
        *[F.sum(name).alias(name) for name in ("complaints", "timely", "untimely", "narratives")],
        F.theta_union_agg("companies", DISTINCT_SIZE).alias("companies"),
        F.collect_list(F.when(F.col("days").isNotNull(), F.struct("days", "complaints"))).alias("delays"),
    )


def month_ranges(summaries: DataFrame) -> DataFrame:
    """Every range of whole months between the first and the last summarised one: first_day, last_day."""
    months = summaries.agg(F.trunc(F.min("received_date"), "month").alias("first"), F.trunc(F.max("received_date"), "month").alias("last"))
    month = F.expr("INTERVAL 1 MONTH")
    starts = months.where("first IS NOT NULL").select("last", F.explode(F.sequence("first", "last", month)).alias("first_day"))
    ends = starts.select("first_day", F.explode(F.sequence("first_day", "last", month)).alias("end_month"))
    return ends.select("first_day", F.last_day("end_month").alias("last_day"))


def period_overview(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Volume, rates, companies and median delay of every range, from daily summaries alone.

    ranges has first_day and last_day, both inclusive; a range that occurs twice gives
    one row. Counts and rates are exact, the median too; companies is exact up to the
    size of the sketch. A range without complaints has count zero and no rates.
    """
    period = ["first_day", "last_day"]
    ranges = ranges.select(*period).distinct()
    days = ranges.select(*period, F.explode(F.sequence(*period)).alias("received_date")).join(summaries, "received_date")
    totals = days.groupBy(*period).agg(
        *[F.sum(name).alias(name) for name in ("complaints", "timely", "untimely", "narratives")],
        F.theta_sketch_estimate(F.theta_union_agg("companies", DISTINCT_SIZE)).alias("companies"),
    )
    delays = days.select(*period, F.inline("delays")).groupBy(*period, "days").agg(F.sum("complaints").alias("complaints"))
    medians = delays.groupBy(*period).agg(F.percentile("days", 0.5, F.col("complaints")).alias("median_days_to_send"))
    return ranges.join(totals, period, "left").join(medians, period, "left").select(
        *period,
        F.coalesce("complaints", F.lit(0)).cast("long").alias("complaint_count"),
        ratio_pct("timely", "complaints").alias("timely_rate_pct"),
        ratio_pct("untimely", "complaints").alias("untimely_rate_pct"),
        ratio_pct("narratives", "complaints").alias("narrative_rate_pct"),
        F.coalesce("companies", F.lit(0)).cast("long").alias("companies"),
        "median_days_to_send",
    )
