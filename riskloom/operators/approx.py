"""Approximate aggregates for fast views over very large feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import month_start, parse_day, strip_ws


def approx_monthly_distinct(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct companies and complaint IDs per received month.

    Each task keeps a fixed-size sketch per month, so the shuffle carries
    sketches, not IDs.
    """
    day = parse_day("date_received")
    company = F.nullif(F.lower(F.trim("company")), F.lit(""))
    complaint = F.nullif(strip_ws("complaint_id"), F.lit(""))
    return (
        feed.select(month_start(day).alias("month_start"), company.alias("_company"), complaint.alias("_id"))
        .filter(F.col("month_start").isNotNull())
        .groupBy("month_start")
        .agg(
            F.approx_count_distinct("_company", rsd).alias("approx_companies"),
            F.approx_count_distinct("_id", rsd).alias("approx_complaints"),
        )
    )


def heavy_hitters(df: DataFrame, column: str, min_share: float = 0.01) -> DataFrame:
    """Values holding at least ``min_share`` of the rows, with their counts.

    The per-value count is a hash aggregation with map-side partial
    aggregation: each task sends one partial count per value, so a value
    holding a third of all rows costs no more than any other, and the counts
    are exact (well inside any approximation bound).  Only the one-row total
    is joined back (a broadcast of one row).
    """
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("est_count"))
    total = df.filter(F.col(column).isNotNull()).agg(F.count(F.lit(1)).alias("_total"))
    return (
        counts.crossJoin(F.broadcast(total))
        .filter(F.col("est_count") >= F.col("_total") * F.lit(min_share))
        .select(column, "est_count")
    )


def approx_top_companies(current: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Companies (lower-cased, space-trimmed) holding at least ``min_share`` of current complaints."""
    company = F.nullif(F.lower(F.trim("company")), F.lit(""))
    return heavy_hitters(current.select(company.alias("company")), "company", min_share)


def approx_quantiles(
    df: DataFrame,
    group: str,
    value: str,
    quantiles: Sequence[float] = (0.5, 0.9, 0.99),
    names: Sequence[str] = ("p50", "p90", "p99"),
    accuracy: int = 10_000,
) -> DataFrame:
    """Per group: exact row count and Greenwald-Khanna quantile estimates (rank error 1/accuracy)."""
    rows = df.filter(F.col(group).isNotNull() & F.col(value).isNotNull())
    est = F.percentile_approx(value, list(quantiles), accuracy)
    out = rows.groupBy(group).agg(F.count(F.lit(1)).alias("rows"), est.alias("_q"))
    return out.select(group, "rows", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(names)])


def approx_send_delay_quantiles(enriched: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of days to forward a complaint, per product."""
    return approx_quantiles(enriched, "product", "days_to_send_to_company")
