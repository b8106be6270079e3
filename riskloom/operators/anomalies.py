"""Volume anomalies: complaint spikes and emerging issues.

Both work on pre-aggregated counts (one row per entity and period), so the
per-entity windows see at most a few hundred periods, however many rows the
hot entity holds.  Periods without complaints count as zero: baselines divide
window sums by the window length instead of averaging observed rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import ratio_pct, round_half_away


def _period_index(grain: str, period: Column) -> Column:
    if grain == "day":
        return F.unix_date(period)
    return (F.year(period) * 12 + F.month(period) - 1).cast("int")


def volume_spikes(
    events: DataFrame,
    entity_col: str,
    period_col: str,
    grain: str,
    baseline_periods: int,
    z_threshold: float = 3.0,
    min_count: int = 5,
) -> DataFrame:
    """Periods where an entity's count exceeds its trailing baseline by ``z_threshold`` deviations.

    The baseline is the mean and standard deviation over the previous
    ``baseline_periods`` periods (zero-filled).  An entity needs a full
    baseline window of history before it can spike.
    """
    counts = events.groupBy(entity_col, period_col).agg(F.count(F.lit(1)).alias("complaint_count"))
    idx = _period_index(grain, F.col(period_col))
    counts = counts.withColumn("_idx", idx)
    w = Window.partitionBy(entity_col).orderBy("_idx").rangeBetween(-baseline_periods, -1)
    first = F.min("_idx").over(Window.partitionBy(entity_col))
    s1 = F.coalesce(F.sum("complaint_count").over(w), F.lit(0)).cast("double")
    s2 = F.coalesce(F.sum(F.col("complaint_count") * F.col("complaint_count")).over(w), F.lit(0)).cast("double")
    mean = s1 / F.lit(baseline_periods)
    var = F.greatest(s2 / F.lit(baseline_periods) - mean * mean, F.lit(0.0))
    scored = counts.select(
        "*",
        mean.alias("baseline_mean"),
        F.sqrt(var).alias("baseline_std"),
        (F.col("_idx") - first >= F.lit(baseline_periods)).alias("_history"),
    )
    z = (F.col("complaint_count") - F.col("baseline_mean")) / F.greatest(F.col("baseline_std"), F.lit(1.0))
    return scored.filter(F.col("_history") & (F.col("complaint_count") >= min_count) & (z >= z_threshold)).select(
        F.col(entity_col).alias("entity"),
        F.col(period_col).alias("period_start"),
        "complaint_count",
        round_half_away("baseline_mean", 2).alias("baseline_mean"),
        round_half_away("baseline_std", 2).alias("baseline_std"),
        round_half_away(z, 2).alias("z_score"),
    )


def complaint_spikes(
    enriched: DataFrame,
    day_baseline: int = 28,
    month_baseline: int = 6,
    z_threshold: float = 3.0,
    min_count: int = 5,
) -> DataFrame:
    """Days and months when complaints against a company or a product spike far above normal.

    Companies are the case-insensitive company (as in the company dimension),
    products the exact product text.
    """
    base = enriched.select(
        F.lower("company").alias("company"),
        F.col("product"),
        F.col("received_date"),
        F.col("received_month"),
    )
    parts = []
    for dimension, col in (("company", "company"), ("product", "product")):
        rows = base.filter(F.col(col).isNotNull())
        for grain, period, history in (("day", "received_date", day_baseline), ("month", "received_month", month_baseline)):
            spikes = volume_spikes(rows, col, period, grain, history, z_threshold, min_count)
            parts.append(spikes.select(F.lit(dimension).alias("dimension"), F.lit(grain).alias("grain"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def emerging_issues(
    enriched: DataFrame,
    recent_months: int = 3,
    history_months: int = 6,
    min_growth_pct: float = 50.0,
    min_recent: int = 10,
) -> DataFrame:
    """Issues whose recent monthly volume outgrows their own history.

    For every (issue, month): the mean monthly count over the ``recent_months``
    ending with it against the mean over the ``history_months`` before those
    (zero-filled).  An issue is emerging in a month when the recent total is
    at least ``min_recent`` and the growth is at least ``min_growth_pct``, or
    when it had no history at all.  Requires a full history window.
    """
    counts = (
        enriched.filter(F.col("issue").isNotNull())
        .groupBy("issue", F.col("received_month").alias("month_start_date"))
        .agg(F.count(F.lit(1)).alias("complaint_count"))
        .withColumn("_idx", _period_index("month", F.col("month_start_date")))
    )
    by_issue = Window.partitionBy("issue").orderBy("_idx")
    recent = F.sum("complaint_count").over(by_issue.rangeBetween(-(recent_months - 1), 0))
    history = F.coalesce(
        F.sum("complaint_count").over(by_issue.rangeBetween(-(recent_months + history_months - 1), -recent_months)),
        F.lit(0),
    )
    scored = counts.select(
        "issue",
        "month_start_date",
        "complaint_count",
        recent.alias("recent_complaints"),
        history.alias("history_complaints"),
        (F.col("_idx") - F.min("_idx").over(Window.partitionBy()) >= F.lit(recent_months + history_months - 1)).alias(
            "_full"
        ),
    )
    recent_rate = F.col("recent_complaints") * F.lit(history_months)
    history_rate = F.col("history_complaints") * F.lit(recent_months)
    growth = ratio_pct(recent_rate - history_rate, history_rate)
    return scored.filter(F.col("_full") & (F.col("recent_complaints") >= min_recent)).select(
        "issue",
        "month_start_date",
        "complaint_count",
        "recent_complaints",
        "history_complaints",
        growth.alias("growth_pct"),
    ).filter(F.col("growth_pct").isNull() | (F.col("growth_pct") >= F.lit(min_growth_pct)))
