"""What is not known yet: complaints still to be published, and complaints still open."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import blank_to_null, month_start, parse_instant, trim_spaces, utc_date
from riskloom.operators.extract import drop_blank_ids


def _months_between(later: Column, earlier: Column) -> Column:
    return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)


def expected_monthly_volume(feed: DataFrame, as_of: date | str) -> DataFrame:
    """Complaints per received month, and how many there will be once all are published.

    Complaints appear up to months after they were received. How a month grows as it ages
    is learnt from all months that have reached that age: the factor of a delay d is the
    number of complaints published within d months over those within d - 1. A month is
    expected to grow by the factors of all delays it has not reached. Only what was
    published by the end of the last complete month before as_of counts.

    Returns received_month, reported_complaints, expected_complaints, completeness_pct and
    expected_growth_pct over the previous row, unrounded.
    """
    end = F.trunc(F.lit(str(as_of)).cast("date"), "month")
    published = drop_blank_ids(feed.select("complaint_id", "date_received", "published_at").where(F.col("published_at") < end.cast("timestamp")))
    complaints = published.groupBy("complaint_id").agg(F.max(F.struct("published_at", "date_received")).alias("newest"), F.min("published_at").alias("first"))
    dated = complaints.select(month_start(utc_date(parse_instant(F.col("newest.date_received")))).alias("received_month"), F.to_date("first").alias("first"))
    dated = dated.where((F.col("received_month") < end)).withColumn("delay", F.greatest(_months_between(F.col("first"), F.col("received_month")), F.lit(0)))
    # At most one row for each pair of months from here on.
    counts = dated.groupBy("received_month", "delay").agg(F.count("*").alias("complaints")).withColumn("age", _months_between(end, F.col("received_month")) - 1)

    reached = counts.where("age > 0").select("*", F.explode(F.sequence(F.lit(1), F.col("age"))).alias("d"))
    within = [F.sum(F.when(F.col("delay") <= F.col("d") - back, F.col("complaints")).otherwise(0)) for back in (0, 1)]
    factors = reached.groupBy("d").agg(F.coalesce(F.try_divide(*within), F.lit(1.0)).alias("factor"))
    growth = factors.agg(F.array_sort(F.collect_list(F.struct("d", "factor"))).alias("factors"))

    months = counts.groupBy("received_month", "age").agg(F.sum("complaints").alias("reported_complaints"))
    remaining = F.aggregate(F.filter("factors", lambda step: step["d"] > F.col("age")), F.lit(1.0), lambda done, step: done * step["factor"])
    expected = months.crossJoin(growth).withColumn("expected_complaints", F.col("reported_complaints") * remaining)  # one row of factors
    previous = F.lag("expected_complaints").over(Window.orderBy("received_month"))
    return expected.select(
        "received_month",
        "reported_complaints",
        "expected_complaints",
        (100 * F.col("reported_complaints") / F.col("expected_complaints")).alias("completeness_pct"),
        (100 * (F.col("expected_complaints") / previous - 1)).alias("expected_growth_pct"),
    )


def time_to_close(feed: DataFrame) -> DataFrame:
    """How long the complaints about each product stay open, open ones included.

    A complaint closes with its first published version that carries a final response.
    One that has not closed was last seen open in its newest version, and counts among
    those at risk up to then (the product-limit estimate).

    Returns, for every product and number of days at which a complaint closed: product,
    days, at_risk (complaints open for that long or longer), closed, and open_share, the
    share expected to be open after that many days, unrounded.
    """
    response = F.lower(trim_spaces("company_response"))
    final = F.coalesce(~response.isin("", "in progress"), F.lit(False))
    versions = drop_blank_ids(feed.select("complaint_id", "date_received", "product", "company_response", "published_at"))
    complaints = versions.groupBy("complaint_id").agg(
        F.max(F.struct("published_at", "product", "date_received")).alias("newest"),
        F.min(F.when(final, F.col("published_at"))).alias("closed_at"),
    )
    received = utc_date(parse_instant(F.col("newest.date_received")))
    ended = F.to_date(F.coalesce("closed_at", "newest.published_at"))
    spans = complaints.select(blank_to_null(F.col("newest.product")).alias("product"), F.greatest(F.datediff(ended, received), F.lit(0)).alias("days"), "closed_at", received.alias("received"))
    spans = spans.where("product IS NOT NULL AND received IS NOT NULL")
    # At most one row for each product and number of days from here on.
    ends = spans.groupBy("product", "days").agg(F.count("*").alias("ended"), F.count("closed_at").alias("closed"))
    at_risk = F.sum("ended").over(Window.partitionBy("product").orderBy(F.desc("days")))
    steps = ends.withColumn("at_risk", at_risk).where("closed > 0")
    still_open = F.product(1 - F.col("closed") / F.col("at_risk")).over(Window.partitionBy("product").orderBy("days"))
    return steps.select("product", "days", "at_risk", "closed", still_open.alias("open_share"))
