"""Connected components of a large graph, entirely as shuffled tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.storage import store


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id.

    links has two long columns, a and b; order, repeats and self-links do not matter,
    and links with a null end are ignored. Each pass hangs every id's larger
    neighbours below its smallest one and then every id's smaller neighbours too
    (alternating large and small stars), which halves distances, until only stars are
    left. A hub's links are spread over tasks: only its minimum is ever brought together.
    Returns id and root, one row per linked id that is not the smallest of its component.
    """

    def star(links: DataFrame, both_ways: bool) -> DataFrame:
        seen = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low"))) if both_ways else links
        least = seen.groupBy("high").agg(F.min("low").alias("least")).select(F.col("high").alias("centre"), F.least("high", "least").alias("least"))
        joined = seen.join(least, seen.high == least.centre)
        if both_ways:  # larger neighbours only
            moved = joined.where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        else:  # the smaller neighbours, and the id itself
            moved = joined.where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low")).unionByName(least.select(F.col("centre").alias("high"), F.col("least").alias("low")))
        return moved.where("high > low").distinct()

    links = store(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("a <> b").distinct())
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("high").alias("id"), F.col("low").alias("root"))
        state = now
        links = store(star(star(links, True), False))
