"""Lasting changes of a series' weekly level."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WEEKS = 4
#: What one more segment costs, in units of the logarithm of the number of weeks.
PENALTY = 3
#: Series cut at a time, which bounds memory.
SERIES_AT_ONCE = 512


def cut_levels(counts: np.ndarray, min_weeks: int = MIN_WEEKS, penalty: float = PENALTY) -> list[list[int]]:
    """Where the segments of each row of weekly counts start, zero first.

    Dynamic programming from the last week to the first finds the segments of constant
    Poisson level with the greatest likelihood, less the penalty for each of them. Of
    equally good cuts the fewest win, then the earliest. No row may be all zeros, and
    there must be at least min_weeks weeks.
    """
    series, weeks = counts.shape
    before = np.concatenate((np.zeros((series, 1)), np.cumsum(counts, axis=1, dtype=float)), axis=1)
    total = before[:, -1:]
    level = total / weeks  # measured against the mean level, gains stay small and exact
    tolerance = 1e-9 + 1e-14 * total
    cost = np.full((series, weeks + 1), np.inf)
    segments = np.full((series, weeks + 1), weeks + 1)
    following = np.full((series, weeks + 1), weeks)
    cost[:, weeks], segments[:, weeks] = 0, 0
    rows = np.arange(series)
    for start in range(weeks - min_weeks, -1, -1):
        ends = np.arange(start + min_weeks, weeks + 1)
        held = before[:, ends] - before[:, start : start + 1]
        gain = held * np.log(np.where(held > 0, held / (ends - start) / level, 1))
        costs = penalty * np.log(weeks) - gain + cost[:, ends]
        best = costs.min(axis=1, keepdims=True)
        chosen = np.where(costs <= best + tolerance, segments[:, ends], weeks + 2).argmin(axis=1)
        cost[:, start], segments[:, start], following[:, start] = costs[rows, chosen], segments[rows, ends[chosen]] + 1, ends[chosen]
    found = []
    for row in following.tolist():
        starts = [0]
        while row[starts[-1]] < weeks:
            starts.append(row[starts[-1]])
        found.append(starts)
    return found


def volume_level_shifts(enriched: DataFrame) -> DataFrame:
    """Segments of constant weekly volume of every company (ignoring case) and product.

    Only weeks that lie wholly between the first and last received day count. Weeks
    without complaints count zero; a series without any complaint in these weeks has no
    segment, nor has any series if there are fewer than four weeks. Returns entity_type,
    entity, segment_number, first_week, last_week (Mondays), complaint_count, weekly_mean
    and change_pct over the previous segment's mean.
    """
    monday = F.trunc("received_date", "week")
    names = {"company": F.lower("company"), "product": F.col("product")}
    entities = F.array(*[F.struct(F.lit(kind).alias("entity_type"), name.alias("entity")) for kind, name in names.items()])
    weekly = enriched.select(monday.alias("week"), F.inline(entities)).where("entity IS NOT NULL").groupBy("entity_type", "entity", "week").count()
    bounds = enriched.agg(F.trunc(F.date_add(F.min("received_date"), 6), "week").alias("first"), F.trunc(F.date_add(F.max("received_date"), 1), "week").alias("end"))
    bounds = bounds.select("first", (F.datediff("end", "first") / 7).cast("int").alias("weeks")).where(F.col("weeks") >= MIN_WEEKS)
    placed = weekly.crossJoin(F.broadcast(bounds)).withColumn("place", (F.datediff("week", "first") / 7).cast("int"))  # one row of bounds
    # A series has at most one entry for each week.
    inside = placed.where((F.col("week") >= F.col("first")) & (F.col("place") < F.col("weeks")))
    series = inside.groupBy("entity_type", "entity", "first", "weeks").agg(F.collect_list("place").alias("places"), F.collect_list("count").alias("counts"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), SERIES_AT_ONCE):
                part = batch.iloc[at : at + SERIES_AT_ONCE]
                counts = np.zeros((len(part), int(part["weeks"].iloc[0])), np.int64)
                for row, places, values in zip(counts, part["places"], part["counts"], strict=True):
                    row[places] = values
                starts = cut_levels(counts)
                sums = [np.add.reduceat(row, cuts).tolist() for row, cuts in zip(counts, starts, strict=True)]
                yield part[["entity_type", "entity", "first", "weeks"]].assign(starts=starts, sums=sums)

    cuts = series.mapInPandas(cut, "entity_type string, entity string, first date, weeks int, starts array<int>, sums array<long>")
    number = F.col("place") + 1
    start = F.col("starts")[F.col("place")]
    end = F.coalesce(F.get("starts", number), F.col("weeks"))
    means = F.transform("sums", lambda held, at: held / (F.coalesce(F.get("starts", at + 1), F.col("weeks")) - F.get("starts", at)))
    before = F.get("means", F.col("place") - 1)
    segments = cuts.withColumn("means", means).select("*", F.posexplode("sums").alias("place", "complaint_count"))
    return segments.select(
        "entity_type",
        "entity",
        number.alias("segment_number"),
        F.date_add("first", start * 7).alias("first_week"),
        F.date_add("first", (end - 1) * 7).alias("last_week"),
        "complaint_count",
        F.col("means")[F.col("place")].alias("weekly_mean"),
        F.when(before > 0, 100 * (F.col("means")[F.col("place")] / before - 1)).alias("change_pct"),
    )
