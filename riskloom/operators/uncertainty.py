"""How certain risk scores and ranks are, given that complaints are a chance draw."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import ratio_pct
from riskloom.operators import marts, star

REDRAWS = 500
#: Redraws are dealt into this many blocks, so that several tasks share a large company.
BLOCKS = 4
#: Companies are dealt by the first two hex digits of their key.
BUCKET_DIGITS = 2
#: Draws held at a time, which bounds memory.
DRAWS_AT_ONCE = 1 << 22
SPREADS = {"distinct_products": "product_key", "distinct_issues": "issue_key", "distinct_states": "geography_key"}


def _redraw(cells: pd.DataFrame, redraws: np.ndarray, seed: int) -> pd.DataFrame:
    """Measures of each company in each redraw. All cells of a company are here, sorted by company."""
    company, keys = pd.factorize(cells["company_key"])
    firsts = np.flatnonzero(np.diff(company, prepend=-1))
    complaints, untimely = cells["complaints"].to_numpy(), cells["untimely_response_flag"].to_numpy() == 1
    draws = np.stack([np.random.default_rng([seed, int(keys[0][:BUCKET_DIGITS], 16), redraw]).poisson(complaints) for redraw in redraws.tolist()], axis=1)
    found = {
        "complaint_count": np.add.reduceat(draws, firsts),
        "untimely_responses": np.add.reduceat(draws * untimely[:, None], firsts),
    }
    for name, key in SPREADS.items():
        value = pd.factorize(cells[key])[0]  # -1 for null, which does not count
        order = np.lexsort((value, company))
        starts = np.flatnonzero((np.diff(company[order], prepend=-1) != 0) | (np.diff(value[order], prepend=-2) != 0))
        present = (np.add.reduceat(draws[order], starts) > 0) & (value[order][starts] >= 0)[:, None]
        found[name] = np.add.reduceat(present, np.flatnonzero(np.diff(company[order][starts], prepend=-1)), dtype=np.int64)
    columns = {name: values.ravel() for name, values in found.items()}
    return pd.DataFrame({"company_key": np.repeat(keys, len(redraws)), "redraw": np.tile(redraws, len(keys)), **columns})


def redrawn_scorecards(enriched: DataFrame, redraws: int = REDRAWS, seed: int = 0) -> DataFrame:
    """The scorecard measures of every company in every redraw, absent companies with count zero.

    In a redraw each complaint counts as often as a Poisson draw with mean 1 says. Like
    complaints are counted first: together they count as often as one draw with their
    number as mean, so the draws grow with the kinds of complaints, not with their number.
    """
    cells = enriched.where("company IS NOT NULL").select(
        star.company_key().alias("company_key"),
        star.product_key().alias("product_key"),
        star.issue_key().alias("issue_key"),
        star.geography_key().alias("geography_key"),
        "untimely_response_flag",
    )
    kinds = cells.columns
    cells = cells.groupBy(*kinds).agg(F.count("*").alias("complaints"))
    bucket = F.substring("company_key", 1, BUCKET_DIGITS).alias("bucket")
    dealt = cells.select("*", bucket, F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))).alias("block"))

    def draw(rows: pd.DataFrame) -> pd.DataFrame:
        block = int(rows["block"].iloc[0])
        rows = rows.sort_values(kinds, ignore_index=True)  # the same draws whatever the order of the rows
        numbers = np.arange(block, redraws, BLOCKS, dtype=np.int32)
        step = max(1, DRAWS_AT_ONCE // len(rows))
        return pd.concat([_redraw(rows, numbers[at : at + step], seed) for at in range(0, len(numbers), step)])

    measures = ", ".join(f"{name} long" for name in ("complaint_count", "untimely_responses", *SPREADS))
    return dealt.groupBy("bucket", "block").applyInPandas(draw, f"company_key string, redraw int, {measures}")


def risk_score_intervals(enriched: DataFrame, redraws: int = REDRAWS, seed: int = 0) -> DataFrame:
    """Each company's risk score and rank with the 2.5% and 97.5% points of both over redraws of the complaints.

    A company without complaints in a redraw scores zero there and leaves the others'
    scores as they are. The result depends on the complaints and the seed only.
    """
    redrawn = redrawn_scorecards(enriched, redraws, seed).withColumn("untimely_response_pct", ratio_pct("untimely_responses", "complaint_count"))
    present = {name: F.when(F.col("complaint_count") > 0, F.col(name)).alias(name) for name in ("complaint_count", *SPREADS, "untimely_response_pct")}
    scored = marts.company_risk_score(redrawn.select("company_key", "redraw", *present.values()), within=["redraw"])
    scored = scored.select("company_key", "redraw", F.coalesce("risk_score", F.lit(0.0)).alias("score"))
    ranked = scored.withColumn("rank", F.rank().over(Window.partitionBy("redraw").orderBy(F.desc("score"))))
    low, high = ("percentile_disc({}) WITHIN GROUP (ORDER BY {})".format(point, "{}") for point in (0.025, 0.975))
    intervals = ranked.groupBy("company_key").agg(
        F.expr(low.format("score")).alias("score_low"),
        F.expr(high.format("score")).alias("score_high"),
        F.expr(low.format("rank")).cast("long").alias("rank_low"),
        F.expr(high.format("rank")).cast("long").alias("rank_high"),
    )
    scores = marts.company_risk_score(marts.company_risk_from_complaints(enriched))
    rank = F.rank().over(Window.orderBy(F.desc("risk_score"))).cast("long").alias("risk_rank")
    return scores.select("company_key", "company_name", "risk_score", rank).join(intervals, "company_key")
