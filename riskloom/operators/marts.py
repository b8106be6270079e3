"""Analytics marts: scorecards, monthly trends, the company risk score and the text mart.

Every scorecard aggregates the fact first (hash aggregation with map-side
partial aggregation, so a company holding a third of all rows still sends one
partial row per task) and joins names afterwards, aggregate to aggregate.
Global windows (shares, ranks, lags) only ever run over aggregated rows:
one row per company, product, issue, state or month.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import ratio_pct

MEASURE_COLUMNS = [
    "complaint_count",
    "complaint_share_pct",
    "timely_responses",
    "untimely_responses",
    "timely_response_pct",
    "untimely_response_pct",
]


def _base_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("complaint_count"),
        F.sum("timely_response_flag").cast("long").alias("timely_responses"),
        F.sum("untimely_response_flag").cast("long").alias("untimely_responses"),
    ]


def _distinct(col: str, alias: str) -> Column:
    return F.count_distinct(F.col(col)).alias(alias)


def _finish_measures(df: DataFrame, rank_name: str, leading: Sequence[str], trailing: Sequence[str]) -> DataFrame:
    whole = Window.partitionBy()
    by_volume = Window.orderBy(F.col("complaint_count").desc())
    return df.select(
        *leading,
        "complaint_count",
        ratio_pct("complaint_count", F.sum("complaint_count").over(whole)).alias("complaint_share_pct"),
        "timely_responses",
        "untimely_responses",
        ratio_pct("timely_responses", "complaint_count").alias("timely_response_pct"),
        ratio_pct("untimely_responses", "complaint_count").alias("untimely_response_pct"),
        *trailing,
        F.dense_rank().over(by_volume).cast("long").alias(rank_name),
    )


def scorecard(
    fact: DataFrame,
    key: str,
    names: DataFrame,
    spreads: Mapping[str, str],
    rank_name: str,
) -> DataFrame:
    """Shared scorecard shape.

    ``fact`` rows with a NULL ``key`` drop out.  Measures are aggregated per
    ``key``; ``names`` (one or more rows per key) is then inner-joined, so
    every name row sharing a key carries all of the key's rows.  ``spreads``
    maps output column to the fact key whose distinct non-NULL values it counts.
    """
    aggregated = (
        fact.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(*_base_measures(), *[_distinct(src, out) for out, src in spreads.items()])
    )
    joined = aggregated.join(names, key, "inner")
    leading = [key] + [c for c in names.columns if c != key]
    return _finish_measures(joined, rank_name, leading, list(spreads))


def company_risk(fact: DataFrame, dim_company: DataFrame) -> DataFrame:
    """Company scorecard."""
    spreads = {"distinct_products": "product_key", "distinct_issues": "issue_key", "distinct_states": "geography_key"}
    return scorecard(fact, "company_key", dim_company, spreads, "company_rank")


def company_risk_from_complaints(enriched: DataFrame) -> DataFrame:
    """Company scorecard straight from enriched complaints, in one aggregation.

    The canonical name (smallest spelling) is aggregated with the measures,
    which equals joining the company dimension built from the same rows, but
    reads the complaints once and needs no join.
    """
    from riskloom.operators import star

    keyed = enriched.filter(F.col("company").isNotNull()).select(
        star.company_key().alias("company_key"),
        "company",
        star.product_key().alias("product_key"),
        star.issue_key().alias("issue_key"),
        star.geography_key().alias("geography_key"),
        "timely_response_flag",
        "untimely_response_flag",
    )
    spreads = {"distinct_products": "product_key", "distinct_issues": "issue_key", "distinct_states": "geography_key"}
    aggregated = keyed.groupBy("company_key").agg(
        F.min("company").alias("company_name"),
        *_base_measures(),
        *[_distinct(src, out) for out, src in spreads.items()],
    )
    return _finish_measures(aggregated, "company_rank", ["company_key", "company_name"], list(spreads))


def _variant_scorecard(
    keyed: DataFrame, key: str, names: dict[str, str], spreads: Mapping[str, str], rank_name: str
) -> DataFrame:
    """Scorecard whose key has several spellings: the spellings are gathered with
    the measures (a handful per key) and exploded afterwards, so each spelling
    carries all of its key's rows, as a join with the dimension would give."""
    variants = F.collect_set(F.struct(*[F.col(src).alias(out) for out, src in names.items()])).alias("_variants")
    aggregated = keyed.groupBy(key).agg(variants, *_base_measures(), *[_distinct(src, out) for out, src in spreads.items()])
    exploded = aggregated.select("*", F.explode("_variants").alias("_v")).select(
        key, *[F.col(f"_v.{out}").alias(out) for out in names], *[c for c in aggregated.columns if c not in (key, "_variants")]
    )
    return _finish_measures(exploded, rank_name, [key, *names], list(spreads))


def _keyed_complaints(enriched: DataFrame) -> DataFrame:
    from riskloom.operators import star

    return enriched.select(
        "*",
        star.company_key().alias("company_key"),
        star.product_key().alias("product_key"),
        star.issue_key().alias("issue_key"),
        star.geography_key().alias("geography_key"),
        F.coalesce(F.col("state"), F.lit(star.UNKNOWN)).alias("_state_code"),
    )


def product_risk_from_complaints(enriched: DataFrame) -> DataFrame:
    """Product scorecard from enriched complaints in one aggregation."""
    keyed = _keyed_complaints(enriched).filter(F.col("product").isNotNull())
    spreads = {"distinct_companies": "company_key", "distinct_issues": "issue_key", "distinct_states": "geography_key"}
    return _variant_scorecard(keyed, "product_key", {"product_name": "product", "sub_product_name": "sub_product"}, spreads, "product_rank")


def issue_risk_from_complaints(enriched: DataFrame) -> DataFrame:
    """Issue scorecard from enriched complaints in one aggregation."""
    keyed = _keyed_complaints(enriched).filter(F.col("issue").isNotNull())
    spreads = {"distinct_companies": "company_key", "distinct_products": "product_key", "distinct_states": "geography_key"}
    return _variant_scorecard(keyed, "issue_key", {"issue_name": "issue", "sub_issue_name": "sub_issue"}, spreads, "issue_rank")


def geography_risk_from_complaints(enriched: DataFrame) -> DataFrame:
    """State scorecard from enriched complaints in one aggregation."""
    keyed = _keyed_complaints(enriched)
    spreads = {"distinct_companies": "company_key", "distinct_products": "product_key", "distinct_issues": "issue_key"}
    return _variant_scorecard(keyed, "geography_key", {"state_code": "_state_code"}, spreads, "state_rank")


def product_risk(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Product scorecard, one row per (product, sub-product) spelling."""
    spreads = {"distinct_companies": "company_key", "distinct_issues": "issue_key", "distinct_states": "geography_key"}
    return scorecard(fact, "product_key", dim_product, spreads, "product_rank")


def issue_risk(fact: DataFrame, dim_issue: DataFrame) -> DataFrame:
    """Issue scorecard, one row per (issue, sub-issue) spelling."""
    spreads = {
        "distinct_companies": "company_key",
        "distinct_products": "product_key",
        "distinct_states": "geography_key",
    }
    return scorecard(fact, "issue_key", dim_issue, spreads, "issue_rank")


def geography_risk(fact: DataFrame, dim_geography: DataFrame) -> DataFrame:
    """State scorecard, missing states as UNKNOWN."""
    spreads = {
        "distinct_companies": "company_key",
        "distinct_products": "product_key",
        "distinct_issues": "issue_key",
    }
    return scorecard(fact, "geography_key", dim_geography, spreads, "state_rank")


def _lagged_growth(df: DataFrame, order_col: str, partition: Sequence[str] = ()) -> list[Column]:
    w = Window.partitionBy(*partition).orderBy(order_col)
    previous = F.lag("complaint_count").over(w)
    change = F.col("complaint_count") - previous
    return [
        previous.alias("previous_month_complaints"),
        change.alias("month_over_month_change"),
        ratio_pct(change, previous).alias("month_over_month_growth_pct"),
    ]


def monthly_trend(fact: DataFrame) -> DataFrame:
    """Monthly volume against the previous observed month, response rates and spreads.

    Calendar names come from the month itself, which equals looking the
    received day up in the calendar dimension (it spans every fact day).
    """
    monthly = fact.groupBy(F.col("received_month").alias("month_start_date")).agg(
        *_base_measures(),
        _distinct("company_key", "distinct_companies"),
        _distinct("product_key", "distinct_products"),
        _distinct("issue_key", "distinct_issues"),
        _distinct("geography_key", "distinct_states"),
    )
    m = F.col("month_start_date")
    return monthly.select(
        "month_start_date",
        F.year(m).alias("year"),
        F.month(m).alias("month_number"),
        F.date_format(m, "MMMM").alias("month_name"),
        "complaint_count",
        *_lagged_growth(monthly, "month_start_date"),
        "timely_responses",
        "untimely_responses",
        ratio_pct("timely_responses", "complaint_count").alias("timely_response_pct"),
        ratio_pct("untimely_responses", "complaint_count").alias("untimely_response_pct"),
        "distinct_companies",
        "distinct_products",
        "distinct_issues",
        "distinct_states",
    )


#: Risk-score components: output column, scorecard input and weight.
RISK_COMPONENTS = [
    ("complaint_volume_score", "complaint_count", 0.45),
    ("product_exposure_score", "distinct_products", 0.15),
    ("issue_exposure_score", "distinct_issues", 0.20),
    ("geography_exposure_score", "distinct_states", 0.10),
    ("response_risk_score", "untimely_response_pct", 0.10),
]

#: Tier thresholds on the rounded score, highest first; below all is "Low".
RISK_TIERS = [(70.0, "High"), (40.0, "Medium")]


def company_risk_score(
    scorecard_df: DataFrame,
    components: Sequence[tuple[str, str, float]] = RISK_COMPONENTS,
    tiers: Sequence[tuple[float, str]] = RISK_TIERS,
    default_tier: str = "Low",
    within: Sequence[str] = (),
) -> DataFrame:
    """Min-max scale each component to 0-100, weight, round and tier.

    Components are computed in exact decimals; the score rounds the weighted
    sum of the unrounded components, and the tier tests the rounded score.
    The minima and maxima are windows over the whole scorecard (one row per
    company, already gathered for its share and rank), so the scorecard is
    computed once rather than once more for its bounds.  Rows that share the
    ``within`` columns form a scorecard of their own.
    """
    exact = "decimal(20,2)"
    whole = Window.partitionBy(*within)
    joined = scorecard_df.select(
        "*",
        *[F.min(F.col(src).cast(exact)).over(whole).alias(f"_min_{src}") for _, src, _ in components],
        *[F.max(F.col(src).cast(exact)).over(whole).alias(f"_max_{src}") for _, src, _ in components],
    )

    def scaled(src: str) -> Column:
        lo, hi = F.col(f"_min_{src}"), F.col(f"_max_{src}")
        x = F.col(src).cast(exact)
        return F.when(hi == lo, F.lit(0).cast("decimal(38,16)")).otherwise((x - lo) * F.lit(100) / (hi - lo))

    raw = {name: scaled(src) for name, src, _ in components}
    weighted = None
    for name, _, weight in components:
        term = raw[name] * F.lit(str(weight)).cast("decimal(4,2)")
        weighted = term if weighted is None else weighted + term
    score = F.round(weighted, 2)
    tier = F.lit(default_tier)
    for threshold, label in reversed(list(tiers)):
        tier = F.when(score >= F.lit(threshold), F.lit(label)).otherwise(tier)
    out_order = [
        "complaint_volume_score",
        "product_exposure_score",
        "issue_exposure_score",
        "geography_exposure_score",
        "response_risk_score",
    ]
    return joined.select(
        *scorecard_df.columns,
        *[F.round(raw[name], 2).cast("double").alias(name) for name in out_order if name in raw],
        score.cast("double").alias("risk_score"),
        tier.alias("risk_tier"),
    )


def company_product_risk(fact: DataFrame, dim_company: DataFrame) -> DataFrame:
    """Scorecard per (company, product) pair with each pair's share of its company."""
    pairs = (
        fact.filter(F.col("company_key").isNotNull() & F.col("product_key").isNotNull())
        .groupBy("company_key", "product_key")
        .agg(*_base_measures())
        .join(dim_company, "company_key", "inner")
    )
    # There are many pairs but few different counts: rank the counts and join the ranks back.
    volumes = pairs.groupBy("complaint_count").agg(F.count(F.lit(1)).alias("_pairs"))
    ranked = volumes.select(
        F.col("complaint_count").alias("_count"),
        F.dense_rank().over(Window.orderBy(F.col("complaint_count").desc())).cast("long").alias("pair_rank"),
        F.sum(F.col("complaint_count") * F.col("_pairs")).over(Window.partitionBy()).alias("_total"),
    )
    per_company = Window.partitionBy("company_key")
    return pairs.join(ranked, F.col("complaint_count") == F.col("_count")).select(
        "company_key",
        "product_key",
        "company_name",
        "complaint_count",
        ratio_pct("complaint_count", "_total").alias("complaint_share_pct"),
        "timely_responses",
        "untimely_responses",
        ratio_pct("timely_responses", "complaint_count").alias("timely_response_pct"),
        ratio_pct("untimely_responses", "complaint_count").alias("untimely_response_pct"),
        ratio_pct("complaint_count", F.sum("complaint_count").over(per_company)).alias("share_of_company_pct"),
        "pair_rank",
    )


def product_monthly_trend(enriched: DataFrame) -> DataFrame:
    """Per product (exact text) and month: volume, change and growth against the
    product's previous observed month, and the untimely rate."""
    monthly = (
        enriched.filter(F.col("product").isNotNull())
        .groupBy("product", "received_month")
        .agg(F.count(F.lit(1)).alias("complaint_count"), F.sum("untimely_response_flag").alias("_untimely"))
    )
    return monthly.select(
        "product",
        "received_month",
        "complaint_count",
        *_lagged_growth(monthly, "received_month", ["product"]),
        ratio_pct("_untimely", "complaint_count").alias("untimely_rate_pct"),
    )


def issue_monthly_trend(enriched: DataFrame) -> DataFrame:
    """Per issue (exact text) and month: volume, change and growth against the issue's previous observed month."""
    monthly = enriched.filter(F.col("issue").isNotNull()).groupBy("issue", "received_month").agg(F.count(F.lit(1)).alias("complaint_count"))
    return monthly.select("issue", "received_month", "complaint_count", *_lagged_growth(monthly, "received_month", ["issue"]))


def highest_risk_combinations(enriched: DataFrame, top: int = 20) -> DataFrame:
    """The combinations of company, product, issue and state with the most untimely responses beyond the overall rate.

    Every set of two or more of the four columns is grouped, all sets in one
    aggregation.  A group's excess is its untimely responses minus what the
    overall rate would give it; each set keeps its ``top`` groups with a positive
    excess.  Excesses are compared exactly, as whole numbers times the row count.
    """
    columns = ["company", "product", "issue", "state"]
    rows = enriched.filter(F.col("company").isNotNull() & F.col("product").isNotNull() & F.col("issue").isNotNull())
    rows = rows.select(F.lower("company").alias("company"), "product", "issue", F.coalesce("state", F.lit("UNKNOWN")).alias("state"), "untimely_response_flag")
    names = enriched.filter(F.col("company").isNotNull()).groupBy(F.lower("company").alias("company")).agg(F.min("company").alias("company_name"))
    sets = [chosen for size in range(2, 5) for chosen in combinations(columns, size)]
    choices = [F.struct(F.lit("+".join(chosen)).alias("dimensions"), *[(F.col(c) if c in chosen else F.lit(None).cast("string")).alias(c) for c in columns]) for chosen in sets]
    measures = [F.count(F.lit(1)).alias("complaint_count"), F.sum("untimely_response_flag").cast("long").alias("untimely_responses")]
    base = rows.groupBy(*columns).agg(*measures)
    grouped = base.select(F.explode(F.array(*choices)).alias("set"), "complaint_count", "untimely_responses").select("set.*", "complaint_count", "untimely_responses")
    grouped = grouped.groupBy("dimensions", *columns).agg(F.sum("complaint_count").alias("complaint_count"), F.sum("untimely_responses").alias("untimely_responses"))
    total = base.agg(F.sum("complaint_count").alias("all_rows"), F.sum("untimely_responses").alias("all_untimely"))
    exact = "decimal(38,0)"
    excess = F.col("untimely_responses").cast(exact) * F.col("all_rows") - F.col("complaint_count").cast(exact) * F.col("all_untimely")
    above = grouped.crossJoin(F.broadcast(total)).withColumn("excess", excess).filter("excess > 0").join(names, "company", "left")
    best = Window.partitionBy("dimensions").orderBy(F.col("excess").desc(), "company_name", "product", "issue", "state")
    return above.withColumn("position", F.row_number().over(best)).filter(F.col("position") <= top).select(
        "dimensions",
        "position",
        F.col("company_name").alias("company"),
        "product",
        "issue",
        "state",
        "complaint_count",
        "untimely_responses",
        ratio_pct("untimely_responses", "complaint_count").alias("untimely_response_pct"),
        ratio_pct("excess", "all_rows", scale=1).alias("excess_untimely"),
    )


def year_over_year_growth(trend: DataFrame) -> DataFrame:
    """Each month's volume against the same calendar month a year earlier."""
    year_ago = trend.select(
        F.add_months("month_start_date", 12).alias("month_start_date"),
        F.col("complaint_count").alias("year_ago_complaints"),
    )
    joined = trend.select("month_start_date", "complaint_count").join(year_ago, "month_start_date", "left")
    change = F.col("complaint_count") - F.col("year_ago_complaints")
    return joined.select(
        "month_start_date",
        "complaint_count",
        "year_ago_complaints",
        change.alias("yoy_change"),
        ratio_pct(change, "year_ago_complaints").alias("yoy_growth_pct"),
    )


def complaint_text_mart(features: DataFrame, fact: DataFrame) -> DataFrame:
    """Text features joined to the fact: keys, preferred date and state, one-hot sentiment."""
    f = features.alias("f")
    x = fact.select(
        "complaint_id", "company_key", "product_key", "geography_key", "received_date_key", "received_date", "state"
    ).alias("x")
    joined = f.join(x, F.col("f.complaint_id") == F.col("x.complaint_id"), "inner")

    def flag(label: str) -> Column:
        return F.when(F.col("f.sentiment_label") == F.lit(label), 1).otherwise(0)

    return joined.select(
        F.col("f.complaint_id").alias("complaint_id"),
        F.col("x.company_key").alias("company_key"),
        F.col("x.product_key").alias("product_key"),
        F.col("x.geography_key").alias("geography_key"),
        F.col("x.received_date_key").alias("received_date_key"),
        F.coalesce(F.col("x.received_date"), F.col("f.date_received")).alias("received_date"),
        F.col("f.month_start_date").alias("month_start_date"),
        F.coalesce(F.col("x.state"), F.col("f.state")).alias("state"),
        F.col("f.company").alias("company"),
        F.col("f.product").alias("product"),
        F.col("f.topic_id").alias("topic_id"),
        F.col("f.topic_name").alias("topic_name"),
        F.col("f.topic_keywords").alias("topic_keywords"),
        F.col("f.sentiment_score").alias("sentiment_score"),
        F.col("f.sentiment_label").alias("sentiment_label"),
        F.col("f.urgency_flag").alias("urgency_flag"),
        F.col("f.urgency_reason").alias("urgency_reason"),
        F.col("f.narrative_word_count").alias("narrative_word_count"),
        flag("Negative").alias("negative_sentiment_flag"),
        flag("Neutral").alias("neutral_sentiment_flag"),
        flag("Positive").alias("positive_sentiment_flag"),
    )
