"""Extraction: header normalisation, ID cleaning, de-duplication, the month
window and the exact-size seeded sample."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import month_start, parse_day, ratio_pct, strip_ws

#: Renames applied after snake-casing bulk-file headers.
HEADER_RENAMES = {
    "consumer_complaint_narrative": "complaint_what_happened",
    "company_response_to_consumer": "company_response",
    "timely_response": "timely",
}


def normalize_header(header: str, renames: Mapping[str, str] = HEADER_RENAMES) -> str:
    """Snake-case one bulk-file header: 'Timely response?' -> 'timely'."""
    name = header.strip().lower().replace("?", "")
    name = re.sub(r"[^a-z0-9]+", "_", name).strip("_")
    return renames.get(name, name)


def normalize_header_column(c: Column | str, renames: Mapping[str, str] = HEADER_RENAMES) -> Column:
    """The same rule as :func:`normalize_header`, as a column expression."""
    col = F.col(c) if isinstance(c, str) else c
    name = F.regexp_replace(F.lower(strip_ws(col)), r"\?", "")
    name = F.regexp_replace(F.regexp_replace(name, r"[^a-z0-9]+", "_"), r"^_+|_+$", "")
    out = name
    for old, new in renames.items():
        out = F.when(name == F.lit(old), F.lit(new)).otherwise(out)
    return out


def normalize_columns(df: DataFrame, renames: Mapping[str, str] = HEADER_RENAMES) -> DataFrame:
    """Rename every column of ``df`` by :func:`normalize_header`."""
    return df.toDF(*[normalize_header(c, renames) for c in df.columns])


def require_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Fail listing every missing column; otherwise keep exactly ``names``."""
    names = list(names)
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return df.select(*names)


def drop_blank_ids(df: DataFrame, key: str = "complaint_id") -> DataFrame:
    """Strip surrounding white space from ``key``; drop rows where it is NULL or empty."""
    return df.withColumn(key, strip_ws(key)).filter(F.col(key) != F.lit(""))


def latest_per_key(df: DataFrame, key: str = "complaint_id", order_col: str = "published_at", wide: Iterable[str] = ("complaint_what_happened",)) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_col``.

    A single aggregation with map-side partial aggregation.  Ties resolve to the
    greatest remaining row, so the choice never depends on row order or partitioning,
    and identical copies collapse.  ``wide`` columns are compared last and aggregated
    apart from the others: a job that does not use them neither reads nor shuffles them.
    """
    wide = [c for c in wide if c in df.columns]
    narrow = [c for c in df.columns if c not in (key, order_col, *wide)]
    latest = F.max(F.struct(order_col, *narrow)).alias("_latest")
    texts = [F.max_by(c, F.struct(order_col, *narrow, c)).alias(c) for c in wide]
    return df.groupBy(key).agg(latest, *texts).select(
        *[F.col(c) if c == key or c in wide else F.col(f"_latest.{c}").alias(c) for c in df.columns]
    )


def current_complaints(feed: DataFrame) -> DataFrame:
    """Current complaints: blank IDs dropped, then the latest published version of each."""
    return latest_per_key(drop_blank_ids(feed))


def month_window(as_of: date | str, months: int = 12) -> tuple[Column, Column]:
    """Start (inclusive) and end (exclusive) of the N whole months before ``as_of``'s month."""
    end = F.trunc(F.lit(str(as_of)).cast("date"), "month")
    return F.add_months(end, -months), end


def filter_complete_months(
    df: DataFrame,
    as_of: date | str,
    months: int = 12,
    date_col: str = "date_received",
    out_col: str = "received_date",
) -> DataFrame:
    """Rows whose ``date_col`` names a day in the N complete months before ``as_of``'s month.

    Unparseable dates drop out.  The parsed day is added as ``out_col``.
    """
    start, end = month_window(as_of, months)
    day = parse_day(date_col)
    return df.withColumn(out_col, day).filter((F.col(out_col) >= start) & (F.col(out_col) < end))


def sample_key(key: Column | str, seed: int) -> Column:
    """The seeded sample key: lowercase hex MD5 of ``'<seed>:<key>'``."""
    col = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:"), col))


def hash_sample(
    df: DataFrame,
    n: int,
    seed: int = 42,
    key: str = "complaint_id",
    prefix_chars: int = 4,
) -> DataFrame:
    """Exactly ``n`` rows of ``df``: those with the smallest seeded key, ties by ``key``.

    ``df`` must hold one row per ``key``.  A single global sort would merge
    every partition's candidates in one task.  Instead a histogram of the
    first ``prefix_chars`` hex digits of the sample key (at most 16^4 rows,
    pre-aggregated map-side) locates the prefix bucket holding the n-th key.
    All rows of lower buckets are taken as they are, and only the boundary
    bucket (about 1/65536 of the rows) is ordered.  The result is exact and
    independent of partitioning.  Adds a ``sample_key`` column.
    """
    if n < 0:
        raise ValueError("n must be non-negative")
    keyed = df.withColumn("sample_key", sample_key(key, seed))
    prefix = F.substring("sample_key", 1, prefix_chars)
    histogram = keyed.groupBy(prefix.alias("bucket")).count().orderBy("bucket").collect()
    total = sum(r["count"] for r in histogram)
    if total < n:
        raise ValueError(f"cannot sample {n} rows: only {total} available")
    taken = 0
    boundary = None
    for row in histogram:
        if taken + row["count"] >= n:
            boundary = row["bucket"]
            break
        taken += row["count"]
    if boundary is None or n == 0:
        return keyed.limit(0)
    below = keyed.filter(prefix < F.lit(boundary))
    edge = keyed.filter(prefix == F.lit(boundary)).orderBy("sample_key", key).limit(n - taken)
    return below.unionByName(edge)


def period_distribution(
    population: DataFrame,
    sample: DataFrame,
    as_of: date | str,
    months: int = 12,
    date_col: str = "received_date",
) -> DataFrame:
    """Monthly counts and percentages of population and sample over every window month.

    Months without rows appear with zero counts; a percentage is 0 when its
    side is empty.
    """
    spark = population.sparkSession
    start, _ = month_window(as_of, months)
    calendar = spark.range(months).select(F.add_months(start, F.col("id").cast("int")).alias("month_start"))

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(month_start(date_col).alias("month_start")).agg(F.count(F.lit(1)).alias(f"{name}_count"))

    joined = (
        calendar.join(side(population, "population"), "month_start", "left")
        .join(side(sample, "sample"), "month_start", "left")
        .fillna(0, ["population_count", "sample_count"])
    )
    whole = Window.partitionBy()
    out = joined.select(
        "month_start",
        F.col("population_count").cast("long").alias("population_count"),
        F.coalesce(ratio_pct("population_count", F.sum("population_count").over(whole)), F.lit(0.0)).alias(
            "population_pct"
        ),
        F.col("sample_count").cast("long").alias("sample_count"),
        F.coalesce(ratio_pct("sample_count", F.sum("sample_count").over(whole)), F.lit(0.0)).alias("sample_pct"),
    )
    return out.orderBy("month_start")


def prepare_raw(df: DataFrame, source_file: str, ingested_at) -> DataFrame:
    """Add load metadata: has_narrative ('true'/'false'), source_file, raw_row_id, ingested_at.

    ``raw_row_id`` is unique within the load but not dense.
    """
    narrative = F.coalesce(strip_ws("complaint_what_happened"), F.lit(""))
    return df.select(
        *df.columns,
        F.when(narrative != F.lit(""), F.lit("true")).otherwise(F.lit("false")).alias("has_narrative"),
        F.lit(source_file).alias("source_file"),
        F.monotonically_increasing_id().alias("raw_row_id"),
        F.lit(ingested_at).cast("timestamp").alias("ingested_at"),
    )
