"""Data-quality checks, audits and profiles.

Checks return the offending rows, so an empty result is a pass.  Each runs
as one scan with one aggregation; none collects rows to the driver except the
one-row audit results that gate a load.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import is_blank, month_start, parse_day, strip_ws


def raw_quality_report(raw: DataFrame) -> DataFrame:
    """One row of counts over raw complaint rows: totals, IDs, missing fields, odd timeliness."""
    missing = {
        "missing_complaint_id": "complaint_id",
        "missing_product": "product",
        "missing_issue": "issue",
        "missing_company": "company",
        "missing_date_received": "date_received",
        "missing_timely": "timely",
    }
    counts = raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("complaint_id").alias("unique_complaint_ids"),
        *[F.count_if(is_blank(c)).alias(name) for name, c in missing.items()],
        F.count_if(~is_blank("timely") & ~F.col("timely").isin("Yes", "No")).alias("unexpected_timely_values"),
    )
    return counts.select(
        "total_rows",
        "unique_complaint_ids",
        (F.col("total_rows") - F.col("unique_complaint_ids")).alias("duplicate_complaint_ids"),
        *missing.keys(),
        "unexpected_timely_values",
    )


def key_audit(df: DataFrame, key: str = "complaint_id", expected_rows: int | None = None) -> DataFrame:
    """Rows, missing, unique and duplicate keys (white-space stripped) and a pass flag."""
    k = strip_ws(key)
    present = k.isNotNull() & (k != F.lit(""))
    counts = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(~F.coalesce(present, F.lit(False))).alias("missing_keys"),
        F.count_distinct(F.when(present, k)).alias("unique_keys"),
    )
    duplicates = F.col("row_count") - F.col("missing_keys") - F.col("unique_keys")
    passed = (F.col("missing_keys") == 0) & (duplicates == 0)
    if expected_rows is not None:
        passed = passed & (F.col("row_count") == F.lit(expected_rows))
    return counts.select("row_count", "missing_keys", "unique_keys", duplicates.alias("duplicate_keys"), passed.alias("passed"))


class AuditFailed(RuntimeError):
    """A gating audit did not pass; the load must stop."""


def require_key_audit(df: DataFrame, key: str = "complaint_id", expected_rows: int | None = None) -> dict:
    """Run :func:`key_audit` and raise :class:`AuditFailed` unless it passes."""
    result = key_audit(df, key, expected_rows).first().asDict()
    if not result["passed"]:
        raise AuditFailed(f"key audit of {key} failed: {result}")
    return result


def extract_audit(sample: DataFrame, n: int, as_of: date | str, months: int = 12) -> DataFrame:
    """Rows, IDs, received-date range and months covered of an extracted sample."""
    day = parse_day("date_received")
    counts = sample.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("complaint_id").alias("unique_ids"),
        F.min(day).alias("earliest_received"),
        F.max(day).alias("latest_received"),
        F.count_distinct(month_start(day)).alias("months_covered"),
    )
    passed = (F.col("row_count") == n) & (F.col("unique_ids") == n) & (F.col("months_covered") == months)
    return counts.select(
        "row_count",
        "unique_ids",
        (F.col("row_count") - F.col("unique_ids")).alias("duplicate_ids"),
        "earliest_received",
        "latest_received",
        "months_covered",
        passed.alias("passed"),
    )


def null_profile(df: DataFrame) -> DataFrame:
    """NULL count per column (empty strings are not NULL), largest first."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in df.columns])
    return counts.select(F.inline(pairs)).orderBy(F.col("null_count").desc(), "column_name")


def value_frequencies(df: DataFrame, column: str, top: int | None = None) -> DataFrame:
    """Frequency of each raw value of ``column``, NULL counted as a value.

    With ``top``, only the most frequent values, ties by smaller value and
    NULL last among ties.
    """
    counts = df.groupBy(F.col(column).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("frequency"))
    if top is not None:
        counts = counts.orderBy(F.col("frequency").desc(), F.col("value").asc_nulls_last()).limit(top)
    return counts.select(F.lit(column).alias("column_name"), "value", "frequency")


def value_counts(df: DataFrame, full: Sequence[str] = ("timely", "submitted_via"), top: Mapping[str, int] | None = None) -> DataFrame:
    """Value frequencies for profiled fields: all values of ``full``, top lists for ``top``."""
    top = {"product": 10, "company": 10} if top is None else top
    parts = [value_frequencies(df, c) for c in full] + [value_frequencies(df, c, k) for c, k in top.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_profile(df: DataFrame, key: str = "complaint_id", date_col: str = "date_received") -> DataFrame:
    """Shape, column types, duplicate keys and the parseable date range."""
    types = ", ".join(f"{f.name}:{f.dataType.simpleString()}" for f in df.schema.fields)
    day = parse_day(date_col)
    counts = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        (F.count(key) - F.count_distinct(key)).alias("duplicate_id_rows"),
        F.min(day).alias("earliest_received"),
        F.max(day).alias("latest_received"),
    )
    return counts.select(
        "row_count",
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        F.lit(types).alias("column_types"),
        "duplicate_id_rows",
        "earliest_received",
        "latest_received",
    )


def check_not_null(df: DataFrame, key: str, columns: Iterable[str]) -> DataFrame:
    """One row per (key, column) where a required column is NULL; one scan for all columns."""
    flags = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    return df.select(F.col(key), F.explode(F.array_compact(flags)).alias("column_name"))


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values occurring more than once, with their counts."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def check_relationship(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Distinct non-NULL child values with no equal parent value, and their child row counts.

    The child side is aggregated to distinct values before the anti join.
    """
    values = (
        child.filter(F.col(child_col).isNotNull())
        .groupBy(F.col(child_col).alias("value"))
        .agg(F.count(F.lit(1)).alias("child_rows"))
    )
    parents = parent.select(F.col(parent_col).alias("value")).filter(F.col("value").isNotNull())
    return values.join(parents, "value", "left_anti")


def check_accepted_values(df: DataFrame, column: str, allowed: Iterable) -> DataFrame:
    """Distinct non-NULL values outside ``allowed`` (exact comparison) and their counts."""
    c = F.col(column)
    return (
        df.filter(c.isNotNull() & ~c.isin(*list(allowed)))
        .groupBy(c.cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def _one_row_total(df: DataFrame, label: str, value: Column, name: str) -> DataFrame:
    return df.agg(F.coalesce(value, F.lit(0)).cast("long").alias(name)).select(F.lit(label).alias("mart"), name)


def reconcile_mart_totals(fact: DataFrame, mart_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Marts whose summed complaint_count differs from the fact rows they cover.

    ``mart_tables`` maps company, product, issue, geography and monthly to the
    mart; the first three cover fact rows with a non-NULL key of that kind.
    An empty mart totals 0.
    """
    covered = {
        "company": F.col("company_key").isNotNull(),
        "product": F.col("product_key").isNotNull(),
        "issue": F.col("issue_key").isNotNull(),
        "geography": F.lit(True),
        "monthly": F.lit(True),
    }
    fact_counts = fact.agg(*[F.count_if(cond).alias(name) for name, cond in covered.items()])
    fact_rows = fact_counts.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("mart"), F.col(n).alias("fact_rows")) for n in covered])).alias("r")
    ).select("r.*")
    totals = None
    for name, mart in mart_tables.items():
        t = _one_row_total(mart, name, F.sum("complaint_count"), "mart_total")
        totals = t if totals is None else totals.unionByName(t)
    return (
        fact_rows.join(totals, "mart", "inner")
        .filter(F.col("fact_rows") != F.col("mart_total"))
        .select("mart", "fact_rows", "mart_total")
    )


def reconcile_score_rows(scorecard: DataFrame, scores: DataFrame) -> DataFrame:
    """One row when scoring gained or lost companies; none when the counts agree."""
    a = scorecard.agg(F.count(F.lit(1)).alias("scorecard_rows"))
    b = scores.agg(F.count(F.lit(1)).alias("score_rows"))
    return a.crossJoin(b).filter(F.col("scorecard_rows") != F.col("score_rows"))


def check_trend_lag_continuity(trend: DataFrame) -> DataFrame:
    """Months breaking "previous is NULL in the first month and only there"."""
    numbered = trend.select(
        "month_start_date",
        F.row_number().over(Window.orderBy("month_start_date")).cast("long").alias("month_position"),
        "previous_month_complaints",
    )
    first = F.col("month_position") == 1
    missing = F.col("previous_month_complaints").isNull()
    return numbered.filter((first & ~missing) | (~first & missing))
