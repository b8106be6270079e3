"""Incremental maintenance: fold newly published rows into a stored warehouse.

The complaints lie in one folder per received month, and a small published table says
which folder is current for each month. A refresh writes only the months in which a
complaint came, went or changed, then publishes the new list in one step, so readers see
the warehouse before or after it and never between, and all other months keep their files.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import marts, star
from riskloom.operators.extract import current_complaints
from riskloom.operators.staging import enrich_complaints, stage_complaints
from riskloom.sources.publish import current_version_path, read_published, write_table

#: Complaints with an unusable received date have no month; they are kept to know their newest version.
NO_MONTH = "none"
MONTHS = "complaint_months"
REPORT_COLUMNS = "received_month date, added_complaints long, removed_complaints long, replaced_complaints long, complaint_count long"


def dated_complaints(rows: DataFrame) -> DataFrame:
    """Enriched current complaints of published rows; of those without a usable received date only ID and version."""
    staged, quarantine = stage_complaints(current_complaints(rows))
    return enrich_complaints(staged).unionByName(quarantine.select("complaint_id", "source_file", "published_at"), allowMissingColumns=True)


def month_name(month: Column) -> Column:
    return F.coalesce(month.cast("string"), F.lit(NO_MONTH))


def stored_months(spark: SparkSession, root: str) -> dict[str, str]:
    """The current folder of every stored month."""
    if current_version_path(spark, root, MONTHS) is None:
        return {}
    return {row.month: row.folder for row in read_published(spark, root, MONTHS).collect()}


def read_months(spark: SparkSession, root: str, months: dict[str, str], like: DataFrame) -> DataFrame:
    """The complaints of some stored months; an empty table of the same columns without any."""
    folders = [f"{root}/{folder}" for folder in months.values()]
    return spark.read.schema(like.schema).parquet(*folders) if folders else like.limit(0)


def write_models(complaints: DataFrame, root: str) -> dict[str, DataFrame]:
    """Write the dimensions, scorecards, trend and risk score anew; each reads only its own few columns of the complaints."""
    models = {
        "dim_company": star.dim_company(complaints),
        "dim_product": star.dim_product(complaints),
        "dim_issue": star.dim_issue(complaints),
        "dim_geography": star.dim_geography(complaints),
        "dim_submission_channel": star.dim_submission_channel(complaints),
        "dim_date": star.dim_date(complaints),
        "mart_company_risk": marts.company_risk_from_complaints(complaints),
        "mart_product_risk": marts.product_risk_from_complaints(complaints),
        "mart_issue_risk": marts.issue_risk_from_complaints(complaints),
        "mart_geography_risk": marts.geography_risk_from_complaints(complaints),
        "mart_monthly_trend": marts.monthly_trend(star.fct_complaints(complaints)),
    }
    with ThreadPoolExecutor(max_workers=len(models)) as pool:
        stored = dict(zip(models, pool.map(lambda name: write_table(models[name], root, name), models), strict=True))
    stored["mart_company_risk_score"] = write_table(marts.company_risk_score(stored["mart_company_risk"]), root, "mart_company_risk_score")
    return stored


def read_models(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The stored models by name, and the complaint fact: its keys are computed from the stored complaints as they are read."""
    names = [f"dim_{name}" for name in ("company", "product", "issue", "geography", "submission_channel", "date")]
    names += [f"mart_{name}" for name in ("company_risk", "product_risk", "issue_risk", "geography_risk", "monthly_trend", "company_risk_score")]
    folders = [f"{root}/{folder}" for month, folder in stored_months(spark, root).items() if month != NO_MONTH]
    return {name: read_published(spark, root, name) for name in names} | {"fct_complaints": star.fct_complaints(spark.read.parquet(*folders))}


def refresh_warehouse(rows: DataFrame, root: str) -> DataFrame:
    """Fold published complaint rows into the warehouse below root, which may still be empty.

    A complaint is replaced if its newest version among rows was published after the
    stored one; complaints that are not in rows stay as they are, so folding the same
    rows in again changes nothing and writes nothing. All models equal those built from
    every row ever folded in.

    Returns one row per received month that changed: received_month, added_complaints,
    removed_complaints (moved to another month, or their date became unusable),
    replaced_complaints and complaint_count, the month's complaints afterwards.
    """
    spark, root = rows.sparkSession, root.rstrip("/")
    run = f"complaints/{uuid.uuid4().hex}"
    incoming = dated_complaints(rows)
    months = stored_months(spark, root)
    known = read_months(spark, root, months, incoming).select("complaint_id", F.col("published_at").alias("old_published_at"), month_name(F.col("received_month")).alias("old_month"))
    newer = F.col("old_month").isNull() | (F.col("published_at") > F.col("old_published_at"))
    incoming.join(known, "complaint_id", "left").where(newer).write.parquet(f"{root}/{run}/newer")
    fresh = spark.read.parquet(f"{root}/{run}/newer").withColumn("month", month_name(F.col("received_month")))

    moved = F.col("old_month").isNull() | (F.col("old_month") != F.col("month"))
    into = fresh.groupBy("month").agg(F.count_if(moved).alias("added"), F.count_if(~moved).alias("replaced"))
    out = fresh.where(F.col("old_month").isNotNull() & moved).groupBy(F.col("old_month").alias("month")).agg(F.count("*").alias("removed"))
    changes = {row.month: row for row in into.join(out, "month", "full").fillna(0).collect()}
    if not changes:
        return spark.createDataFrame([], REPORT_COLUMNS)

    before = read_months(spark, root, {month: folder for month, folder in months.items() if month in changes}, incoming)
    after = before.join(fresh.select("complaint_id"), "complaint_id", "left_anti").unionByName(fresh.select(*incoming.columns))
    after = after.withColumn("month", month_name(F.col("received_month")))
    after.hint("rebalance", "month").write.partitionBy("month").parquet(f"{root}/{run}/months")
    written = spark.read.schema(incoming.schema).parquet(f"{root}/{run}/months")
    counts = {str(row.month): row["count"] for row in written.groupBy(month_name(F.col("received_month")).alias("month")).count().collect()}
    kept = {month: folder for month, folder in months.items() if month not in changes}
    current = kept | {month: f"{run}/months/month={month}" for month in counts}
    write_table(spark.createDataFrame(sorted(current.items()), "month string, folder string").coalesce(1), root, MONTHS)
    write_models(read_months(spark, root, {month: folder for month, folder in current.items() if month != NO_MONTH}, incoming), root)
    report = [(month, row.added, row.removed, row.replaced, counts.get(month, 0)) for month, row in sorted(changes.items()) if month != NO_MONTH]
    return spark.createDataFrame(report, "month string, " + REPORT_COLUMNS.split(", ", 1)[1]).select(F.col("month").cast("date").alias("received_month"), "added_complaints", "removed_complaints", "replaced_complaints", "complaint_count")
