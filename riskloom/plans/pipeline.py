"""The whole warehouse: build every model once, test it, and publish the report datasets.

``build_warehouse`` stages and enriches the current complaints, builds the
text features, and writes every model as a table (staging views are written
too, as several models read them).  Later models read the stored tables, so
each stage starts from Parquet rather than recomputing its lineage, and a
lost executor costs one stage, not the pipeline.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import marts, quality, reports
from riskloom.operators.staging import enrich_complaints, stage_complaints, stage_text_features
from riskloom.plans.text import text_features, write_topic_summary
from riskloom.plans.warehouse import build_star, current_complaints_table
from riskloom.session import output_root, read_table
from riskloom.sources.publish import read_published, write_table

MODELS = [
    "stg_complaints",
    "int_complaints_enriched",
    "dim_company",
    "dim_product",
    "dim_issue",
    "dim_geography",
    "dim_submission_channel",
    "dim_date",
    "fct_complaints",
    "stg_text_features",
    "mart_company_risk",
    "mart_product_risk",
    "mart_issue_risk",
    "mart_geography_risk",
    "mart_monthly_trend",
    "mart_company_risk_score",
    "mart_complaint_text",
]


def build_warehouse_models(spark: SparkSession, data_dir: str, root: str, loaded_at: str = "2026-01-05 00:00:00") -> dict[str, DataFrame]:
    """Write every warehouse model below ``root`` and return the stored tables."""
    current = current_complaints_table(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    staged, quarantine = stage_complaints(current)
    write_table(quarantine, root, "stage_complaints_quarantine")
    t: dict[str, DataFrame] = {"stg_complaints": write_table(staged, root, "stg_complaints")}
    t["int_complaints_enriched"] = write_table(enrich_complaints(t["stg_complaints"]), root, "int_complaints_enriched")
    t.update(build_star(t["int_complaints_enriched"], root))
    run = text_features(current, read_table(spark, data_dir, "sentiment_lexicon"), read_table(spark, data_dir, "stop_words"))
    features = run.features.withColumn("loaded_at", F.lit(loaded_at).cast("timestamp"))
    t["text_features"] = write_table(features, root, "text_features")
    write_topic_summary(t["text_features"], root)
    t["stg_text_features"] = write_table(stage_text_features(t["text_features"]), root, "stg_text_features")
    fact = t["fct_complaints"]
    t["mart_company_risk"] = write_table(marts.company_risk(fact, t["dim_company"]), root, "mart_company_risk")
    t["mart_product_risk"] = write_table(marts.product_risk(fact, t["dim_product"]), root, "mart_product_risk")
    t["mart_issue_risk"] = write_table(marts.issue_risk(fact, t["dim_issue"]), root, "mart_issue_risk")
    t["mart_geography_risk"] = write_table(marts.geography_risk(fact, t["dim_geography"]), root, "mart_geography_risk")
    t["mart_monthly_trend"] = write_table(marts.monthly_trend(fact), root, "mart_monthly_trend")
    t["mart_company_risk_score"] = write_table(
        marts.company_risk_score(t["mart_company_risk"]), root, "mart_company_risk_score"
    )
    t["mart_complaint_text"] = write_table(
        marts.complaint_text_mart(t["stg_text_features"], fact), root, "mart_complaint_text"
    )
    run.release()
    current.unpersist()
    return t


def _summary(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.lit(name).alias("model"), F.count(F.lit(1)).alias("rows")) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every model; return one row per model with its row count."""
    return _summary(spark, build_warehouse_models(spark, data_dir, output_root(spark)))


#: Where a declared test's model is stored, if under another name.
STORED_AS = {
    "stage_complaints": "stg_complaints",
    "enrich_complaints": "int_complaints_enriched",
    "stage_text_features": "stg_text_features",
    "complaint_text_mart": "mart_complaint_text",
} | {name: f"mart_{name}" for name in ("company_risk", "product_risk", "issue_risk", "geography_risk", "monthly_trend", "company_risk_score")}


def _failing_rows(test: Row, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows that break one declared test of any kind but ``not_null``."""
    df, column = tables[test.model], test.column_name
    if test.kind == "unique":
        return quality.check_unique(df, column)
    if test.kind == "relationship":
        return quality.check_relationship(df, column, tables[test.parent_model], test.parent_column)
    if test.kind == "accepted_values":
        return quality.check_accepted_values(df, column, test.allowed_values)
    if test.kind == "total":
        covered = tables[test.parent_model].agg(F.count(test.parent_column).alias("covered"))
        return df.agg(F.coalesce(F.sum(column), F.lit(0)).alias("total")).crossJoin(covered).filter("total <> covered")
    if test.kind == "row_count":
        return quality.reconcile_score_rows(tables[test.parent_model], df)
    if test.kind == "first_null":
        return quality.check_trend_lag_continuity(df)
    raise ValueError(f"unknown kind of test: {test.kind}")


def warehouse_test_results(tables: Mapping[str, DataFrame], declared: DataFrame) -> DataFrame:
    """One row per declared test: its name, kind, model, column and failing row count (0 is a pass).

    ``declared`` is the table ``warehouse_tests``, a few hundred rows; ``tables`` has every
    model it names.  All not-null tests of a model share one aggregation; the other
    tests are independent small jobs and run together.
    """
    tests = declared.orderBy("test_name").collect()
    required: dict[str, list[str]] = {}
    for test in tests:
        if test.kind == "not_null":
            required.setdefault(test.model, []).append(test.column_name)

    def nulls(model: str) -> dict[tuple[str, str], int]:
        counts = tables[model].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required[model]]).first()
        return {(model, c): counts[c] for c in required[model]}

    with ThreadPoolExecutor(max_workers=8) as pool:
        others = {test.test_name: pool.submit(_failing_rows(test, tables).count) for test in tests if test.kind != "not_null"}
        missing = {key: count for part in pool.map(nulls, required) for key, count in part.items()}
    rows = []
    for test in tests:
        failing = missing[test.model, test.column_name] if test.kind == "not_null" else others[test.test_name].result()
        rows.append((test.test_name, test.kind, test.model, test.column_name, failing, failing == 0))
    return declared.sparkSession.createDataFrame(rows, "test_name string, kind string, model string, column_name string, failing_rows long, passed boolean")


def run_warehouse_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, then run every test declared for it in the table ``warehouse_tests``."""
    stored = build_warehouse_models(spark, data_dir, output_root(spark))
    tables = {name: stored[place] for name, place in STORED_AS.items()} | stored | {"dedupe_complaints": current_complaints_table(spark, data_dir)}
    return warehouse_test_results(tables, read_table(spark, data_dir, "warehouse_tests"))


def load_models(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The stored models of a built warehouse."""
    return {name: read_published(spark, root, name) for name in MODELS}


REPORTS = ["report_executive_overview", "report_company_concentration", "report_product_issue_drivers", "report_narrative_trends"]


def publish_report_datasets(spark: SparkSession, data_dir: str, top_companies: int = 10, top_issues: int = 3) -> DataFrame:
    """Build the warehouse and write the four report datasets behind the dashboard pages.

    Returns one row per dataset with its row count.
    """
    root = output_root(spark)
    t = build_warehouse_models(spark, data_dir, root)
    datasets = {
        "report_executive_overview": reports.executive_overview(
            t["fct_complaints"], t["int_complaints_enriched"], t["dim_date"], t["mart_monthly_trend"]
        ),
        "report_company_concentration": reports.company_concentration(t["mart_company_risk_score"], top_companies),
        "report_product_issue_drivers": reports.product_issue_drivers(t["int_complaints_enriched"], top_issues),
        "report_narrative_trends": reports.narrative_trends(t["mart_complaint_text"]),
    }
    stored = {name: write_table(df, root, name) for name, df in datasets.items()}
    return _summary(spark, stored).withColumnRenamed("model", "dataset")
