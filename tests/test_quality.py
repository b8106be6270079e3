import datetime as dt

from riskloom.operators import marts, quality, star
from riskloom.operators.extract import current_complaints
from riskloom.operators.staging import enrich_complaints, stage_complaints
from riskloom.schema import FEED_COLUMNS
from tests.helpers import feed_frame


def test_check_not_null_is_union_of_single_columns(spark):
    df = spark.createDataFrame([("1", None, "x"), ("2", "p", None), ("3", None, None), ("4", "p", "x")], "id string, a string, b string")
    both = {tuple(r) for r in quality.check_not_null(df, "id", ["a", "b"]).collect()}
    single = {tuple(r) for r in quality.check_not_null(df, "id", ["a"]).collect()} | {
        tuple(r) for r in quality.check_not_null(df, "id", ["b"]).collect()
    }
    assert both == single == {("1", "a"), ("2", "b"), ("3", "a"), ("3", "b")}


def test_case_variants_share_a_key_and_fail_reconciliation(spark):
    rows = [
        dict(complaint_id="1", date_received="2025-01-02", product="Card", issue="Fees", company="A", timely="Yes"),
        dict(complaint_id="2", date_received="2025-01-03", product="CARD", issue="Fees", company="A", timely="No"),
        dict(complaint_id="3", date_received="2025-02-03", product="Loan", issue="Fees", company="B", timely="Yes"),
    ]
    enriched = enrich_complaints(stage_complaints(current_complaints(feed_frame(spark, rows)))[0])
    fact = star.fct_complaints(enriched)
    dim = star.dim_product(enriched)
    dupes = quality.check_unique(dim, "product_key").collect()
    assert len(dupes) == 1 and dupes[0].occurrences == 2
    mart_tables = {
        "company": marts.company_risk(fact, star.dim_company(enriched)),
        "product": marts.product_risk(fact, dim),
        "issue": marts.issue_risk(fact, star.dim_issue(enriched)),
        "geography": marts.geography_risk(fact, star.dim_geography(enriched)),
        "monthly": marts.monthly_trend(fact),
    }
    failed = {r.mart: (r.fact_rows, r.mart_total) for r in quality.reconcile_mart_totals(fact, mart_tables).collect()}
    assert failed == {"product": (3, 5)}
    empty = {"company": mart_tables["company"].limit(0)}
    assert [tuple(r) for r in quality.reconcile_mart_totals(fact, empty).collect()] == [("company", 3, 0)]


def test_relationship_reports_orphans_not_nulls(spark):
    child = spark.createDataFrame([("a",), ("a",), ("x",), (None,)], "k string")
    parent = spark.createDataFrame([("a",), ("b",)], "k string")
    assert [tuple(r) for r in quality.check_relationship(child, "k", parent, "k").collect()] == [("x", 1)]


def test_accepted_values_exact(spark):
    df = spark.createDataFrame([("Yes",), (" Yes",), ("yes",), (None,), ("No",), ("yes",)], "t string")
    got = {r.value: r.occurrences for r in quality.check_accepted_values(df, "t", ["Yes", "No"]).collect()}
    assert got == {" Yes": 1, "yes": 2}


def test_key_audit_law_and_gate(spark):
    df = spark.createDataFrame([(" 1",), ("1",), ("2",), ("",), (None,), ("\t",)], "complaint_id string")
    r = quality.key_audit(df).first()
    assert (r.row_count, r.missing_keys, r.unique_keys, r.duplicate_keys, r.passed) == (6, 3, 2, 1, False)
    assert r.row_count == r.missing_keys + r.unique_keys + r.duplicate_keys
    ok = spark.createDataFrame([("1",), ("2",)], "complaint_id string")
    assert quality.key_audit(ok, expected_rows=2).first().passed
    assert not quality.key_audit(ok, expected_rows=3).first().passed


def test_lag_continuity_finds_broken_months(spark):
    df = spark.createDataFrame(
        [(dt.date(2025, 1, 1), 5), (dt.date(2025, 2, 1), None), (dt.date(2025, 3, 1), 2)], "month_start_date date, previous_month_complaints long"
    )
    assert [r.month_position for r in quality.check_trend_lag_continuity(df).collect()] == [1, 2]


def test_null_profile_and_value_counts_cover_every_row(spark, data_root):
    feed = spark.read.parquet(f"{data_root}/sf0.01/complaint_feed.parquet").select(*FEED_COLUMNS)
    profile = {r.column_name: r.null_count for r in quality.null_profile(feed).collect()}
    assert len(profile) == 18 and profile["complaint_id"] == 0
    counts = quality.value_counts(feed).collect()
    total = feed.count()
    for column in ("timely", "submitted_via"):
        assert sum(r.frequency for r in counts if r.column_name == column) == total
    assert sum(1 for r in counts if r.column_name == "product") == 10


def test_reconcile_score_rows(spark):
    a = spark.createDataFrame([("1",), ("2",)], "company_key string")
    assert quality.reconcile_score_rows(a, a).count() == 0
    assert [tuple(r) for r in quality.reconcile_score_rows(a, a.limit(1)).collect()] == [(2, 1)]
