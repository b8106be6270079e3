import datetime as dt

import pytest

from riskloom.operators import marts, quality, star
from riskloom.operators.extract import current_complaints
from riskloom.operators.staging import enrich_complaints, stage_complaints
from tests.helpers import feed_frame

SIX = [
    dict(complaint_id="1", date_received="2026-01-05", date_sent_to_company="2026-01-07", company="Acme Bank",
         product="Mortgage", issue="Fees", state="CA", submitted_via="Web", timely="Yes"),
    dict(complaint_id="2", date_received="2026-01-20", date_sent_to_company="2026-01-20", company=" ACME BANK ",
         product="Mortgage", sub_product="FHA", issue="Fees", sub_issue="Late fee", state="NY", submitted_via="Phone", timely="No"),
    dict(complaint_id="3", date_received="2026-01-31", company="Acme Bank", product="Card", issue="Fraud", state="",
         submitted_via="Web", timely=" yes"),
    dict(complaint_id="4", date_received="2026-02-01", date_sent_to_company="2026-02-03", company="Beta Credit",
         product="Card", issue="Fraud", state="CA", timely="Yes"),
    dict(complaint_id="5", date_received="2026-02-14", date_sent_to_company="2026-02-14", company="Beta Credit",
         product="Card", sub_product="", issue="Fees", state="CA", submitted_via="Web", timely="Maybe"),
    dict(complaint_id="6", date_received="2026-04-02", date_sent_to_company="2026-04-01", company="Cora Loans",
         product="Mortgage", issue="Fees", state="TX", submitted_via="Web", timely="No"),
]


@pytest.fixture(scope="module")
def star_schema(spark):
    feed = feed_frame(spark, SIX)
    staged, quarantine = stage_complaints(current_complaints(feed))
    enriched = enrich_complaints(staged)
    return feed, enriched, star.fct_complaints(enriched), quarantine


def test_enrichment_days_to_send(star_schema):
    _, enriched, _, quarantine = star_schema
    got = {r.complaint_id: r.days_to_send_to_company for r in enriched.collect()}
    assert got == {"1": 2, "2": 0, "3": None, "4": 2, "5": 0, "6": -1}
    assert quarantine.count() == 0


def test_company_scorecard_and_risk_score(star_schema):
    _, enriched, fact, _ = star_schema
    score = marts.company_risk_score(marts.company_risk(fact, star.dim_company(enriched)))
    rows = {r.company_name: r for r in score.collect()}
    assert set(rows) == {"ACME BANK", "Beta Credit", "Cora Loans"}
    acme, beta, cora = rows["ACME BANK"], rows["Beta Credit"], rows["Cora Loans"]
    assert acme.company_key == "ae0bd27e43185a35b7744bffcf9ef1cf"
    assert (acme.complaint_count, acme.complaint_share_pct, acme.timely_response_pct, acme.untimely_response_pct) == (3, 50.0, 66.67, 33.33)
    assert (acme.distinct_products, acme.distinct_issues, acme.distinct_states, acme.company_rank) == (3, 3, 3, 1)
    assert (acme.risk_score, acme.risk_tier) == (93.33, "High")
    assert (beta.complaint_share_pct, beta.timely_response_pct, beta.untimely_response_pct, beta.company_rank) == (33.33, 50.0, 0.0, 2)
    assert (beta.risk_score, beta.risk_tier) == (32.5, "Low")
    assert (cora.untimely_response_pct, cora.risk_score, cora.risk_tier, cora.company_rank) == (100.0, 10.0, "Low", 3)


def test_dimensions(star_schema):
    _, enriched, _, _ = star_schema
    assert star.dim_date(enriched).count() == 88
    geo = {r.state_code: r.geography_key for r in star.dim_geography(enriched).collect()}
    assert geo["UNKNOWN"] == "ad921d60486366258809553a3db49a4a"
    assert set(geo) == {"CA", "NY", "UNKNOWN", "TX"}
    products = {(r.product_name, r.sub_product_name) for r in star.dim_product(enriched).collect()}
    assert products == {("Mortgage", None), ("Mortgage", "FHA"), ("Card", None)}
    cal = {r.calendar_date: r for r in star.dim_date(enriched).collect()}
    jan5 = cal[dt.date(2026, 1, 5)]
    assert (jan5.date_key, jan5.day_name, jan5.day_of_week_number, jan5.is_weekend, jan5.week_of_year) == (20260105, "Monday", 1, False, 2)


def test_monthly_trend_uses_previous_observed_month(star_schema):
    _, _, fact, _ = star_schema
    trend = marts.monthly_trend(fact).orderBy("month_start_date").collect()
    assert [(r.month_start_date.month, r.complaint_count, r.previous_month_complaints, r.month_over_month_growth_pct) for r in trend] == [
        (1, 3, None, None),
        (2, 2, 3, -33.33),
        (4, 1, 2, -50.0),
    ]
    assert quality.check_trend_lag_continuity(marts.monthly_trend(fact)).count() == 0


def test_raw_quality_report(star_schema):
    feed = star_schema[0]
    r = quality.raw_quality_report(feed).first()
    assert (r.total_rows, r.unique_complaint_ids, r.duplicate_complaint_ids) == (6, 6, 0)
    assert (r.missing_product, r.missing_issue, r.missing_company, r.missing_timely) == (0, 0, 0, 0)
    assert r.unexpected_timely_values == 2


def test_risk_tier_boundaries_and_single_company(spark):
    df = spark.createDataFrame([("a", 1, 1, 1, 1, 0.0)], "company_key string, complaint_count long, distinct_products long, distinct_issues long, distinct_states long, untimely_response_pct double")
    row = marts.company_risk_score(df).first()
    assert (row.risk_score, row.risk_tier, row.complaint_volume_score) == (0.0, "Low", 0.0)
    tiers = marts.RISK_TIERS
    assert tiers == [(70.0, "High"), (40.0, "Medium")]


def test_fact_keys_exist_in_dimensions(star_schema):
    _, enriched, fact, _ = star_schema
    for key, dim in [
        ("company_key", star.dim_company(enriched)),
        ("product_key", star.dim_product(enriched)),
        ("issue_key", star.dim_issue(enriched)),
        ("geography_key", star.dim_geography(enriched)),
        ("submission_channel_key", star.dim_submission_channel(enriched)),
    ]:
        assert quality.check_relationship(fact, key, dim, key).count() == 0


def test_single_pass_company_scorecard_equals_dimension_join(spark, data_root):
    from riskloom.plans.warehouse import enriched_complaints

    enriched = enriched_complaints(spark, f"{data_root}/odd")
    joined = marts.company_risk(star.fct_complaints(enriched), star.dim_company(enriched))
    fused = marts.company_risk_from_complaints(enriched).select(*joined.columns)
    assert joined.exceptAll(fused).count() == 0 and fused.exceptAll(joined).count() == 0


@pytest.mark.parametrize("kind", ["product", "issue", "geography"])
def test_single_pass_variant_scorecards_equal_dimension_joins(spark, data_root, kind):
    from riskloom.plans.warehouse import enriched_complaints

    enriched = enriched_complaints(spark, f"{data_root}/odd")
    joined = getattr(marts, f"{kind}_risk")(star.fct_complaints(enriched), getattr(star, f"dim_{kind}")(enriched))
    fused = getattr(marts, f"{kind}_risk_from_complaints")(enriched).select(*joined.columns)
    assert joined.exceptAll(fused).count() == 0 and fused.exceptAll(joined).count() == 0
