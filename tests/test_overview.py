import statistics
from datetime import date, timedelta

import pytest

from riskloom.operators import overview
from riskloom.plans import reports
from riskloom.plans.warehouse import enriched_complaints


def _pct(part, whole):
    return int(part * 20000 / whole + 1) // 2 / 100


def _expected(rows, first, last):
    inside = [r for r in rows if first <= r.received_date <= last]
    if not inside:
        return (0, None, None, None, 0, None)
    rates = [_pct(sum(r[flag] for r in inside), len(inside)) for flag in ("timely_response_flag", "untimely_response_flag", "narrative_flag")]
    delays = [r.days_to_send_to_company for r in inside if r.days_to_send_to_company is not None]
    return (len(inside), *rates, len({r.company.lower() for r in inside if r.company}), statistics.median(delays) if delays else None)


def test_every_range_equals_the_complaints_received_in_it(spark, data_root, out_dir):
    rows = enriched_complaints(spark, f"{data_root}/sf0.001").collect()
    found = reports.period_overview_table(spark, f"{data_root}/sf0.001", out_root=out_dir).collect()
    months = {r.received_date.replace(day=1) for r in rows}
    span = (max(months).year - min(months).year) * 12 + max(months).month - min(months).month + 1
    assert len(found) == span * (span + 1) // 2
    for first, last, *figures in found:
        assert tuple(figures) == _expected(rows, first, last)


def test_ranges_without_complaints_and_repeated_ranges(spark, data_root, out_dir):
    rows = enriched_complaints(spark, f"{data_root}/sf0.001").collect()
    day = rows[0].received_date
    asked = [(day, day), (day, day), (date(1999, 1, 1), date(1999, 1, 3)), (day - timedelta(9), day + timedelta(9))]
    ranges = spark.createDataFrame(asked, "first_day date, last_day date")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in reports.period_overview_table(spark, f"{data_root}/sf0.001", ranges, out_dir).collect()}
    assert found == {period: _expected(rows, *period) for period in asked}


def test_distinct_companies_beyond_the_sketch_stay_within_two_percent(spark):
    companies = spark.range(60_000).selectExpr("date_add(DATE'2025-01-01', int(id % 3)) AS received_date", "concat('Firm ', id % 50000) AS company", "1 AS timely_response_flag", "0 AS untimely_response_flag", "0 AS narrative_flag", "int(id % 7) AS days_to_send_to_company")
    summaries = overview.summarize_days(companies)
    row = overview.period_overview(summaries, overview.month_ranges(summaries)).first()
    assert row.complaint_count == 60_000 and row.companies == pytest.approx(50_000, rel=0.02)


def test_no_complaints_give_no_ranges(spark, data_root):
    summaries = overview.summarize_days(enriched_complaints(spark, f"{data_root}/sf0.001").limit(0))
    assert overview.period_overview(summaries, overview.month_ranges(summaries)).count() == 0
