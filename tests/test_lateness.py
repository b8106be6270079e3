import math
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from riskloom.functions import parse_day
from riskloom.operators.entities import company_entities
from riskloom.plans import reports
from riskloom.plans.warehouse import complaint_feed, enriched_complaints


@pytest.fixture(scope="module")
def versions(spark, data_root):
    """Every version of every complaint, oldest first, with its received day."""
    feed = complaint_feed(spark, f"{data_root}/sf0.001").select("complaint_id", "product", "company_response", "published_at", parse_day("date_received").alias("day"))
    found = defaultdict(list)
    for row in feed.orderBy("published_at").collect():
        if row.complaint_id.strip():
            found[row.complaint_id.strip()].append(row)
    return found


def month(day):
    return day.year * 12 + day.month


def test_expected_volume_equals_a_reporting_triangle(spark, data_root, versions):
    last = 2025 * 12 + 12
    complaints = []
    for rows in versions.values():
        rows = [row for row in rows if month(row.published_at) <= last]
        if rows and rows[-1].day and month(rows[-1].day) <= last:
            received = month(rows[-1].day)
            complaints.append((received, max(0, month(rows[0].published_at) - received)))
    factor = {}
    for d in range(1, 40):
        before, after = (sum(delay <= limit for received, delay in complaints if last - received >= d) for limit in (d - 1, d))
        factor[d] = after / before if before else 1.0
    previous, rows = None, reports.expected_monthly_volume_table(spark, f"{data_root}/sf0.001").orderBy("received_month").collect()
    assert [month(row.received_month) for row in rows] == sorted({received for received, _ in complaints})
    for row in rows:
        received = month(row.received_month)
        reported = sum(other == received for other, _ in complaints)
        expected = reported * math.prod(f for d, f in factor.items() if d > last - received)
        assert row.reported_complaints == reported and row.expected_complaints == pytest.approx(expected) and expected >= reported
        assert row.completeness_pct == pytest.approx(100 * reported / expected)
        assert row.expected_growth_pct == (None if previous is None else pytest.approx(100 * (expected / previous - 1)))
        previous = expected


def test_time_to_close_equals_the_product_limit_estimate(spark, data_root, versions):
    spans = defaultdict(list)
    for rows in versions.values():
        product = (rows[-1].product or "").strip(" ")
        closed = [row for row in rows if (row.company_response or "").strip(" ").lower() not in ("", "in progress")]
        if product and rows[-1].day:
            spans[product].append((max(0, ((closed or rows[-1:])[0].published_at.date() - rows[-1].day).days), bool(closed)))
    want = {}
    for product, found in spans.items():
        share = 1.0
        for days in sorted({days for days, closed in found if closed}):
            at_risk, closing = sum(other >= days for other, _ in found), found.count((days, True))
            share *= 1 - closing / at_risk
            want[product, days] = (at_risk, closing, pytest.approx(share))
    got = {(r.product, r.days): (r.at_risk, r.closed, r.open_share) for r in reports.time_to_close_table(spark, f"{data_root}/sf0.001").collect()}
    assert got == want


def brute_force_entities(counts):
    """Compare every pair of names."""
    words = {name: frozenset(re.findall(r"[^\W_]+", name)) for name in counts}
    weight = {word: math.log(len(words) / sum(word in other for other in words.values())) for name in words for word in words[name]}

    def total(chosen):
        return sum(map(weight.__getitem__, sorted(chosen)))

    groups = {name: {name} for name in counts}
    for a in counts:
        for b in counts:
            if a < b and words[a] and words[b] and (words[a] == words[b] or total(words[a] & words[b]) >= 0.85 * total(words[a] | words[b])):
                merged = groups[a] | groups[b]
                for name in merged:
                    groups[name] = merged
    return groups


def test_entities_equal_a_comparison_of_all_names(spark, data_root):
    made_up = ["Northwind Bank, Inc.", "NORTHWIND bank Inc", "Inc Bank Northwind", "Southwind Bank Inc", "--", "...", "Zeta Loans and Mortgage Servicing", "Zeta Loans and Mortgage Servicing Co", "Zeta Loans & Mortgage Servicing Co"]
    rows = enriched_complaints(spark, f"{data_root}/sf0.001", "company").select("company").unionByName(spark.createDataFrame([(name,) for name in made_up for _ in range(len(name) % 3 + 1)], "company string"))
    spelled = {}
    for row in rows.where("company IS NOT NULL").groupBy("company").count().collect():
        spelled.setdefault(row.company.lower(), []).append((row.company, row["count"]))
    counts = {name: sum(count for _, count in found) for name, found in spelled.items()}
    names = {name: min(found)[0] for name, found in spelled.items()}
    groups = brute_force_entities(counts)
    got = {r.company_name: (r.entity_name, r.complaint_count, r.entity_complaint_count) for r in company_entities(rows).collect()}
    assert got == {names[name]: (min((-counts[other], names[other]) for other in groups[name])[1], counts[name], sum(counts[other] for other in groups[name])) for name in counts}


def test_empty_feed(spark, data_root):
    empty = complaint_feed(spark, f"{data_root}/sf0.001").limit(0)
    assert reports.lateness.expected_monthly_volume(empty, "2026-01-05").count() == 0
    assert reports.lateness.time_to_close(empty).count() == 0
    assert company_entities(empty.select(F.col("company"))).count() == 0
