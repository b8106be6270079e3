import pytest

from riskloom.plans import refresh, warehouse
from tests.helpers import feed_frame

MODELS = {"dim_company", "dim_product", "dim_issue", "dim_geography", "dim_submission_channel", "dim_date", "fct_complaints"}
MARTS = {"company_risk", "product_risk", "issue_risk", "geography_risk", "monthly_trend", "company_risk_score"}


def months_of(spark, root):
    return {r.month: r.folder for r in refresh.read_published(spark, root, refresh.MONTHS).collect()}


@pytest.fixture()
def versions():
    """Two weeks of a made-up feed: complaints that stay, change, move, vanish and come."""
    first = [("stays", "2025-01-05"), ("changes", "2025-01-06"), ("moves", "2025-01-07"), ("loses its date", "2025-02-01"), ("undated", "N/A"), ("quiet", "2025-03-01")]
    second = [("changes", "2025-01-06"), ("moves", "2025-02-07"), ("loses its date", ""), ("undated", "2025-02-02"), ("new", "2025-04-01"), (" ", "2025-05-01")]
    return [[{"complaint_id": i, "date_received": day, "company": "A", "product": "P", "issue": "I", "timely": "Yes"} for i, day in rows] for rows in (first, second)]


def test_only_changed_months_are_rewritten(spark, versions, tmp_path):
    root = str(tmp_path / "warehouse")
    frames = [feed_frame(spark, rows) for rows in versions]
    later = frames[1].selectExpr(*[c for c in frames[1].columns if c != "published_at"], "published_at + interval 7 days AS published_at")
    assert [list(r)[1:] for r in refresh.refresh_warehouse(frames[0], root).orderBy("received_month").collect()] == [[3, 0, 0, 3], [1, 0, 0, 1], [1, 0, 0, 1]]
    before = months_of(spark, root)
    report = {str(r.received_month): list(r)[1:] for r in refresh.refresh_warehouse(later, root).collect()}
    assert report == {"2025-01-01": [0, 1, 1, 2], "2025-02-01": [2, 1, 0, 2], "2025-04-01": [1, 0, 0, 1]}
    after = months_of(spark, root)
    assert before["2025-03-01"] == after["2025-03-01"] and before["2025-01-01"] != after["2025-01-01"]
    assert refresh.refresh_warehouse(later, root).count() == 0 and refresh.refresh_warehouse(frames[0], root).count() == 0
    assert months_of(spark, root) == after


def test_rows_without_any_usable_date(spark, tmp_path):
    rows = feed_frame(spark, [{"complaint_id": "1", "date_received": "unknown"}])
    assert refresh.refresh_warehouse(rows, str(tmp_path / "warehouse")).count() == 0
    assert refresh.refresh_warehouse(rows.limit(0), str(tmp_path / "other")).count() == 0
