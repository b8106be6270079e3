import datetime as dt

from riskloom.operators.extract import current_complaints
from riskloom.operators.history import complaint_history
from riskloom.plans.warehouse import complaint_feed
from tests.helpers import feed_frame

JAN, FEB, MAR = (dt.datetime(2025, month, 1) for month in (1, 2, 3))


def test_versions_have_periods_and_changed_columns(spark):
    feed = feed_frame(
        spark,
        [
            {"complaint_id": " 1", "published_at": FEB, "company": "A", "timely": "Yes"},
            {"complaint_id": "1", "published_at": JAN, "company": "A", "state": "TX"},
            {"complaint_id": "1", "published_at": JAN, "company": "A", "state": "TX"},
            {"complaint_id": "1", "published_at": MAR, "company": "A", "timely": "Yes"},
            {"complaint_id": " ", "published_at": JAN, "company": "B"},
        ],
    )
    rows = complaint_history(feed).orderBy("version_number").collect()
    assert [(r.complaint_id, r.version_number, r.valid_from, r.valid_to, r.changed_columns) for r in rows] == [
        ("1", 1, JAN, FEB, None),
        ("1", 2, FEB, MAR, "state, timely"),
        ("1", 3, MAR, None, ""),
    ]


def test_open_versions_are_the_current_complaints(spark, data_root):
    feed = complaint_feed(spark, f"{data_root}/sf0.001")
    open_ids = complaint_history(feed).filter("valid_to IS NULL").selectExpr("complaint_id", "valid_from")
    current = current_complaints(feed).selectExpr("complaint_id", "published_at")
    assert open_ids.exceptAll(current).count() == 0 and current.exceptAll(open_ids).count() == 0
