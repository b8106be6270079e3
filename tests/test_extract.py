import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from riskloom.operators.extract import (
    current_complaints,
    drop_blank_ids,
    filter_complete_months,
    hash_sample,
    latest_per_key,
    normalize_header,
    period_distribution,
)
from riskloom.plans.warehouse import current_complaints_table
from tests.helpers import feed_frame


def test_normalize_header_rule():
    assert normalize_header("ZIP code") == "zip_code"
    assert normalize_header("Sub-product") == "sub_product"
    assert normalize_header("Timely response?") == "timely"
    assert normalize_header("Consumer complaint narrative") == "complaint_what_happened"
    assert normalize_header("Company response to consumer") == "company_response"
    assert normalize_header("  Complaint ID ") == "complaint_id"
    assert normalize_header(normalize_header("Date sent to company")) == "date_sent_to_company"


def test_drop_blank_ids_and_latest_version(spark):
    t0 = dt.datetime(2025, 1, 1)
    rows = [
        dict(complaint_id=" 7 ", product="A", published_at=t0),
        dict(complaint_id="7", product="B", published_at=t0 + dt.timedelta(days=3)),
        dict(complaint_id="7", product="B", published_at=t0 + dt.timedelta(days=3)),
        dict(complaint_id="8", product="C", published_at=t0 + dt.timedelta(days=9)),
        dict(complaint_id="8", product="D", published_at=t0 + dt.timedelta(days=1)),
        dict(complaint_id="", product="E", published_at=t0),
        dict(complaint_id=" ", product="F", published_at=t0),
    ]
    feed = feed_frame(spark, rows)
    assert drop_blank_ids(feed).count() == 5
    got = {r.complaint_id: r.product for r in current_complaints(feed).collect()}
    assert got == {"7": "B", "8": "C"}
    shuffled = current_complaints(feed.repartition(5, F.rand(seed=3)))
    assert sorted(map(tuple, shuffled.collect())) == sorted(map(tuple, current_complaints(feed).collect()))


def test_latest_is_independent_of_partitioning_on_real_feed(spark, data_root):
    feed = spark.read.parquet(f"{data_root}/sf0.01/complaint_feed.parquet")
    a = current_complaints(feed)
    b = current_complaints(feed.repartition(13, F.rand(seed=1)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.count() == drop_blank_ids(feed).select("complaint_id").distinct().count()


def python_sample(ids, n, seed):
    keyed = sorted((hashlib.md5(f"{seed}:{i}".encode()).hexdigest(), i) for i in ids)
    return [(i, k) for k, i in keyed[:n]]


@pytest.mark.parametrize("n", [0, 1, 37, 1999, 4000])
def test_hash_sample_equals_brute_force(spark, data_root, n):
    current = current_complaints_table(spark, f"{data_root}/sf0.01")
    ids = [r.complaint_id for r in current.select("complaint_id").collect()]
    got = sorted((r.complaint_id, r.sample_key) for r in hash_sample(current, n, 42).select("complaint_id", "sample_key").collect())
    assert got == sorted(python_sample(ids, n, 42))


def test_hash_sample_grows_monotonically_and_fails_when_short(spark):
    df = spark.createDataFrame([(str(i),) for i in range(300)], "complaint_id string")
    small = {r.complaint_id for r in hash_sample(df, 40).collect()}
    large = {r.complaint_id for r in hash_sample(df.repartition(7), 41).collect()}
    assert small < large and len(large) == 41
    with pytest.raises(ValueError):
        hash_sample(df, 301)


def test_filter_complete_months_window(spark):
    rows = [
        dict(complaint_id="1", date_received="2025-01-01"),
        dict(complaint_id="2", date_received="2025-12-31"),
        dict(complaint_id="3", date_received="2026-01-01"),
        dict(complaint_id="4", date_received="2024-12-31"),
        dict(complaint_id="5", date_received="12/15/2025"),
        dict(complaint_id="6", date_received="N/A"),
        dict(complaint_id="7", date_received="2025-06-30T00:00:00-05:00"),
    ]
    out = filter_complete_months(feed_frame(spark, rows), "2026-01-05", 12)
    assert sorted(r.complaint_id for r in out.collect()) == ["1", "2", "5", "7"]


def test_period_distribution_zero_fills(spark):
    pop = spark.createDataFrame([(dt.date(2025, 1, 3),), (dt.date(2025, 1, 9),), (dt.date(2025, 3, 1),)], "received_date date")
    sample = pop.limit(0)
    rows = period_distribution(pop, sample, "2025-04-10", 3).collect()
    assert [(r.month_start.month, r.population_count, r.population_pct, r.sample_count, r.sample_pct) for r in rows] == [
        (1, 2, 66.67, 0, 0.0),
        (2, 0, 0.0, 0, 0.0),
        (3, 1, 33.33, 0, 0.0),
    ]


def test_latest_per_key_prefers_greatest_row_on_ties(spark):
    t = dt.datetime(2025, 1, 1)
    df = spark.createDataFrame([("1", t, "a"), ("1", t, "b")], "complaint_id string, published_at timestamp, v string")
    assert latest_per_key(df).first().v == "b"
