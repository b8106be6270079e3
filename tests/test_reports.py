import datetime as dt

import pytest
from pyspark.sql import functions as F

from riskloom.functions import month_start, parse_day, strip_ws
from riskloom.operators import anomalies, approx, topics
from riskloom.plans import api, streams, text as text_plans
from riskloom.plans.warehouse import current_complaints_table, enriched_complaints
from riskloom.session import read_table


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


def test_approx_monthly_distinct_within_five_percent(spark, sf):
    feed = read_table(spark, sf, "complaint_feed")
    got = {r.month_start: r for r in approx.approx_monthly_distinct(feed).collect()}
    m = month_start(parse_day("date_received"))
    exact = (
        feed.select(m.alias("m"), F.nullif(F.lower(F.trim("company")), F.lit("")).alias("c"), F.nullif(strip_ws("complaint_id"), F.lit("")).alias("i"))
        .filter("m is not null")
        .groupBy("m")
        .agg(F.count_distinct("c").alias("c"), F.count_distinct("i").alias("i"))
        .collect()
    )
    assert set(got) == {r.m for r in exact}
    for r in exact:
        assert abs(got[r.m].approx_companies - r.c) <= 0.05 * r.c
        assert abs(got[r.m].approx_complaints - r.i) <= 0.05 * r.i


def test_heavy_hitters_bounds(spark, sf):
    current = current_complaints_table(spark, sf)
    names = current.select(F.nullif(F.lower(F.trim("company")), F.lit("")).alias("company")).filter("company is not null")
    pdf = names.toPandas()
    total = len(pdf)
    counts = pdf["company"].value_counts()
    got = {r.company: r.est_count for r in approx.approx_top_companies(current).collect()}
    for company, n in counts.items():
        if n >= 0.01 * total:
            assert company in got and abs(got[company] - n) <= 0.001 * total
        if n < 0.009 * total:
            assert company not in got


def test_delay_quantiles_rank_error(spark, sf):
    enriched = enriched_complaints(spark, sf)
    got = {r.product: r for r in approx.approx_send_delay_quantiles(enriched).collect()}
    pdf = enriched.select("product", "days_to_send_to_company").dropna().toPandas()
    for product, g in pdf.groupby("product"):
        values = sorted(g["days_to_send_to_company"])
        n = len(values)
        assert got[product].rows == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[product], col)
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_spikes_on_a_made_up_series(spark):
    # made-up daily counts: a steady company with one burst, and a company with too little history
    start = dt.date(2025, 1, 1)
    rows = []
    for i in range(60):
        day = start + dt.timedelta(days=i)
        rows += [("steady", day)] * (2 if i % 2 else 1)
        if i == 45:
            rows += [("steady", day)] * 20
    rows += [("new", start + dt.timedelta(days=59))] * 30
    df = spark.createDataFrame(rows, "company string, received_date date")
    got = anomalies.volume_spikes(df, "company", "received_date", "day", 28, 3.0, 5).collect()
    assert [(r.entity, r.period_start) for r in got] == [("steady", start + dt.timedelta(days=45))]


def test_topic_model_save_load_and_apply(spark, sf, tmp_path):
    run = text_plans.text_features(
        current_complaints_table(spark, sf), read_table(spark, sf, "sentiment_lexicon"), read_table(spark, sf, "stop_words"), max_iter=30
    )
    path = str(tmp_path / "model")
    run.model.save(path)
    loaded = topics.TopicModel.load(spark, path)
    assert loaded.k == run.model.k and abs(loaded.components - run.model.components).max() < 1e-12
    a = {r.complaint_id: r.weights for r in run.doc_weights.collect()}
    b = {r.complaint_id: r.weights for r in loaded.transform(topics.document_matrix(run.weights)).collect()}
    assert a.keys() >= b.keys() and all(max(abs(x - y) for x, y in zip(a[k], b.get(k, [0.0] * 6))) < 1e-9 for k in a)
    features = run.features.collect()
    assert all(0 <= r.topic_id < 6 and r.topic_name for r in features)
    assert len({r.complaint_id for r in features}) == len(features)


def test_search_hits_stream_equals_batch(spark, sf):
    streamed = streams.search_hits_stream_table(spark, sf)
    hits, _ = api.ingest_pages(read_table(spark, sf, "search_pages"))
    from riskloom.sources.search_api import latest_hits

    batch = latest_hits(hits).select(*streamed.columns)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
