"""Extraction, archives and loads from end to end, on small inputs made up for the tests."""

import csv
import datetime as dt
import io
import json
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from riskloom.operators.staging import coerce_feature_types
from riskloom.plans import pipeline, text
from riskloom.plans.streams import table_stream
from riskloom.sources.publish import publish, read_published
from riskloom.sources.search_api import ingest_pages
from riskloom.streaming import sinks
from tests.helpers import feed_frame

HEADERS = {"complaint_what_happened": "Consumer complaint narrative", "company_response": "Company response to consumer", "timely": "Timely response?", "zip_code": "ZIP code"}


def _window_feed(spark, copies=3):
    days = [dt.date(2025, month, 5) for month in range(1, 13)]
    return feed_frame(spark, [{"complaint_id": f"{day.month}-{copy}", "date_received": str(day), "company": "A"} for day in days for copy in range(copies)])


def _write_archive(path, columns, rows):
    buffer = io.StringIO()
    writer = csv.writer(buffer)
    writer.writerow([HEADERS.get(c, c.replace("_", " ").capitalize()) for c in columns])
    writer.writerows([[row.get(c, "") for c in columns] for row in rows])
    with zipfile.ZipFile(path, "w") as archive:
        archive.writestr("complaints.csv", buffer.getvalue())


def test_pages_must_be_exactly_one_json_value(spark):
    good = json.dumps({"hits": {"hits": [{"_source": {"complaint_id": "1"}}]}})
    repeated = '{"took": 1, "took": 2, "hits": {"hits": []}}'
    bodies = [good, good + " trailing", good[:-2], repeated, "{}"]
    pages = spark.createDataFrame([(i, dt.datetime(2025, 1, 1), 200, body) for i, body in enumerate(bodies)], "page_id long, fetched_at timestamp, http_status int, body string")
    _, quarantined = ingest_pages(pages)
    assert {r.page_id: r.reason for r in quarantined.collect()} == {1: "body is not valid JSON", 2: "body is not valid JSON", 4: "no hits list"}


def test_numbers_must_be_written_as_numbers(spark):
    values = ["3", "3.0", "3d", "NaN", "0.5", "1e1", "", None]
    landed = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "complaint_id string, v string")
    landed = landed.select("complaint_id", *[F.col("v").alias(c) for c in text.FEATURE_COLUMNS if c != "complaint_id"])
    rows = coerce_feature_types(landed, "2025-01-01").orderBy("complaint_id").collect()
    assert [r.topic_id for r in rows] == [3, 3, None, None, None, None, None, None]
    assert [r.sentiment_score for r in rows] == [3.0, 3.0, None, None, 0.5, 10.0, None, None]


@pytest.fixture()
def word_lists(spark):
    lexicon = spark.createDataFrame([("bad", -2.0, "valence"), ("kind", 2.0, "valence"), ("kind of", None, "dampener"), ("sort of", None, "dampener")], "token string, valence double, kind string")
    return lexicon, spark.createDataFrame([("the",)], "word string")


def test_phrases_replace_their_single_words(spark, word_lists):
    from riskloom.operators.text import score_sentiment

    docs = spark.createDataFrame([("1", "kind of bad"), ("2", "sort of bad"), ("3", "kind and bad")], "complaint_id string, narrative string")
    scores = {r.complaint_id: r.sentiment_score for r in score_sentiment(docs, word_lists[0]).collect()}
    assert scores["1"] == scores["2"] < 0 and scores["3"] == 0


@pytest.mark.parametrize("names", [None, {1: "one"}])
def test_documents_without_a_topic_name_stay(spark, word_lists, names):
    words = ["loan payment was late again", "card charge was never explained", "mortgage office lost the papers"]
    feed = feed_frame(spark, [{"complaint_id": str(i), "date_received": "2025-01-05", "complaint_what_happened": w} for i, w in enumerate(words)])
    run = text.text_features(feed, *word_lists, k=2, topic_names=names, max_iter=3)
    rows = run.features.collect()
    assert len(rows) == 3 and all(r.topic_name for r in rows)


def test_new_versions_sort_after_a_version_from_the_future(spark, out_dir):
    publish(spark.range(1), out_dir, "t")
    path = next(iter(os.scandir(f"{out_dir}/t"))).path
    os.rename(path, f"{out_dir}/t/v{2**62:020d}-future")
    publish(spark.range(5), out_dir, "t")
    assert read_published(spark, out_dir, "t").count() == 5


def test_keyed_sink_stores_deltas_and_merges_them(spark, out_dir, monkeypatch):
    monkeypatch.setattr(sinks, "COMPACT_AFTER", 3)

    def merge(rows):
        return rows.groupBy("k").agg(F.max("v").alias("v"))

    sink = sinks.KeyedMergeSink(out_dir, "t", lambda batch: batch, merge)
    for batch in range(6):
        rows = [(key, batch) for key in range(batch + 1)]
        sink(spark.createDataFrame(rows, "k long, v long"), batch)
        sink(spark.createDataFrame(rows, "k long, v long"), batch)  # replayed
        assert read_published(spark, f"{out_dir}/t", f"batch={batch}").count() == batch + 1
    assert {tuple(r) for r in sinks.read_merged(spark, out_dir, "t", merge).collect()} == {(key, 5) for key in range(6)}
    with pytest.raises(Exception):  # another schema fails the batch or the read, and loses nothing
        sink(spark.createDataFrame([("x",)], "other string"), 6)
    assert sinks.read_merged(spark, out_dir, "t", merge).count() == 6


def test_tables_of_one_and_of_many_files_are_streamed(spark, data_root, out_dir):
    feed = spark.read.parquet(f"{data_root}/sf0.001/complaint_feed.parquet")
    feed.repartition(3).write.parquet(f"{out_dir}/complaint_feed.parquet")
    for folder in (out_dir, f"{data_root}/sf0.001"):
        name = f"rows_{len(folder)}"
        table_stream(spark, folder, "complaint_feed").writeStream.format("memory").queryName(name).trigger(availableNow=True).start().awaitTermination()
        assert spark.table(name).count() == feed.count()


def test_small_files_of_a_stream_share_a_batch(spark, data_root, out_dir):
    feed = spark.read.parquet(f"{data_root}/sf0.001/complaint_feed.parquet")
    feed.repartition(5).write.parquet(f"{out_dir}/complaint_feed.parquet")

    def batches(**limit):
        sizes = []
        stream = table_stream(spark, out_dir, "complaint_feed", **limit)
        stream.writeStream.foreachBatch(lambda batch, _: sizes.append(batch.count())).trigger(availableNow=True).start().awaitTermination()
        assert sum(sizes) == feed.count()
        return len(sizes)

    assert batches() == 1
    assert batches(max_bytes=1) == 5


def test_declared_tests_find_planted_faults(spark):
    parents = spark.createDataFrame([("a", 2), ("b", 1)], "key string, complaint_count long")
    facts = spark.createDataFrame([("a", "x"), ("a", None), ("c", "y"), ("c", "y")], "key string, label string")
    declared = spark.createDataFrame(
        [
            ("not_null:facts.label", "not_null", "facts", "label", "", "", []),
            ("unique:parents.key", "unique", "parents", "key", "", "", []),
            ("unique:facts.label", "unique", "facts", "label", "", "", []),
            ("relationship:facts.key", "relationship", "facts", "key", "parents", "key", []),
            ("accepted_values:facts.label", "accepted_values", "facts", "label", "", "", ["x"]),
            ("total:parents.complaint_count", "total", "parents", "complaint_count", "facts", "key", []),
            ("row_count:facts.key", "row_count", "facts", "key", "parents", "key", []),
        ],
        "test_name string, kind string, model string, column_name string, parent_model string, parent_column string, allowed_values array<string>",
    )
    results = {r.test_name.split(":")[0] + "." + r.model: r.failing_rows for r in pipeline.warehouse_test_results({"parents": parents, "facts": facts}, declared).collect()}
    assert results == {"not_null.facts": 1, "unique.parents": 0, "unique.facts": 1, "relationship.facts": 1, "accepted_values.facts": 1, "total.parents": 1, "row_count.facts": 1}
