import os

from pyspark.sql import functions as F

from riskloom.functions import parse_day, strip_ws
from riskloom.operators.extract import current_complaints
from riskloom.operators.text import URGENCY_RULES, urgency_columns
from riskloom.schema import FEED_COLUMNS
from riskloom.sources.publish import read_published
from riskloom.streaming import jobs
from riskloom.streaming.sinks import read_batches


def _split_feed(spark, data_root, folder, parts=6):
    """Write the feed as several Parquet files in a shuffled arrival order."""
    feed = spark.read.parquet(f"{data_root}/sf0.001/complaint_feed.parquet").select(*FEED_COLUMNS)
    shuffled = feed.withColumn("_part", (F.abs(F.hash("complaint_id", "published_at")) % parts).cast("int"))
    for p in range(parts):
        shuffled.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/part-{p}")
    return feed


def _stream(spark, folder, schema, max_files=1):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).option("recursiveFileLookup", True).parquet(folder)


def _stage(src_root, dst, names):
    os.makedirs(dst, exist_ok=True)
    for n in names:
        os.rename(f"{src_root}/{n}", f"{dst}/{n}")


def test_upsert_stream_survives_restart_and_equals_one_shot(spark, data_root, tmp_path):
    staging, landing = str(tmp_path / "staging"), str(tmp_path / "landing")
    feed = _split_feed(spark, data_root, staging)
    root, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _stage(staging, landing, ["part-0", "part-1", "part-2"])
    jobs.run_to_completion(jobs.complaint_upsert_stream(_stream(spark, landing, feed.schema), root, ckpt))
    _stage(staging, landing, ["part-3", "part-4", "part-5"])
    jobs.run_to_completion(jobs.complaint_upsert_stream(_stream(spark, landing, feed.schema, 2), root, ckpt))
    got = jobs.read_upserted(spark, root)
    want = current_complaints(feed)
    assert got.drop("version_count").exceptAll(want).count() == 0
    assert want.exceptAll(got.drop("version_count")).count() == 0
    versions = feed.withColumn("complaint_id", strip_ws("complaint_id")).filter("complaint_id <> ''").groupBy("complaint_id").agg(
        F.count_distinct("published_at").alias("version_count")
    )
    assert got.select("complaint_id", "version_count").exceptAll(versions).count() == 0
    rejected = read_batches(spark, root, "complaints_rejected").agg(F.sum("rejected_rows")).first()[0]
    assert rejected == feed.filter(F.coalesce(strip_ws("complaint_id"), F.lit("")) == "").count()


def test_weekly_volume_and_alerts_equal_batch(spark, data_root, tmp_path):
    staging = str(tmp_path / "staging")
    feed = _split_feed(spark, data_root, staging)
    root = str(tmp_path / "out")
    jobs.run_to_completion(jobs.weekly_volume_stream(_stream(spark, staging, feed.schema), root, str(tmp_path / "c1")))
    jobs.run_to_completion(jobs.urgent_complaint_alerts_stream(_stream(spark, staging, feed.schema), root, str(tmp_path / "c2")))
    ids = F.nullif(strip_ws("complaint_id"), F.lit(""))
    week = F.date_trunc("week", parse_day("date_received")).cast("date")
    batch_weeks = (
        feed.select(week.alias("week_start"), ids.alias("id")).dropna().distinct().groupBy("week_start").agg(F.count(F.lit(1)).alias("complaints"))
    )
    got = read_published(spark, root, jobs.WEEKLY_TABLE)
    assert got.exceptAll(batch_weeks).count() == 0 and batch_weeks.exceptAll(got).count() == 0
    assert all(r.week_start.weekday() == 0 for r in got.collect())
    flag, reason = urgency_columns(strip_ws(F.coalesce("complaint_what_happened", F.lit(""))))
    urgent = feed.select(ids.alias("complaint_id"), "published_at", reason.alias("r"), "company", flag.alias("f")).filter("f = 1 and complaint_id is not null")
    want = urgent.groupBy("complaint_id").agg(F.min(F.struct("published_at", "r", "company")).alias("m")).select(
        "complaint_id", F.col("m.published_at").alias("first_flagged_at"), F.col("m.r").alias("urgency_reason"), F.col("m.company").alias("company")
    )
    alerts = jobs.read_alerts(spark, root)
    assert alerts.exceptAll(want).count() == 0 and want.exceptAll(alerts).count() == 0
    assert alerts.count() == alerts.select("complaint_id").distinct().count()


def test_alerts_match_every_narrative_once(spark, data_root):
    feed = spark.read.parquet(f"{data_root}/sf0.001/complaint_feed.parquet")
    plan = jobs._alert_rows(feed)._jdf.queryExecution().optimizedPlan().toString()
    assert all(plan.count("|".join(phrases)) == 1 for _, phrases in URGENCY_RULES)
