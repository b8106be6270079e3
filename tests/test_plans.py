"""Physical-plan properties the jobs rely on at scale."""

import re

import pytest

from riskloom.operators import marts, star, text
from riskloom.plans import warehouse
from riskloom.plans.text import cleaned_documents
from riskloom.plans.warehouse import current_complaints_table, enriched_complaints
from riskloom.session import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(plan: str) -> list[str]:
    return [line for line in plan.split("\n") if "Exchange" in line and "BroadcastExchange" not in line]


def _unaggregated_shuffles(plan: str) -> list[str]:
    """Shuffles whose input is not a map-side (partial) aggregation."""
    lines = plan.split("\n")
    out = []
    for i, line in enumerate(lines):
        if "Exchange" in line and "BroadcastExchange" not in line and "SinglePartition" not in line:
            child = lines[i + 1] if i + 1 < len(lines) else ""
            if "partial_" not in child and "functions=[]" not in child:
                out.append(line.strip())
    return out


def test_fact_is_a_narrow_projection(spark, data_root):
    plan = _plan(star.fct_complaints(enriched_complaints(spark, f"{data_root}/sf0.001")))
    assert "Join" not in plan
    assert len(_exchanges(plan)) == 1  # the de-duplication by complaint ID


def test_risk_score_shuffles_the_complaints_once(spark, data_root):
    enriched = enriched_complaints(spark, f"{data_root}/sf0.001")
    plan = _plan(marts.company_risk_score(marts.company_risk_from_complaints(enriched)))
    assert sum("hashpartitioning(complaint_id" in line for line in _exchanges(plan)) == 1
    assert "NestedLoopJoin" not in plan


def test_term_counts_and_sentiment_keep_the_partitioning_by_id(spark, data_root):
    folder = f"{data_root}/sf0.001"
    narratives = text.select_narratives(current_complaints_table(spark, folder))
    docs = text.narrative_word_counts(text.clean_narratives(narratives))
    tf_plan = _plan(text.term_frequencies(text.document_terms(docs, read_table(spark, folder, "stop_words"))))
    assert _unaggregated_shuffles(tf_plan) == []
    assert not any("term" in line for line in _exchanges(tf_plan))
    sentiment_plan = _plan(text.score_sentiment(narratives, read_table(spark, folder, "sentiment_lexicon")))
    assert _unaggregated_shuffles(sentiment_plan) == []


def test_narratives_are_cleaned_once(spark, data_root):
    narratives = text.select_narratives(current_complaints_table(spark, f"{data_root}/sf0.001"))
    for docs in (text.narrative_word_counts(text.clean_narratives(narratives)), cleaned_documents(narratives, "company")):
        plan = _plan(docs).split("InMemoryRelation")[0]
        assert plan.count("lower(") == 1


def test_scorecards_shuffle_only_pre_aggregated_rows(spark, data_root):
    enriched = enriched_complaints(spark, f"{data_root}/sf0.001")
    for job in (marts.company_risk_from_complaints, marts.product_risk_from_complaints, marts.geography_risk_from_complaints):
        assert _unaggregated_shuffles(_plan(job(enriched))) == []


def test_jobs_without_narratives_do_not_read_them(spark, data_root):
    folder = f"{data_root}/sf0.001"
    enriched = enriched_complaints(spark, folder)
    for df in (star.dim_geography(enriched), star.dim_company(enriched), marts.product_monthly_trend(enriched)):
        scans = [line for line in _plan(df).splitlines() if "ReadSchema" in line]
        assert scans and not any("complaint_what_happened" in line for line in scans)


@pytest.mark.parametrize(
    ("job", "fields"),
    [
        (warehouse.dim_geography_table, {"state"}),
        (warehouse.dim_company_table, {"company"}),
        (warehouse.company_risk_table, set(warehouse.SCORED)),
        (warehouse.monthly_trend_table, set(warehouse.SCORED)),
    ],
)
def test_scans_read_only_the_fields_in_use(spark, data_root, job, fields):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")  # plans shorten long schemas otherwise
    plan = _plan(job(spark, f"{data_root}/sf0.001"))
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    scanned = [set(re.findall(r"(\w+):", schema)) for schema in re.findall(r"ReadSchema: struct<([^>]*)>", plan)]
    assert scanned and all(columns <= fields | {"complaint_id", "date_received", "published_at"} for columns in scanned)


def test_terms_are_counted_without_a_sorted_row_per_token(spark):
    docs = spark.createDataFrame([("1", "late fee charged late fee")], "complaint_id string, cleaned string")  # made-up text
    stop = spark.createDataFrame([("the",)], "word string")
    terms = text.term_frequencies(text.document_terms(docs, stop))
    assert "Window" not in _plan(terms) and "Sort" not in _plan(terms)
    assert {r.term: r.tf for r in terms.collect()} == {"late": 2, "fee": 2, "charged": 1, "late fee": 2, "fee charged": 1, "charged late": 1}


def test_terms_are_added_up_before_they_leave_a_task(spark):
    # made-up texts; the last has characters that cleaning would remove
    docs = spark.createDataFrame([("late fee",)] * 50 + [("late fee, Été",)], "cleaned string").coalesce(1)
    stop = spark.createDataFrame([("the",)], "word string")
    totals = text.term_totals(docs, stop)
    assert {r.term: (r.df, r.total) for r in totals.collect()} == {
        "late": (51, 51), "fee": (51, 51), "late fee": (51, 51), "Été": (1, 1), "fee Été": (1, 1)
    }
    assert "Generate" not in _plan(totals)


def test_sentiment_makes_no_row_per_token(spark, data_root):
    docs = spark.createDataFrame([("1", "The service was not good")], "complaint_id string, narrative string")  # made-up text
    plan = _plan(text.score_sentiment(docs, read_table(spark, f"{data_root}/sf0.001", "sentiment_lexicon")))
    assert not any(step in plan for step in ("Window", "Sort", "Generate", "Join"))
