"""Saved responses of the complaint search API.

A page is usable when its HTTP status is 200 and its body is valid JSON
whose ``hits.hits`` is a list.  Usable pages give one row per hit; the others
go to a quarantine with a reason.  Parsing is a column expression
(``from_json``), so pages are parsed in place, batch or stream alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.schema import SOURCE_COLUMNS

HIT_TEXT_FIELDS = SOURCE_COLUMNS

SOURCE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in HIT_TEXT_FIELDS] + [T.StructField("has_narrative", T.BooleanType())]
)
BODY_SCHEMA = T.StructType(
    [
        T.StructField(
            "hits",
            T.StructType([T.StructField("hits", T.ArrayType(T.StructType([T.StructField("_source", SOURCE_SCHEMA)])))]),
        )
    ]
)

HIT_COLUMNS = ["page_id", "fetched_at", "hit_rank"] + HIT_TEXT_FIELDS + ["has_narrative"]


def _hits(body: Column) -> Column:
    return F.from_json(body, BODY_SCHEMA, {"mode": "PERMISSIVE"})["hits"]["hits"]


def classify_pages(pages: DataFrame) -> DataFrame:
    """Pages with a ``reason`` (NULL when usable) and the parsed ``_hits`` list."""
    # One value between brackets: text after the value, or a value cut off, breaks the list.
    valid_json = F.coalesce(F.json_array_length(F.concat(F.lit("["), F.col("body"), F.lit("]"))) == 1, F.lit(False))
    hits = _hits(F.col("body"))
    reason = (
        F.when(F.col("http_status") != 200, F.concat(F.lit("http status "), F.col("http_status").cast("string")))
        .when(~valid_json, F.lit("body is not valid JSON"))
        .when(hits.isNull(), F.lit("no hits list"))
    )
    return pages.select("*", reason.alias("reason"), hits.alias("_hits"))


def quarantined_pages(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNotNull()).select("page_id", "fetched_at", "http_status", "reason")


def hit_rows(classified: DataFrame) -> DataFrame:
    """One row per element of a usable page's hit list, with its 0-based rank."""
    usable = classified.filter(F.col("reason").isNull())
    exploded = usable.select("page_id", "fetched_at", F.posexplode("_hits").alias("hit_rank", "hit"))
    return exploded.select(
        "page_id",
        "fetched_at",
        F.col("hit_rank").cast("int").alias("hit_rank"),
        *[F.col(f"hit._source.{c}").alias(c) for c in HIT_TEXT_FIELDS],
        F.col("hit._source.has_narrative").alias("has_narrative"),
    )


def ingest_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(hits, quarantine)`` for saved search pages."""
    classified = classify_pages(pages)
    return hit_rows(classified), quarantined_pages(classified)


def latest_hits(hits: DataFrame) -> DataFrame:
    """One row per complaint: the hit from the latest fetched page (ties: greater
    page_id, then smaller hit_rank)."""
    order = F.struct(F.col("fetched_at"), F.col("page_id"), (-F.col("hit_rank")).alias("neg_rank"))
    best = F.max_by(F.struct(*[F.col(c) for c in hits.columns if c != "complaint_id"]), order)
    return hits.groupBy("complaint_id").agg(best.alias("_b")).select(
        "complaint_id", *[F.col(f"_b.{c}").alias(c) for c in hits.columns if c != "complaint_id"]
    )
