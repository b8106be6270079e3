"""Versions of complaints over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.extract import drop_blank_ids
from riskloom.schema import SOURCE_COLUMNS

VERSION_COLUMNS = SOURCE_COLUMNS[1:]


def complaint_history(feed: DataFrame) -> DataFrame:
    """Every published version of every complaint with its validity period and changed fields.

    Rows with one ID and publication time are one version; of such rows the one from
    the greatest source file stays.  A version is valid until the next one is published;
    the current one has no end.  Values are compared exactly, NULL only equals NULL.
    """
    rows = drop_blank_ids(feed)
    best = F.max_by(F.struct(*VERSION_COLUMNS, "source_file"), "source_file").alias("row")
    versions = rows.groupBy("complaint_id", "published_at").agg(best)
    in_order = Window.partitionBy("complaint_id").orderBy("published_at")
    numbered = versions.select(
        "complaint_id",
        F.row_number().over(in_order).alias("version_number"),
        F.col("published_at").alias("valid_from"),
        F.lead("published_at").over(in_order).alias("valid_to"),
        "row",
        F.lag("row").over(in_order).alias("before"),
    )
    changed = F.array(*[F.when(~F.col(f"row.{c}").eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in VERSION_COLUMNS])
    return numbered.select(
        "complaint_id",
        "version_number",
        "valid_from",
        "valid_to",
        F.when(F.col("version_number") > 1, F.array_join(changed, ", ")).alias("changed_columns"),
        "row.*",
    )
