"""Relational tables over JDBC.

``write_jdbc`` replaces a table's contents: the table is created when absent
and truncated (keeping its definition) otherwise, and rows are inserted in
batches.  Spark's JDBC writer commits per partition, so callers that need an
all-or-nothing load write to a staging table and switch afterwards.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def nan_to_null(df: DataFrame) -> DataFrame:
    """Floating NaN becomes NULL, as relational tables store no NaN."""
    return df.select(
        *[
            F.when(~F.isnan(F.col(f.name)), F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.FloatType | T.DoubleType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    batch_size: int = 1000,
) -> None:
    """Create ``table`` when absent, empty it, and insert ``df`` in batches of ``batch_size``."""
    (
        nan_to_null(df)
        .write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("truncate", True)
        .option("batchsize", batch_size)
        .options(**dict(properties or {}))
        .mode("overwrite")
        .save()
    )


def read_jdbc(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None) -> DataFrame:
    return spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**dict(properties or {})).load()


def jdbc_round_trip(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None) -> DataFrame:
    """Write ``df`` to ``table`` and read the table back."""
    write_jdbc(df, url, table, properties)
    return read_jdbc(df.sparkSession, url, table, properties).select(*df.columns)
