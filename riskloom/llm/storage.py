"""Intermediate tables in the folder that every executor shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Tables up to this size are sent to every executor; larger ones are joined by a shuffle.
BROADCAST_BYTES = 32 << 20


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; below the warehouse where no checkpoint folder is set."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints")
    return context.getCheckpointDir()


def store(df: DataFrame) -> DataFrame:
    """Write a table to the shared folder once and return it read back.

    Its lineage ends there, so a lost executor costs nothing that came before, and
    the work behind it is done once however often the table is used.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, row_bytes: int, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Mark a stored table for broadcast if its counted rows fit the limit."""
    return F.broadcast(df) if df.count() * row_bytes <= limit else df
