"""Session helpers: table loading, output locations and a recommended session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Settings the jobs are written for.  Adaptive execution coalesces small
#: shuffle partitions, splits skewed join partitions and turns a sort-merge
#: join into a broadcast join once the real size of a side is known.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Keeps streaming state on disk instead of in the executors' heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "riskloom", **conf: str) -> SparkSession:
    """Create (or get) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def output_root(spark: SparkSession) -> str:
    """Root folder for tables the jobs publish.

    ``riskloom.output.dir`` wins when set; otherwise tables go below the
    session's warehouse folder, which a cluster points at shared storage.
    """
    configured = spark.conf.get("riskloom.output.dir", None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/riskloom"
