"""A Spark session tuned for these jobs. The library also runs on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 partitions Spark tracks only average shuffle block sizes, which hides skew unless this is set.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Skip the pre-join sort when each bucket is a single sorted file. Spark ignores that ordering by default.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # Streaming state never expires, so keep it off-heap and checkpoint only each micro-batch's changes.
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # No session adds its own JARs, and artifact isolation makes executors look up classes remotely during codegen.
    "spark.sql.artifact.isolation.enabled": "false",
    # The close job repeats stages (e.g. once per tenant) and exceeds the default cache of 100 generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression doubles the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "fiberbooks", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; master, memory and partition counts come from `settings` or from spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )
