"""Spark session setup for the CLI and tests. The library itself works with any session."""

from pyspark.sql import SparkSession

_ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("waveloom").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            # Recording a Python call site for every column expression triples the time to build wide plans.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # Survey rows compress to a few bytes each, so even one megabyte is worth splitting across cores.
            "spark.sql.files.openCostInBytes": "512k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
            # A request selects about a hundred files; listing them on the driver is faster than launching a job.
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
            # Jobs share most of their stages, and cached generated code also stays JIT-compiled.
            "spark.sql.codegen.cache.maxEntries": "1000",
            # Streaming state grows with the number of input lines, so store it on disk.
            "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE_STORE,
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()
