"""SparkSession setup for the CLI. The library itself works with any session."""

from pyspark.sql import SparkSession

# Applied only if not already set by the cluster or ``spark-submit``.
DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Story deduplication state and keyword counts outgrow the heap, so keep state on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(job_name: str) -> SparkSession:
    """Return a session named after ``job_name``, with defaults applied to unset config keys."""
    spark = (
        SparkSession.builder.appName(f"newsweir {job_name}")
        # Capturing the call site of every expression would add seconds to each micro-batch.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false").getOrCreate()
    )
    existing_conf = spark.conf.getAll
    for key, value in DEFAULTS.items():
        if key not in existing_conf:
            spark.conf.set(key, value)
    return spark
