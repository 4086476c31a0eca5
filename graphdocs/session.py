"""Spark session setup, tuned for graph builds."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from graphdocs.workspace import hadoop_path

# Settings that Spark reads only at startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression costs more than planning a short query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs reuse the same generated classes; the default cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds its own classes, and artifact isolation slows down compilation for every query.
    "spark.sql.artifact.isolation.enabled": "false",
}

# Spark sizes tasks by compressed bytes, but triples take about 15x that space in a sort or hash table.
TASK_DEFAULTS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Rows of a hot key compress even better, so split skewed partitions at lower thresholds than the defaults.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "24m",
}

# URIs compress very well, so file size understates data size when Spark picks a join side to
# broadcast, and even a single megabyte is enough work to parallelize.
QUERY_DEFAULTS = {
    "spark.sql.sources.fileCompressionFactor": "8",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    **TASK_DEFAULTS,
}

# Approximate size in Parquet of the triples that fill one shuffle partition.
STORED_BYTES_PER_PARTITION = 4 << 20

_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Tracks the initial partition count last set by ``tune_shuffle_partitions``. Any other value is a user override.
_MANAGED_INITIAL_PARTITIONS = "spark.graphdocs.ownInitialPartitionNum"


def set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply defaults for the config keys the user has not set, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def get_initial_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before small ones are coalesced."""
    return int(
        spark.conf.get(_INITIAL_PARTITIONS, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


def tune_shuffle_partitions(spark: SparkSession, location: str) -> None:
    """Scale shuffle partitions to the size of the table at ``location`` to keep tasks small.

    Adaptive execution coalesces small partitions but cannot split those of an aggregation, so shuffles must start
    with enough of them. User overrides of task sizes and the initial partition count are preserved.
    Also works on externally created sessions.
    """
    set_defaults(spark, TASK_DEFAULTS)
    initial_partitions = spark.conf.get(_INITIAL_PARTITIONS, None)
    if initial_partitions not in (
        None,
        spark.conf.get(_MANAGED_INITIAL_PARTITIONS, None),
    ):
        return
    file_system, pattern = hadoop_path(spark, location)
    summaries = (
        file_system.getContentSummary(status.getPath())
        for status in file_system.globStatus(pattern) or []
    )
    required_partitions = (
        sum(summary.getLength() for summary in summaries) // STORED_BYTES_PER_PARTITION
    )
    if required_partitions > get_initial_partitions(spark):
        for key in (_INITIAL_PARTITIONS, _MANAGED_INITIAL_PARTITIONS):
            spark.conf.set(key, str(required_partitions))


def get_session(
    app_name: str = "graphdocs",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    set_defaults(spark, QUERY_DEFAULTS)
    return spark
