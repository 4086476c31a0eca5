"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

A result that is used more than once, or that ends a step of an iteration, is written there as
Parquet. Unlike a cache it outlives its executors, and Spark sees its true size when it chooses how
to join it.
"""

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Paths of the tables written inside the innermost ``temporary_steps`` block, if any.
_temporary_folders: ContextVar[list[str] | None] = ContextVar(
    "temporary_folders", default=None
)

# Path of each table returned by ``materialize``. Only these tables can be dropped.
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="graphdocs-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new unique path under the shared folder."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/graphdocs-{purpose}-{uuid.uuid4().hex}"
    )


def hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back using ``spark`` (by default, the DataFrame's own session).

    The table is deleted on application exit, if not earlier.
    """
    return materialize_sequentially([df], spark)


def materialize_sequentially(
    dfs: Iterable[DataFrame], spark: SparkSession | None = None
) -> DataFrame:
    """Materialize one or more DataFrames into a single table, writing each before requesting the next."""
    dfs = iter(dfs)
    first_df = next(dfs)
    spark = spark or first_df.sparkSession
    folder = new_folder(spark, "step")
    if (temp_folders := _temporary_folders.get()) is not None:
        temp_folders.append(folder)
    first_df.write.parquet(folder)
    if temp_folders is None:
        file_system, path = hadoop_path(spark, folder)
        file_system.deleteOnExit(path)
    for df in dfs:
        df.write.parquet(folder, mode="append")
    table = spark.read.schema(first_df.schema).parquet(folder)
    _materialized_paths[table] = folder
    return table


def drop_materialized(*tables: DataFrame) -> None:
    """Delete tables returned by ``materialize``. They must not be read afterwards."""
    for table in tables:
        _delete_folder(table.sparkSession, _materialized_paths.pop(table))


def _delete_folder(spark: SparkSession, folder: str) -> None:
    file_system, path = hadoop_path(spark, folder)
    file_system.cancelDeleteOnExit(path)
    file_system.delete(path, True)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized inside the block when it exits, so long-running jobs do not leak storage."""
    folders: list[str] = []
    token = _temporary_folders.set(folders)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for folder in folders:
            _delete_folder(spark, folder)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and compute aggregate ``metrics`` in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(df.observe(observation, *metric_columns)), observation.get


def materialize_and_count(
    df: DataFrame, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count its rows. If ``where`` is given, count only the matching rows."""
    count = F.count("*") if where is None else count_if(where)
    table, metrics = materialize_with_metrics(df, count=count)
    return table, metrics["count"]


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small, possibly empty DataFrame via Arrow, so scanning it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
