"""Versioned outputs, replaced by writing a new version instead of overwriting.

Every write goes to a new numbered subfolder and becomes visible only once a success marker commits it.
Readers therefore never see partial results, a failed job leaves the last good version in place, and a job
may read the output it is replacing. Concurrent writers to the same folder are not supported.

A run deletes superseded versions only if it wrote them itself. Pre-existing versions remain until the
folder's owner deletes them.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import count

from graphdocs.workspace import hadoop_path

_VERSION_DIGITS = 8
_VERSION_GLOB = "[0-9]" * _VERSION_DIGITS + "-*"
_SUCCESS_MARKER = "_SUCCESS"

# Paths of the versions created and committed by this run.
_current_run_versions: set[str] = set()


class TableVersion(NamedTuple):
    number: int
    label: str
    path: str


def _glob_paths(spark: SparkSession, glob: str) -> list:
    file_system, pattern = hadoop_path(spark, glob)
    return [status.getPath() for status in file_system.globStatus(pattern) or []]


def _edition(folder: str, name: str) -> TableVersion:
    number, _, label = name.partition("-")
    return TableVersion(int(number), label, f"{folder}/{name}")


def list_versions(spark: SparkSession, folder: str) -> list[TableVersion]:
    """List the committed versions in ``folder``, oldest first."""
    markers = _glob_paths(spark, f"{folder}/{_VERSION_GLOB}/{_SUCCESS_MARKER}")
    return sorted(_edition(folder, marker.getParent().getName()) for marker in markers)


def get_next_version(
    spark: SparkSession, folder: str, label: str = "full"
) -> TableVersion:
    """Return the next version to write, numbered after all existing versions, committed or not."""
    existing_versions = [
        _edition(folder, path.getName())
        for path in _glob_paths(spark, f"{folder}/{_VERSION_GLOB}")
    ]
    number = max((version.number for version in existing_versions), default=0) + 1
    return _edition(folder, f"{number:0{_VERSION_DIGITS}}-{label}")


def stage_version(writer: DataFrameWriter, version: TableVersion) -> None:
    """Write a version without committing it. Fails if its path already exists."""
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").save(
        version.path
    )


def complete_edition(spark: SparkSession, version: TableVersion) -> None:
    """Commit a version staged in this run by writing its success marker."""
    file_system, marker = hadoop_path(spark, f"{version.path}/{_SUCCESS_MARKER}")
    file_system.createNewFile(marker)
    _current_run_versions.add(version.path)


def save_version(
    spark: SparkSession, writer: DataFrameWriter, version: TableVersion
) -> None:
    """Write and commit a version."""
    stage_version(writer, version)
    complete_edition(spark, version)


def cleanup_versions(
    spark: SparkSession, superseded: Iterable[TableVersion]
) -> list[TableVersion]:
    """Delete the superseded versions written by this run and return the rest."""
    retained = []
    for version in superseded:
        if version.path in _current_run_versions:
            _current_run_versions.remove(version.path)
            for location in (f"{version.path}/{_SUCCESS_MARKER}", version.path):
                file_system, path = hadoop_path(spark, location)
                file_system.delete(path, True)
        else:
            retained.append(version)
    return retained


def get_current_path(spark: SparkSession, location: str) -> str:
    """Return the path of the latest committed version, or ``location`` itself if it is unversioned."""
    versions = list_versions(spark, location)
    return versions[-1].path if versions else location


def read_table(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read the current rows of a versioned or plain Parquet table with an explicit schema."""
    return spark.read.schema(schema).parquet(get_current_path(spark, location))


def publish_table(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as a new Parquet version of ``folder`` and read it back."""
    spark = df.sparkSession
    version = get_next_version(spark, folder)
    save_version(spark, df.write.format("parquet"), version)
    return spark.read.schema(df.schema).parquet(version.path)


def publish_and_count(df: DataFrame, folder: str) -> int:
    """Publish ``df`` and return its row count."""
    observation = Observation()
    publish_table(df.observe(observation, count("*").alias("count")), folder)
    return observation.get["count"]


def publish_text(lines: DataFrame, folder: str) -> str:
    """Write a single string column as a new UTF-8 text version and return its path."""
    version = get_next_version(lines.sparkSession, folder)
    save_version(lines.sparkSession, lines.write.format("text"), version)
    return version.path


def read_text(spark: SparkSession, location: str) -> DataFrame:
    """Read the current text files into a ``line_text`` column, splitting on line feeds only."""
    return spark.read.text(
        get_current_path(spark, location), lineSep="\n"
    ).withColumnRenamed("value", "line_text")
