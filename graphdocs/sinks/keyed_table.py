"""Key-based upserts and deletes on plain files."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from graphdocs.operators.joins import skew_join, union_all
from graphdocs.sinks.editions import (
    TableVersion,
    list_versions,
    get_next_version,
    cleanup_versions,
    save_version,
)
from graphdocs.workspace import hadoop_path, small_table

# Rewrite the whole table only when its change versions reach this fraction of its size in bytes.
_COMPACTION_THRESHOLD = 0.25


class KeyedTable:
    """A merge-on-read table in which writing a key replaces all rows for that key.

    An upsert writes only its own rows, as a ``changes`` version, so its cost scales with the batch
    rather than the table. Reads apply the changes on top of the latest ``full`` version. Once multiple
    change versions together reach the size threshold, they are compacted into a new full version, so a read
    scans at most two copies of the table. Small ones are ``merged`` into one after ``max_changes`` upserts.
    Writes are idempotent, so interrupted jobs can simply be rerun.

    Full versions are partitioned by the key column ``partition_by``, which enables partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
        max_changes: int = 32,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.keys = list(keys)
        self.file_format = file_format
        self.options = dict(options or {})
        self.max_changes = max_changes
        self.partition_by = partition_by

    def read(self) -> DataFrame:
        """Return the current snapshot. The next write does not affect it, but a second may invalidate it."""
        versions = self._live_editions()
        if not versions:
            return small_table(self.spark, [], self.schema)
        df = self._load(versions[:1])
        if versions[1:]:
            changed_keys_df = self._load(versions[1:]).select(*self.keys).distinct()
            unchanged_df = skew_join(df, changed_keys_df, self.keys, "anti")
            df = union_all(
                [unchanged_df, self._newest(versions[1:]).filter("NOT _deleted")]
            )
        return df.drop("_edition", "_deleted")

    def exists(self) -> bool:
        """Return whether any version has been written."""
        return bool(self._live_editions())

    def initialize(self, df: DataFrame) -> None:
        """Create the table from ``df`` if it does not exist."""
        if not self.exists():
            self.replace(df)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows."""
        self._retire_spent()
        return self._save_full(df)

    def upsert(self, df: DataFrame, delete: DataFrame | None = None) -> DataFrame:
        """Upsert ``df`` by key and return the written rows.

        Keys in ``delete`` are deleted in the same write, unless they also appear in ``df``.
        """
        versions = self._retire_spent()
        if not versions:
            return self._save_full(df)
        changes_df = self._conform(df).withColumn("_deleted", lit(False))
        if delete is not None:
            changes_df = union_all(
                [changes_df, delete.select(*self.keys, lit(True).alias("_deleted"))]
            )
        version = get_next_version(self.spark, self.folder, "changes")
        written_df = self._save(
            changes_df.withColumn("_edition", lit(version.number)), version
        )
        if versions[1:]:
            self._fold_changes(*versions, version)
        return written_df

    def delete(self, keys: DataFrame) -> None:
        """Delete all rows with the given keys."""
        self.upsert(small_table(self.spark, [], self.schema), delete=keys)

    def compact(self) -> None:
        """Compact all changes into a new full version that supersedes all earlier versions."""
        self.replace(self.read())

    def _fold_changes(
        self, full_version: TableVersion, *change_versions: TableVersion
    ) -> None:
        if sum(
            map(self._n_bytes, change_versions)
        ) >= _COMPACTION_THRESHOLD * self._n_bytes(full_version):
            self._save_full(self.read())
        elif len(change_versions) >= self.max_changes:
            self._save(
                self._newest(change_versions),
                get_next_version(self.spark, self.folder, "merged"),
            )

    def _retire_spent(self) -> list[TableVersion]:
        """Clean up versions superseded by earlier writes and return the active versions."""
        versions = list_versions(self.spark, self.folder)
        active_versions = _get_active_versions(versions)
        cleanup_versions(
            self.spark,
            (version for version in versions if version not in active_versions),
        )
        return active_versions

    def _n_bytes(self, version: TableVersion) -> int:
        file_system, path = hadoop_path(self.spark, version.path)
        return file_system.getContentSummary(path).getLength()

    def _live_editions(self) -> list[TableVersion]:
        return _get_active_versions(list_versions(self.spark, self.folder))

    def _newest(self, change_versions: Sequence[TableVersion]) -> DataFrame:
        """Return each key's rows from the latest version that contains the key."""
        df = self._load(change_versions)
        if len(change_versions) == 1:
            return df
        latest_versions_df = df.groupBy(*self.keys).agg(
            F.max("_edition").alias("_edition")
        )
        return skew_join(df, latest_versions_df, [*self.keys, "_edition"], "semi")

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.to(StructType.fromDDL(self.schema))

    def _save_full(self, df: DataFrame) -> DataFrame:
        return self._save(
            self._conform(df), get_next_version(self.spark, self.folder, "full")
        )

    def _save(self, df: DataFrame, version: TableVersion) -> DataFrame:
        writer = df.write
        if self.partition_by and version.label == "full":
            writer = df.hint("rebalance", self.partition_by).write.partitionBy(
                self.partition_by
            )
        save_version(
            self.spark, writer.format(self.file_format).options(**self.options), version
        )
        return (
            self._load([version])
            .filter("_deleted IS NOT TRUE")
            .drop("_edition", "_deleted")
        )

    def _load(self, versions: Sequence[TableVersion]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.schema}, _edition int, _deleted boolean"
        )
        return reader.format(self.file_format).load(
            [version.path for version in versions]
        )


def _get_active_versions(versions: Sequence[TableVersion]) -> list[TableVersion]:
    """Return the latest full version and any later versions not superseded by a merged version."""
    active_versions: list[TableVersion] = []
    for version in versions:
        if version.label == "full":
            active_versions = []
        elif version.label == "merged":
            active_versions = active_versions[:1]
        active_versions.append(version)
    return active_versions
