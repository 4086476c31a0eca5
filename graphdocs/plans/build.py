"""End-to-end build: harvest the sources of a spec, then upsert type schemas and documents."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from os import PathLike

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from graphdocs.operators.documents import Documents
from graphdocs.operators.enrichment import Hook, enrich_bag
from graphdocs.operators.schemas import merge_definitions, own_definitions
from graphdocs.plans.harvest import POOL_SCHEMA, harvest
from graphdocs.plans.spec import SOURCE_GROUPS, JobSpec, StoreSpec, load_spec
from graphdocs.sinks.editions import (
    TableVersion,
    list_versions,
    get_next_version,
    cleanup_versions,
    save_version,
)
from graphdocs.sinks.store import CONNECTOR_FORMAT, ConnectorStore, FileStore
from graphdocs.sources.tables import resolve_location
from graphdocs.workspace import hadoop_path, materialize, get_shared_folder

log = logging.getLogger(__name__)

# Empty marker file written to a harvested pool's directory once its documents have been stored.
_STORED_MARKER = "_STORED"


@dataclass(frozen=True)
class BuildReport:
    """Summary of a build. ``triple_counts`` is the number of triples per source group, including duplicates."""

    store: FileStore | ConnectorStore
    pool: DataFrame
    triple_counts: dict[str, int]
    resumed: bool


def open_store(
    spark: SparkSession, spec: StoreSpec, output_dir: str | None = None
) -> FileStore | ConnectorStore:
    """Open the store configured by ``spec``, resolving a relative path against ``output_dir``."""
    if spec.path:
        root = resolve_location(spec.path, output_dir)
        return FileStore(
            spark, root, spec.options, spec.format or "parquet", spec.group_fields
        )
    return ConnectorStore(
        spec.options, spec.format or CONNECTOR_FORMAT, spec.group_fields
    )


def run_build(
    spark: SparkSession,
    spec: JobSpec | str | PathLike | None,
    data_dir: str | None = None,
    output_dir: str | None = None,
    hooks: Sequence[Hook] = (),
    stop_after_schemas: bool = False,
    resume: bool = True,
) -> BuildReport:
    """Run the job described by ``spec``, either a job spec or the path to a YAML file.

    Relative paths in the spec are resolved against ``data_dir`` for sources and ``output_dir`` for the
    store. The spec's hooks, followed by ``hooks``, transform the pooled triples before anything is stored.

    Sources are harvested once and checkpointed to a table alongside the store. If a run ends before its
    documents are stored, due to a failure or ``stop_after_schemas``, the next run of the same spec resumes
    from that table and repeats both upserts, with the same result as an uninterrupted run. If
    ``resume`` is false, the sources are harvested again.
    """
    if not isinstance(spec, JobSpec):
        spec = load_spec(spec)
    store = open_store(spark, spec.store, output_dir)
    root = store.root if isinstance(store, FileStore) else get_shared_folder(spark)
    harvest_dir = f"{root}/harvests/{spec.fingerprint(data_dir)}"
    version = _find_pending_pool(spark, f"{harvest_dir}/pool") if resume else None
    resumed = version is not None
    if resumed:
        log.info("Resuming from the harvest in %s", version.path)
    else:
        version = get_next_version(spark, f"{harvest_dir}/pool")
        observation = Observation()
        harvested = harvest(spark, spec, data_dir, harvest_dir, resume).observe(
            observation, *_source_group_counts()
        )
        save_version(spark, harvested.write.format("parquet"), version)
        cleanup_versions(spark, list_versions(spark, f"{harvest_dir}/pool")[:-1])
    pool = spark.read.schema(POOL_SCHEMA).parquet(version.path)

    triple_counts = (
        pool.agg(*_source_group_counts()).first().asDict()
        if resumed
        else observation.get
    )
    log.info(
        "Harvested %(entities)d entity triples and %(enrichments)d enrichment triples",
        triple_counts,
    )
    if all_hooks := [*spec.hooks, *hooks]:
        pool = materialize(enrich_bag(pool, all_hooks))

    documents = Documents.of_bag(pool, spec.rules)
    sizes = documents.measure(own_definitions(spec.rules))
    store.upsert_schemas(merge_definitions(sizes.table))
    if not stop_after_schemas:
        store.upsert_documents(documents.nested(sizes))
        file_system, marker_path = hadoop_path(
            spark, f"{version.path}/{_STORED_MARKER}"
        )
        file_system.createNewFile(marker_path)
    return BuildReport(store, pool, triple_counts, resumed)


def _source_group_counts() -> list[Column]:
    """Return aggregate expressions that count entity and enrichment triples, including duplicates."""
    return [
        expr(f"coalesce(sum(if(source_group = '{group}', copies, 0)), 0) AS {group}")
        for group in SOURCE_GROUPS
    ]


def _find_pending_pool(spark: SparkSession, pool_dir: str) -> TableVersion | None:
    versions = list_versions(spark, pool_dir)
    if not versions:
        return None
    file_system, marker_path = hadoop_path(
        spark, f"{versions[-1].path}/{_STORED_MARKER}"
    )
    return None if file_system.exists(marker_path) else versions[-1]
