"""Jobs that select, clean and enrich triples, exposing each build step up to the union of sources."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from graphdocs.jobs.dataset import (
    COMPANY_SPEC,
    DIRECT,
    LINKED_PROPERTY,
    STATEMENT_PATTERNS,
    VOCABULARY,
    read_linked_graph,
    main_graph,
    table,
)
from graphdocs.operators import enrichment
from graphdocs.operators.linking import match_shared_identifiers
from graphdocs.operators.patterns import GraphPattern, match, match_triples
from graphdocs.operators.triples import (
    filter_resolved,
    split_objects,
    without_predicates,
)
from graphdocs.sources.tables import resolve_location, read_graph

HEADQUARTERS_AT_CHIEF_BIRTHPLACE = "?company dir:chief ?person . ?person dir:birthPlace ?place . ?company dir:headquarters ?place"

COMPANY_HOOKS = (
    enrichment.make_inverse_links_hook(f"{DIRECT}parent", f"{DIRECT}subsidiary"),
    enrichment.make_linked_labels_hook(
        [DIRECT + name for name in ("country", "headquarters", "subsidiary")],
        "en",
        VOCABULARY,
    ),
)


def _match_source_pattern(
    spark: SparkSession, data_dir: str, source_name: str
) -> DataFrame:
    source = COMPANY_SPEC.source(source_name)
    return match_triples(
        read_graph(spark, resolve_location(source.endpoint, data_dir), VOCABULARY),
        source.pattern,
    )


def resolve_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each object to a URI or a typed literal, dropping blank nodes and unknown dates.

    Rows are cleaned independently and keep their ``triple_id``. Duplicates are preserved.
    """
    return split_objects(main_graph(spark, data_dir).drop("s_kind"))


def exclude_predicates(
    spark: SparkSession,
    data_dir: str,
    patterns: Sequence[str] | None = STATEMENT_PATTERNS,
) -> DataFrame:
    """Drop main graph rows whose predicate contains any of ``patterns``, ignoring case.

    The default excludes statement predicates, which only bloat documents. With no patterns, all rows are kept.
    """
    return without_predicates(table(spark, data_dir, "entity_triples"), patterns).drop(
        "s_kind"
    )


def class_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select all triples whose subject is a company.

    Returns one row per distinct raw triple. Only subjects with a direct instanceOf link count as companies.
    """
    return _match_source_pattern(spark, data_dir, "class_members").drop("copies")


def class_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the triples of entities that companies link to, counting one solution per path.

    Returns one row per distinct raw triple, covering the related persons, places and classes.
    """
    return _match_source_pattern(spark, data_dir, "class_neighbours").withColumnRenamed(
        "copies", "n_solutions"
    )


def sameas_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rekey the linked graph's organisation triples to the main graph's URIs.

    Returns one row per distinct triple. The subject is the sameAs target, so the triple is included
    in that entity's document.
    """
    return _match_source_pattern(spark, data_dir, "sameas_rekey").withColumnRenamed(
        "copies", "n_solutions"
    )


def sameas_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rekey the linked graph's triples for entities that organisations link to, once per path.

    This is the equivalent of ``sameas_rekey`` for the neighbours of organisations.
    """
    return _match_source_pattern(
        spark, data_dir, "sameas_neighbours"
    ).withColumnRenamed("copies", "n_solutions")


def pattern_cycle_join(
    spark: SparkSession,
    data_dir: str,
    pattern: str = HEADQUARTERS_AT_CHIEF_BIRTHPLACE,
    prefixes: Mapping[str, str] = COMPANY_SPEC.source("class_members").prefixes,
    select: Sequence[str] = ("company", "person", "place", "place.kind"),
) -> DataFrame:
    """Match a possibly cyclic graph pattern; by default, companies headquartered in their chief's birthplace.

    Returns one row per distinct binding of the variables in ``select``.
    """
    return match(
        main_graph(spark, data_dir), GraphPattern.from_text(pattern, prefixes), select
    ).drop("copies")


def pattern_value_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the subjects of the two graphs on registry code.

    Returns one row per entity, resource and code. This finds matches even without a sameAs link.
    """
    return match_shared_identifiers(
        main_graph(spark, data_dir),
        f"{DIRECT}registryCode",
        read_linked_graph(spark, data_dir),
        f"{LINKED_PROPERTY}registryCode",
    )


def enrichment_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union company triples with their enrichment triples and report the gain per company.

    Returns one row per subject, counting the triples and predicates found only in the linked graph.
    """
    entities = filter_resolved(_match_source_pattern(spark, data_dir, "class_members"))
    enrichments = [
        filter_resolved(_match_source_pattern(spark, data_dir, "sameas_rekey"))
    ]
    return enrichment.compute_enrichment_gain(
        enrichment.union_source_groups(entities, enrichments)
    )


def enrichment_hooks(
    spark: SparkSession, data_dir: str, hooks: Sequence[enrichment.Hook] = COMPANY_HOOKS
) -> DataFrame:
    """Run hooks in order and return the added triples; by default, subsidiary links and then linked labels.

    Documents do not store links, so a linked entity only appears in them through its copied label.
    """
    return enrichment.get_triples_added_by_hooks(
        filter_resolved(main_graph(spark, data_dir)), hooks
    )
