"""Graph enrichment with triples from a second source or from user-supplied hooks."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, some

from graphdocs.functions.terms import is_link_by, is_value_of
from graphdocs.model import OBJECT, TRIPLE
from graphdocs.operators.joins import skew_join, union_all
from graphdocs.operators.triples import find_new_triples
from graphdocs.vocabulary import Vocabulary
from graphdocs.workspace import materialize

# A graph transformation whose input and output have exactly the triple columns. Duplicate rows are allowed.
Hook = Callable[[DataFrame], DataFrame]


class HookError(TypeError):
    """Raised when a hook does not return a DataFrame with the triple schema."""


@dataclass(frozen=True)
class AdditiveHook:
    """A hook that preserves its input and appends the triples that ``derive`` produces from it."""

    derive: Hook

    def __call__(self, graph: DataFrame) -> DataFrame:
        return graph.unionByName(_run_hook(self.derive, graph))


def _run_hook(hook: Hook, graph: DataFrame) -> DataFrame:
    result = hook(graph)
    if not isinstance(result, DataFrame) or sorted(result.dtypes) != sorted(
        (name, "string") for name in TRIPLE
    ):
        name = getattr(hook, "__name__", repr(hook))
        raise HookError(
            f"Hook {name} must return the string columns {', '.join(TRIPLE)}, not {result!r}"
        )
    return result.select(*TRIPLE)


def apply_hooks(triples: DataFrame, hooks: Iterable[Hook]) -> DataFrame:
    """Run hooks in order, passing each hook's output to the next."""
    graph = triples.select(*TRIPLE)
    for hook in hooks:
        graph = _run_hook(hook, graph)
    return graph


def _get_hook_output(triples: DataFrame, hooks: Iterable[Hook]) -> DataFrame:
    """Return the output of ``apply_hooks``, excluding input rows that passed through additive hooks only."""
    graph = triples.select(*TRIPLE)
    output = graph.limit(0)
    for hook in hooks:
        if isinstance(hook, AdditiveHook):
            derived = apply_hooks(graph, [hook.derive])
            graph = graph.unionByName(derived)
            output = output.unionByName(derived)
        else:
            graph = output = apply_hooks(graph, [hook])
    return output


def get_triples_added_by_hooks(triples: DataFrame, hooks: Iterable[Hook]) -> DataFrame:
    """Return the distinct triples produced by the hooks that are not already in ``triples``.

    Rows that an ``AdditiveHook`` passes through cannot be new, so only its derived triples are looked
    up, and only against existing triples with the same predicates.
    """
    candidates = materialize(_get_hook_output(triples, hooks))
    predicates = materialize(candidates.select("p").distinct())
    return find_new_triples(candidates, skew_join(triples, predicates, "p", "semi"))


def enrich_bag(bag: DataFrame, hooks: Iterable[Hook]) -> DataFrame:
    """Run hooks on a bag. Retained triples keep their copy counts, and new triples get a count of one.

    If every hook is an ``AdditiveHook``, the whole bag is retained and is not shuffled again as hook output.
    """
    hooks = list(hooks)
    retain_all = lit(all(isinstance(hook, AdditiveHook) for hook in hooks)).alias(
        "stays"
    )
    sides = [
        bag.select(*TRIPLE, "copies", retain_all),
        _get_hook_output(bag, hooks).selectExpr(*TRIPLE, "true AS stays"),
    ]
    return (
        union_all(sides)
        .groupBy(*TRIPLE)
        .agg(
            coalesce(F.sum("copies"), lit(1)).alias("copies"),
            some("stays").alias("stays"),
        )
        .filter("stays")
        .drop("stays")
    )


def make_inverse_links_hook(predicate: str, inverse_predicate: str) -> Hook:
    """Create a hook that adds ``b inverse_predicate a`` for every link ``a predicate b``."""

    def invert_links(graph: DataFrame) -> DataFrame:
        return graph.filter(is_link_by(predicate)).withColumns(
            {"s": col("o"), "p": lit(inverse_predicate), "o": col("s")}
        )

    return AdditiveHook(invert_links)


def make_linked_labels_hook(
    predicates: Sequence[str], lang: str, vocabulary: Vocabulary
) -> Hook:
    """Create a hook that copies the labels of linked entities, since documents do not store links.

    Each label uses the link's predicate with a ``_label`` suffix.
    """

    def copy_labels(graph: DataFrame) -> DataFrame:
        links = graph.filter(is_link_by(*predicates)).selectExpr(
            "s", "p || '_label' AS p", "o AS target"
        )
        labels = graph.filter(is_value_of(vocabulary.label) & (col("o_lang") == lang))
        linked_labels = skew_join(
            links.distinct(),
            labels.selectExpr("s AS target", *OBJECT).distinct(),
            "target",
        )
        return linked_labels.drop("target")

    return AdditiveHook(copy_labels)


def union_source_groups(
    entities: DataFrame, enrichments: Sequence[DataFrame] | None = None
) -> DataFrame:
    """Union the entity and enrichment bags, tagging each row with its ``source_group``."""
    groups = [
        (entities, "entities"),
        *((bag, "enrichments") for bag in enrichments or ()),
    ]
    return union_all(
        bag.withColumn("source_group", lit(group)) for bag, group in groups
    )


def compute_enrichment_gain(combined_bag: DataFrame) -> DataFrame:
    """Count the triples and predicates that come only from enrichments, for each subject in a combined bag."""
    totals = [
        F.sum(col_name).alias(col_name) for col_name in ("n_entity", "n_enrichment")
    ]
    enrichment_only_count = count_if(col("n_entity") == 0)
    return (
        combined_bag.selectExpr(
            *TRIPLE,
            "if(source_group = 'entities', copies, 0) AS n_entity",
            "if(source_group = 'enrichments', copies, 0) AS n_enrichment",
        )
        .groupBy(*TRIPLE)
        .agg(*totals)
        .groupBy("s", "p")
        .agg(*totals, enrichment_only_count.alias("n_new"))
        .groupBy("s")
        .agg(
            *totals,
            F.sum("n_new").alias("n_new"),
            enrichment_only_count.alias("n_new_predicates"),
        )
        .selectExpr(
            "s",
            """CASE WHEN n_enrichment = 0 THEN 'entities'
                    WHEN n_entity = 0 THEN 'enrichments'
                    ELSE 'both' END AS origin""",
            "n_entity",
            "n_enrichment",
            "n_new",
            "n_new_predicates",
        )
    )
