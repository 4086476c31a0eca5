"""Relational views of a graph, for users and tools that do not work with triples."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    inline,
    isnull,
    left,
    length,
    lit,
    lower,
    some,
    struct,
    when,
)

from graphdocs.functions.terms import is_blank_node, is_value, is_value_of
from graphdocs.functions.text import has_content
from graphdocs.graph.paths import reachable_from_each
from graphdocs.operators.grouping import aggregate_by, top_n_per_group
from graphdocs.operators.joins import grid_join, skew_join
from graphdocs.operators.triples import distinct_triples, edges
from graphdocs.vocabulary import Vocabulary
from graphdocs.workspace import materialize


def build_property_table(
    triples: DataFrame,
    member_condition: Column,
    predicates: Sequence[str],
    columns: Mapping[str, Column],
) -> DataFrame:
    """Build a table with one row per subject that has a triple matching ``member_condition``.

    Each of ``columns`` is an aggregate over the subject's distinct triples with the given ``predicates``.
    """
    relevant_triples = distinct_triples(
        triples.filter(member_condition | col("p").isin(*predicates))
    )
    agg_exprs = (expr.alias(name) for name, expr in columns.items())
    aggregated = aggregate_by(
        relevant_triples, ["s"], some(member_condition).alias("is_member"), *agg_exprs
    )
    return aggregated.filter("is_member").drop("is_member")


def select_display_labels(
    triples: DataFrame,
    languages: Sequence[str],
    vocabulary: Vocabulary,
    fallback_lang: str = "en",
) -> DataFrame:
    """Select one label per subject and requested language.

    Labels are ranked by ``fallback_level``: exact language, regional variant, ``fallback_lang`` or a
    variant of it, untagged, then any other language. Ties are broken by text, then tag, in ascending order.
    """
    lang_tag = lower("o_lang")

    def select_best_label(lang: str) -> Column:
        fallback_level = (
            when(lang_tag == lang.lower(), 0)
            .when(lang_tag.startswith(f"{lang.lower()}-"), 1)
            .when(
                (lang_tag == fallback_lang) | lang_tag.startswith(f"{fallback_lang}-"),
                2,
            )
            .when(lang_tag.isNull(), 3)
            .otherwise(4)
        )
        return F.min(
            struct(
                fallback_level.alias("level"),
                "o",
                "o_lang",
                lit(lang).alias("wanted_lang"),
            )
        )

    candidates = triples.filter(is_value_of(vocabulary.label) & has_content(col("o")))
    return (
        aggregate_by(
            candidates,
            ["s"],
            array(*map(select_best_label, languages)).alias("choices"),
        )
        .select("s", inline("choices"))
        .selectExpr(
            "s",
            "wanted_lang",
            "o AS label",
            "o_lang AS label_lang",
            "level AS fallback_level",
        )
    )


def build_uri_dictionary(triples: DataFrame, prefixes: DataFrame) -> DataFrame:
    """List every URI in use, with a ``short_form`` based on the longest matching base URI.

    Each URI is truncated to each of the few distinct base URI lengths, which turns prefix matching
    into an equi-join.
    """
    uris = (
        triples.selectExpr(
            "stack(3, if(s_kind = 'uri', s, NULL), p, if(o_kind = 'uri', o, NULL)) AS uri"
        )
        .filter("uri IS NOT NULL")
        .groupBy("uri")
        .agg(count("*").alias("n_uses"))
    )
    base_uris = prefixes.groupBy("base_uri").agg(
        F.min("prefix_name").alias("prefix_name")
    )
    base_lengths = prefixes.agg(collect_set(length("base_uri"))).first()[0] or [0]
    candidates = uris.withColumn(
        "base_uri", explode(array(*(left("uri", lit(n)) for n in base_lengths)))
    )
    # Keep the shortest candidate even if unmatched, so that a URI with no known prefix still has a row.
    matches = skew_join(candidates, base_uris, "base_uri", "left").filter(
        f"prefix_name IS NOT NULL OR length(base_uri) <= {min(base_lengths)}"
    )
    return top_n_per_group(
        matches, ["uri"], [isnull("prefix_name"), length("base_uri").desc()], top=1
    ).selectExpr(
        "uri",
        "prefix_name",
        "prefix_name || ':' || substring(uri, length(base_uri) + 1) AS short_form",
        "n_uses",
    )


def flatten_blank_nodes(triples: DataFrame) -> DataFrame:
    """Attach the values reachable through blank node chains to the URI subject at the root of each chain.

    Chains are traversed once per starting blank node, regardless of how many subjects share it.
    """
    blank_node_links = materialize(
        triples.filter(is_blank_node()).select("s", "s_kind", "p", "o").distinct()
    )
    root_links = blank_node_links.filter("s_kind = 'uri'").selectExpr(
        "s", "p AS first_p", "o AS origin"
    )
    reachable_nodes = reachable_from_each(
        edges(blank_node_links), root_links.select("origin")
    )
    values = triples.filter(is_value()).selectExpr(
        "s AS node", "p", "o AS feature_value"
    )
    reachable_values = skew_join(
        values, reachable_nodes.select("node").distinct(), "node", "semi"
    ).distinct()
    values_by_origin = materialize(
        grid_join(reachable_values, reachable_nodes, ["node"])
        .groupBy("origin", "p", "feature_value")
        .agg(F.min("hops").alias("hops"))
    )
    return (
        grid_join(root_links, values_by_origin, ["origin"])
        .groupBy("s", "first_p", "p", "feature_value")
        .agg((F.min("hops") + 1).alias("depth"))
    )
