"""Reasoning with an ontology: a table of axioms ``s``, ``p``, ``o`` whose terms are all URIs.

The transitive closure of each hierarchy is computed first, from the axioms alone. The graph is then
joined to each closure once, regardless of the hierarchy's depth.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, nullif, some, struct, when

from graphdocs.functions.terms import (
    is_link,
    is_literal,
    is_no_value,
    is_node,
    is_link_by,
)
from graphdocs.graph.paths import transitive_closure
from graphdocs.model import OBJECT, TRIPLE
from graphdocs.operators.joins import skew_join, union_all
from graphdocs.operators.triples import edges, find_new_triples, filter_resolved
from graphdocs.vocabulary import Vocabulary
from graphdocs.workspace import materialize, materialize_and_count, small_table


def get_axiom_pairs(ontology: DataFrame, predicate: str) -> DataFrame:
    """Return the distinct (``src``, ``dst``) pairs of the axioms with the given predicate."""
    return edges(ontology.filter(col("p") == predicate))


def infer_class_memberships(
    triples: DataFrame,
    ontology: DataFrame,
    class_predicates: Sequence[str],
    vocabulary: Vocabulary,
) -> DataFrame:
    """Return each subject's direct and inherited classes, with the shortest ``distance`` in subclass axioms."""
    direct = triples.filter(is_link_by(*class_predicates)).selectExpr("s", "o AS src")
    inherited = skew_join(
        direct,
        transitive_closure(get_axiom_pairs(ontology, vocabulary.sub_class_of)),
        "src",
    )
    return (
        union_all([direct.selectExpr("s", "src AS dst", "0 AS distance"), inherited])
        .groupBy("s", col("dst").alias("class_uri"))
        .agg(F.min("distance").alias("distance"))
    )


def find_violations(
    triples: DataFrame,
    ontology: DataFrame,
    class_predicates: Sequence[str],
    class_namespace: str,
    vocabulary: Vocabulary,
) -> DataFrame:
    """Validate resolved triples against the stated axioms, without inference.

    ``functional``: a single-valued property has multiple objects. ``literal_object``: a property
    whose range is in ``class_namespace`` has literal objects. ``disjoint``: a subject belongs to disjoint classes.
    """
    p, o = col("p"), col("o")
    constraints = (
        ontology.groupBy("s")
        .agg(
            some((p == vocabulary.type) & (o == vocabulary.functional_property)).alias(
                "single_valued"
            ),
            some((p == vocabulary.range) & o.startswith(class_namespace)).alias(
                "links_only"
            ),
        )
        .filter("single_valued OR links_only")
        .withColumnRenamed("s", "p")
    )
    property_violations = (
        skew_join(filter_resolved(triples).select(*TRIPLE), constraints, "p")
        .distinct()
        .groupBy("s", p.alias("term_uri"))
        .agg(
            nullif(count_if("single_valued"), lit(1)).alias("functional"),
            count_if(col("links_only") & is_literal()).alias("literal_object"),
        )
        .unpivot(
            ["s", "term_uri"],
            ["functional", "literal_object"],
            "violation",
            "n_offending",
        )
        .filter("n_offending > 0")
    )
    classes = triples.filter(is_link_by(*class_predicates)).select("s", "o").distinct()
    disjoint_classes = skew_join(
        classes.toDF("s", "src"),
        get_axiom_pairs(ontology, vocabulary.disjoint_with),
        "src",
    )
    class_violations = (
        skew_join(disjoint_classes, classes.toDF("s", "dst"), ["s", "dst"], "semi")
        .groupBy("s", col("src").alias("term_uri"))
        .agg(lit("disjoint").alias("violation"), F.count("*").alias("n_offending"))
    )
    return union_all([property_violations, class_violations]).select(
        "s", "violation", "term_uri", "n_offending"
    )


def infer_triples(
    triples: DataFrame, ontology: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Infer new triples from subproperty, domain, range and subclass axioms.

    One pass is enough unless the ontology has such axioms about rdf:type itself. In that case inferred
    types can entail further triples, so inference repeats on the new triples until it reaches a fixed point.
    """
    property_rules, super_classes = _build_inference_rules(ontology, vocabulary)
    is_property_axiom = col("p").isin(
        vocabulary.sub_property_of, vocabulary.domain, vocabulary.range
    )
    needs_iteration = not ontology.filter(
        (col("s") == vocabulary.type) & is_property_axiom
    ).isEmpty()

    super_properties = property_rules.filter(
        col("effect") == vocabulary.sub_property_of
    ).selectExpr("term AS p")
    derivable_predicates = super_properties.union(
        small_table(triples.sparkSession, [(vocabulary.type,)], "p string")
    )

    def run_inference_pass(premises: DataFrame, known_triples: DataFrame) -> DataFrame:
        derived = _apply_inference_rules(
            premises, property_rules, super_classes, vocabulary
        )
        return find_new_triples(
            derived,
            skew_join(known_triples, derivable_predicates.distinct(), "p", "semi"),
        )

    asserted_triples = triples.filter(~is_no_value()).select(*TRIPLE)
    if not needs_iteration:
        return run_inference_pass(asserted_triples, asserted_triples)
    triples_by_pass = [asserted_triples]
    while True:
        new_triples, count = materialize_and_count(
            run_inference_pass(triples_by_pass[-1], union_all(triples_by_pass))
        )
        triples_by_pass.append(new_triples)
        if not count:
            return union_all(triples_by_pass[1:])


def _build_inference_rules(
    ontology: DataFrame, vocabulary: Vocabulary
) -> tuple[DataFrame, DataFrame]:
    """Return the inference rules for each predicate (``p``, ``effect``, ``term``) and all superclass pairs."""
    hierarchies = ontology.filter(
        col("p").isin(vocabulary.sub_property_of, vocabulary.sub_class_of)
    )
    # Tag each node with its axiom predicate so that one transitive closure covers both hierarchies.
    closure = transitive_closure(
        hierarchies.selectExpr(
            "struct(p, s AS term) AS src", "struct(p, o AS term) AS dst"
        )
    ).selectExpr("src.term AS s", "src.p AS p", "dst.term AS o")
    super_properties = closure.filter(col("p") == vocabulary.sub_property_of)
    type_rules = ontology.filter(col("p").isin(vocabulary.domain, vocabulary.range))
    inherited_rules = skew_join(
        super_properties.selectExpr("s", "o AS parent"),
        type_rules.withColumnRenamed("s", "parent"),
        "parent",
    )
    type_rules = union_all([type_rules, inherited_rules.drop("parent")])
    super_classes = closure.filter(col("p") == vocabulary.sub_class_of).selectExpr(
        "s AS o", "o AS parent"
    )
    super_class_rules = skew_join(type_rules, super_classes, "o").selectExpr(
        "s", "p", "parent AS o"
    )
    property_rules = union_all(
        [super_properties, type_rules, super_class_rules]
    ).selectExpr("s AS p", "p AS effect", "o AS term")
    return materialize(property_rules.distinct()), super_classes


def _apply_inference_rules(
    premises: DataFrame,
    property_rules: DataFrame,
    super_classes: DataFrame,
    vocabulary: Vocabulary,
) -> DataFrame:
    """Return all triples entailed by individual premises, without deduplicating them."""

    def build_type_triple(node_col: str, class_col: str) -> Column:
        null_string = expr("string(null)")
        terms = (
            col(node_col),
            lit(vocabulary.type),
            col(class_col),
            lit("uri"),
            null_string,
            null_string,
        )
        return struct(*(term.alias(name) for term, name in zip(terms, TRIPLE)))

    effect = col("effect")
    inferred_triple = (
        when(effect == vocabulary.domain, build_type_triple("s", "term"))
        .when(effect == vocabulary.range, build_type_triple("o", "term"))
        .otherwise(struct("s", col("term").alias("p"), *OBJECT))
    )
    rule_matches = skew_join(premises, property_rules, "p").filter(
        (effect != vocabulary.range) | is_node()
    )

    type_sub_properties = property_rules.filter(
        (effect == vocabulary.sub_property_of) & (col("term") == vocabulary.type)
    )
    classes = union_all(
        [
            premises.filter(is_link_by(vocabulary.type)),
            skew_join(premises.filter(is_link()), type_sub_properties, "p", "semi"),
        ]
    )
    inferred_dfs = [
        rule_matches.select(inferred_triple.alias("triple")),
        skew_join(classes, super_classes, "o").select(
            build_type_triple("s", "parent").alias("triple")
        ),
    ]
    return union_all(df.select("triple.*") for df in inferred_dfs)
