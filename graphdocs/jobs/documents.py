"""Jobs that group triples by subject into records, documents and tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, regexp_extract, when

from graphdocs.functions.terms import is_link_by, is_value_of
from graphdocs.jobs.dataset import (
    DIRECT,
    RULES,
    VOCABULARY,
    is_company,
    read_linked_graph,
    main_graph,
    resolve_output_dir,
)
from graphdocs.operators import records, views
from graphdocs.operators.documents import Documents
from graphdocs.operators.joins import skew_join
from graphdocs.operators.triples import labels
from graphdocs.sinks.editions import publish_table


def subject_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one nested record per subject to ``records`` and summarize its properties.

    Unlike documents, records preserve links, datatypes, language tags and duplicate rows. The summary is
    computed from the written records and has one row per subject and predicate.
    """
    nested = records.nest_records(main_graph(spark, data_dir), VOCABULARY)
    return records.describe_properties(
        publish_table(nested, f"{resolve_output_dir(spark, output_dir)}/records")
    )


def subject_literals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the literals of each subject in the linked graph, with their datatypes and language tags.

    Returns one row per distinct literal. A predicate with only links appears as a row with no copies.
    """
    return records.list_literals(read_linked_graph(spark, data_dir))


def entity_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a search document for each subject in the main graph and return feature rows without storing them.

    ``copies`` counts the distinct triples that produced a value, e.g. the same label in two languages.
    """
    return Documents.of_graph(main_graph(spark, data_dir), RULES).flat()


def company_property_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pivot company triples into the ``companies`` table, with one typed column per selected property.

    Intended for SQL analysis. Multi-valued properties resolve to the maximum for headcount and to
    the minimum otherwise.
    """
    graph = main_graph(spark, data_dir)
    object_value = col("o")
    country, employees, founded, partner = (
        DIRECT + name for name in ("country", "employees", "founded", "partner")
    )
    headcount = regexp_extract(object_value, r"\A[0-9]{1,18}\z", 0).try_cast("bigint")
    year = regexp_extract(object_value, r"\A[0-9]{4}", 0).try_cast("int")
    companies = views.build_property_table(
        graph,
        is_company(),
        [VOCABULARY.label, country, employees, founded, partner],
        {
            "label": F.min(
                when(
                    is_value_of(VOCABULARY.label) & (col("o_lang") == "en"),
                    object_value,
                )
            ),
            "country": F.min(when(is_link_by(country), object_value)),
            "employees": F.max(when(is_value_of(employees), headcount)),
            "founded_year": F.min(when(is_value_of(founded), year)),
            "n_partners": count_if(is_link_by(partner)),
        },
    )
    country_labels = labels(graph, VOCABULARY, "en").toDF("country", "country_label")
    enriched_companies = skew_join(companies, country_labels, "country", "left").select(
        "s",
        "label",
        "country",
        "country_label",
        "employees",
        "founded_year",
        "n_partners",
    )
    return publish_table(
        enriched_companies, f"{resolve_output_dir(spark, output_dir)}/companies"
    )


def preferred_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each entity's display label in English, German and Portuguese, with fallbacks.

    Labels are selected from the graph because documents drop language tags. Returns one row per subject
    and requested language.
    """
    return views.select_display_labels(
        main_graph(spark, data_dir), ["en", "de", "pt"], VOCABULARY
    )


def blank_node_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the values of nested blank nodes, such as addresses, which regular documents omit.

    Returns one row per subject, top-level predicate and value, with the value's nesting ``depth``.
    """
    return views.flatten_blank_nodes(main_graph(spark, data_dir))
