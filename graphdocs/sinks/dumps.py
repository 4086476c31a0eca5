"""Publish a graph as N-Triples files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, some, when

from graphdocs.functions.ntriples import format_statement
from graphdocs.model import TRIPLE
from graphdocs.sinks.editions import publish_text
from graphdocs.vocabulary import Vocabulary


def write_dump(triples: DataFrame, folder: str, vocabulary: Vocabulary) -> str:
    """Write one line per distinct triple as a new version of ``folder`` and return its path.

    If duplicates of a triple have conflicting subject kinds, the subject is written as a blank node.
    """
    s_kind = when(some(col("s_kind") == "bnode"), "bnode").otherwise("uri")
    graph = triples.groupBy(*TRIPLE).agg(s_kind.alias("s_kind"))
    return publish_text(graph.select(format_statement(vocabulary)), folder)
