"""Read and ingest N-Triples dumps."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    nullif,
    when,
)

from graphdocs.functions.ntriples import (
    is_blank_or_comment,
    extract_statement_terms,
    term_kind,
    term_text,
)
from graphdocs.model import RAW_TRIPLE
from graphdocs.operators.triples import normalize
from graphdocs.sinks.editions import get_current_path, publish_and_count, publish_table
from graphdocs.vocabulary import Vocabulary
from graphdocs.workspace import materialize

log = logging.getLogger(__name__)


def read_dump_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read plain or compressed text files into rows of ``line_id``, ``file_name`` and ``line_text``."""
    return spark.read.text(get_current_path(spark, folder), lineSep="\n").select(
        monotonically_increasing_id().alias("line_id"),
        col("_metadata.file_name").alias("file_name"),
        col("value").alias("line_text"),
    )


def parse_lines(lines_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add each line's ``status`` (``triple``, ``skipped`` or ``rejected``) and its parsed triple, if any."""
    line = col("line_text")
    # Wrap the match in a generator so it runs once per line, however often its terms are selected or filtered on.
    matched_df = lines_df.select(
        "*", explode(array(extract_statement_terms(line))).alias("terms")
    )
    s, p, o, datatype, lang = (
        nullif(get("terms", index), lit("")) for index in range(5)
    )
    status = (
        when(s.isNotNull(), "triple")
        .when(is_blank_or_comment(line), "skipped")
        .otherwise("rejected")
    )
    parsed_df = matched_df.select(
        *lines_df.columns,
        status.alias("status"),
        term_text(s).alias("s"),
        when(s.isNotNull(), term_kind(s)).alias("s_kind"),
        term_text(p).alias("p"),
        term_text(o).alias("o"),
        when(o.isNotNull(), term_kind(o)).alias("o_kind"),
        term_text(datatype).alias("o_datatype"),
        lang.alias("o_lang"),
    )
    return normalize(parsed_df, vocabulary)


def ingest_dump(lines_df: DataFrame, folder: str, vocabulary: Vocabulary) -> DataFrame:
    """Parse lines once, publish ``triples`` and ``rejected_lines``, and return all parsed lines."""
    is_rejected = col("status") == "rejected"
    parsed_df = materialize(
        parse_lines(lines_df, vocabulary).withColumn(
            "line_text", when(is_rejected, col("line_text"))
        )
    )
    triples_df = parsed_df.filter("status = 'triple'").select(
        col("line_id").alias("triple_id"), *RAW_TRIPLE
    )
    publish_table(triples_df, f"{folder}/triples")
    quarantine_path = f"{folder}/rejected_lines"
    rejected_df = parsed_df.filter(is_rejected).select(
        "line_id", "file_name", "line_text"
    )
    if n_rejected := publish_and_count(rejected_df, quarantine_path):
        log.warning("%d lines are not N-Triples; see %s", n_rejected, quarantine_path)
    return parsed_df.select("line_id", "status", *RAW_TRIPLE)
