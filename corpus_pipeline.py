"""Convert raw documents to training tokens: ``spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER``.

Each stage takes the Spark session, the output of the previous stage, and the corpus directory.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, sha2, when

from graphdocs.llm import bpe, decontamination, language, secrets, simhash
from graphdocs.llm.columns import select_with_row_struct
from graphdocs.llm.jobs import CORPUS_DEFAULTS, load_vocabulary, table
from graphdocs.session import get_session, set_defaults
from graphdocs.workspace import drop_materialized, materialize

# Below this score, the prediction is too ambiguous to assign a language.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus's labeled languages."""
    set_defaults(spark, CORPUS_DEFAULTS)
    predictions = language.identify_languages(
        select_with_row_struct(docs, "text"), language.fit_language_model(docs)
    )
    return predictions.filter(col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one document per group: the one with the smallest id."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Documents with null or empty text are kept."""
    scanned = decontamination.find_contamination(
        select_with_row_struct(docs, "text"), table(spark, sf_dir, "benchmark")
    )
    return scanned.filter("size(hit_words) = 0").select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` where the text changed. No rows are dropped."""
    redacted = secrets.redact_secrets(select_with_row_struct(docs, "text"))
    row = col("row").withField("text", col("text"))
    if length_type := dict(docs.dtypes).get("n_chars"):
        n_chars = when(expr("text <=> row.text"), col("row.n_chars")).otherwise(
            length("text")
        )
        row = row.withField("n_chars", n_chars.cast(length_type))
    return redacted.select(row.alias("row")).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with packed ``token_ids`` and ``n_tokens``. Null or empty text produces no tokens.

    Checksums of the token ids and the decoded bytes let a loader verify both against the source.
    """
    set_defaults(spark, CORPUS_DEFAULTS)
    decoded = bpe.encode_texts(docs, load_vocabulary(), round_trip=True)
    digests = {
        "ids_sha256": sha2("token_ids", 256),
        "decoded_sha256": sha2("decoded", 256),
    }
    return decoded.withColumns(digests).drop("text", "decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each output is materialized to shared storage and deleted once consumed."""
    docs = source = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        if previous_docs is not source:
            drop_materialized(previous_docs)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact and tokenize a corpus."
    )
    parser.add_argument(
        "corpus", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the tokenized documents")
    arguments = parser.parse_args()
    run(get_session("corpus pipeline"), arguments.corpus).write.parquet(
        arguments.output
    )
