"""Predefined jobs for a corpus: a directory of Parquet tables, each a file or directory named ``<name>.parquet``.

- ``documents`` (``doc_id``, ``text``, ``lang``): document text and language, if known.
- ``labels`` (``doc_id``, ``toxic``): toxicity labels for a subset of documents.
- ``benchmark`` (``item_id``, ``text``): evaluation items that must be excluded from the training data.
- ``embeddings`` (``vec_id``, ``embedding``): vectors for similarity search.

Each job applies one operator to a full table and returns one summary row per input. Large outputs are reported
as digests, which can be used to compare two runs or two copies of a corpus.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from graphdocs.llm import (
    bpe,
    decontamination,
    language,
    licenses,
    neighbours,
    secrets,
    sharding,
    simhash,
    toxicity,
)
from graphdocs.llm.license_templates import FAMILY_NAMES, TEMPLATES
from graphdocs.session import set_defaults
from graphdocs.sources.tables import resolve_location

# Document rows are large, so Spark's default of 10,000 rows would produce Arrow batches of tens of megabytes.
CORPUS_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table after applying the session defaults for large rows."""
    set_defaults(spark, CORPUS_DEFAULTS)
    return spark.read.parquet(resolve_location(f"{name}.parquet", data_dir))


def load_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the BPE vocabulary from ``tokenizer_dir``, falling back to the TOKENIZER_DIR environment variable."""
    if not (vocab_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"Set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}"
        )
    return bpe.Vocabulary.load(Path(vocab_dir) / VOCABULARY_FILE)


def assign_fold(id_col: str, n_folds: int) -> Column:
    """Assign a fold from the CRC32 of the id, so other tools can reproduce the split. Null ids get -1 (no fold)."""
    return coalesce(crc32(col(id_col).cast("string")) % n_folds, lit(-1))


def balanced_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 24
) -> DataFrame:
    """Return each document's ``size``, checksum, ``shard`` and ``slot``.

    ``law`` records the sharding strategy, which balances by bytes. Changing the shard count recomputes all
    assignments, so ``grown_shard`` is null. Null text is checksummed as an empty string.
    """
    return sharding.assign_shards(table(spark, data_dir, "documents"), n_shards).select(
        "doc_id",
        "size",
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and score. One of five folds is ``held_out`` for evaluation."""
    docs = table(spark, data_dir, "documents").withColumn(
        "fold", assign_fold("doc_id", 5)
    )
    model = language.fit_language_model(docs.filter("fold > 0"))
    return language.identify_languages(docs, model).selectExpr(
        "doc_id", "fold = 0 AS held_out", "lang_pred", "score"
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Return each document's toxicity ``score`` and ``predicted`` label. One of three folds is ``held_out``."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = assign_fold("doc_id", 3) == 1
    examples = toxicity.sample_labelled_examples(
        docs, table(spark, data_dir, "labels").filter(~held_out)
    )
    model = toxicity.fit_toxicity_model(examples)
    predicted = (col("score") >= threshold).cast("int")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``spans`` of secrets in each document, with counts and a digest of the pattern-based findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return secrets.find_secrets(table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secrets.SECRET_PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*secrets.SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the contaminated words and matching benchmark items for each document."""
    docs = table(spark, data_dir, "documents")
    benchmark = table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash ``fingerprint`` and the minimum id in its near-duplicate group."""
    groups = simhash.group_near_duplicates(table(spark, data_dir, "documents"))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def similar_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, query_stride: int = 50
) -> DataFrame:
    """Find the ``k`` nearest neighbours among all vectors for each id that is a multiple of ``query_stride``."""
    vectors = table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % query_stride == 0), k
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license ``labels`` and top ``score``. Base columns only cover license family names."""
    family_ids = [TEMPLATES.index(name) for name in FAMILY_NAMES]
    docs = licenses.find_licenses(table(spark, data_dir, "documents"))
    return docs.withColumn(
        "base", F.filter("licenses", lambda match: match["template"].isin(family_ids))
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(licenses.label)), ',') AS labels",
        "coalesce(array_max(licenses.score), 0D) AS score",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    docs = table(spark, data_dir, "documents")
    return bpe.encode_texts(
        docs, load_vocabulary(tokenizer_dir), round_trip=True
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
