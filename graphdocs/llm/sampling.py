"""Size-bounded stratified sampling of labelled texts for training classifiers."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, shiftrightunsigned, xxhash64

from graphdocs.functions.arrays import nested_literal
from graphdocs.llm.columns import text_or_empty
from graphdocs.workspace import materialize, temporary_steps


def sample_by_label(
    examples: DataFrame, max_texts: int, max_bytes: int
) -> tuple[DataFrame, dict[str, int]]:
    """Return a sample of untruncated ``text`` values stratified by ``label``, and the distinct text count per label.

    Each label gets an equal quota of ``max_texts`` and ``max_bytes``; its last text may exceed the byte quota.
    Texts are selected in order of their hash (the ``draw`` column), so duplicates count once and the sample
    depends only on the texts and labels. Labels are cast to strings, and rows with a null label are dropped.
    """
    hashed_df = (
        examples.filter("label IS NOT NULL")
        .select(col("label").cast("string"), text_or_empty("text").alias("text"))
        .withColumn("draw", shiftrightunsigned(xxhash64("text"), 1))
    )
    with temporary_steps(examples.sparkSession):
        text_stats_df = materialize(
            hashed_df.select(
                "label", "draw", octet_length("text").alias("size")
            ).distinct()
        )
        counts = dict(
            text_stats_df.groupBy("label").count().limit(max_texts + 1).collect()
        )
        if len(counts) > max_texts:
            raise ValueError(
                f"There are more labels than the {max_texts} texts that the sample may hold"
            )
        n_labels = max(1, len(counts))
        thresholds = _compute_sampling_thresholds(
            text_stats_df, counts, max_texts // n_labels, max_bytes / n_labels
        )
    sample_df = hashed_df.filter(
        col("draw") <= nested_literal(thresholds, "map<string, bigint>")[col("label")]
    )
    return sample_df.distinct(), counts


def _compute_sampling_thresholds(
    text_stats_df: DataFrame, counts: dict[str, int], max_texts: int, max_bytes: float
) -> dict[str, int]:
    """Return the largest ``draw`` hash that each label's quota allows.

    Hashes are uniform, so the counts give a prefilter bound. Only about twice the sample size is collected.
    """
    upper_bounds = {
        label: min(2**63 - 1, 2**63 * (2 * max_texts + 50) // count)
        for label, count in counts.items()
    }
    candidates_df = text_stats_df.filter(
        col("draw") <= nested_literal(upper_bounds, "map<string, bigint>")[col("label")]
    )
    thresholds = {}
    n_texts = Counter()
    n_bytes = Counter()
    for label, text_hash, size in sorted(candidates_df.collect()):
        if n_texts[label] < max_texts and n_bytes[label] < max_bytes:
            thresholds[label] = text_hash
            n_texts[label] += 1
            n_bytes[label] += size
    return thresholds
