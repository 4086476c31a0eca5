"""Tests for toxicity scoring on held-out documents and synthetic insults."""

import logging
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from graphdocs.llm.jobs import assign_fold, table, toxicity_scores
from graphdocs.llm.toxicity import (
    Ftrl,
    fit_toxicity_model,
    sample_labelled_examples,
    score_toxicity,
)
from graphdocs.workspace import small_table
from tests.llm.corpus import documents, collect_by_doc_id, generate_text, write_corpus
from tests.support import rows


def get_toxicity_scores(spark, model, texts) -> list[float]:
    return collect_by_doc_id(score_toxicity(documents(spark, texts), model), "score")


@pytest.fixture(scope="module")
def examples(spark):
    """Training examples where the skip-gram "you <any word> turnip" is toxic but its individual words are not."""
    toxic = [
        (
            f"{generate_text(n, 30)} you {generate_text(-n, 1)} turnip {generate_text(n + 500, 9)}",
            1,
        )
        for n in range(100)
    ]
    clean = [
        (
            f"{generate_text(n, 9)} turnip {generate_text(n + 500, 20)} you {generate_text(-n, 11)}",
            0,
        )
        for n in range(100, 300)
    ]
    edge_cases = [
        (None, 0),
        ("", 0),
        ("both ways", 0),
        ("both ways", 1),
        ("unjudged", None),
        *toxic[:3],
    ]
    return small_table(spark, toxic + clean + edge_cases, "text string, toxic int")


@pytest.fixture(scope="module")
def model(examples):
    return fit_toxicity_model(examples)


def test_held_out_auc_recall_and_false_positive_rate_meet_thresholds(spark, large_data):
    scored = (
        toxicity_scores(spark, large_data)
        .join(table(spark, large_data, "labels"), "doc_id", "left")
        .toPandas()
    )
    assert list(scored.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scored.doc_id
    ]
    assert list(scored.predicted) == list(scored.score >= 0.7)
    toxic, clean = (
        scored.score[scored.held_out & (scored.toxic == label)].to_numpy()
        for label in (1, 0)
    )
    assert (toxic[:, None] > clean).mean() > 0.97
    assert (toxic >= 0.7).mean() > 0.8
    assert (clean >= 0.7).mean() < 0.01


def test_held_out_labels_do_not_leak_into_training(spark, small_data, tmp_path):
    flipped_label = when(assign_fold("doc_id", 3) == 1, 1 - col("toxic")).otherwise(
        col("toxic")
    )
    labels = table(spark, small_data, "labels").withColumn("toxic", flipped_label)
    flipped_dir = write_corpus(
        tmp_path,
        documents=table(spark, small_data, "documents"),
        labels=labels.union(labels),
    )
    assert rows(toxicity_scores(spark, flipped_dir)) == rows(
        toxicity_scores(spark, small_data)
    )


def test_labels_are_sampled_per_class_before_joining_documents(spark):
    docs = spark.range(1_000).selectExpr(
        "id AS doc_id", "string(id) AS text", "'clash' AS toxic"
    )
    labels = spark.range(900).selectExpr(
        "nullif(id, 7) AS doc_id", "if(id = 9, NULL, int(id < 3)) AS toxic"
    )
    examples = sample_labelled_examples(docs, labels.union(labels), sample_ids=20)
    assert rows(examples.groupBy("toxic").count()) == [(False, 10), (True, 3)]


def test_model_learns_skip_grams_and_is_sparse(spark, model):
    toxic_score, clean_score, long_text_score = get_toxicity_scores(
        spark,
        model,
        ["YOU utter turnip!", "turnip for you", "xyz " * 400_000 + "you old turnip"],
    )
    assert min(toxic_score, long_text_score) > 0.7 > 0.3 > clean_score
    assert len(model.features) < 50


def test_empty_texts_get_bias_only_score_and_skip_grams_do_not_span_documents(
    spark, model
):
    assert get_toxicity_scores(
        spark, model, [None, "", "you", "zzz", "turnip", "..."]
    ) == pytest.approx([1 / (1 + np.exp(-model.bias))] * 6, abs=0.05)


@pytest.mark.parametrize(
    "condition, least, most",
    [("false", 0.5, 0.5), ("toxic = 0", 0, 0.2), ("toxic = 1", 0.8, 1)],
)
def test_fit_handles_empty_or_single_class_training_data(
    spark, examples, condition, least, most
):
    (score,) = get_toxicity_scores(
        spark, fit_toxicity_model(examples.where(condition)), ["anything"]
    )
    assert least <= round(score, 9) <= most


def test_logs_warning_when_not_converged(examples, caplog):
    with caplog.at_level(logging.WARNING):
        fit_toxicity_model(examples, optimizer=Ftrl(max_passes=1))
    assert "not converged after 1 passes" in caplog.text
