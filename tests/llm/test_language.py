"""Tests for language identification on held-out documents and synthetic languages."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from graphdocs.llm.jobs import document_languages, assign_fold, table
from graphdocs.llm.language import fit_language_model, identify_languages
from graphdocs.llm.sampling import sample_by_label
from graphdocs.workspace import small_table
from tests.llm.corpus import documents, collect_by_doc_id, generate_text, write_corpus
from tests.support import rows

# Alphabets for three synthetic languages; the first two share most of their letters.
ALPHABETS = {"first": "abcdefg", "second": "cdefghi", "third": "абвгдеж"}


@pytest.fixture(scope="module")
def examples(spark):
    valid_rows = [
        (generate_text(n, 5 + 9 * n, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(30)
    ]
    invalid_rows = [(None, "first"), ("123", "digits"), ("abc", None)]
    return small_table(
        spark, valid_rows + valid_rows[:5] + invalid_rows, "text string, lang string"
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_language_model(examples)


def test_job_predicts_language_of_held_out_documents(spark, medium_data):
    predictions = (
        document_languages(spark, medium_data)
        .join(table(spark, medium_data, "documents"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    assert (
        np.mean([row.lang_pred == row.lang for row in predictions if row.held_out])
        > 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, small_data, tmp_path):
    corrupted_lang = when(assign_fold("doc_id", 5) == 0, "xx").otherwise(col("lang"))
    corrupted_data = write_corpus(
        tmp_path,
        documents=table(spark, small_data, "documents").withColumn(
            "lang", corrupted_lang
        ),
    )
    before, after = (
        collect_by_doc_id(document_languages(spark, data), "lang_pred", "score")
        for data in (small_data, corrupted_data)
    )
    assert after == [(lang, pytest.approx(score, abs=1e-4)) for lang, score in before]


def test_texts_without_letters_are_undetermined_and_unknown_scripts_score_low(
    spark, model
):
    texts = [
        None,
        "",
        "12 ... ½ Ⅷ 🙂",
        "日本語のテキストはここにあります",
        "ДЕЖА ВЕДА",
        "a",
    ]
    predictions = collect_by_doc_id(
        identify_languages(documents(spark, texts), model), "lang_pred", "score"
    )
    assert model.languages == tuple(sorted(ALPHABETS))
    assert predictions[:3] == [("und", 0)] * 3
    assert predictions[3][0] in ALPHABETS and predictions[3][1] < 0.55
    assert [lang for lang, _ in predictions[4:]] == ["third", "first"]


def test_predicts_dominant_language_of_very_long_text(spark, model):
    text = (
        generate_text(50, 5_000, ALPHABETS["third"])
        + f" {generate_text(51, 5_000, ALPHABETS['second'])}" * 60
    )
    assert collect_by_doc_id(
        identify_languages(documents(spark, [text]), model), "lang_pred"
    ) == ["second"]


def test_model_without_training_data_predicts_undetermined(spark, examples):
    result = identify_languages(
        documents(spark, ["abc"]), fit_language_model(examples.limit(0))
    )
    assert collect_by_doc_id(result, "lang_pred", "score") == [("und", 0)]


def test_sample_by_label_respects_limits_and_deduplicates(spark):
    label_expr = "if(id = 1, 'rare', 'usual') AS label"
    texts_df = spark.range(9_000).selectExpr(
        "lpad(if(id % 3 = 0, 0, id), 10) AS text", label_expr
    )
    sample_df, counts = sample_by_label(texts_df, max_texts=40, max_bytes=10**6)
    assert counts == {"rare": 1, "usual": 6_000}
    assert rows(sample_df.groupBy("label").count()) == [("rare", 1), ("usual", 20)]
    byte_limited_df, _ = sample_by_label(
        texts_df.repartition(3), max_texts=40, max_bytes=100
    )
    assert (
        rows(byte_limited_df.filter("label = 'usual'"), "draw")
        == rows(sample_df.filter("label = 'usual'"), "draw")[:5]
    )
