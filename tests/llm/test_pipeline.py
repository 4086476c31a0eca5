"""Tests for the pipeline stages, using a synthetic corpus with a targeted case for each stage."""

import pytest
from pyspark.sql.functions import lit

from corpus_pipeline import STAGES, run
from graphdocs.llm.__main__ import main
from graphdocs.llm.bpe import decode_tokens
from graphdocs.llm.jobs import load_vocabulary, table
from graphdocs.workspace import materialize, small_table
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_text, write_corpus
from tests.support import read_published, rows

CLEAN = {
    n: generate_text(n, 40 + 10 * n, ("abcdefg", "mnopqrs")[n % 2]) for n in range(40)
}
PASSAGE = generate_text(99, 15, "abcdefg")
PLANTED_TEXTS = {
    100: None,
    102: "",
    104: "12 34 !!",
    106: CLEAN[38],
    108: CLEAN[38].upper() + " a",
    110: f"{generate_text(110, 50, 'abcdefg')} {PASSAGE}",
    # Fake password, used only for testing.
    112: f"{generate_text(112, 50, 'abcdefg')} password=not-a-real-one",
    114: f"{generate_text(114, 2_000, 'abcdefg')} " * 130,
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    doc_rows = [
        (n, text, ("aa", "mm")[n % 2], "web", text and len(text) or None)
        for n, text in (CLEAN | PLANTED_TEXTS).items()
    ]
    edge_cases = [
        doc_rows[0],
        (None, generate_text(200, 80, "abcdefg"), None, None, None),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=small_table(spark, doc_rows + edge_cases, DOCUMENT_SCHEMA),
        benchmark=small_table(
            spark, [(1, PASSAGE), (2, None)], "item_id bigint, text string"
        ),
    )


def test_each_stage_drops_expected_rows_and_preserves_conflicting_columns(
    spark, corpus
):
    extra_cols = (
        "score",
        "lang_pred",
        "row",
        "fingerprint",
        "hit_words",
        "n_words",
        "secrets",
    )
    source_df = docs = table(spark, corpus, "documents").withColumns(
        dict.fromkeys(extra_cols, lit("mine"))
    )
    removed_ids = []
    for _, stage in STAGES[:-1]:
        previous_df, docs = docs, materialize(stage(spark, docs, corpus))
        assert docs.dtypes == source_df.dtypes
        removed_ids.append(
            [
                doc_id
                for (doc_id,) in rows(
                    previous_df.select("doc_id").exceptAll(docs.select("doc_id"))
                )
            ]
        )
    assert removed_ids == [[100, 102, 104], [0, 106, 108], [110], []]

    redacted = PLANTED_TEXTS[112].replace("not-a-real-one", "<REDACTED>")
    assert rows(docs.exceptAll(source_df), "doc_id", "text", "n_chars") == [
        (112, redacted, len(redacted))
    ]

    decoded_df = decode_tokens(run(spark, corpus), load_vocabulary())
    assert rows(decoded_df.selectExpr("doc_id", "string(decoded)")) == rows(
        docs, "doc_id", "text"
    )


def test_empty_corpus_yields_no_tokens(spark, corpus, tmp_path):
    empty_corpus = write_corpus(
        tmp_path,
        **{
            name: table(spark, corpus, name).limit(0)
            for name in ("documents", "benchmark")
        },
    )
    assert run(spark, empty_corpus).isEmpty()


def test_language_stage_retains_typical_documents(spark, medium_data):
    docs = table(spark, medium_data, "documents")
    assert STAGES[0][1](spark, docs, medium_data).count() >= 0.995 * docs.count()


def test_cli_runs_single_job(spark, corpus, tmp_path):
    main(["benchmark_overlap", corpus, str(tmp_path)])
    assert rows(read_published(spark, tmp_path).filter("contaminated"), "doc_id") == [
        (110,)
    ]
