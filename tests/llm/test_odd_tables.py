"""Contract tests for all text operators: nulls, duplicates, column name conflicts and empty input."""

import pytest
from pyspark.sql.functions import create_map, lit

from graphdocs.llm import (
    bpe,
    chat,
    decontamination,
    language,
    licenses,
    secrets,
    sharding,
    simhash,
    toxicity,
)
from graphdocs.workspace import small_table
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import rows

BYTES_ONLY = bpe.Vocabulary.of([bytes([value]) for value in range(256)])

# Maps each name to (operator, added columns). Operators that need a model fit it on their input.
OPERATORS = {
    "sharding": (
        lambda docs: sharding.assign_shards(docs, 3),
        ["size", "shard", "slot"],
    ),
    "language": (
        lambda docs: language.identify_languages(
            docs, language.fit_language_model(docs)
        ),
        ["lang_pred", "score"],
    ),
    "toxicity": (
        lambda docs: toxicity.score_toxicity(docs, toxicity.fit_toxicity_model(docs)),
        ["score"],
    ),
    "secrets": (
        lambda docs: secrets.find_secrets(secrets.redact_secrets(docs)),
        ["secrets"],
    ),
    "decontamination": (
        lambda docs: decontamination.find_contamination(
            docs, docs.selectExpr("doc_id AS item_id", "text"), slice_bytes=150
        ),
        ["n_words", "hit_words", "item_ids"],
    ),
    "simhash": (simhash.drop_near_duplicates, []),
    "chat": (
        lambda docs: chat.parse_transcripts(docs, chat.fit_transcript_model(docs)),
        ["turns"],
    ),
    "licenses": (licenses.find_licenses, ["n_words", "licenses"]),
    "bpe": (
        lambda docs: bpe.decode_tokens(bpe.encode_texts(docs, BYTES_ONLY), BYTES_ONLY),
        ["token_ids", "n_tokens", "decoded"],
    ),
}

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = sorted(
    {name for _, added_cols in OPERATORS.values() for name in added_cols}
    | {"key", "label", "draw", "row", "count", "fingerprint"}
    | {"_BIN", "_task", "_identity", "_right__identity_", "_digest", "_more"}
)


@pytest.fixture(scope="module")
def odd_docs(spark):
    labels = [("a", 0), ("b", None), (None, 1)]
    doc_rows = [
        (n, text, *labels[n % 3], [(0, "user")])
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    schema = "doc_id bigint, text string, lang string, toxic int, turn_starts array<struct<line: int, role: string>>"
    return small_table(
        spark,
        [*doc_rows, *doc_rows[2:5], (None,) * 5, (None, "no id", "a", 0, None)],
        schema,
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_column_conflicts_do_not_affect_results_and_extra_columns_pass_through(
    odd_docs, name
):
    operator, added_cols = OPERATORS[name]
    baseline_df = operator(odd_docs)
    assert baseline_df.columns == odd_docs.columns + added_cols
    assert name == "simhash" or rows(baseline_df, "doc_id", "text") == rows(
        odd_docs, "doc_id", "text"
    )

    extra_cols = {col_name: lit("mine") for col_name in CONFLICTING_COLUMNS} | {
        "a.b": create_map(lit(1), lit(2))
    }
    result = operator(odd_docs.withColumns(extra_cols))
    passthrough_cols = [
        col_name for col_name in CONFLICTING_COLUMNS if col_name not in added_cols
    ]
    assert sorted(result.columns) == sorted([*odd_docs.columns, *extra_cols])
    assert rows(result, "doc_id", "text", *added_cols, *passthrough_cols) == [
        (*row, *["mine"] * len(passthrough_cols))
        for row in rows(baseline_df, "doc_id", "text", *added_cols)
    ]


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_yields_empty_output(odd_docs, name):
    operator, added_cols = OPERATORS[name]
    result = operator(odd_docs.limit(0))
    assert (result.columns, result.collect()) == (odd_docs.columns + added_cols, [])
