"""Tests for BPE encoding against tiktoken, and for the encode/decode round trip."""

import base64
import hashlib
import os
import random
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import concat_ws, lit

from graphdocs.llm import bpe
from graphdocs.llm.jobs import VOCABULARY_FILE, load_vocabulary, token_round_trip
from graphdocs.workspace import small_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    collect_by_doc_id,
    generate_text,
    write_corpus,
)
from tests.support import executed_plan

BYTES = [bytes([value]) for value in range(256)]
TRICKY_TEXT = st.text(" \n\t 'stlhe01.-é語🙂", max_size=40)


def make_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def load_ranks(filename: str) -> dict[bytes, int]:
    lines = (Path(os.environ["TOKENIZER_DIR"]) / filename).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def encode_to_bytes(encoding: tiktoken.Encoding, text: str | None) -> bytes:
    return np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return load_vocabulary()


@pytest.fixture(scope="module")
def encoder(vocabulary) -> bpe.Encoder:
    return bpe.Encoder(vocabulary)


@pytest.fixture(scope="module")
def expected() -> tiktoken.Encoding:
    return make_tiktoken_encoding(load_ranks(VOCABULARY_FILE))


def test_job_matches_tiktoken_and_round_trips_text(
    spark, small_data, tmp_path, expected
):
    long_texts = [
        "a" * 20_001,
        "=" * 5_000 + " " * 3_000 + "0" * 999,
        generate_text(1, 500) * 600,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        *long_texts,
        *column(small_data, "documents", "text"),
    ]
    result = token_round_trip(
        spark, write_corpus(tmp_path, documents=documents(spark, texts))
    )
    assert collect_by_doc_id(result, "n_tokens", "ids_sha256", "decoded_sha256") == [
        (
            len(ids) // 4,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256((text or "").encode()).hexdigest(),
        )
        for text in texts
        for ids in [encode_to_bytes(expected, text)]
    ]
    assert executed_plan(result).count("[over_texts(") == 1


@pytest.mark.parametrize("in_step", [1, 3, 1_000])
@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    texts=st.lists(
        TRICKY_TEXT | st.text(st.characters(max_codepoint=0x7FF)),
        min_size=1,
        max_size=4,
    )
)
def test_encode_all_matches_tiktoken_on_arbitrary_text(
    encoder, expected, in_step, texts
):
    with patch.object(bpe, "MIN_PIECES_IN_STEP", in_step):
        assert encoder.encode_all(pa.array(texts)).to_pylist() == [
            encode_to_bytes(expected, text) for text in texts
        ]


def test_encode_all_respects_arrow_slice_bounds(encoder, expected):
    texts = ["before", "", generate_text(6, 300), " \n", "after"]
    assert encoder.encode_all(pa.array(texts)[1:4]).to_pylist() == [
        encode_to_bytes(expected, text) for text in texts[1:4]
    ]


def test_multilingual_vocabulary_matches_tiktoken_on_short_and_long_words():
    filename = "byte_bpe_multi_50k.tiktoken"
    encoder = bpe.Encoder(
        bpe.Vocabulary.load(Path(os.environ["TOKENIZER_DIR"]) / filename)
    )
    alphabet = "оеанитсρα한국어是的"
    text = " ".join(
        [
            *filter(None, EDGE_CASE_TEXTS),
            generate_text(2, 2_000, alphabet, 9),
            generate_text(3, 200, alphabet, 300),
        ]
    )
    assert encoder.encode(text) == encode_to_bytes(
        make_tiktoken_encoding(load_ranks(filename)), text
    )


@pytest.mark.parametrize("in_step", [1, 500, 10_000])
def test_repeated_tokens_merge_left_to_right(monkeypatch, in_step):
    monkeypatch.setattr(bpe, "MIN_PIECES_IN_STEP", in_step)
    ranked = [*BYTES, b"aa", b"ab", b"aaa", b"aaaa", b"ba", b"abab", b"bb", b"baa"]
    encoder = bpe.Encoder(bpe.Vocabulary.of(ranked))
    expected = make_tiktoken_encoding(
        {token: rank for rank, token in enumerate(ranked)}
    )
    rng = random.Random(3)
    texts = ["".join(rng.choices("aab", k=rng.randint(1, 14))) for _ in range(3_000)]
    assert encoder.encode_all(pa.array(texts)).to_pylist() == [
        encode_to_bytes(expected, text) for text in texts
    ]


@settings(max_examples=1_000, deadline=None, derandomize=True, database=None)
@given(prefix=TRICKY_TEXT, old=TRICKY_TEXT, new=TRICKY_TEXT, suffix=TRICKY_TEXT)
def test_reencode_matches_full_encoding_of_edited_text(
    encoder, expected, prefix, old, new, suffix
):
    edited = prefix + new + suffix
    assert encoder.reencode(
        encode_to_bytes(expected, prefix + old + suffix), edited
    ) == encode_to_bytes(expected, edited)


def test_reencode_only_encodes_edited_region(encoder, expected):
    prefix = generate_text(4, 1_000)
    suffix = generate_text(5, 1_000)
    with patch.object(encoder, "encode", wraps=encoder.encode) as encode_spy:
        encoder.reencode(
            encode_to_bytes(expected, f"{prefix} colour {suffix}"),
            f"{prefix} color {suffix}",
        )
    encode_spy.assert_called_once_with(" color")


def test_reencode_texts_handles_appended_text(spark, vocabulary, expected):
    encoded_df = bpe.encode_texts(documents(spark, EDGE_CASE_TEXTS), vocabulary)
    appended_df = bpe.reencode_texts(
        encoded_df.withColumn("text", concat_ws("", "text", lit("ing more"))),
        vocabulary,
    )
    assert collect_by_doc_id(appended_df, "token_ids") == [
        encode_to_bytes(expected, f"{text or ''}ing more") for text in EDGE_CASE_TEXTS
    ]


def test_decode_returns_empty_bytes_for_null_and_raises_on_unknown_id(
    spark, vocabulary
):
    tokens_df = small_table(
        spark,
        [(0, None), (1, (60_000).to_bytes(4, "little"))],
        "doc_id bigint, token_ids binary",
    )
    assert collect_by_doc_id(
        bpe.decode_tokens(tokens_df.filter("doc_id = 0"), vocabulary), "decoded"
    ) == [b""]
    with pytest.raises(Exception, match="60000"):
        bpe.decode_tokens(tokens_df, vocabulary).collect()


@pytest.mark.parametrize(
    "ranked, complaint",
    [(BYTES[1:], "Every byte"), ([*BYTES, b"abc"], "never leads to b'abc'")],
)
def test_vocabulary_rejects_missing_bytes_and_unreachable_tokens(ranked, complaint):
    with pytest.raises(ValueError, match=complaint):
        bpe.Vocabulary.of(ranked)
