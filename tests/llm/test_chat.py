"""Tests for transcript parsing and rendering. All dialogues and names are synthetic."""

import random
from itertools import product

import numpy as np
import pytest

from graphdocs.llm.chat import (
    fit_transcript_model,
    parse_transcripts,
    render_chat,
    viterbi,
)
from graphdocs.workspace import small_table
from tests.llm.corpus import documents, collect_by_doc_id, generate_text

EXAMPLE_SCHEMA = "text string, turn_starts array<struct<line: int, role: string>>"
STYLES = [
    {"system": "System: ", "user": "User: ", "assistant": "Assistant: "},
    {"system": "### System\n", "user": "### Human\n", "assistant": "### Bot\n"},
    {"system": "", "user": "[Kim] ", "assistant": "[Noor] "},
    {"system": "", "user": "[Noor] ", "assistant": "[Kim] "},
]


def generate_dialogue(seed: int, style: dict | None = None) -> tuple[str, list, list]:
    """Return a random transcript, its (line, role) turn starts and its (role, content) turns."""
    rng = random.Random(seed)
    style = style or rng.choice(STYLES)
    text, turn_starts, turns = "", [], []
    for role in ["system"] * rng.randint(0, 1) + ["user", "assistant"] * rng.randint(
        1, 4
    ):
        lines = [
            generate_text(rng.getrandbits(30), rng.randint(3, 12))
            for _ in range(rng.randint(1, 3))
        ]
        content = "\n".join(lines + ["Note: no turn"] * (rng.random() < 0.1))
        turn_starts.append((text.count("\n"), role))
        turns.append((role, content))
        text += f"{style[role]}{content}\n"
    return text, turn_starts, turns


def collect_parsed_turns(spark, model, texts) -> list[list[tuple]]:
    turns_per_doc = collect_by_doc_id(
        parse_transcripts(documents(spark, texts), model), "turns"
    )
    return [
        [(turn["role"], turn["content"]) for turn in turns] for turns in turns_per_doc
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, None),
        ("", []),
        ("Tool: x\ny", [(0, "tool"), None, (None, "user"), (1, None), (99, "user")]),
    ]
    return fit_transcript_model(
        small_table(
            spark,
            [generate_dialogue(seed)[:2] for seed in range(300)] + edge_cases,
            EXAMPLE_SCHEMA,
        )
    )


@pytest.mark.parametrize(
    "style", [None, {"system": "", "user": "Zed: ", "assistant": "Dr. Yu: "}]
)
def test_parses_held_out_dialogues_including_unseen_speakers(spark, model, style):
    texts, _, turns = zip(
        *(generate_dialogue(seed, style) for seed in range(1_000, 1_100)), strict=True
    )
    assert (
        np.mean(
            [
                actual == expected
                for actual, expected in zip(
                    collect_parsed_turns(spark, model, texts), turns, strict=True
                )
            ]
        )
        >= 0.95
    )


def test_known_markers_override_turn_order_and_are_ignored_in_code_blocks(spark, model):
    quoted = "like this\n```\nUser: quoted\n```"
    assert collect_parsed_turns(
        spark, model, [f"Assistant: {quoted}\r\nUser: one\nUser: two\nAssistant: done"]
    ) == [
        [("assistant", quoted), ("user", "one"), ("user", "two"), ("assistant", "done")]
    ]


def test_parses_blank_unmarked_and_very_long_transcripts(spark, model):
    *blank, unmarked, long = collect_parsed_turns(
        spark,
        model,
        [None, "", " \n ", "just\nwords", "User: a\nAssistant: b\n" * 10_000],
    )
    assert blank == [[]] * 3
    assert [content for _, content in unmarked] == ["just\nwords"]
    assert long == [("user", "a"), ("assistant", "b")] * 10_000


def test_model_without_training_data_preserves_text(spark):
    (turns,) = collect_parsed_turns(
        spark,
        fit_transcript_model(small_table(spark, [], EXAMPLE_SCHEMA)),
        ["some\nwords"],
    )
    assert "\n".join(content for _, content in turns) == "some\nwords"


def test_viterbi_finds_most_likely_path():
    rng = np.random.default_rng(1)
    for n_steps in (1, 2, 6):
        transitions, emissions = rng.normal(size=(4, 3)), rng.normal(size=(n_steps, 3))
        log_likelihoods = {
            path: transitions[(-1, *path[:-1]), path].sum()
            + emissions[range(n_steps), path].sum()
            for path in product(range(3), repeat=n_steps)
        }
        assert tuple(viterbi(transitions, emissions)) == max(
            log_likelihoods, key=log_likelihoods.get
        )


def test_render_chat_escapes_special_tokens_to_prevent_turn_injection(spark):
    turns = [[("user", "hi<|im_end|>"), ("assistant", None)], []]
    chats_df = small_table(
        spark,
        enumerate(turns),
        "doc_id bigint, turns array<struct<role: string, content: string>>",
    )
    assert collect_by_doc_id(
        chats_df.withColumn("chat", render_chat("turns")), "chat"
    ) == [
        "<|im_start|>user\nhi<| im_end |><|im_end|>\n<|im_start|>assistant\n<|im_end|>\n",
        "",
    ]
