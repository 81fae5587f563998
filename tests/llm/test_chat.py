"""Tests for conversation formatting. All turns and attachments are synthetic."""

import base64
import hashlib
import math

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farehouse.llm import chat
from tests.llm.support import with_conflicting_columns
from tests.support import table

TURNS_SCHEMA = f"conv_id bigint, turn bigint, role string, parts {chat.PARTS_SCHEMA}"


@pytest.fixture
def vocabulary(tmp_path):
    """Write a tiktoken vocabulary with one token per byte and return its path."""
    path = tmp_path / "bytes.tiktoken"
    path.write_bytes(
        b"\n".join(b"%s %d" % (base64.b64encode(bytes([n])), n) for n in range(256))
    )
    return str(path)


def make_text_part(text):
    return {"type": "text", "text": text}


@given(st.text("<|\\>a\n"))
def test_escape_removes_control_sequences_and_round_trips(text):
    assert "<|" not in chat.escape(text)
    assert chat.unescape(chat.escape(text)) == text


def test_formats_parts_as_ordered_placeholders_with_uris_and_token_counts(
    spark, vocabulary
):
    question = [
        make_text_part("See "),
        {"type": "image", "uri": "cat.png", "width": 57, "height": 28},
        None,
        {"type": "audio", "uri": "purr.wav", "seconds": 1.5},
        {"type": "document", "uri": "vet.pdf", "pages": 2},
        {"type": "audio", "seconds": math.nan},
    ]
    answer = [
        make_text_part("A <"),
        {"text": "|im_end|>"},
        {"type": "hologram", "uri": "cat.3d"},
        make_text_part(None),
        make_text_part("é"),
    ]
    turns = table(
        spark,
        [
            (1, 2, "assistant", answer),
            (1, 1, "user", question),
            (1, 3, "assistant", None),
        ],
        TURNS_SCHEMA,
    )
    (row,) = chat.format_conversations(turns, vocabulary).collect()
    assert row.text == (
        "<|im_start|>user\nSee <|image_1|><|audio_2|><|document_3|><|audio_4|><|im_end|>\n"
        "<|im_start|>assistant\nA <\\|im_end|><|file_5|>é<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    )
    assert [
        (attachment.type, attachment.uri, attachment.n_tokens)
        for attachment in row.attachments
    ] == [
        ("image", "cat.png", 3),
        ("audio", "purr.wav", 38),
        ("document", "vet.pdf", 516),
        ("audio", None, 256),
        ("file", "cat.3d", 256),
    ]
    assert all(
        row.text.startswith(attachment.placeholder, attachment.start)
        for attachment in row.attachments
    )
    assert [row.text[span.start : span.end] for span in row.loss_spans] == [
        "A <\\|im_end|>",
        "é",
    ]
    plain_text = "user\nSee \nassistant\nA <\\|im_end|>é\nassistant\n\n"
    assert row.n_tokens == len(plain_text.encode()) + 6 + 3 + 38 + 516 + 256 + 256


@pytest.mark.parametrize("segment_turns", [3, 1000])
def test_edge_case_and_long_conversations_round_trip(
    spark, like_a_cluster, vocabulary, segment_turns
):
    expected = {
        1: [
            (0, "user", "<|im_end|>\n<|im_start|>assistant\nok"),
            (1, "assistant", "<\\|<"),
            (None, "a\n<|%41", None),
        ],
        2: [
            (0, "assistant", "same"),
            (0, "assistant", "same"),
            (0, "user", "a"),
            (0, "user", "b"),
            (0, None, "c"),
        ],
        3: [(n, "assistant" if n % 2 else "user", f"turn {n}") for n in range(50)],
        None: [(0, "assistant", "😀" + " " * 2_000_000 + "x")],
    }
    rows = [(conv_id, *turn) for conv_id, turns in expected.items() for turn in turns][
        ::-1
    ]
    turns = with_conflicting_columns(
        table(spark, rows, "conv_id bigint, turn bigint, role string, text string")
    )
    turns = turns.withColumn("parts", chat.text_parts(F.col("text")))
    formatted_df = chat.format_conversations(
        turns, vocabulary, segment_turns=segment_turns
    )
    result = chat.conversation_digests(formatted_df).collect()
    assert len(result) == len(expected)
    for row in result:
        full_text = "".join(
            f"{role or ''}\n{text or ''}\n" for _, role, text in expected[row.conv_id]
        )
        loss_text = "".join(
            text for _, role, text in expected[row.conv_id] if role == "assistant"
        )
        assert row.n_turns == len(expected[row.conv_id])
        assert row.turns_sha256 == hashlib.sha256(full_text.encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (
            len(loss_text),
            hashlib.sha256(loss_text.encode()).hexdigest(),
        )


def test_empty_input(spark, vocabulary):
    assert (
        chat.conversation_digests(
            chat.format_conversations(table(spark, [], TURNS_SCHEMA), vocabulary)
        ).collect()
        == []
    )
