"""Tests for chat formatting, using exact round trips and a Python reference. All conversations are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict
from functools import partial
from itertools import groupby

import pytest
from pyspark.sql.functions import lit

from granary.llm import queries
from granary.llm.chat import TEMPLATE, TURN_OVERHEAD, ChatTemplate, format_chats
from granary.llm.corpus import read_corpus
from granary.operators.sets import create_literal_df
from tests.comparison import assert_same_rows
from tests.inputs import read_rows, sha256
from tests.llm.corpora import LONG_TEXT, uses_python_udf

PIPE_TOKEN_TEMPLATE = ChatTemplate("<|start|>", ": ", "<|and|>", "<|stop|>\n")
FRAGMENTS = (
    *(
        "<turn>",
        "</turn>",
        "<more>",
        "<|start|>",
        "<|and|>",
        "<|stop|>",
        "</turn",
        "<",
        ">",
        "\n",
        ": ",
        "\\",
    ),
    *("&", "#", "&#60;", "&#38;", "60;", "\U0001f33e", "é", "\0", "a b"),
)
EDGE_CASE_TURNS = [
    (900, 0, "user", None),
    (900, 1, "assistant", ""),
    (900, 2, None, "who is this?"),
    (900, None, "assistant", "never numbered"),
    (901, 0, "user", "tie b"),
    (901, 0, "user", "tie a"),
    (901, 1, "assistant", "twice"),
    (901, 1, "assistant", "twice"),
    (902, -5, "assistant", LONG_TEXT),
    (None, 0, "user", "no conversation"),
    (None, None, None, None),
]


def make_conversations_df(spark, rows):
    df = create_literal_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return df.withColumns(
        dict.fromkeys(("chat", "segment", "size", "turns"), lit("mine"))
    ).repartition(3)


def make_adversarial_turns():
    rng = random.Random(3)

    def make_random_text(max_fragments):
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, max_fragments)))

    roles = ("user", "assistant", "assistant")
    return [
        (i % 150, i, rng.choice((*roles, make_random_text(3))), make_random_text(8))
        for i in range(900)
    ] + EDGE_CASE_TURNS


def reference_turns(rows):
    chats = defaultdict(list)
    for conv_id, turn, role, text in rows:
        chats[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in chats.items()
    }


def reference_digests(rows):
    for conv_id, turns in reference_turns(rows).items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        yield conv_id, len(turns), sha256(transcript.encode()), len(
            assistant_text
        ), sha256(assistant_text.encode())


def test_merges_consecutive_turns_with_same_role(spark):
    rows = [
        (1, 2, "assistant", "a < b &c"),
        (1, 0, "user", "say </turn>"),
        (1, 1, "assistant", "\U0001f33e no"),
    ]
    (chat,) = format_chats(make_conversations_df(spark, rows)).collect()
    assert (
        chat.text
        == "<turn>user\nsay &#60;/turn></turn>\n<turn>assistant\n\U0001f33e no<more>a < b &c</turn>\n"
    )
    assert [chat.text[start:end] for start, end in chat.loss_spans] == [
        "\U0001f33e no",
        "a < b &c",
    ]
    assert (chat.n_messages, chat.segment, chat.is_whole) == (2, 0, True)


@pytest.mark.parametrize("template", [TEMPLATE, PIPE_TOKEN_TEMPLATE])
def test_prevents_turn_injection_via_text_or_role(spark, template):
    rows = make_adversarial_turns()
    parsed_columns = {
        "turns": template.read_turns("text"),
        "masked": template.read_masked("text", "loss_spans"),
    }
    chats_df = format_chats(make_conversations_df(spark, rows), template).withColumns(
        parsed_columns
    )
    expected = reference_turns(rows)
    for chat in chats_df.collect():
        turns = expected.pop(chat.conv_id)
        assert chat.turns == turns and chat.masked == [
            text for role, text in turns if role == "assistant"
        ]
        n_messages = len(list(groupby(role for role, _ in turns)))
        assert (
            chat.text.count(template.begin)
            == chat.text.count(template.end.strip())
            == chat.n_messages
            == n_messages
        )
    assert not expected and not uses_python_udf(chats_df)


def test_splits_skewed_conversation_into_bounded_segments_without_data_loss(
    spark, monkeypatch
):
    rows = [
        (7, i, ("user", "assistant")[i % 5 > 1], f"line {i}") for i in range(3000)
    ] + EDGE_CASE_TURNS
    format_segmented = partial(format_chats, segment_chars=50 * TURN_OVERHEAD)
    segments_df = (
        format_segmented(make_conversations_df(spark, rows))
        .filter("conv_id = 7")
        .orderBy("segment")
    )
    turns = [
        row[0] for row in segments_df.select(TEMPLATE.read_turns("text")).collect()
    ]
    assert max(map(len, turns)) <= 50 and sum(turns, []) == reference_turns(rows)[7]

    monkeypatch.setattr(queries, "format_chats", format_segmented)
    digests_df = queries.chat_digests(make_conversations_df(spark, rows))
    assert_same_rows(
        digests_df.drop("formatted_chars").collect(), reference_digests(rows)
    )
    assert not uses_python_udf(digests_df)


def test_sample_conversations_round_trip(spark, sample_dir):
    rows = [tuple(row.values()) for row in read_rows(sample_dir, "conversations")]
    lengths = {
        chat.conv_id: len(chat.text)
        for chat in queries.chat_transcripts(spark, sample_dir).collect()
    }
    assert_same_rows(
        queries.chat_digests(read_corpus(spark, sample_dir, "conversations")).collect(),
        [(*digests, lengths[digests[0]]) for digests in reference_digests(rows)],
    )


def test_empty_input_returns_no_rows(spark):
    assert queries.chat_digests(make_conversations_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "markers",
    [
        {"between": "<turn>2"},
        {"end": "<<"},
        {"begin": "#"},
        {"after_role": ""},
        {"end": ""},
    ],
)
def test_rejects_ambiguous_template(markers):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(**markers)
