"""Test chat log deduplication and rendering. All turns are synthetic."""

import random
from itertools import groupby

import pytest

from salesmart.llm.chats import ChatTemplate, deduplicate_and_render_chats
from salesmart.llm.jobs import rendered_conversations
from tests.building import make_df
from tests.llm.corpora import with_conflicting_columns

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
SIMPLE_TEMPLATE = ChatTemplate("[", "]", ";", trained_role="bot")


@pytest.mark.usefixtures("without_broadcasts", "without_coalescing")
def test_drops_duplicate_and_prefix_conversations(spark):
    rng = random.Random(4)
    messages = [("user", "a"), ("user", "b"), ("bot", "a")]
    logs = [rng.choices(messages, k=rng.randint(1, 5)) for _ in range(200)] + [
        rng.choices(messages, k=700)
    ]
    logs += [logs[-1][:650], logs[-1][:650] + [("bot", "other")]]
    rows = [
        (conv_id, 10 * turn - conv_id, *message)
        for conv_id, log in enumerate(logs)
        for turn, message in enumerate(log)
    ]
    expected = {
        conv_id: "".join(f"[{role}]{text};" for role, text in log)
        for conv_id, log in enumerate(logs)
        if logs.index(log) == conv_id
        and not any(
            len(other) > len(log) and other[: len(log)] == log for other in logs
        )
    }
    parts = sorted(
        deduplicate_and_render_chats(
            make_df(spark, TURN_SCHEMA, rng.sample(rows, len(rows))),
            SIMPLE_TEMPLATE,
            100,
        ).collect()
    )
    assert {
        conv_id: "".join(row.text for row in conv_parts)
        for conv_id, conv_parts in groupby(parts, lambda row: row.conv_id)
    } == expected
    assert [row.n_turns for row in parts if row.conv_id == 202] == [100] * 6 + [51]


def test_renders_edge_case_turns_with_training_spans(spark):
    long_text = "😀" * 100_000
    rows = [
        (1, 0, "user", "é"),
        (1, 0, "user", "é"),
        (1, 1, "bot", long_text),
        (1, None, "bot", None),
    ]
    rows += [
        (1, 2, None, ""),
        (2, 0, "ab", "c"),
        (3, 0, "a", "bc"),
        (None, 0, "user", "no conversation"),
    ]
    rows += [
        (4, 0, "user", "x"),
        (4, 0, "user", "y"),
        (5, 7, "user", "y"),
        (5, 7, "user", "x"),
    ]
    turns = with_conflicting_columns(make_df(spark, TURN_SCHEMA, rows))
    rendered = {
        row.conv_id: row
        for row in deduplicate_and_render_chats(turns, SIMPLE_TEMPLATE).collect()
    }
    assert {conv_id: row.n_turns for conv_id, row in rendered.items()} == {
        1: 4,
        2: 1,
        3: 1,
        4: 2,
    }
    assert rendered[1].text == f"[user]é;[bot]{long_text};[unknown];[bot];"
    assert [
        rendered[1].text[start:end] for start, end in rendered[1].trained_spans
    ] == [f"{long_text};", ";"]
    assert rendered[2].trained_spans == []


def test_empty_input_returns_no_conversations(spark):
    assert deduplicate_and_render_chats(make_df(spark, TURN_SCHEMA, [])).isEmpty()


def test_job_preserves_all_turns(spark, medium_shop):
    texts = [row.text for row in rendered_conversations(spark, medium_shop).collect()]
    turns = sorted(spark.read.parquet(f"{medium_shop}/conversations.parquet").collect())
    for _, conv_turns in groupby(turns, lambda row: row.conv_id):
        expected_prefix = "".join(
            f"<|im_start|>{row.role}\n{row.text}<|im_end|>\n" for row in conv_turns
        )
        assert any(text.startswith(expected_prefix) for text in texts)
