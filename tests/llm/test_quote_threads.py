"""Tests for reconstructing email threads from quoted text. The emails are synthetic."""

import random

import pytest

from farebox.llm.quote_threads import format_chats, link_replies
from farebox.operators.frames import create_local_df
from tests.comparison import assert_rows_equal
from tests.llm.texts import sentence, with_conflicting_columns

QUESTION = "Does the night bus still run? I could not find its timetable."


@pytest.fixture
def mails(spark):
    return lambda *rows: create_local_df(
        spark, rows, {"message_id": "bigint", "role": "string", "text": "string"}
    )


def test_links_replies_with_wrapped_trimmed_or_nested_quotes(mails):
    messages_df = mails(
        (1, "user", QUESTION),
        (2, "user", "Is the ferry free for children?"),
        (
            3,
            "assistant",
            "On Monday, Kim wrote:\r\n\r\n> does the night bus\r\n> still run? I could\r\n> not\r\nYes.",
        ),
        (4, "assistant", "Yes.\n\n>Is the ferry free for children?"),
        (5, "user", f"Thanks\n> Yes.\n> > {QUESTION}"),
        (
            6,
            "user",
            "> This answer is not in the archive.\n>> Is the ferry free for children?\nMe too",
        ),
        (7, "user", "> Something that is written only later.\nEarly"),
        (
            8,
            "user",
            "> Something that is written only later.\nSomething that is written only later.",
        ),
        (9, "user", "> Yes.\nWhich one?"),
        (10, None, None),
        (10, None, None),
        (11, "user", ""),
        (None, "user", "No id"),
        (12, "user", sentence(1, 30_000)),
        (13, "user", "> " + sentence(1, 30_000).replace(" ", "\n> ")),
    )
    replies_df = link_replies(
        with_conflicting_columns(
            messages_df, "lines", "level", "depth", "row", "_slice"
        )
    )
    assert_rows_equal(
        replies_df.selectExpr(
            "message_id", "conversation_id", "parent_id", "depth", "left(text, 10)"
        ),
        [
            (1, 1, None, 0, "Does the n"),
            (2, 2, None, 0, "Is the fer"),
            (3, 1, 1, 1, "Yes."),
            (4, 2, 2, 1, "Yes."),
            (5, 1, 3, 2, "Thanks"),
            (6, 2, 2, 1, "Me too"),
            (7, 7, None, 0, "Early"),
            (8, 8, None, 0, "Something "),
            (9, 2, 4, 2, "Which one?"),
            (10, 10, None, 0, ""),
            (11, 11, None, 0, ""),
            (12, 12, None, 0, sentence(1, 5)[:10]),
            (13, 12, 12, 1, ""),
        ],
    )
    chats_df = format_chats(replies_df, max_turns=2).filter(
        "conversation_id IN (1, 10)"
    )
    assert_rows_equal(
        chats_df.select("conversation_id", "part", "messages.message_id", "chat"),
        [
            (1, 0, [1, 3], f"<|user|>\n{QUESTION}\n<|assistant|>\nYes."),
            (1, 1, [5], "<|user|>\nThanks"),
            (10, 0, [10], "<|unknown|>\n"),
        ],
    )


def test_reconstructs_random_threads_with_duplicate_bodies(mails):
    rng = random.Random(4)
    bodies = []
    rows = []
    expected = []
    for message_id in range(150):
        quoted_text = (
            bodies[rng.randrange(max(0, message_id - 8), message_id)]
            if message_id % 50
            else None
        )
        parent_id = max(
            (
                earlier_id
                for earlier_id in range(message_id)
                if bodies[earlier_id] == quoted_text
            ),
            default=None,
        )
        root_id, depth = (
            (message_id, 0)
            if parent_id is None
            else (expected[parent_id][1], expected[parent_id][3] + 1)
        )
        bodies.append(
            "Same here, thank you all."
            if rng.random() < 0.33
            else sentence(message_id, 6)
        )
        rows.append((message_id, "user", f"> {quoted_text or ''}\n{bodies[-1]}"))
        expected.append((message_id, root_id, parent_id, depth, "user", bodies[-1]))
    assert_rows_equal(link_replies(mails(*rows)), expected)


def test_empty_input_has_no_chats(mails):
    assert format_chats(link_replies(mails())).isEmpty()
