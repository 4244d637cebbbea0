"""Tests for chat training examples. All conversations are synthetic."""

from __future__ import annotations

import random
from hashlib import sha256

from martwright.llm import chat
from martwright.llm.queries import chat_digests
from martwright.llm.tables import TEXT_TABLES


def turns(spark, rows):
    return spark.createDataFrame(rows, TEXT_TABLES["conversations"])


def test_each_reply_yields_example_with_loss_on_that_reply_only(spark):
    messages = [
        ("user", "Hi"),
        ("assistant", "Héllo 😀"),
        ("user", "Bye"),
        ("assistant", "Ciao"),
    ]
    turns_df = turns(
        spark, [(1, n, *turn) for n, turn in enumerate([*messages, ("user", "Wait")])]
    )
    rendered_turns = [
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages
    ]

    def collect_examples(**options):
        rows = chat.expand_replies(turns_df, **options).orderBy("n_turns").collect()
        return [(row.text, row.text[row.loss_start : row.loss_end]) for row in rows]

    assert collect_examples() == [
        ("".join(rendered_turns[:2]), "Héllo 😀"),
        ("".join(rendered_turns), "Ciao"),
    ]
    loss_spans = [
        span
        for _, span in collect_examples(train_end_marker=True, keep_unanswered=True)
    ]
    assert loss_spans == ["Héllo 😀<|im_end|>", "Ciao<|im_end|>", ""]


def test_adversarial_and_long_conversations_round_trip(spark):
    rng = random.Random(10)
    fragments = [
        chat.TURN_START,
        chat.TURN_END,
        "<\\|",
        "$1",
        "%s",
        "assistant",
        *"\\<|>\n\r é😀",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    conversations = [
        [
            (
                rng.choice(["user", "assistant", generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(length)
        ]
        for length in [*range(1, 9)] * 20 + [31, 32, 33, 200]
    ]
    conversations.append(
        [("r" * 100_000, "\\" * 100_000), ("assistant", "<|" * 100_000)]
    )
    rows = [
        (c, n, *turn)
        for c, messages in enumerate(conversations)
        for n, turn in enumerate(messages)
    ]
    rng.shuffle(rows)

    actual = sorted(chat_digests(turns(spark, rows)).collect())
    for messages, row in zip(conversations, actual, strict=True):
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        replies = "".join(text for role, text in messages if role == "assistant")
        assert (row.n_turns, row.loss_chars) == (len(messages), len(replies))
        assert row.turns_sha256 == sha256(transcript.encode()).hexdigest()
        assert row.loss_sha256 == sha256(replies.encode()).hexdigest()


def test_handles_nulls_ties_duplicates_and_column_name_collisions(spark):
    rows = [(1, None, "assistant", "z"), (1, 5, "user", "b"), (1, 5, "user", "a")]
    rows += [(1, 5, "user", "a"), (1, 0, None, None), (None, 0, "assistant", "lost")]
    colliding_df = turns(spark, rows).selectExpr(
        "*", "1 AS turns", "2 AS length", "3 AS n_turns"
    )
    (example,) = (
        chat.expand_replies(colliding_df).select(chat.parse_turns("text")).collect()
    )
    expected = [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("assistant", "z"),
    ]
    assert list(map(tuple, example[0])) == expected


def test_empty_input_yields_no_examples(spark):
    assert chat_digests(turns(spark, [])).collect() == []
