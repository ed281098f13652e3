"""Test quote-based reply linking on synthetic threads with known reply trees."""

import random
import textwrap

import pytest

from tests.llm.corpus import (
    assert_no_python_udfs,
    generate_text,
    create_partitioned_df,
    add_conflicting_columns,
)
from trackledger.llm.quotations import format_chats, link_replies

pytestmark = pytest.mark.usefixtures("jvm_only")

MESSAGES_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def quote(text):
    return textwrap.indent(text, "> ", lambda _: True)


def test_sorts_thread_in_reply_order_and_strips_quotes(spark):
    texts = [
        "Where shall we meet? I can do Monday.",
        "On Friday, Ann wrote:\n\n> Where shall\n> we MEET?\n\nAt the mill.",
        "> I can do Monday\nMonday is out, 3 > 2.",
        "> Ann wrote:\n>> Where shall we meet? I can do Monday.\n> At the mill.\nWhich mill?",
        "> Nobody ever said this.\nThe old one.",
        "> ???\n> > Monday is out, 3 > 2.",
    ]
    rows = [(7, 10 * n, f"r{n}", text) for n, text in enumerate(texts)] + [
        (8, 0, "r", "> At the mill.\nElsewhere.")
    ]
    chats_df = format_chats(
        link_replies(create_partitioned_df(spark, rows, MESSAGES_SCHEMA)),
        messages_per_part=4,
        template="%s: %s\n",
    )
    first_part, second_part, other_conversation = chats_df.orderBy(
        "conv_id", "part"
    ).collect()
    assert [
        tuple(message[:5]) for message in first_part.messages + second_part.messages
    ] == [
        (0, 0, None, None, 0),
        (1, 10, 0, 1, 1),
        (2, 30, 10, 1, 2),
        (3, 40, 30, None, 3),
        (4, 20, 0, 1, 1),
        (5, 50, 20, 2, 2),
    ]
    assert (
        first_part.chat
        == f"r0: {texts[0]}\nr1: At the mill.\nr3: Which mill?\nr4: The old one.\n"
    )
    assert (second_part.chat, other_conversation.chat) == (
        "r2: Monday is out, 3 > 2.\n",
        "r: Elsewhere.\n",
    )
    assert_no_python_udfs(chats_df)


def test_rebuilds_reply_tree_from_nested_quotes_when_thread_spans_tasks(
    spark, as_if_large
):
    rng = random.Random(0)
    parents = [None] + [
        rng.choice([0, turn - 1, turn - 1, rng.randrange(turn)])
        for turn in range(1, 60)
    ]
    unquoted_texts = [
        generate_text(turn, lines=300 if turn == 30 else 2)
        for turn in range(len(parents))
    ]
    texts = []
    for parent, text in zip(parents, unquoted_texts):
        texts.append(text if parent is None else f"{quote(texts[parent])}\n{text}")

    def traverse_preorder(turn, depth):
        yield turn, parents[turn], depth, unquoted_texts[turn]
        for reply in (reply for reply, parent in enumerate(parents) if parent == turn):
            yield from traverse_preorder(reply, depth + 1)

    linked_df = link_replies(
        create_partitioned_df(
            spark,
            [(1, turn, "user", text) for turn, text in enumerate(texts)],
            MESSAGES_SCHEMA,
        )
    )
    actual = (
        linked_df.orderBy("position")
        .select("position", "turn", "reply_to", "depth", "text")
        .collect()
    )
    assert actual == [
        (position, *message) for position, message in enumerate(traverse_preorder(0, 0))
    ]


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (None, 1, "b", "Second."),
        (None, 1, "a", "First."),
        (None, None, None, "Zero."),
        (None, 2, "a", None),
    ]
    messages_df = add_conflicting_columns(
        create_partitioned_df(spark, rows * 2, MESSAGES_SCHEMA), "place", "thread"
    )
    (chat,) = format_chats(link_replies(messages_df), template="%s:%s ").collect()
    assert (chat.conv_id, len(chat.messages), chat.chat) == (
        None,
        4,
        "unknown:Zero. a:First. b:Second. ",
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        format_chats(link_replies(spark.createDataFrame([], MESSAGES_SCHEMA))).collect()
        == []
    )
