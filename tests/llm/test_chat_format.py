"""Tests for reply trees and the chat template, using synthetic messages."""

import hashlib
import random

import pytest
from pyspark.sql.functions import col, lit

from starloom.llm.chat_format import (
    MARKERS,
    conversation_digests,
    format_reply_trees,
    extract_loss_text,
    parse_turns,
)
from starloom.llm.reply_trees import select_top_branches, turns_to_messages
from tests.support.rows import row_multiset, create_df

MESSAGE_COLUMNS = {
    "conv_id": "bigint",
    "message_id": "bigint",
    "parent_id": "bigint",
    "role": "string",
    "text": "string",
    "score": "double",
}
TURN_COLUMNS = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}
CLASHING_COLUMNS = ("depth", "branch", "ancestor", "row", "end", "formatted")


def add_clashing_columns(df, *extra_columns):
    return df.withColumns(
        {name: lit("extra") for name in (*CLASHING_COLUMNS, *extra_columns)}
    )


def generate_message_trees():
    """Generate a deep tree, a randomly branching tree and a star tree, with many tied scores."""
    rng = random.Random(0)
    parent_selectors = {
        1: lambda n: max(n - rng.randint(1, 2), 0),
        2: rng.randrange,
        3: lambda n: 0,
    }
    return [
        (
            conv_id,
            n,
            select_parent(n) if n else None,
            "user",
            f"m{n}",
            rng.choice([None, 0.0, 1.0, 2.0]),
        )
        for conv_id, select_parent in parent_selectors.items()
        for n in range(30)
    ]


def rank_paths(messages):
    by_id = {message[1]: message for message in messages}
    paths = []
    for leaf in by_id.keys() - {message[2] for message in messages}:
        path = [by_id[leaf]]
        while path[0][2] is not None:
            path.insert(0, by_id[path[0][2]])
        scores = [message[5] for message in path if message[5] is not None]
        paths.append((sum(scores) / len(scores) if scores else None, path))
    return sorted(
        paths, key=lambda p: (p[0] is None, -(p[0] or 0), -len(p[1]), p[1][-1][1])
    )


@pytest.mark.parametrize(
    ("session", "per_tree"), [("spark", None), ("strained_spark", 2)]
)
def test_top_branches_match_reference_traversal(request, session, per_tree):
    messages = generate_message_trees()
    expected = [
        (conv_id, branch, score, turn, message[3], message[4], len(path))
        for conv_id in (1, 2, 3)
        for branch, (score, path) in enumerate(
            rank_paths([row for row in messages if row[0] == conv_id])[:per_tree], 1
        )
        for turn, message in enumerate(path, 1)
    ]
    input_df = add_clashing_columns(
        create_df(request.getfixturevalue(session), MESSAGE_COLUMNS, messages), "turn"
    )
    assert row_multiset(select_top_branches(input_df, per_tree)) == row_multiset(
        expected
    )


def test_handles_malformed_trees(spark):
    messages = [
        (1, 1, 99, "user", "orphan", None),
        (1, 2, 1, "assistant", "worse", 1.0),
        (1, 2, 1, "assistant", "better", 2.0),
        (1, 3, 1, "assistant", "not a number", float("nan")),
        (1, None, 1, "assistant", "no id", 9.0),
        (None, 1, None, "user", "no tree", None),
        (2, 1, 2, "user", "cycle", None),
        (2, 2, 1, "user", "cycle", None),
        (2, 3, 2, "user", "below the cycle", None),
        (3, 1, 1, "user", "its own parent", None),
    ]
    (row,) = format_reply_trees(
        create_df(spark, MESSAGE_COLUMNS, messages), learn_end=True
    ).collect()
    assert row[:4] == (1, 1, 2.0, "<s>[INST]orphan[/INST][ANS]better</s>")
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["better</s>"]


def test_arbitrary_roles_and_texts_round_trip(spark):
    rng = random.Random(0)
    parts = [*MARKERS, *(f"{marker[0]}\\{marker[1:]}" for marker in MARKERS), "INST]"]
    parts += "<[\\]>/s\n🙂$\ufeff"
    roles = ["system", "user", "assistant", "assistant", "tool", "[TEXT]", None]
    turns = [
        (n // 4, n % 4, rng.choice(roles), "".join(rng.choices(parts, k=n % 9)) or None)
        for n in range(400)
    ]
    turns += [(-1, 0, "assistant", "long " * 200_000), *[(-1, 0, "user", "twice")] * 2]
    turns += [(-1, None, "assistant", "no turn")]
    input_df = create_df(
        spark, TURN_COLUMNS, [*reversed(turns), (None, 0, "user", "no conversation")]
    )
    formatted_df = format_reply_trees(
        turns_to_messages(add_clashing_columns(input_df, "score", "parent_id"))
    )
    text = col("formatted")
    parsed_df = formatted_df.select(
        "conv_id", parse_turns(text), extract_loss_text(text, col("loss_spans"))
    )
    expected = {}
    for conv_id, _, role, content in turns:
        expected.setdefault(conv_id, []).append((role or "", content or ""))
    assert {
        conv_id: (list(map(tuple, conv_turns)), loss)
        for conv_id, conv_turns, loss in parsed_df.collect()
    } == {
        conv_id: (
            conv_turns,
            "".join(content for role, content in conv_turns if role == "assistant"),
        )
        for conv_id, conv_turns in expected.items()
    }


def test_long_conversation_is_split_without_data_loss(strained_spark):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    long_conv = [
        (1, n, ("user", "assistant")[n % 2], f"\ufeff{n} </s> 🙂") for n in range(30)
    ]
    long_conv += [(1, 30, "assistant", "again")] * 12
    long_conv += [(1, 31, "user", "x" * 300 + suffix) for suffix in "abc"]
    long_conv += [
        (1, 31, "user", None),
        (1, 31, None, "no role"),
        (1, None, "assistant", "no turn"),
    ]
    short_conv = [(2, 0, "user", "hi"), (2, 1, "assistant", "hello")]
    input_df = create_df(strained_spark, TURN_COLUMNS, reversed(long_conv + short_conv))
    formatted_df = format_reply_trees(turns_to_messages(input_df), turns_per_row=7)

    rows = formatted_df.orderBy("conv_id", "part").collect()
    assert [(row.part, row.n_parts) for row in rows] == [
        *((n, 7) for n in range(7)),
        (0, 1),
    ]
    assert [row.formatted.count("<s>") for row in rows] == [1, 0, 0, 0, 0, 0, 0, 1]
    expected = []
    for conv_id, turns in ((1, long_conv), (2, short_conv)):
        lines = "".join(
            f"{role or ''}\n{content or ''}\n" for *_, role, content in turns
        )
        loss = "".join(content for *_, role, content in turns if role == "assistant")
        size = sum(len(row.formatted) for row in rows if row.conv_id == conv_id)
        expected.append(
            (conv_id, len(turns), digest(lines), len(loss), digest(loss), size)
        )
    assert row_multiset(conversation_digests(formatted_df)) == row_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    assert format_reply_trees(create_df(spark, MESSAGE_COLUMNS, [])).isEmpty()
