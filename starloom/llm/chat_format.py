"""Format conversations for training with a reversible chat template and a loss mask.

    <s>[SYS]system text[/SYS][INST]user text[/INST][ANS]assistant text</s>

Any other role is rendered as ``[ROLE]name[TEXT]text[/ROLE]``. Markers that appear in message text
are escaped with a backslash after their first character. A marker that already has backslashes
there gets one more, so escaping is reversible. All other text is unchanged.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    decode,
    encode,
    expr,
    lit,
    regexp_extract_all,
    regexp_replace,
    sha2,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from starloom.llm.reply_trees import select_top_branches
from starloom.llm.tasks import Arrays, map_batches, iter_rows
from starloom.model import Store
from starloom.sources.filesystem import materialize

BOS_TOKEN = "<s>"
LOSS_ROLE = "assistant"
OPENING_MARKERS = {"system": "[SYS]", "user": "[INST]", "assistant": "[ANS]"}
CLOSING_MARKERS = {"system": "[/SYS]", "user": "[/INST]", "assistant": "</s>"}
OTHER_NAME = "[ROLE]"
OTHER_TEXT = "[TEXT]"
OTHER_CLOSING = "[/ROLE]"
MARKERS = (
    BOS_TOKEN,
    *OPENING_MARKERS.values(),
    *CLOSING_MARKERS.values(),
    OTHER_NAME,
    OTHER_TEXT,
    OTHER_CLOSING,
)


def _regex_alternation(markers: Iterable[str]) -> str:
    return "|".join(map(re.escape, markers))


# Zero-width match right after a marker's first character, before any backslashes.
_INSIDE_MARKER = "|".join(
    rf"(?<={re.escape(marker[0])})(?=\\*+{re.escape(marker[1:])})" for marker in MARKERS
)
_MARKER_START = rf"([<\[])(?:{_INSIDE_MARKER})"
_TURN = (
    f"(?s)({_regex_alternation(OPENING_MARKERS.values())}|{re.escape(OTHER_NAME)}.*?{re.escape(OTHER_TEXT)})"
    f"(.*?)(?:{_regex_alternation([*CLOSING_MARKERS.values(), OTHER_CLOSING])})"
)


def format_reply_trees(
    messages: DataFrame,
    per_tree: int | None = 1,
    *,
    learn_end: bool = False,
    turns_per_row: int = 1_000,
    store: Store = materialize,
) -> DataFrame:
    """Format each top branch as a conversation. See ``select_top_branches`` for malformed trees.

    Each row has ``conv_id``, ``branch``, ``branch_score``, the ``formatted`` text and its loss mask,
    ``loss_spans``. The spans are half-open code point ranges covering the assistant's messages and,
    with ``learn_end``, their closing markers. A null role or text is treated as empty.

    Conversations longer than ``turns_per_row`` turns are split into ``n_parts`` rows, so no task has
    to hold one entirely in memory. Concatenating the rows in order of the zero-based ``part`` gives
    the full conversation. Span offsets are relative to each row's own text.
    """
    if turns_per_row < 1:
        raise ValueError("turns_per_row must be at least 1")
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    other_opening = concat(lit(OTHER_NAME), escape(role), lit(OTHER_TEXT))
    turns = select_top_branches(messages, per_tree, store=store).withColumns(
        {
            "opening": coalesce(_map_values(role, OPENING_MARKERS), other_opening),
            "body": escape(text),
            "closing": coalesce(_map_values(role, CLOSING_MARKERS), lit(OTHER_CLOSING)),
            "part": expr(f"(turn - 1) DIV {turns_per_row}"),
            "n_parts": expr(f"(n_turns - 1) DIV {turns_per_row} + 1"),
        }
    )
    group_keys = ("conv_id", "branch", "part", "n_parts")
    rendered = concat_ws(
        "", when(col("turn") == 1, BOS_TOKEN), "opening", "body", "closing"
    )
    running_window = Window.partitionBy(*group_keys).orderBy("turn")
    turns = turns.withColumn("end", F.sum(F.length(rendered)).over(running_window))
    body_end = col("end") - F.length("closing")
    span = struct(
        (body_end - F.length("body")).alias("start"),
        (col("end") if learn_end else body_end).alias("end"),
    )
    sorted_turns = sort_array(collect_list(struct("turn", rendered.alias("written"))))
    conversations = turns.groupBy(*group_keys).agg(
        F.max("branch_score").alias("branch_score"),
        array_join(sorted_turns["written"], "").alias("formatted"),
        sort_array(collect_list(when(role == LOSS_ROLE, span))).alias("loss_spans"),
    )
    return conversations.select(
        "conv_id",
        "branch",
        "branch_score",
        "formatted",
        "loss_spans",
        "part",
        "n_parts",
    )


def escape(text: Column) -> Column:
    return regexp_replace(text, _MARKER_START, r"$1\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, _MARKER_START + r"\\", "$1")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the original ``role`` and ``text`` of each turn."""
    role_by_marker = {marker: role for role, marker in OPENING_MARKERS.items()}

    def parse_turn(opening: Column, body: Column) -> Column:
        name_length = F.length(opening) - len(OTHER_NAME) - len(OTHER_TEXT)
        name = unescape(substring(opening, lit(len(OTHER_NAME) + 1), name_length))
        role = coalesce(_map_values(opening, role_by_marker), name)
        return struct(role.alias("role"), unescape(body).alias("text"))

    openings, bodies = (
        regexp_extract_all(formatted, lit(_TURN), group) for group in (1, 2)
    )
    return zip_with(openings, bodies, parse_turn)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Unescape the text covered by ``loss_spans`` and concatenate it without separators."""

    def extract_span(utf32: Column, span: Column) -> Column:
        # Decode from one character earlier so a leading U+FEFF is not read as a byte order mark.
        start = span["start"] - 1
        length = span["end"] - span["start"] + 1
        text = decode(substring(utf32, 4 * start + 1, 4 * length), "UTF-32")
        return unescape(substr(text, lit(2)))

    def concat_spans(utf32: Column) -> Column:
        return array_join(
            transform(loss_spans, lambda span: extract_span(utf32, span)), ""
        )

    # UTF-32 is fixed-width, so spans can be located without scanning from the start of the text.
    return transform(array(encode(formatted, "UTF-32")), concat_spans)[0]


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute sizes and digests of their content for auditing.

    SHA-256 needs its input in order. The rows of a multi-part conversation are parsed before the
    shuffle, then streamed through one digest without all being held in memory.
    """
    formatted = col("formatted")
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    parsed = conversations.withColumns(
        {
            "turns": parse_turns(formatted),
            "loss": extract_loss_text(formatted, col("loss_spans")),
        }
    ).withColumns(
        {
            "n_turns": F.size("turns").cast("bigint"),
            "lines": array_join(lines, "").cast("binary"),
            "loss_chars": F.length("loss").cast("bigint"),
            "loss": col("loss").cast("binary"),
            "formatted_chars": F.length(formatted).cast("bigint"),
        }
    )
    single_part = parsed.where("n_parts = 1").select(
        "conv_id",
        "n_turns",
        sha2("lines", 256).alias("turns_sha256"),
        "loss_chars",
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
    multi_part = (
        parsed.where("n_parts > 1")
        .repartition("conv_id", "branch")
        .sortWithinPartitions("conv_id", "branch", "part")
        .select(
            "conv_id",
            "branch",
            "lines",
            "loss",
            "n_turns",
            "loss_chars",
            "formatted_chars",
        )
    )
    schema = ", ".join(f"{name} {sql_type}" for name, sql_type in single_part.dtypes)
    return single_part.union(map_batches(multi_part, _digest_parts, schema))


def _digest_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
    for (conv_id, _), parts in groupby(iter_rows(batches), itemgetter(0, 1)):
        turns_hash, loss_hash, totals = hashlib.sha256(), hashlib.sha256(), (0, 0, 0)
        for _, _, lines, loss_text, *sizes in parts:
            turns_hash.update(lines)
            loss_hash.update(loss_text)
            totals = [total + size for total, size in zip(totals, sizes)]
        n_turns, loss_chars, n_chars = totals
        row = (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            n_chars,
        )
        yield [[value] for value in row]


def _map_values(key: Column, mapping: dict[str, str]) -> Column:
    return coalesce(
        *(when(key == map_key, value) for map_key, value in mapping.items())
    )
