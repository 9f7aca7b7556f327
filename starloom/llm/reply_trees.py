"""Select the top-scoring root-to-leaf paths of reply trees using iterative self-joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    nullif,
    row_number,
    sequence,
    struct,
    substring,
    try_divide,
    zeroifnull,
)

from starloom.functions.columns import all_not_null, finite_or_null
from starloom.model import Store
from starloom.operators.conform import count_copies
from starloom.operators.joins import lookup
from starloom.operators.timeline import Timeline
from starloom.sources.filesystem import materialize, scratch

_MESSAGE_KEYS = ["conv_id", "message_id"]
_TOTAL_COLUMNS = ("depth", "score_sum", "scored")
_NUMBERING_BATCH_SIZE = 10_000
# Split points for very long conversations are sent to every task, so their text is truncated.
_CUT_POINT_CHARACTERS = 256


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert ``conv_id``, ``turn``, ``role`` and ``text`` rows to unscored single-branch trees.

    Every row becomes a message, including duplicates. Null turns sort last, and ties are broken by
    role and text. Duplicates are aggregated before numbering, and very long conversations are
    numbered in slices.
    """
    turns = turns.where(isnotnull("conv_id"))
    text = col("text").cast("string")
    truncated_turns = turns.select(
        "conv_id", _sortable_turn(substring(text, 1, _CUT_POINT_CHARACTERS))
    )
    timeline = Timeline.of(truncated_turns, ["conv_id"], ["said"])
    distinct_turns = count_copies(
        timeline.gather(turns.select("conv_id", _sortable_turn(text)))
    )
    first_id = zeroifnull("earlier") + 1
    last_id = zeroifnull("earlier") + col("copies")
    block_end = least(col("block") + _NUMBERING_BATCH_SIZE - 1, last_id)
    return (
        timeline.before(distinct_turns, F.sum, earlier=col("copies"))
        .withColumn(
            "block", explode(sequence(first_id, last_id, lit(_NUMBERING_BATCH_SIZE)))
        )
        .withColumn("message_id", explode(sequence("block", block_end)))
        .select(
            *_MESSAGE_KEYS,
            nullif(col("message_id") - 1, lit(0)).alias("parent_id"),
            "said.role",
            "said.text",
            lit(None).cast("double").alias("score"),
        )
    )


def select_top_branches(
    messages: DataFrame, top_k: int | None = 1, *, store: Store = materialize
) -> DataFrame:
    """Return the turns of each tree's ``top_k`` best root-to-leaf paths, or of all paths if None.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.
    The output has ``conv_id``, ``branch`` (the path's rank), ``branch_score``, ``turn`` (1-based),
    ``role``, ``text`` and ``n_turns`` (the path's length).

    Paths are ranked by the mean of their finite scores, and rank last if they have none. Ties go to
    the longer path, then the smaller leaf id. A message whose parent is null or missing is a root.
    Messages in or below a cycle have no root and are dropped, as are those with a null id. Messages
    are deduplicated by keeping the row with the greatest (score, parent, role, text).

    Each self-join doubles the ancestor distance (pointer jumping), and only the selected paths are
    expanded into turns. The joins shuffle only ids and totals, and their number is logarithmic in
    the maximum depth.
    """
    score = finite_or_null(col("score").cast("double")).alias("score")
    max_row = F.max(struct(score, "parent_id", "role", "text")).alias("row")
    deduplicated = (
        messages.where(all_not_null(_MESSAGE_KEYS)).groupBy(*_MESSAGE_KEYS).agg(max_row)
    )
    with scratch(messages.sparkSession) as temp_store:
        messages = temp_store(deduplicated.select(*_MESSAGE_KEYS, "row.*"))
        *jump_tables, paths = _build_ancestor_jumps(messages, temp_store)
        path_nodes = _rank_leaves(messages, paths, top_k)
        for level, jump_table in reversed(list(enumerate(jump_tables))):
            path_nodes = _with_ancestors(path_nodes, jump_table, 1 << level)
        turns = lookup(
            temp_store(path_nodes),
            messages.select(*_MESSAGE_KEYS, "role", "text"),
            _MESSAGE_KEYS,
        )
        columns = (
            "conv_id",
            "branch",
            "branch_score",
            "turn",
            "role",
            "text",
            "n_turns",
        )
        return store(turns.select(*columns))


def _sortable_turn(text: Column) -> Column:
    """Build the ``said`` struct, which sorts by turn number, role and text, with nulls last."""
    fields = []
    for name, value in {"turn": col("turn"), "role": col("role"), "text": text}.items():
        fields += [isnull(value).alias(f"no_{name}"), value.alias(name)]
    return struct(*fields).alias("said")


def _build_ancestor_jumps(messages: DataFrame, store: Store) -> list[DataFrame]:
    """Build jump tables for distances 1, 2, 4 and so on.

    Each table holds every message's ``ancestor`` at that distance and the path totals up to, but
    excluding, that ancestor.
    """
    base_level = messages.select(
        *_MESSAGE_KEYS,
        col("parent_id").alias("ancestor"),
        lit(1).cast("bigint").alias("depth"),
        coalesce("score", lit(0.0)).alias("score_sum"),
        isnotnull("score").cast("bigint").alias("scored"),
    )
    levels, previous_count = [base_level], None
    while True:
        level = levels[-1]
        unresolved = level.where(isnotnull("ancestor"))
        # If no message reaches a root in an iteration, the remaining ones are in or below cycles.
        if (unresolved_count := unresolved.count()) in (0, previous_count):
            return levels
        ancestors = level.select(
            "conv_id", col("message_id").alias("ancestor"), struct("*").alias("above")
        )
        extended_paths = lookup(
            unresolved, ancestors, ["conv_id", "ancestor"], "left"
        ).select(
            *_MESSAGE_KEYS,
            "above.ancestor",
            *(
                (col(name) + zeroifnull(f"above.{name}")).alias(name)
                for name in _TOTAL_COLUMNS
            ),
        )
        levels.append(store(extended_paths.union(level.where(isnull("ancestor")))))
        previous_count = unresolved_count


def _rank_leaves(messages: DataFrame, paths: DataFrame, top_k: int | None) -> DataFrame:
    parent_keys = messages.select(
        "conv_id", col("parent_id").alias("message_id")
    ).distinct()
    score = col("branch_score")
    depth = col("depth")
    leaves = (
        paths.where(isnull("ancestor"))
        .join(parent_keys, _MESSAGE_KEYS, "left_anti")
        .withColumn("branch_score", try_divide("score_sum", "scored"))
        .withColumn("place", struct(isnull(score), -score, -depth, "message_id"))
    )
    if top_k is None:
        ranked = Timeline.of(leaves, ["conv_id"], ["place"]).before(
            leaves, F.sum, ahead=lit(1)
        )
        ranked = ranked.withColumn("branch", (zeroifnull("ahead") + 1).cast("int"))
    else:
        # Spark applies this limit in each task before the shuffle, so trees with many leaves stay cheap.
        rank = row_number().over(Window.partitionBy("conv_id").orderBy("place"))
        ranked = leaves.withColumn("branch", rank).where(col("branch") <= top_k)
    return ranked.select(
        *_MESSAGE_KEYS, "branch", score, depth.alias("n_turns"), depth.alias("turn")
    )


def _with_ancestors(
    path_nodes: DataFrame, jump_table: DataFrame, distance: int
) -> DataFrame:
    """Return the path nodes plus each node's ancestor ``distance`` levels up, if it has one."""
    node = struct("message_id", "turn")
    ancestor = node.withField("message_id", col("ancestor"))
    ancestor = ancestor.withField("turn", col("turn") - distance)
    return (
        path_nodes.join(
            jump_table.select(*_MESSAGE_KEYS, "ancestor").dropna(),
            _MESSAGE_KEYS,
            "left",
        )
        .select(
            "conv_id",
            "branch",
            "branch_score",
            "n_turns",
            inline(array(node, ancestor)),
        )
        .where(col("turn") > 0)
    )
