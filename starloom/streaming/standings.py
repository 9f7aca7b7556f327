"""Streaming job that maintains live medal standings, with corrections overriding earlier results.

A correction must retract the medal it overrides, which a streaming aggregation cannot do. Each
micro-batch therefore appends its new and updated results to a change log, then applies the net
deltas to the small standings table. The change log is partitioned by year, and each micro-batch
reads only the partitions for the years it contains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from starloom.model import Columns
from starloom.operators.conform import conform, group_by_hashed, drop_null_keys
from starloom.operators.joins import narrow_to
from starloom.sources.lake import Lake
from starloom.sources.tables import Table
from starloom.sports import FACT_RESULTS, GAMES, MEDALS, RESULTS
from starloom.streaming.runner import Source, start_feed_stream

_RESULT_KEYS = FACT_RESULTS.natural_grain
_GROUP_KEYS = [*GAMES.keys, "sport"]
_COUNT_COLUMNS = ["results", *(medal.lower() for medal in MEDALS)]

CHANGE_LOG_COLUMNS: Columns = {
    **RESULTS.columns,
    "landed_at": "timestamp_ntz",
    "is_first": "boolean",
    "replaced_medal": "string",
}
STANDING_COLUMNS: Columns = {
    **GAMES.columns,
    "sport": "string",
    **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
    "updated_at": "timestamp_ntz",
}


def standings_table(lake: Lake) -> Table:
    return lake.table("marts", "medal_standings", STANDING_COLUMNS)


def stream_standings(
    lake: Lake, source: Source, every: str | None = None
) -> StreamingQuery:
    """Maintain ``standings_table`` from a stream of raw results, which may arrive out of order."""
    change_log = lake.table(
        "control", "medal_moves", CHANGE_LOG_COLUMNS, partition_by="year"
    )
    standings = standings_table(lake)
    standings.create_if_absent()

    def process_batch(batch_df: DataFrame, label: str) -> None:
        incoming_df = drop_null_keys(
            conform(batch_df, RESULTS, keep=["landed_at"]), RESULTS.keys
        )
        changes_df = change_log.append(
            _find_changes(incoming_df, change_log.read_for(incoming_df)), label
        )
        standings.replace(_apply_changes(standings.read(), changes_df), label)

    return start_feed_stream(
        lake, "medal_standings", RESULTS, source, process_batch, every
    )


def _find_changes(incoming_df: DataFrame, change_log_df: DataFrame) -> DataFrame:
    """Return the incoming results that are new or supersede their latest change log entry."""
    version = struct("landed_at", "medal")
    old_df = narrow_to(change_log_df, incoming_df, _RESULT_KEYS).select(
        *_RESULT_KEYS, version.alias("old")
    )
    old, new = col("old"), col("new")
    new_df = incoming_df.select(*_RESULT_KEYS, version.alias("new"))
    return (
        group_by_hashed(
            new_df.unionByName(old_df, allowMissingColumns=True), _RESULT_KEYS
        )
        .agg(F.max(old).alias("old"), F.max(new).alias("new"))
        .where(old.isNull() | (new > old))
        .withColumns({"is_first": old.isNull(), "replaced_medal": old["medal"]})
        .select(*_RESULT_KEYS, "new.*", "is_first", "replaced_medal")
    )


def _apply_changes(standings_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    def compute_medal_delta(medal: str) -> Column:
        awarded = col("medal").eqNullSafe(medal).cast("bigint")
        retracted = col("replaced_medal").eqNullSafe(medal).cast("bigint")
        return (awarded - retracted).alias(medal.lower())

    deltas_df = changes_df.select(
        *_GROUP_KEYS,
        col("is_first").cast("bigint").alias("results"),
        *map(compute_medal_delta, MEDALS),
        col("landed_at").alias("updated_at"),
    )
    sums = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    updated_at = F.max("updated_at").alias("updated_at")
    return (
        standings_df.unionByName(deltas_df).groupBy(*_GROUP_KEYS).agg(*sums, updated_at)
    )
