"""Dimension queries: history backfills, change previews, updates and point-in-time reads."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.functions.times import whole_seconds
from starloom.model import Feed, HistoryDimension
from starloom.operators import as_of, changes, history, members, repair
from starloom.plans import maintenance, replay
from starloom.queries import RUN_TIME
from starloom.sources.extract import Extract
from starloom.sports import ATHLETES, DIM_ATHLETE, DIM_GAMES, GAMES, RESULTS

SNAPSHOT_TIMES = (datetime(2012, 7, 1), datetime(2019, 1, 1), datetime(2025, 12, 31))

EVENTS = Feed(
    name="events",
    columns={
        "user_id": "bigint",
        "event_id": "bigint",
        "event_type": "string",
        "value": "double",
    },
    keys=("user_id",),
)
EVENT_COLUMNS = {**EVENTS.columns, "ts": "timestamp_ntz"}
DIM_USER_ACTIVITY = HistoryDimension(
    name="dim_user_activity",
    surrogate_key="activity_sk",
    feed=EVENTS,
    tracked=("event_type",),
    precedence=("event_id", "event_type", "value"),
)


def athlete_change_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the next load, classifying athletes as new, changed, edited, unchanged or absent."""
    extract = Extract(spark, folder)
    source_df = history.snapshot(extract.newest_waiting(ATHLETES), DIM_ATHLETE)
    return changes.classify_changes(extract.gold(DIM_ATHLETE), source_df, DIM_ATHLETE)


def athlete_history_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the athlete history from all batches at once, equivalent to sequential loads."""
    extract = Extract(spark, folder)
    batch_time = whole_seconds(col("landed_at"))
    athletes_df = extract.typed(ATHLETES)
    return replay.backfill_history(
        extract.new_lake(), DIM_ATHLETE, athletes_df, batch_time
    )


def athlete_late_batch_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Restate the athlete history by file modification time, flagging late-arriving data."""
    extract = Extract(spark, folder)
    df = extract.typed(ATHLETES)
    return replay.restate_by_modified_time(extract.new_lake(), DIM_ATHLETE, df).drop(
        "athlete_sk"
    )


def athlete_as_of_snapshot(
    spark: SparkSession, folder: str, times: Sequence[datetime] = SNAPSHOT_TIMES
) -> DataFrame:
    """Return a point-in-time snapshot of the athletes for each of ``times``."""
    dimension = Extract(spark, folder).gold(DIM_ATHLETE)
    tie_break = ["athlete_sk", "weight", "height", "full_name"]
    output_columns = ["athlete_sk", "full_name", "height", "weight", "effective_from"]
    snapshots = as_of.snapshots_at(dimension, DIM_ATHLETE, times, tie_break)
    return snapshots.select("as_of", "athlete_id", *output_columns, "valid_rows")


def athlete_version_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored history as a change log with old and new height and weight."""
    return changes.build_change_log(
        Extract(spark, folder).gold(DIM_ATHLETE), DIM_ATHLETE
    )


def athlete_dimension_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Repair duplicates, gaps and overlaps left in the history by interrupted or repeated loads."""
    lake = Extract(spark, folder).new_lake(DIM_ATHLETE)
    return maintenance.repair_history(lake, DIM_ATHLETE).drop(*DIM_ATHLETE.untracked)


def athlete_lost_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Find edits to name, sex or birth year that loads ignore because they create no version."""
    extract = Extract(spark, folder)
    return changes.lost_edits(
        extract.gold(DIM_ATHLETE), _latest_athletes(extract), DIM_ATHLETE
    )


def user_activity_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build an SCD Type 2 history of each user's event type from per-row timestamps."""
    extract = Extract(spark, folder)
    spec = DIM_USER_ACTIVITY
    events = extract.table("events", EVENT_COLUMNS)
    history_df = replay.backfill_history(extract.new_lake(), spec, events, col("ts"))
    return history_df.drop(spec.surrogate_key, "event_id")


def current_athletes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current version of every athlete."""
    return history.current_rows(Extract(spark, folder).gold(DIM_ATHLETE))


def outdated_athletes(spark: SparkSession, folder: str) -> DataFrame:
    """Find athletes whose latest source height or weight differs from the stored value."""
    extract = Extract(spark, folder)
    dimension = extract.gold(DIM_ATHLETE)
    source_df = _latest_athletes(extract)
    classified_df = changes.classify_changes(dimension, source_df, DIM_ATHLETE)
    return classified_df.where(col("change_kind") == "tracked").drop("change_kind")


def delivered_versions(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the latest athlete snapshot as open versions effective from ``run_time``."""
    return _latest_versions(Extract(spark, folder), run_time).select(
        *DIM_ATHLETE.columns
    )


def versions_to_close(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the versions that loading the latest athlete snapshot would expire."""
    extract = Extract(spark, folder)
    current = history.current_rows(extract.gold(DIM_ATHLETE))
    expired = history.expire_changed(
        current, _latest_versions(extract, run_time), DIM_ATHLETE
    )
    return expired.where(~col("is_current"))


def versions_to_open(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the versions that loading the latest athlete snapshot would insert."""
    extract = Extract(spark, folder)
    current = history.current_rows(extract.gold(DIM_ATHLETE))
    return history.filter_new_versions(
        current, _latest_versions(extract, run_time), DIM_ATHLETE
    )


def caught_up_athletes(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the full athlete dimension after applying the latest snapshot as one batch."""
    extract = Extract(spark, folder)
    dimension = extract.gold(DIM_ATHLETE)
    return history.apply_batch(
        dimension, _latest_athletes(extract), DIM_ATHLETE, run_time
    )


def athlete_version_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Map each stored athlete key to a deterministic key derived from its id and start time."""
    return repair.build_rekey_map(Extract(spark, folder).gold(DIM_ATHLETE), DIM_ATHLETE)


def games_in_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return every games edition referenced by a result, with its deterministic key."""
    return members.build_members(_referenced_games(Extract(spark, folder)), DIM_GAMES)


def unknown_games(spark: SparkSession, folder: str) -> DataFrame:
    """Find editions referenced by results but missing from the games dimension."""
    extract = Extract(spark, folder)
    return members.find_new_members(
        extract.gold(DIM_GAMES), _referenced_games(extract), DIM_GAMES
    )


def completed_games(spark: SparkSession, folder: str) -> DataFrame:
    """Return the games dimension after adding any missing editions referenced by results."""
    extract = Extract(spark, folder)
    return members.add_members(
        extract.gold(DIM_GAMES), _referenced_games(extract), DIM_GAMES
    )


def _latest_athletes(extract: Extract) -> DataFrame:
    return history.latest_snapshot(extract.typed(ATHLETES), DIM_ATHLETE)


def _latest_versions(extract: Extract, run_time: datetime) -> DataFrame:
    return history.build_initial_versions(
        _latest_athletes(extract), DIM_ATHLETE, run_time
    )


def _referenced_games(extract: Extract) -> DataFrame:
    return extract.typed(RESULTS).select(*GAMES.columns)
