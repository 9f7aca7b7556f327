"""Data quality reports on the raw folder of a sports lake. These reports do not ingest data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.operators.changes import classify_changes
from starloom.operators.conform import conform, union_all
from starloom.operators.history import snapshot
from starloom.quality import fields, files, lookups
from starloom.sources.lake import Lake
from starloom.sources.ledger import is_latest_pending
from starloom.sports import (
    ATHLETES,
    DIM_ATHLETE,
    DIM_GAMES,
    FACT_RESULTS,
    FEEDS,
    RESULTS,
)


def column_profile(lake: Lake) -> DataFrame:
    """Profile the completeness, cardinality and range of every column in every file."""
    return union_all(fields.profile_columns(lake.raw(feed), feed) for feed in FEEDS)


def bad_fields(lake: Lake) -> DataFrame:
    """Summarize the missing keys and unparseable numbers in every file."""
    return union_all(
        fields.summarize_problems(fields.find_invalid_lines(lake.raw(feed), feed), feed)
        for feed in FEEDS
    )


def resent_files(lake: Lake) -> DataFrame:
    """List every file with the earlier file it duplicates under another name, if any."""
    fingerprints = lake.table("checks", "file_fingerprints")
    return files.find_redeliveries(
        {feed: lake.raw(feed) for feed in FEEDS}, fingerprints.replace
    )


def athlete_changes(lake: Lake) -> DataFrame:
    """Preview the change that the next athlete load would apply to each athlete."""
    ledger_df = lake.ledger().read(missing_ok=True)
    is_next_file = is_latest_pending(lake.listing(ATHLETES), ledger_df, ATHLETES)
    snapshot_df = snapshot(
        conform(lake.raw(ATHLETES).where(is_next_file), ATHLETES), DIM_ATHLETE
    )
    return classify_changes(
        lake.gold(DIM_ATHLETE).read(missing_ok=True), snapshot_df, DIM_ATHLETE
    )


def lost_results(lake: Lake) -> DataFrame:
    """Count successful dimension lookups and failures by reason for each results file."""
    results_df = conform(lake.raw(RESULTS), RESULTS)
    return lookups.reconcile_files(
        results_df, FACT_RESULTS, lake.dimensions(FACT_RESULTS)
    )


def games_spellings(lake: Lake) -> DataFrame:
    """List unmatched games in the results feed with likely matches from the games dimension."""
    results_df = conform(lake.raw(RESULTS), RESULTS)
    return lookups.suggest_members(results_df, lake.gold(DIM_GAMES).read(), DIM_GAMES)
