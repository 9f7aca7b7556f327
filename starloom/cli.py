"""Run the jobs of the sports warehouse on a lake.

The exit status is 0 on success, 1 if a check failed and 3 if there was nothing to load.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starloom import jobs
from starloom.functions.times import utc_now
from starloom.learning.medals import predict_medals
from starloom.learning.weights import impute_weights
from starloom.model import Store
from starloom.operators.star import Star
from starloom.plans import consolidation, maintenance, publish
from starloom.plans.audit import IntegrityError, audit_star
from starloom.plans.inbox_load import load_inbox
from starloom.plans.intake import FactMode, LoadOptions, NothingToLoadError
from starloom.quality import inspections
from starloom.reports import careers, identities, medals, physique
from starloom.session import build_session
from starloom.sources.filesystem import scratch
from starloom.sources.lake import Lake
from starloom.sources.ledger import build_load_queue
from starloom.sports import (
    ATHLETES,
    DIM_ATHLETE,
    DIM_GAMES,
    FACT_RESULTS,
    FEEDS,
    WIDE_RESULT_COLUMNS,
)
from starloom.streaming.runner import await_all
from starloom.streaming.triggers import watch_raw_folder

log = logging.getLogger(__name__)

EXIT_CHECK_FAILED = 1
EXIT_NOTHING_TO_LOAD = 3

LOAD_JOBS = {
    "all": jobs.load_warehouse,
    "athletes": jobs.load_athletes,
    "games": jobs.load_games,
    "results": jobs.load_results,
}
INSPECTIONS: Mapping[str, Callable[[Lake], DataFrame]] = {
    "column_profile": inspections.column_profile,
    "bad_fields": inspections.bad_fields,
    "resent_files": inspections.resent_files,
    "athlete_changes": inspections.athlete_changes,
    "lost_results": inspections.lost_results,
    "games_spellings": inspections.games_spellings,
}
REPORTS: Mapping[str, Callable[[Star], DataFrame]] = {
    "medal_rollup": medals.rollup,
    "medals_by_host": medals.by_host,
    "medal_rate_by_age": medals.rate_by_age,
    "top_medalists": medals.top_medalists,
    "podiums": medals.podiums,
    "careers": careers.career_summaries,
    "participation": careers.participation,
    "physique": physique.by_sport,
    "physique_percentiles": physique.percentiles,
    "monthly_roster": lambda star: physique.monthly_roster(
        star.dimensions[DIM_ATHLETE]
    ),
}
IDENTITY_REPORTS: Mapping[str, Callable[[DataFrame, Store], DataFrame]] = {
    "identity_clusters": identities.clusters,
    "master_records": identities.master_records,
}
CLEANUPS: Mapping[str, Callable[[Lake], object]] = {
    "lost_edits": lambda lake: maintenance.apply_type1_updates(
        lake, DIM_ATHLETE, lake.snapshot(ATHLETES).read()
    ),
    "idle_versions": lambda lake: consolidation.remove_redundant_versions(
        lake, FACT_RESULTS, DIM_ATHLETE
    ),
    "twin_games": lambda lake: consolidation.merge_misspelt_members(
        lake, FACT_RESULTS, DIM_GAMES
    ),
    "reloaded_facts": lambda lake: consolidation.drop_reloaded_facts(
        lake, FACT_RESULTS
    ),
    "expired_keys": lambda lake: maintenance.rebind_facts(
        lake, FACT_RESULTS, DIM_ATHLETE
    ),
}


def load(lake: Lake, arguments: argparse.Namespace) -> None:
    """Load the newest waiting file of each feed, or with --backlog all of them."""
    options = LoadOptions(
        run_time=arguments.run_time,
        backlog=arguments.backlog,
        allow_stale=arguments.allow_stale,
        strict=arguments.strict,
        fact_mode=FactMode(arguments.facts),
    )
    LOAD_JOBS[arguments.feed](lake.spark, lake.base_path, options)


def watch(lake: Lake, arguments: argparse.Namespace) -> None:
    """Start each feed's job when one of its files lands."""
    options = LoadOptions(fact_mode=FactMode(arguments.facts))
    await_all(*watch_raw_folder(lake, FACT_RESULTS, options, arguments.every))


def inbox(lake: Lake, arguments: argparse.Namespace) -> None:
    """Load the small files that wait under uploads/inbox/, and archive them."""
    load_inbox(lake, FACT_RESULTS)


def rebuild(lake: Lake, arguments: argparse.Namespace) -> None:
    """Build the star in a lake without gold tables from every file in its raw folder."""
    jobs.rebuild_warehouse(lake.spark, lake.base_path)


def queue(lake: Lake, arguments: argparse.Namespace) -> None:
    """Show the files that are waiting, in load order."""
    files = build_load_queue(lake.listing(), lake.ledger().read(missing_ok=True), FEEDS)
    files.orderBy("feed", "queue_position").show(arguments.rows, truncate=False)


def inspect(lake: Lake, arguments: argparse.Namespace) -> None:
    """Store a report on the delivered files under checks/ and show its first rows."""
    findings = INSPECTIONS[arguments.name](lake)
    lake.table("checks", arguments.name).replace(findings).show(
        arguments.rows, truncate=False
    )


def check(lake: Lake, arguments: argparse.Namespace) -> None:
    """Check the stored star, and keep the offending keys under checks/."""
    for audit in audit_star(lake, FACT_RESULTS):
        audit.require_passed()


def repair(lake: Lake, arguments: argparse.Namespace) -> None:
    """Leave every athlete with abutting versions and one current row."""
    maintenance.repair_history(lake, DIM_ATHLETE)


def clean(lake: Lake, arguments: argparse.Namespace) -> None:
    """Rid the stored star of one kind of flaw that loads leave behind."""
    CLEANUPS[arguments.flaw](lake)


def rekey(lake: Lake, arguments: argparse.Namespace) -> None:
    """Copy the star to another lake under reproducible surrogate keys."""
    maintenance.rekey_star(lake, Lake(lake.spark, arguments.target), FACT_RESULTS)


def rollback(lake: Lake, arguments: argparse.Namespace) -> None:
    """Undo the loads after a point in time, and let their files wait again."""
    maintenance.roll_back(lake, FACT_RESULTS, arguments.restore_point)


def compact(lake: Lake, arguments: argparse.Namespace) -> None:
    """Merge the small writes of each table, and print the folders that are no longer read."""
    for folder in maintenance.compact_lake(lake, FACT_RESULTS):
        print(folder)


def views(lake: Lake, arguments: argparse.Namespace) -> None:
    """Publish the gold tables as views in your metastore, which every later load keeps current."""
    publish.publish_gold_tables(lake, FACT_RESULTS, arguments.database)


def export(lake: Lake, arguments: argparse.Namespace) -> None:
    """Publish the star under marts/ as one wide table with a folder per year."""
    publish.export_wide_table(
        lake, FACT_RESULTS, WIDE_RESULT_COLUMNS, "year", arguments.view
    )


def report(lake: Lake, arguments: argparse.Namespace) -> None:
    """Store a report under marts/ and show its first rows."""
    star = lake.star(FACT_RESULTS)
    with scratch(lake.spark) as store:
        if arguments.name in IDENTITY_REPORTS:
            rows = IDENTITY_REPORTS[arguments.name](star.dimensions[DIM_ATHLETE], store)
        else:
            rows = REPORTS[arguments.name](star)
        lake.table("marts", arguments.name).replace(rows).show(
            arguments.rows, truncate=False
        )


def train(lake: Lake, arguments: argparse.Namespace) -> None:
    """Train a model on the star, and store its predictions under marts/."""
    if arguments.model == "medal":
        training = predict_medals(lake, lake.star(FACT_RESULTS), arguments.score_from)
    else:
        training = impute_weights(lake, lake.gold(DIM_ATHLETE).read())
    lake.table("marts", f"{arguments.model}_predictions").replace(training.predictions)


def sql(lake: Lake, arguments: argparse.Namespace) -> None:
    """Run Spark SQL over dim_athlete, dim_games and fact_results."""
    publish.query_gold(lake, FACT_RESULTS, arguments.statement).show(
        arguments.rows, truncate=False
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable[[Lake, argparse.Namespace], None],
    ) -> argparse.ArgumentParser:
        summary = command.__doc__
        subparser = subparsers.add_parser(
            command.__name__, help=summary, description=summary
        )
        subparser.add_argument(
            "lake", help="base path of the lake, on any file system of Spark's"
        )
        subparser.set_defaults(command=command)
        return subparser

    loading = add(load)
    loading.add_argument("--feed", choices=LOAD_JOBS, default="all")
    loading.add_argument(
        "--run-time", type=datetime.fromisoformat, help="default: now, in UTC"
    )
    loading.add_argument(
        "--backlog", action="store_true", help="take all files, oldest first"
    )
    loading.add_argument(
        "--allow-stale", action="store_true", help="take outdated files too"
    )
    loading.add_argument("--strict", action="store_true", help="fail if a check fails")
    watching = add(watch)
    watching.add_argument(
        "--every", help="such as '1 minute'; default: look once and end"
    )
    for feeding in (loading, watching):
        modes = [mode.value for mode in FactMode]
        feeding.add_argument("--facts", choices=modes, default=FactMode.REBUILD.value)

    add(rollback).add_argument(
        "restore_point", type=datetime.fromisoformat, help="in UTC"
    )
    add(clean).add_argument("flaw", choices=CLEANUPS)
    add(rekey).add_argument("target", help="base path of the new lake")
    for command in (inbox, rebuild, check, repair, compact):
        add(command)

    add(views).add_argument("database", help="where the views are to appear")
    add(export).add_argument(
        "--view", help="a view in your metastore to point at the export"
    )
    training = add(train)
    training.add_argument("model", choices=["medal", "weight"])
    training.add_argument(
        "--score-from", type=int, default=utc_now().year, metavar="YEAR"
    )
    inspecting = add(inspect)
    reporting = add(report)
    querying = add(sql)
    inspecting.add_argument("name", choices=INSPECTIONS)
    reporting.add_argument("name", choices=[*REPORTS, *IDENTITY_REPORTS])
    querying.add_argument("statement")
    for showing in (inspecting, reporting, querying, add(queue)):
        showing.add_argument(
            "--rows", type=int, default=50, help="how many rows to show"
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    spark = spark or build_session(f"starloom-{arguments.command.__name__}")
    try:
        arguments.command(Lake(spark, arguments.lake), arguments)
    except IntegrityError as error:
        log.error("%s", error)
        return EXIT_CHECK_FAILED
    except NothingToLoadError as error:
        log.error("%s", error)
        return EXIT_NOTHING_TO_LOAD
    return 0
