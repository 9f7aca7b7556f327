"""Undo logs for rolling back a fact table: its replaced facts and its rebuild timestamps.

Both logs are written before the table changes. An entry left by an interrupted write is harmless.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starloom.functions.times import moment
from starloom.model import Columns, Fact
from starloom.operators.conform import expand_copies
from starloom.operators.joins import find_new_rows
from starloom.session import create_local_df
from starloom.sources.lake import Lake
from starloom.sources.tables import Table

_REBUILD_COLUMNS: Columns = {"replaced_at": "timestamp_ntz", "last_load": "bigint"}


def note_replaced(lake: Lake, spec: Fact, facts: DataFrame) -> None:
    """Log distinct facts before they are replaced, with their ``copies`` and ``replaced_at``."""
    _replaced_facts_table(lake, spec).append(facts)


def record_rebuild(lake: Lake, spec: Fact, load_time: datetime) -> None:
    """Log the load number that a rebuild is about to supersede, without copying any facts."""
    table = lake.gold(spec)
    if table.exists():
        last_load = max((load.number for load in table.loads()), default=0)
        entry = {"replaced_at": load_time, "last_load": last_load}
        _rebuilds_table(lake, spec).append(
            create_local_df(lake.spark, _REBUILD_COLUMNS, [entry])
        )


def restore_facts(lake: Lake, spec: Fact, restore_point: datetime) -> DataFrame:
    """Roll the table back to ``restore_point`` and return the restored facts.

    Fails without making changes if a rebuild must be undone and the folders it replaced are gone.
    """
    table = lake.gold(spec)
    restore_ts = moment(restore_point)
    replaced_log = _replaced_facts_table(lake, spec)
    rebuild_log = _rebuilds_table(lake, spec)
    should_undo = col("replaced_at") > restore_ts
    was_loaded = col("load_ts") <= restore_ts
    last_load = None
    if rebuild_log.exists():
        last_load = (
            rebuild_log.read().where(should_undo).agg(F.min("last_load")).first()[0]
        )
    facts = (table.read() if last_load is None else table.read_after(last_load)).where(
        was_loaded
    )
    if replaced_log.exists():
        replaced_facts = replaced_log.read().where(was_loaded & should_undo)
        replaced_facts = replaced_facts.groupBy(*spec.columns).agg(
            F.max("copies").alias("copies")
        )
        facts = facts.union(
            expand_copies(find_new_rows(replaced_facts, facts, spec.surrogate_keys))
        )
    restored = table.replace(facts)
    for undo_log in filter(Table.exists, (rebuild_log, replaced_log)):
        undo_log.replace(undo_log.read().where(~should_undo))
    return restored


def _replaced_facts_table(lake: Lake, spec: Fact) -> Table:
    columns = {**spec.columns, "copies": "bigint", "replaced_at": "timestamp_ntz"}
    return lake.table("control", f"{spec.name}_replaced", columns)


def _rebuilds_table(lake: Lake, spec: Fact) -> Table:
    return lake.table("control", f"{spec.name}_rebuilds", _REBUILD_COLUMNS)
