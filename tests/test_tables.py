"""Tests for table storage and scratch directories."""

import os
import subprocess
import sys
import textwrap
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from starloom.sources import filesystem
from starloom.sources.tables import (
    HistoryTable,
    MissingTableError,
    PartitionedTable,
    Table,
)
from tests.support.rows import row_multiset, create_df

COLUMNS = {"id": "bigint"}


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a [table] + more"), COLUMNS)


def ids(df):
    return sorted(row.id for row in df.collect())


def test_create_if_absent_is_idempotent(spark, table):
    with pytest.raises(MissingTableError):
        table.read()
    table.create_if_absent()
    assert (table.read().dtypes, ids(table.read())) == ([("id", "bigint")], [])
    table.append(spark.range(2))
    table.create_if_absent()
    assert ids(table.read()) == [0, 1]


def test_overwriting_table_from_itself_preserves_reader_snapshot(spark, table):
    table.append(spark.range(2))
    snapshot_df = table.read()
    table.replace(snapshot_df.select((col("id") + 5).alias("id")))
    table.append(spark.range(1))
    assert (ids(snapshot_df), ids(table.read())) == ([0, 1], [0, 5, 6])


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(spark.range(2))
    failing_df = spark.range(10, 50).where(
        "assert_true(id < 49, 'lost on purpose') IS NULL"
    )
    with pytest.raises(Exception, match="lost on purpose"):
        table.replace(failing_df)
    assert ids(table.read()) == [0, 1]


def test_labelled_write_is_idempotent(spark, table):
    table.append(spark.range(2), label="batch-1")
    assert (
        ids(table.append(spark.range(5), label="batch-1"))
        == ids(table.read())
        == [0, 1]
    )
    with pytest.raises(ValueError, match="label"):
        table.append(spark.range(1), label="../elsewhere")


def test_compaction_includes_origin_rows_and_deletes_no_files(spark, tmp_path):
    origin_path = str(tmp_path / "origin")
    table_path = str(tmp_path / "table")
    spark.range(2).write.parquet(origin_path)
    table = Table(spark, table_path, COLUMNS, origin=origin_path)
    appended_df = table.append(spark.range(2, 4))
    table.compact()
    assert (
        ids(Table(spark, table_path, COLUMNS).read())
        == ids(table.read())
        == [0, 1, 2, 3]
    )
    assert table.superseded() == [table.loads()[0].path]
    assert (ids(spark.read.parquet(origin_path)), ids(appended_df)) == ([0, 1], [2, 3])


def test_table_without_declared_columns_supports_schema_evolution(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(spark.range(1))
    table.append(spark.range(1, 2).withColumn("club", lit("north")))
    assert row_multiset(table.read()) == row_multiset([(0, None), (1, "north")])


def test_replace_partitions_overwrites_only_matching_partitions(spark, tmp_path):
    columns = {"file": "string", "id": "bigint"}
    table = PartitionedTable(spark, str(tmp_path), columns, partition_by="file")
    table.replace_partitions(
        create_df(spark, columns, [("007", 1), ("a=b/[c]", 2), ("a=b/[c]", 3)])
    )
    table.replace_partitions(create_df(spark, columns, [("a=b/[c]", 4)]))
    assert row_multiset(table.read()) == row_multiset([("007", 1), ("a=b/[c]", 4)])


def test_overwritten_partition_supersedes_origin_rows(spark, tmp_path):
    columns = {"part": "bigint", "id": "bigint"}
    origin_path = str(tmp_path / "origin")
    create_df(spark, columns, [(1, 1), (2, 2)]).write.parquet(origin_path)
    table = PartitionedTable(
        spark, str(tmp_path / "table"), columns, "part", origin_path
    )
    table.replace_partitions(create_df(spark, columns, [(2, 3)]))
    assert row_multiset(table.read()) == row_multiset([(1, 1), (2, 3)])


def test_history_table_advance_preserves_closed_versions(spark, tmp_path):
    columns = {"id": "bigint", "is_current": "boolean"}
    table = HistoryTable(spark, str(tmp_path), columns)
    table.replace(create_df(spark, columns, [(1, False), (2, True)]))
    table.advance(create_df(spark, columns, [(2, False), (3, True)]))
    assert ids(table.advance(create_df(spark, columns, [(3, False), (4, True)]))) == [
        3,
        4,
    ]
    assert row_multiset(table.read()) == row_multiset(
        [(1, False), (2, False), (3, False), (4, True)]
    )


def test_scratch_uses_shared_root_and_removes_only_its_own_directory(spark):
    checkpoint_dir = Path(spark.conf.get(filesystem.CHECKPOINT_SETTING))
    materialized_df = filesystem.materialize(spark.range(1))
    initial_paths = set(checkpoint_dir.iterdir())
    with filesystem.scratch(spark) as materialize_temp:
        assert ids(materialize_temp(spark.range(2))) == [0, 1]
        assert len(set(checkpoint_dir.iterdir()) - initial_paths) == 1
    assert set(checkpoint_dir.iterdir()) == initial_paths
    assert ids(materialized_df) == [0]


def test_new_work_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=filesystem.CHECKPOINT_SETTING):
        filesystem.new_work_path(SimpleNamespace(conf={}, sparkContext=context))


def test_local_mode_falls_back_to_temp_dir_removed_on_exit(tmp_path):
    script = """
        import os
        from types import SimpleNamespace
        from starloom.sources.filesystem import new_work_path

        context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
        for _ in range(2):
            path = new_work_path(SimpleNamespace(conf={}, sparkContext=context))
            os.mkdir(path.removeprefix("file:"))
            print(path.removeprefix("file:"))
    """
    environment = {
        **os.environ,
        "TMPDIR": str(tmp_path),
        "PYTHONPATH": os.pathsep.join(sys.path),
    }
    command = [sys.executable, "-c", textwrap.dedent(script)]
    stdout = subprocess.check_output(command, env=environment, text=True, timeout=120)
    first_path, second_path = map(Path, stdout.splitlines())
    assert first_path != second_path and first_path.parent == second_path.parent
    assert first_path.parent.parent == tmp_path and not first_path.parent.exists()
