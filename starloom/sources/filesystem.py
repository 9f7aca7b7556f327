"""Path and scratch space utilities for any file system that Spark can read."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cache, partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, replace, url_decode

from starloom.model import Store

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_PATHS_PER_TASK = 4_000

_owned_folders: set[str] = set()


def literal(path: str) -> str:
    """Escape wildcard characters in ``path`` for readers that accept glob patterns."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as it appears in Spark's listings."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file. Fails if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder within one file system. Fails if ``target`` already exists."""
    (fs, source_path), (_, target_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under ``folder`` that match the glob ``pattern``."""
    fs, glob_path = _resolve_hadoop_path(spark, f"{literal(folder)}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(glob_path) or ()]


def input_files(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return a DataFrame with the ``path`` of each input file of ``rows``, and the file count.

    The paths stay in the JVM. ``DataFrame.inputFiles`` would make one Py4J call per path.
    """
    spark = rows.sparkSession
    array_seq = getattr(spark._jvm, "scala.collection.immutable.ArraySeq")
    jvm_paths = array_seq.unsafeWrapArray(rows._jdf.inputFiles())
    file_count = jvm_paths.length()
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    paths_rdd = spark._jsc.sc().parallelize(
        jvm_paths, file_count // _PATHS_PER_TASK + 1, encoder.clsTag()
    )
    encoded_paths_df = DataFrame(
        spark._jsparkSession.createDataset(paths_rdd, encoder).toDF(), spark
    )
    # The paths are percent-encoded. Escape plus signs so url_decode does not turn them into spaces.
    path = url_decode(replace("value", lit("+"), lit("%2B")))
    return encoded_paths_df.select(path.alias("path")), file_count


def make_owned_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that ``remove_owned_folder`` may later delete. Fails if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    _owned_folders.add(fs.makeQualified(hadoop_path).toString())


def remove_owned_folder(spark: SparkSession, path: str) -> bool:
    """Delete a folder only if this process created it, and return whether it was deleted."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    qualified_path = fs.makeQualified(hadoop_path).toString()
    if qualified_path not in _owned_folders:
        return False
    _owned_folders.remove(qualified_path)
    return fs.delete(hadoop_path, True)


def new_work_path(spark: SparkSession) -> str:
    """An unused path in the shared folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session that runs on one machine may fall back on a temporary folder, which lasts as
    long as this process.
    """
    sc = spark.sparkContext
    base_path = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not base_path:
        if not re.fullmatch(r"local(-cluster)?(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        base_path = f"file:{_temporary_folder().name}"
    return f"{base_path.rstrip('/')}/starloom-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, folder: str | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` to a new path in shared storage, or under ``folder``, and read them back.

    The result has no lineage to recompute, survives executor loss, and has a known size.
    """
    spark = rows.sparkSession
    path = f"{folder}/{uuid.uuid4().hex}" if folder else new_work_path(spark)
    rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(literal(path))


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Store]:
    """Yield a ``materialize`` function whose output is deleted when the ``with`` block exits.

    Output goes to a new, randomly named folder, and only that folder is deleted.
    """
    scratch_folder = new_work_path(spark)
    make_owned_folder(spark, scratch_folder)
    try:
        yield partial(materialize, folder=scratch_folder)
    finally:
        remove_owned_folder(spark, scratch_folder)


@cache
def _temporary_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="starloom-", ignore_cleanup_errors=True)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
