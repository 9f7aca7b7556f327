"""Running numpy code inside Spark tasks, on a bounded slice of whole texts at a time."""

from __future__ import annotations

import io
import math
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.functions.columns import sum_counts
from starloom.llm.arrays import byte_view, iter_slices, values_of
from starloom.sources import filesystem

SLICE_BYTES = 1 << 20
_CELLS_PER_BLOCK = 1 << 16
_BLOCKS_PER_SUM = 128

# The ids and texts of some documents, and the columns of some result rows.
TextSlice = tuple[np.ndarray, pa.Array]
Arrays = Sequence[np.ndarray | pa.Array]

_contexts_with_package: weakref.WeakSet = weakref.WeakSet()


def sanitized_text() -> Column:
    """The ``text`` column, with null as empty and bytes that are not UTF-8 as U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` and the whole ``text``, of the rows that have an id."""
    docs = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), sanitized_text().alias("text")
    )
    return docs.where(isnotnull("doc_id"))


def total_text_bytes(docs: DataFrame) -> int:
    """The size of all texts, at the cost of a scan."""
    return docs.agg(sum_counts(octet_length(col("text").cast("string")))).first()[0]


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator:
    """The batches, cut between rows into pieces with about ``size`` bytes of ``text``."""
    for batch in batches:
        for rows in iter_slices(byte_view(batch["text"])[1], size):
            yield batch[rows]


def map_batches(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Arrays]],
    schema: str,
) -> DataFrame:
    """``mapInArrow`` for a function that yields plain columns in the order of ``schema``."""
    ship_package(rows.sparkSession)
    fields = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            yield pa.record_batch(list(columns), schema=fields)

    run.__name__ = work.__name__
    return rows.mapInArrow(run, schema)


def scan_texts(
    docs: DataFrame,
    work: Callable[[Iterator[TextSlice]], Iterable[Arrays]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """The rows that ``work`` makes of each partition of the ``identified`` documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterable[Arrays]:
        parts = iter_text_slices(batches, slice_bytes)
        return work((part["doc_id"].to_numpy(), part["text"]) for part in parts)

    run.__name__ = work.__name__
    return map_batches(select_id_and_text(docs), run, schema)


def annotate(
    docs: DataFrame,
    work: Callable[..., Arrays],
    schema: str,
    inputs: Sequence[Column] = (),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns of ``schema``, which ``work`` computes from the texts, without a shuffle.

    Only the texts, or the given ``inputs``, travel to Python. The first input sizes the slices.
    """
    ship_package(docs.sparkSession)
    fields = arrow_schema(schema)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for rows in iter_slices(byte_view(columns[0])[1], slice_bytes):
                results = work(*(column[rows] for column in columns))
                yield pa.record_batch(list(results), schema=fields).to_struct_array()

    run.__name__ = work.__name__
    # Marked like this, the call is not repeated in a later filter on its results.
    call = arrow_udf(run, schema).asNondeterministic()
    arguments = [
        each.alias(f"_{n}") for n, each in enumerate(inputs or [sanitized_text()])
    ]
    holder = unique_column_name(docs)
    return (
        docs.withColumn(holder, call(struct(*arguments)))
        .withColumns({name: col(holder)[name] for name in fields.names})
        .drop(holder)
    )


def sum_tables(
    rows: DataFrame,
    count: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: Sequence[int],
) -> np.ndarray:
    """The sum of the whole-number tables of one ``shape`` that ``count`` makes of each partition.

    They are added up block by block in a tree of shuffles, so that no task gets a block from very
    many others, and only one table is ever collected.
    """

    def count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
        table = count(batches).ravel()
        for start in range(0, len(table), _CELLS_PER_BLOCK):
            if (block := table[start : start + _CELLS_PER_BLOCK]).any():
                yield [TaskContext.get().partitionId()], [start], [
                    block.astype("<i8").tobytes()
                ]

    def add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
        for (team, start), blocks in groupby(iter_rows(batches), itemgetter(0, 1)):
            block = sum(np.frombuffer(cells, "<i8") for *_, cells in blocks)
            yield [team], [start], [block.tobytes()]

    schema = "team int, start bigint, cells binary"
    key = ["team", "start"]
    blocks, partitions = (
        map_batches(rows, count_blocks, schema),
        rows.rdd.getNumPartitions(),
    )
    for _ in range(math.ceil(math.log(max(partitions, 2), _BLOCKS_PER_SUM))):
        teams = blocks.withColumn("team", expr(f"int(team DIV {_BLOCKS_PER_SUM})"))
        blocks = map_batches(
            teams.repartition(*key).sortWithinPartitions(key), add_blocks, schema
        )
    table = np.zeros(shape, np.int64)
    for _, start, cells in blocks.collect():
        table.ravel()[start : start + _CELLS_PER_BLOCK] += np.frombuffer(cells, "<i8")
    return table


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows one by one, for batches of few and large ones."""
    return (row for batch in batches for row in zip(*map(values_of, batch.columns)))


def unique_column_name(rows: DataFrame) -> str:
    """A column name that the frame does not have."""
    taken = {name.lower() for name in rows.columns}
    return next(
        name for n in range(len(taken) + 1) if (name := f"_work{n}") not in taken
    )


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def ship_package(spark: SparkSession) -> None:
    """Send this library to the executors, once per application, so that they need no install."""
    context = spark.sparkContext
    if context in _contexts_with_package:
        return
    package = Path(__file__).resolve().parents[1]
    # A library that was itself imported from an archive came with --py-files.
    if package.is_dir():
        content = io.BytesIO()
        with zipfile.ZipFile(content, "w") as archive:
            for module in package.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        path = f"{filesystem.new_work_path(spark)}.zip"
        filesystem.write_bytes(spark, path, content.getvalue())
        context.addPyFile(filesystem.qualify_path(spark, path))
    _contexts_with_package.add(context)
