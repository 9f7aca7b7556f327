"""Skew-aware window functions that avoid processing a hot key's entire history in one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    aggregate,
    asc,
    col,
    collect_list,
    desc,
    get,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
    xxhash64,
)

from starloom.operators.conform import deduplicate_by_key
from starloom.operators.skew import find_hot_keys

# Hot-key histories are range-partitioned into 2 ** SLICE_BITS slices of roughly equal size.
SLICE_BITS = 10

AggregateFn = Callable[[Column], Column]
"""An aggregate that can merge its own partial results: ``F.min``, ``F.max`` or ``F.sum``."""

WindowFn = Callable[[Column, WindowSpec], Column]


@dataclass(frozen=True, eq=False)
class Timeline:
    """Window operations per key in ascending ``order``, which must be unique within a key.

    Without hot keys, each operation uses a regular window per key. A hot key's history is
    range-partitioned into slices at ``cut_points``: the window runs per slice, and one summary row
    carries over the state of the preceding slices. ``is_balanced`` is true if no key is hot, even
    before deduplication.
    """

    keys: Sequence[str]
    order: Sequence[str]
    is_balanced: bool = False
    is_hot: Column | None = None
    cut_points: Column | None = None

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Timeline:
        """Create a timeline that slices any hot-key histories in ``df``.

        ``df`` may contain duplicates, so pass it before any aggregation.
        """
        hot_keys = find_hot_keys(df, keys, distinct_by=order)
        if hot_keys.varied is None:
            return cls(keys, order, is_balanced=hot_keys.heavy is None)
        cut_points = _sample_range_bounds(df.where(hot_keys.varied), _sort_key(order))
        return cls(keys, order, is_hot=hot_keys.varied, cut_points=cut_points)

    def gather(self, df: DataFrame) -> DataFrame:
        """Prepare ``df`` for an aggregation by ``keys`` and ``order`` followed by a window.

        Balanced data is repartitioned by key so that both steps share one shuffle. Skewed data is
        left as is, so that partial aggregation reduces it before the shuffle.
        """
        return df.repartition(*self.keys) if self.is_balanced else df

    def deduplicate(
        self, df: DataFrame, precedence: Sequence[str] = (), **metrics: Column
    ) -> DataFrame:
        """Apply ``deduplicate_by_key`` on ``keys`` and ``order``, as the window methods require."""
        return deduplicate_by_key(
            self.gather(df), [*self.keys, *self.order], precedence, **metrics
        )

    def previous(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add columns with ``values`` from the previous row (lag)."""
        return self._scan(df, values, partial(max_by, ord=struct(*self.order)), _lag)

    def next(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add columns with ``values`` from the next row (lead)."""
        if self.is_hot is None:
            window = Window.partitionBy(*self.keys).orderBy(*self.order)
            return df.withColumns(
                {name: lead(values[name]).over(window) for name in values}
            )
        return self._scan(
            df, values, partial(min_by, ord=struct(*self.order)), _lag, desc
        )

    def before(self, df: DataFrame, agg_fn: AggregateFn, **values: Column) -> DataFrame:
        """Add columns with ``values`` aggregated over all preceding rows."""
        return self._scan(df, values, agg_fn, _running_aggregate(agg_fn))

    def after(self, df: DataFrame, agg_fn: AggregateFn, **values: Column) -> DataFrame:
        """Add columns with ``values`` aggregated over all following rows."""
        return self._scan(df, values, agg_fn, _running_aggregate(agg_fn), desc)

    def _scan(
        self,
        df: DataFrame,
        values: Mapping[str, Column],
        agg_fn: AggregateFn,
        window_fn: WindowFn,
        direction: Callable[[str], Column] = asc,
    ) -> DataFrame:
        def apply_window(input_df: DataFrame, window: WindowSpec) -> DataFrame:
            return input_df.withColumns(
                {name: window_fn(col(name), window) for name in values}
            )

        df = df.withColumns(dict(values))
        order = [direction(column) for column in self.order]
        key_window = Window.partitionBy(*self.keys)
        if self.is_hot is None:
            return apply_window(df, key_window.orderBy(*order))

        slice_id = _count_at_most(col("_cut_points"), _sort_key(self.order))
        sliced_df = (
            df.withColumn("_cut_points", self.cut_points)
            .withColumns({"_slice": when(self.is_hot, slice_id), "_is_row": lit(True)})
            .drop("_cut_points")
        )
        summaries = (
            sliced_df.where(self.is_hot)
            .groupBy(*self.keys, "_slice")
            .agg(*(agg_fn(col(name)).alias(name) for name in values))
            .withColumn("_is_row", lit(False))
        )
        carryover_df = apply_window(summaries, key_window.orderBy(direction("_slice")))
        slice_window = Window.partitionBy(*self.keys, "_slice").orderBy(
            "_is_row", *order
        )
        result_df = apply_window(
            sliced_df.unionByName(carryover_df, allowMissingColumns=True), slice_window
        )
        return result_df.where("_is_row").drop("_slice", "_is_row")


def _lag(value: Column, window: WindowSpec) -> Column:
    return lag(value).over(window)


def _running_aggregate(agg_fn: AggregateFn) -> WindowFn:
    def aggregate_preceding(value: Column, window: WindowSpec) -> Column:
        return agg_fn(value).over(window.rowsBetween(Window.unboundedPreceding, -1))

    return aggregate_preceding


def _sort_key(order: Sequence[str]) -> Column:
    """Combine ``order`` into one sort key.

    A single column is left unwrapped because it compares several times faster than a struct.
    """
    return struct(*order) if len(order) > 1 else col(order[0])


def _sample_range_bounds(df: DataFrame, sort_key: Column) -> Column:
    """Return a sorted array of range bounds, sampled by hash so the result is deterministic."""
    return (
        df.select(sort_key.alias("position"))
        .distinct()
        .orderBy(xxhash64("position"), "position")
        .limit(2**SLICE_BITS - 1)
        .agg(sort_array(collect_list("position")))
        .scalar()
    )


def _count_at_most(cut_points: Column, sort_key: Column) -> Column:
    """Count the cut points less than or equal to ``sort_key`` using binary search."""
    steps = lit([2**bit for bit in reversed(range(SLICE_BITS))])

    def advance(count: Column, step: Column) -> Column:
        can_advance = get(cut_points, count + step - 1) <= sort_key
        return when(can_advance, count + step).otherwise(count)

    return aggregate(steps, lit(0), advance)
