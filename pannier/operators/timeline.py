"""Skew-aware window operations that avoid sending all of a hot key's rows to one task.

Regular keys use a plain window. Rows of hot keys are range-partitioned into *slices* of roughly equal size, processed
per slice, and then combined using a summary of each slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    expr,
    greatest,
    lag,
    last,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
)

from pannier.frames import union_all
from pannier.functions.times import time_bucket
from pannier.operators.skew import find_hot_keys, null_safe_isin
from pannier.session import get_shuffle_partitions
from pannier.workspace import materialize

RUNNING_TOTAL_SLICE = timedelta(minutes=15)

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)
_ROWS_THROUGH_CURRENT = (Window.unboundedPreceding, Window.currentRow)

_Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class KeyedTimelines:
    """Rows ordered by ``order`` within each ``key``. ``whole`` holds regular keys and ``sliced`` any hot keys."""

    key: Sequence[str]
    order: Sequence[str]
    whole: DataFrame
    sliced: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, key: Sequence[str], order: Sequence[str], census: DataFrame
    ) -> KeyedTimelines:
        """Split off the hot values of the first key column, sampled from ``census``, a cheap source of that column."""
        hot_keys = find_hot_keys(census, key[0])
        if not hot_keys:
            return cls(key, order, df, None)
        is_hot = null_safe_isin(key[0], hot_keys)
        hot_df = df.where(is_hot).repartitionByRange(
            get_shuffle_partitions(df.sparkSession), *key, *order
        )
        # Spark resamples the range boundaries each time it plans them, so materialize to keep the slices stable.
        return cls(
            key,
            order,
            df.where(~is_hot),
            materialize(hot_df.withColumn("_slice", spark_partition_id())),
        )

    def rows(self) -> DataFrame:
        """Return the rows of regular and hot keys as a single DataFrame."""
        return (
            self.whole
            if self.sliced is None
            else self.whole.unionByName(self.sliced.drop("_slice"))
        )

    def where(self, condition: Column | str) -> KeyedTimelines:
        """Filter rows by ``condition``."""
        return self._map(lambda df: df.where(condition), lambda df: df.where(condition))

    def with_previous(self, name: str, value: Column) -> KeyedTimelines:
        """Add the column ``name`` with ``value`` from the key's previous row (lag)."""
        return self._with_neighbour(name, value, [asc(column) for column in self.order])

    def with_next(self, name: str, value: Column) -> KeyedTimelines:
        """Add the column ``name`` with ``value`` from the key's next row (lead)."""
        return self._with_neighbour(
            name, value, [desc(column) for column in self.order]
        )

    def with_running_max(self, name: str) -> KeyedTimelines:
        """Replace the column ``name`` with its running maximum per key."""

        def running_max(*partition_cols: str) -> Column:
            return F.max(name).over(
                Window.partitionBy(*partition_cols)
                .orderBy(*self.order)
                .rowsBetween(*_ROWS_THROUGH_CURRENT)
            )

        def transform_sliced(df: DataFrame) -> DataFrame:
            slice_key = [*self.key, "_slice"]
            preceding_slices = (
                Window.partitionBy(*self.key)
                .orderBy("_slice")
                .rowsBetween(*_PRECEDING_ROWS)
            )
            preceding_max_df = df.groupBy(*slice_key).agg(
                F.max(F.max(name)).over(preceding_slices).alias("_earlier")
            )
            joined_df = df.join(preceding_max_df, slice_key, "left")
            return joined_df.withColumn(
                name, greatest(running_max(*slice_key), "_earlier")
            ).drop("_earlier")

        return self._map(
            lambda df: df.withColumn(name, running_max(*self.key)), transform_sliced
        )

    def _with_neighbour(
        self, name: str, value: Column, order: list[Column]
    ) -> KeyedTimelines:
        def lag_within(*partition_cols: Column | str) -> Column:
            return lag(value).over(
                Window.partitionBy(*self.key, *partition_cols).orderBy(*order)
            )

        def transform_sliced(df: DataFrame) -> DataFrame:
            slice_window = Window.partitionBy(*self.key, "_slice").orderBy(*order)
            is_first, is_last = (
                offset_fn("_slice").over(slice_window).isNull()
                for offset_fn in (lag, lead)
            )
            flagged_df = df.withColumns(
                {name: lag_within("_slice"), "_is_first": is_first, "_is_last": is_last}
            )
            # Only each slice's first and last rows share a window across slices; interior rows stay in their slice.
            boundary_lag = lag_within(
                when(~col("_is_first") & ~col("_is_last"), col("_slice"))
            )
            lagged_value = when(col("_is_first"), boundary_lag).otherwise(col(name))
            return flagged_df.select(*df.columns, lagged_value.alias(name))

        return self._map(lambda df: df.withColumn(name, lag_within()), transform_sliced)

    def _map(self, whole_fn: _Transform, sliced_fn: _Transform) -> KeyedTimelines:
        return replace(
            self,
            whole=whole_fn(self.whole),
            sliced=None if self.sliced is None else sliced_fn(self.sliced),
        )


def merge_intervals(
    intervals: KeyedTimelines,
    end_col: str,
    sums: Sequence[str] = (),
    gap: timedelta = timedelta(0),
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``gap`` apart.

    Intervals must be ordered by start, then by a unique ID, and must not end before they start. Returns one row per
    merged interval: the key, the ID and start of its first interval, the maximum ``end_col`` and the totals of
    ``sums``. Hot keys are pre-merged within each slice, so only the remaining intervals are shuffled to a single task.
    """
    start_col, id_col = intervals.order

    def merge_within(df: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(start_col, id_col)
        prev_max_end = F.max(end_col).over(window.rowsBetween(*_PRECEDING_ROWS))
        starts_new_interval = prev_max_end.isNull() | (
            col(start_col) - prev_max_end > lit(gap)
        )
        return (
            df.withColumn("_opener", when(starts_new_interval, col(id_col)))
            .withColumn(
                "_opener",
                last("_opener", ignorenulls=True).over(
                    window.rowsBetween(*_ROWS_THROUGH_CURRENT)
                ),
            )
            .groupBy(*partition_cols, col("_opener").alias(id_col))
            .agg(
                F.min(start_col).alias(start_col),
                F.max(end_col).alias(end_col),
                *(F.sum(name).alias(name) for name in sums),
            )
        )

    pre_merged = (
        []
        if intervals.sliced is None
        else [merge_within(intervals.sliced, *intervals.key, "_slice")]
    )
    return merge_within(union_all([intervals.whole, *pre_merged]), *intervals.key)


def as_of_join(
    events: DataFrame,
    changes: DataFrame,
    key: str,
    event_time: str,
    order: Sequence[str],
    name: str,
    census: DataFrame,
) -> DataFrame:
    """Join each event to its key's latest change at or before ``event_time``, as the struct column ``name``.

    The struct is null if there is no match, and null join keys never match. ``order`` lists the changes' time column,
    then any tie-breakers. ``census`` is a cheap source of the events' key column, used to detect hot keys.
    """
    change_struct = struct(
        *order, *(column for column in changes.columns if column not in (key, *order))
    ).alias(name)
    timed_changes = (
        changes.where(col(key).isNotNull())
        .select(key, col(order[0]).alias("_at"), change_struct)
        .distinct()
    )
    # Changes have a null _event, so they sort before events at the same time. The hash lets tied events span slices.
    timed_events = events.withColumns(
        {"_at": col(event_time), "_event": F.hash(*events.columns)}
    )
    all_keys = census.select(key).union(changes.select(key))
    timelines = KeyedTimelines.of(
        union_all([timed_events, timed_changes]),
        [key],
        ["_at", "_event", name],
        all_keys,
    )
    return (
        timelines.with_running_max(name)
        .rows()
        .where("_event IS NOT NULL")
        .select(*events.columns, name)
    )


def running_total_range(
    changes: DataFrame, key: Sequence[str], time_col: str, delta_col: str
) -> DataFrame:
    """Return the ``lowest`` and ``highest`` running total of ``delta_col`` for each key, starting from 0.

    Changes with the same timestamp are applied together. This is designed for a few large keys, so every key is split
    into fixed time buckets, and each bucket is aggregated to one row.
    """

    def running_total(partition_cols: Sequence[str], order: str) -> Column:
        return F.sum("_net").over(
            Window.partitionBy(*partition_cols)
            .orderBy(order)
            .rowsBetween(*_ROWS_THROUGH_CURRENT)
        )

    slice_stats = (
        changes.groupBy(*key, time_col)
        .agg(F.sum(delta_col).alias("_net"))
        .withColumn("_slice", time_bucket(time_col, RUNNING_TOTAL_SLICE))
        .withColumn("_level", running_total([*key, "_slice"], time_col))
        .groupBy(*key, "_slice")
        .agg(
            F.sum("_net").alias("_net"),
            F.min("_level").alias("_dip"),
            F.max("_level").alias("_rise"),
        )
    )
    return (
        slice_stats.withColumn("_before", running_total(key, "_slice") - col("_net"))
        .groupBy(*key)
        .agg(
            expr("least(min(_before + _dip), 0) AS lowest"),
            expr("greatest(max(_before + _rise), 0) AS highest"),
        )
    )
