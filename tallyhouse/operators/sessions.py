"""Skew-resistant batch sessionization.

Sorting all of a key's events in one task fails for a hot key, such as a crawler. Instead, events
are bucketed into time slices no longer than the session gap. A key's events within one slice
always share a session, so they are pre-aggregated before any shuffle and only the slice summaries
are sorted. A key has at most one summary per slice: 288 a day for a five-minute gap.

Events exactly one gap apart share a session. Null keys are grouped like any other value.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.times import (
    duration_literal,
    millis_between,
    time_bucket_index,
)
from tallyhouse.operators.joins import (
    join_for_window,
    join_null_safe,
    split_by_key_size,
)
from tallyhouse.sources.scratch import materialize

# An aggregate function that can merge its own partial results (sum, min, max), and its input.
Aggregation = tuple[Callable[[Column], Column], Column]


@dataclass(frozen=True)
class Sessionizer:
    """Sessionizes each key's events by non-null `time`, splitting when inactivity exceeds `gap`."""

    keys: Sequence[str]
    time: str
    gap: timedelta

    def __post_init__(self) -> None:
        if self.gap < timedelta(seconds=1):
            raise ValueError("the session gap must be at least one second")

    def sessions(
        self, events: DataFrame, measures: Mapping[str, Aggregation]
    ) -> DataFrame:
        """Return one row per session with its keys, `session_start`, `session_end` and measures.

        A session starts at its first event and ends one gap after its last.
        """
        slices = self._summarize(self._sliced(events), ["_slice"], measures)
        return self._close(self._with_session_start(slices, ["_slice"]), measures)

    def sessions_with_distinct_counts(
        self,
        events: DataFrame,
        measures: Mapping[str, Aggregation],
        distinct_cols: Mapping[str, str],
    ) -> DataFrame:
        """Like `sessions`, with exact distinct counts; `distinct_cols` maps aliases to columns.

        Non-skewed keys use `collect_set` after a single shuffle. Hot keys keep their values in
        separate rows, since a long-running session can have unbounded cardinality.
        """
        measure_inputs = [expr.alias(name) for name, (_, expr) in measures.items()]
        events = events.select(
            *self.keys, self.time, *distinct_cols.values(), *measure_inputs
        )
        regular_events, hot_events = split_by_key_size(events, self.keys)
        intervals = regular_events.withColumns(
            dict.fromkeys(["_first", "_last"], F.col(self.time))
        )
        set_sizes = [
            F.size(F.collect_set(column)).cast("bigint").alias(name)
            for name, column in distinct_cols.items()
        ]
        sessions = self._close(
            self._with_session_start(intervals, ["_first"]), measures, *set_sizes
        )
        if hot_events is None:
            return sessions
        aliased_measures = {
            name: (agg_fn, F.col(name)) for name, (agg_fn, _) in measures.items()
        }
        summaries = self._summarize(
            self._sliced(hot_events),
            ["_slice", *distinct_cols.values()],
            aliased_measures,
        )
        counts = [
            F.count_distinct(column).alias(name)
            for name, column in distinct_cols.items()
        ]
        return sessions.unionByName(
            self._close(self._label(materialize(summaries)), measures, *counts)
        )

    def number_events(self, events: DataFrame, tie_break: str) -> DataFrame:
        """Add `session_start`, `event_number` and `millis_since_previous` to each event.

        Events are numbered within small chunks of a session, offset by earlier chunks' row counts.
        """
        order_cols = ["_slice", "_piece"]
        chunk_keys = [*self.keys, *order_cols]
        chunked = self._in_pieces(events, tie_break)
        chunk_sizes = self._summarize(
            chunked, order_cols, {"_events": (F.sum, F.lit(1))}
        )
        session_window = Window.partitionBy(*self.keys, "session_start").orderBy(
            *order_cols
        )
        offsets = self._with_session_start(chunk_sizes, order_cols).select(
            *chunk_keys,
            "session_start",
            "_previous",
            (F.sum("_events").over(session_window) - F.col("_events")).alias("_offset"),
        )
        joined, chunk_window = join_for_window(chunked, offsets, chunk_keys)
        chunk_window = chunk_window.orderBy(self.time, tie_break)
        event_number = F.col("_offset") + F.row_number().over(chunk_window)
        previous_time = F.coalesce(
            F.lag(self.time).over(chunk_window), F.col("_previous")
        )
        elapsed_millis = F.when(
            event_number > 1, millis_between(previous_time, F.col(self.time))
        )
        return joined.select(
            *events.columns,
            "session_start",
            event_number.alias("event_number"),
            elapsed_millis.alias("millis_since_previous"),
        )

    def _sliced(self, events: DataFrame) -> DataFrame:
        gap_seconds = int(self.gap.total_seconds())
        return events.withColumn(
            "_slice", time_bucket_index(F.col(self.time), gap_seconds)
        )

    def _in_pieces(self, events: DataFrame, tie_break: str) -> DataFrame:
        """Assign chunk ids, splitting slices that bursts or duplicates make too large to sort."""
        sliced = materialize(self._sliced(events))
        regular_events, hot_events = split_by_key_size(sliced, [*self.keys, "_slice"])
        unsplit = regular_events.withColumn("_piece", F.lit(0))
        if hot_events is None:
            return unsplit
        num_partitions = int(
            events.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        repartitioned = hot_events.repartitionByRange(
            num_partitions, *self.keys, self.time, tie_break
        )
        # Range boundaries vary between evaluations, so materialize to keep the chunk ids stable.
        return unsplit.unionByName(
            materialize(repartitioned.withColumn("_piece", F.spark_partition_id()))
        )

    def _summarize(
        self,
        events: DataFrame,
        grain: Sequence[str],
        measures: Mapping[str, Aggregation],
    ) -> DataFrame:
        return events.groupBy(*self.keys, *grain).agg(
            F.min(self.time).alias("_first"),
            F.max(self.time).alias("_last"),
            *(agg_fn(expr).alias(name) for name, (agg_fn, expr) in measures.items()),
        )

    def _with_session_start(
        self, summaries: DataFrame, order_cols: Sequence[str]
    ) -> DataFrame:
        window = self._timeline(order_cols)
        first_time = F.col("_first")
        previous_time = F.col("_previous")
        is_new_session = previous_time.isNull() | (
            first_time > previous_time + duration_literal(self.gap)
        )
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return summaries.withColumn(
            "_previous", F.lag("_last").over(window)
        ).withColumn(
            "session_start",
            F.max(F.when(is_new_session, first_time)).over(running_window),
        )

    def _label(self, summaries: DataFrame) -> DataFrame:
        """Add `session_start` to summaries that may have multiple rows per key and slice."""
        slice_keys = [*self.keys, "_slice"]
        slices = summaries.groupBy(*slice_keys).agg(
            F.min("_first").alias("_first"), F.max("_last").alias("_last")
        )
        session_starts = self._with_session_start(slices, ["_slice"]).select(
            *slice_keys, "session_start"
        )
        return join_null_safe(summaries, session_starts, slice_keys)

    def _close(
        self,
        summaries: DataFrame,
        measures: Mapping[str, Aggregation],
        *extra_aggs: Column
    ) -> DataFrame:
        return summaries.groupBy(*self.keys, "session_start").agg(
            (F.max("_last") + duration_literal(self.gap)).alias("session_end"),
            *(
                agg_fn(F.col(name)).alias(name)
                for name, (agg_fn, _) in measures.items()
            ),
            *extra_aggs,
        )

    def _timeline(self, order_cols: Sequence[str]) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*order_cols)
