"""Running aggregates that scale to arbitrarily large groups.

A window function sorts each group in one task, which fails when one group is a third of the table or
all of it. Here the rows are range-partitioned into evenly sized slices, a window runs within each
slice, and groups that span several slices are combined with the partial aggregates of their other slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwright.functions.columns import ColumnOrName, all_of, as_column, alias_columns
from reelwright.workspace import Staged

_SLICE = "_slice"
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over a window frame, with a function to merge partial results from other slices."""

    value: Column
    aggregate: Callable[[ColumnOrName], Column]
    frame: tuple[int, int]
    combine: Callable[[Column, Column], Column]


def _null_safe_add(carried: Column, local: Column) -> Column:
    return F.coalesce(carried + local, carried, local)


def cumulative_sum(value: ColumnOrName) -> RunningAggregate:
    """Sum the group's rows up to and including the current row; null if there are no non-null values."""
    return RunningAggregate(as_column(value), F.sum, _CUMULATIVE_FRAME, _null_safe_add)


def sum_preceding(value: ColumnOrName) -> RunningAggregate:
    """Sum the group's preceding rows; null if there are no non-null values."""
    return RunningAggregate(as_column(value), F.sum, _PRECEDING_FRAME, _null_safe_add)


def group_sum(value: ColumnOrName) -> RunningAggregate:
    """Sum all rows in the group."""
    return RunningAggregate(as_column(value), F.sum, _UNBOUNDED_FRAME, F.coalesce)


def max_preceding(value: ColumnOrName) -> RunningAggregate:
    """Take the maximum over the group's preceding rows.

    For a struct that starts with the ascending sort columns, this is the nearest preceding non-null value.
    """
    return RunningAggregate(as_column(value), F.max, _PRECEDING_FRAME, F.greatest)


def row_position() -> RunningAggregate:
    """Number the rows within each group, starting at 1."""
    return cumulative_sum(F.lit(1))


@dataclass(frozen=True)
class SortedSlices:
    """Rows labelled with the ID of their range partition (slice)."""

    labelled: DataFrame
    group: Sequence[str]
    order: Sequence[ColumnOrName]
    slice_count: int
    row_count: int

    @classmethod
    def of(
        cls, rows: DataFrame, order: Sequence[ColumnOrName], group: Sequence[str] = ()
    ) -> "SortedSlices":
        """Range-partition ``rows`` by ``group`` and ``order``, which together must uniquely identify each row."""
        partitioned_df = rows.repartitionByRange(*group, *order).withColumn(
            _SLICE, F.spark_partition_id()
        )
        # Range boundaries are sampled. Materialize the slice IDs to keep them stable across reads and retries.
        staged = Staged(partitioned_df, last_slice=F.max(_SLICE))
        return cls(
            staged.rows,
            group,
            order,
            (staged.metrics["last_slice"] or 0) + 1,
            staged.count,
        )

    @property
    def rows(self) -> DataFrame:
        return self.labelled.drop(_SLICE)

    def then(self, transform: Callable[[DataFrame], DataFrame]) -> "SortedSlices":
        """Apply a transform that filters rows or adds columns, without recomputing the slices."""
        return replace(self, labelled=transform(self.labelled))

    def reversed(self) -> "SortedSlices":
        """Reverse the sort order to aggregate over following rows. ``order`` must contain only column names."""
        reversed_df = self.labelled.withColumn(
            _SLICE, self.slice_count - 1 - F.col(_SLICE)
        )
        return replace(
            self, labelled=reversed_df, order=[F.desc(name) for name in self.order]
        )

    def with_running(self, **columns: RunningAggregate) -> "SortedSlices":
        """Add a column for each named running aggregate."""
        slice_window = Window.partitionBy(_SLICE, *self.group).orderBy(*self.order)
        local = {
            name: agg.aggregate(agg.value).over(slice_window.rowsBetween(*agg.frame))
            for name, agg in columns.items()
        }
        if self.slice_count == 1:
            return self.then(lambda rows: rows.withColumns(local))

        local_df = self.labelled.repartitionById(self.slice_count, _SLICE).withColumns(
            local
        )
        join_condition = all_of(
            F.col(key).eqNullSafe(F.col(f"_carry.{key}"))
            for key in (_SLICE, *self.group)
        )
        # Safe to broadcast: there are at most two carry rows per slice, regardless of data size.
        joined_df = local_df.join(
            F.broadcast(self._carries(columns)), join_condition, "left"
        )
        combined = {
            name: agg.combine(F.col(f"_carry.{name}"), F.col(name))
            for name, agg in columns.items()
        }
        return replace(self, labelled=joined_df.withColumns(combined).drop("_carry"))

    def _carries(self, columns: dict[str, RunningAggregate]) -> DataFrame:
        """Compute carry-over aggregates for each slice's first and last group, the only ones that can span slices."""
        partial_aggs = {name: agg.aggregate(agg.value) for name, agg in columns.items()}
        partials_df = self.labelled.groupBy(_SLICE, *self.group).agg(
            *alias_columns(partial_aggs)
        )
        if self.group:
            partial = F.struct(*self.group, *columns)
            bounds_df = partials_df.groupBy(_SLICE).agg(
                F.array_distinct(F.array(F.min(partial), F.max(partial))).alias("ends")
            )
            partials_df = bounds_df.select(_SLICE, F.inline("ends"))
        group_window = Window.partitionBy(*self.group).orderBy(_SLICE)
        carried = {
            name: agg.aggregate(name).over(
                group_window.rowsBetween(
                    *(
                        _UNBOUNDED_FRAME
                        if agg.frame == _UNBOUNDED_FRAME
                        else _PRECEDING_FRAME
                    )
                )
            )
            for name, agg in columns.items()
        }
        return partials_df.select(
            F.struct(_SLICE, *self.group, *alias_columns(carried)).alias("_carry")
        )


def with_running(
    rows: DataFrame,
    order: Sequence[ColumnOrName],
    group: Sequence[str] = (),
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates ordered by ``order`` within each ``group``, or globally if no group is given."""
    return SortedSlices.of(rows, order, group).with_running(**columns).rows
