"""Skew-resistant window functions.

A regular window sends each group to a single task, so one export holding a third of all lines would dominate the
run time. Here a large group is split into slices. Each function runs as a regular window within a slice and is
then combined with a summary of the group's other slices. Only split groups have summaries, so a summary table has
at most ``2 * MAX_CUTS`` rows, keyed by the cut columns. A numeric summary is therefore safe to broadcast; one with
strings is measured first and uses a shuffle join if it is too large. Without large groups, the plan is a regular window.

Apart from that join, the rows are shuffled once, regardless of how many functions are added::

    SlicedWindow.over(lines, ["source_file"], ["line_seq"]).row_number("row_no").rows
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StructType,
    TimestampType,
)

from loadbay.operators.sizing import repartition_by_row_count, prepare_lookup_table
from loadbay.operators.slices import Cuts
from loadbay.workspace import checkpoint, write_with_metrics, stage

_SLICE = "_slice"
_KEY = "_summary_key"
_SUMMARY = "_summary"


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _add_offset(own: Column, earlier: Column) -> Column:
    return own + coalesce(earlier, lit(0))


@dataclass(frozen=True)
class SlicedWindow:
    """Builder that adds window columns to a DataFrame. Method arguments refer to the source columns."""

    group: tuple[str, ...]
    order: tuple[str, ...]
    cuts: Cuts
    partition: tuple[str, ...]
    source: DataFrame
    result: DataFrame

    @classmethod
    def over(
        cls,
        rows: DataFrame,
        group_cols: Sequence[str],
        order_cols: Sequence[str],
        sized_by: DataFrame | None = None,
        n_rows: int | None = None,
    ) -> "SlicedWindow":
        """Create a window partitioned by ``group_cols`` and ordered by ``order_cols`` ascending, nulls first.

        Group sizes are sampled eagerly. If ``rows`` is expensive to compute, pass the DataFrame it is aggregated
        from as ``sized_by``, which must have the group columns and the leading order columns. ``rows`` is
        then staged if any group is split, so that the summaries do not recompute it.
        Pass ``n_rows``, if known, to skip the count job. The row count also determines the number of sort tasks.
        """
        sizing_df = rows if sized_by is None else sized_by
        prefix_len = next(
            (i for i, name in enumerate(order_cols) if name not in sizing_df.columns),
            len(order_cols),
        )
        n_rows = sizing_df.count() if n_rows is None else n_rows
        cuts = Cuts.measure(sizing_df, group_cols, order_cols[:prefix_len], n_rows)
        partition_cols = tuple(group_cols)
        if cuts or not group_cols:
            rows = rows.withColumn(_SLICE, cuts.slice_number())
            partition_cols = (*group_cols, _SLICE)
        if cuts and sized_by is not None:
            rows = stage(rows, "sliced")
        return cls(
            tuple(group_cols),
            tuple(order_cols),
            cuts,
            partition_cols,
            rows,
            repartition_by_row_count(rows, n_rows, *partition_cols),
        )

    @classmethod
    def over_stored(
        cls, rows: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
    ) -> "SlicedWindow":
        """Like ``over``, but checkpoint the rows first and count them in the same job."""
        checkpointed_df, metrics = write_with_metrics(
            checkpoint, rows, n_rows=count("*")
        )
        return cls.over(
            checkpointed_df, group_cols, order_cols, n_rows=metrics["n_rows"]
        )

    @classmethod
    def in_place(
        cls, rows: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
    ) -> "SlicedWindow":
        """Create a regular window, without sampling or shuffling, for small groups that are already co-located."""
        empty_cuts = Cuts(rows.select(*group_cols).schema, tuple(group_cols))
        return cls(
            tuple(group_cols),
            tuple(order_cols),
            empty_cuts,
            tuple(group_cols),
            rows,
            rows,
        )

    def then(self, step: Callable[[DataFrame], DataFrame]) -> "SlicedWindow":
        """Apply a filter or projection and make the columns added so far available to later functions."""
        rows = step(self.result)
        return replace(self, source=rows, result=rows)

    @property
    def rows(self) -> DataFrame:
        return self.result.drop(_SLICE)

    def row_number(self, name: str) -> "SlicedWindow":
        """Add a 1-based row number within each group."""
        own = F.row_number().over(self._in_slice).cast("bigint")
        return self._add(
            name,
            own,
            F.sum(count("*")).over(_preceding_rows(self._slices)),
            _add_offset,
        )

    def sum_before(self, name: str, value: Column | str) -> "SlicedWindow":
        """Add the sum of ``value`` over the group's preceding rows, or 0 if there are none."""
        own = coalesce(F.sum(value).over(_preceding_rows(self._in_slice)), lit(0))
        return self._add(
            name,
            own,
            F.sum(F.sum(value)).over(_preceding_rows(self._slices)),
            _add_offset,
        )

    def max_before(self, name: str, value: Column | str) -> "SlicedWindow":
        """Add the maximum non-null ``value`` over the group's preceding rows."""
        own = F.max(value).over(_preceding_rows(self._in_slice))
        return self._add(
            name, own, F.max(F.max(value)).over(_preceding_rows(self._slices)), greatest
        )

    def previous(self, name: str, *columns: str) -> "SlicedWindow":
        """Add the previous row's ``columns`` as a struct (lag); null on a group's first row."""
        row = struct(*columns)
        last_of_slice = max_by(row, struct(*self.order))
        own = lag(row).over(self._in_slice)
        return self._add(name, own, lag(last_of_slice).over(self._slices), coalesce)

    def following(self, name: str, *columns: str) -> "SlicedWindow":
        """Add the next row's ``columns`` as a struct (lead); null on a group's last row."""
        row = struct(*columns)
        first_of_slice = min_by(row, struct(*self.order))
        own = lead(row).over(self._in_slice)
        return self._add(name, own, lead(first_of_slice).over(self._slices), coalesce)

    def totals(self, per: Sequence[str] = (), **aggregates: Column) -> "SlicedWindow":
        """Add aggregates over each row's whole group, or over its subgroup with the same ``per`` values."""
        if tuple(per) != self.order[: len(per)]:
            raise ValueError(
                f"{list(per)} must be the leading columns of the order {list(self.order)}."
            )
        window = Window.partitionBy(*self.partition, *per)
        slice_totals = {
            name: aggregate.over(window) for name, aggregate in aggregates.items()
        }
        result = self.result.withColumns(slice_totals)
        if self.cuts:
            keys = (*self.group, *per)
            totals_struct = struct(
                *(aggregate.alias(name) for name, aggregate in aggregates.items())
            )
            split_groups_df = self.source.filter(self.cuts.divides(keys, col(_SLICE)))
            summary_df = split_groups_df.groupBy(*keys).agg(
                totals_struct.alias(_SUMMARY)
            )
            final_totals = {
                name: expr(f"if({_SUMMARY} IS NULL, {name}, {_SUMMARY}.{name})")
                for name in slice_totals
            }
            result = (
                self._attach(result, summary_df, keys)
                .withColumns(final_totals)
                .drop(_SUMMARY)
            )
        return replace(self, result=result)

    @property
    def _in_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.partition).orderBy(*self.order)

    @property
    def _slices(self) -> WindowSpec:
        return Window.partitionBy(*self.group).orderBy(_SLICE)

    def _add(
        self,
        name: str,
        own: Column,
        others: Column,
        combine: Callable[[Column, Column], Column],
    ) -> "SlicedWindow":
        """Add a column combining the within-slice value (``own``) with the cross-slice summary (``others``)."""
        result = self.result.withColumn(name, own)
        if self.cuts:
            split_groups_df = self.source.filter(self.cuts.in_cut_group())
            summary_df = split_groups_df.groupBy(*self.partition).agg(
                others.alias(_SUMMARY)
            )
            result = self._attach(result, summary_df, self.partition)
            result = result.withColumn(name, combine(col(name), col(_SUMMARY))).drop(
                _SUMMARY
            )
        return replace(self, result=result)

    def _attach(
        self, rows: DataFrame, summary_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        # A struct join key is null-safe, which matches how a window groups null keys.
        join_key = struct(*keys) if keys else lit(0)
        keyed_df = summary_df.select(join_key.alias(_KEY), _SUMMARY)
        is_bounded = set(keys) <= {*self.cuts.schema.names, _SLICE} and _has_fixed_size(
            keyed_df.schema[_SUMMARY].dataType
        )
        lookup_df = (
            broadcast(keyed_df) if is_bounded else prepare_lookup_table(keyed_df)
        )
        return rows.withColumn(_KEY, join_key).join(lookup_df, _KEY, "left").drop(_KEY)


def _has_fixed_size(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_has_fixed_size(field.dataType) for field in data_type)
    return isinstance(data_type, NumericType | BooleanType | DateType | TimestampType)
