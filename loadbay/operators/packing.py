"""Per-group bin packing with a fixed bin capacity.

A row's bin depends on the assignments of earlier rows, which a window function cannot express. Spark groups,
slices and sorts the rows, then a sequential pass over each sorted partition assigns the bins.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    desc,
    expr,
    row_number,
    struct,
    when,
)

from loadbay.operators.sizing import prepare_lookup_table
from loadbay.operators.sliced_window import SlicedWindow
from loadbay.operators.slices import Cuts
from loadbay.workspace import checkpoint


def pack_next_fit(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    size_col: str,
    capacity: int,
    sized_by: DataFrame,
) -> DataFrame:
    """Add ``bin_no`` and ``bin_load`` using next-fit: a row goes in the current bin if it fits, else in a new one.

    Sizes must be non-negative integers and group keys non-null. An oversized row gets its own bin. Large groups,
    detected by sampling ``sized_by``, are packed in parallel slices with the same result as a sequential pass.
    """
    cuts = Cuts.measure(sized_by, group_cols, [order_col])
    sliced = df.withColumn("_slice", cuts.slice_number())
    # Start each group with bin 0 over capacity, so that its first row opens bin 1.
    start_state = expr(f"array(0L, {capacity + 1}L)")
    if cuts:
        slice_states = _compute_slice_start_states(
            sliced.where(cuts.in_cut_group()), group_cols, order_col, size_col, capacity
        )
        # Safe to broadcast: one row per slice of a split group, so at most twice the number of cut points.
        sliced = sliced.join(broadcast(slice_states), [*group_cols, "_slice"], "left")
        start_state = coalesce("_opening", start_state)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bin_no = load = 0
        for batch in batches:
            bins, loads = [], []
            for size, state in zip(
                batch[size_col].to_pylist(), batch["_opening"].to_pylist()
            ):
                bin_no, load = state or (bin_no, load)
                if load + size > capacity:
                    bin_no, load = bin_no + 1, 0
                load += size
                bins.append(bin_no)
                loads.append(load)
            yield _append_numeric_columns(batch, bin_no=bins, bin_load=loads)

    with_state = sliced.withColumn(
        "_opening",
        when(_is_first_in_group([*group_cols, "_slice"], [order_col]), start_state),
    )
    packed = with_state.mapInArrow(
        pack_partition, f"{with_state.schema.toDDL()}, bin_no bigint, bin_load bigint"
    )
    return packed.drop("_slice", "_opening")


def _compute_slice_start_states(
    sliced: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    size_col: str,
    capacity: int,
) -> DataFrame:
    """Compute the bin number and load at the start of each slice.

    There are only ``capacity + 2`` possible initial loads. Each slice simulates all of them to build a state
    transition table, and chaining the tables in slice order gives the actual start states.
    """
    keys = [*group_cols, "_slice"]
    key_schema = sliced.select(*keys).schema.toDDL()

    def compute_transitions(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        sizes = np.minimum(
            pdf.sort_values(order_col)[size_col].to_numpy(), capacity + 1
        )
        return pd.DataFrame([(*key, *_simulate_initial_loads(sizes, capacity))])

    def chain_transitions(transitions: pd.DataFrame) -> pd.DataFrame:
        transitions = transitions.sort_values("_slice")
        states, bin_no, load = [], 0, capacity + 1
        for bins_opened, final_loads in zip(
            transitions["opened"], transitions["closing"]
        ):
            states.append([bin_no, load])
            bin_no = bin_no + int(bins_opened[load])
            load = int(final_loads[load])
        return transitions[keys].assign(_opening=states)

    return (
        sliced.select(*keys, order_col, size_col)
        .groupBy(*keys)
        .applyInPandas(
            compute_transitions,
            f"{key_schema}, opened array<bigint>, closing array<bigint>",
        )
        .groupBy(*group_cols)
        .applyInPandas(chain_transitions, f"{key_schema}, _opening array<bigint>")
    )


def _simulate_initial_loads(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of bins opened and the final bin load after packing ``sizes`` from each initial load."""
    ends = np.cumsum(sizes)
    starts = ends - sizes
    next_bin_start = np.maximum(
        np.searchsorted(ends, starts + capacity, "right"), np.arange(len(sizes)) + 1
    )
    initial_loads = np.arange(capacity + 2)
    bins_opened = np.zeros_like(initial_loads)
    final_loads = initial_loads + ends[-1]
    bin_start = np.searchsorted(ends, capacity - initial_loads, "right")
    while (active := bin_start < len(sizes)).any():
        bins_opened[active] += 1
        final_loads[active] = ends[-1] - starts[bin_start[active]]
        bin_start[active] = next_bin_start[bin_start[active]]
    return bins_opened, final_loads


def pack_best_fit_decreasing(
    df: DataFrame,
    group_cols: Sequence[str],
    id_col: str,
    size_col: str,
    capacity: int,
    sized_by: DataFrame,
) -> DataFrame:
    """Add a consecutive, 1-based ``bin_no`` such that no two bins in a group could be merged within capacity.

    Rows are assigned in descending size order to the fullest bin they fit; an oversized row gets its own bin.
    Large groups, detected by sampling ``sized_by``, are packed in parallel slices whose underfilled bins are merged.
    """
    cuts = Cuts.measure(sized_by, group_cols, [id_col])
    packed = _assign_best_fit_bins(
        df.withColumn("_slice", cuts.slice_number()),
        [*group_cols, "_slice"],
        [id_col],
        size_col,
        capacity,
    )
    if not cuts:
        return packed.drop("_slice")
    packed = checkpoint(
        packed.withColumn("_bin", struct("_slice", "bin_no")).drop("_slice", "bin_no")
    )
    bins = checkpoint(
        packed.groupBy(*group_cols, "_bin").agg(F.sum(size_col).alias("_load"))
    )
    return packed.join(
        _merge_light_bins(bins, group_cols, capacity), [*group_cols, "_bin"]
    ).drop("_bin")


def _merge_light_bins(
    bins: DataFrame, group_cols: Sequence[str], capacity: int
) -> DataFrame:
    """Merge underfilled bins across slices and map each original bin to its final ``bin_no``.

    Each of a group's n slices has at most one bin that is half full or less, so repacking the 2n lightest is
    enough: any such bin that remains did not fit into an unmerged bin among them, so it fits no heavier bin either.
    """
    ranked = checkpoint(
        SlicedWindow.over(bins, group_cols, ["_load", "_bin"])
        .row_number("_rank")
        .totals(_n_slices=expr("count_if(_bin.bin_no = 1)"))
        .rows
    )
    is_light = expr("_rank <= 2 * _n_slices")
    merged = checkpoint(
        _assign_best_fit_bins(
            ranked.where(is_light), group_cols, ["_rank"], "_load", capacity
        )
    )
    merged_counts = merged.groupBy(*group_cols).agg(F.max("bin_no").alias("_n_merged"))
    remaining_bins = ranked.where(~is_light).join(
        prepare_lookup_table(merged_counts), list(group_cols)
    )
    return merged.select(*group_cols, "_bin", "bin_no").union(
        remaining_bins.selectExpr(
            *group_cols, "_bin", "_n_merged + _rank - 2 * _n_slices"
        )
    )


def _assign_best_fit_bins(
    df: DataFrame,
    group_cols: Sequence[str],
    tiebreak_cols: Sequence[str],
    size_col: str,
    capacity: int,
) -> DataFrame:
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_bins, open_bins = 0, []
        for batch in batches:
            bins = []
            for size, is_first in zip(
                batch[size_col].to_pylist(), batch["_is_first"].to_pylist()
            ):
                if is_first:
                    n_bins, open_bins = 0, []
                best_fit_index = bisect_left(open_bins, (size, 0))
                if best_fit_index < len(open_bins):
                    free_capacity, bin_no = open_bins.pop(best_fit_index)
                else:
                    n_bins += 1
                    free_capacity, bin_no = capacity, n_bins
                if free_capacity > size:
                    insort(open_bins, (free_capacity - size, bin_no))
                bins.append(bin_no)
            yield _append_numeric_columns(batch, bin_no=bins)

    flagged = df.withColumn(
        "_is_first", _is_first_in_group(group_cols, [desc(size_col), *tiebreak_cols])
    )
    return flagged.mapInArrow(
        pack_partition, f"{flagged.schema.toDDL()}, bin_no bigint"
    ).drop("_is_first")


def _is_first_in_group(
    group_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> Column:
    """Flag the first row of each group. The window also sorts each partition by the group and order columns."""
    return row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols)) == 1


def _append_numeric_columns(
    batch: pa.RecordBatch, **columns: list[int]
) -> pa.RecordBatch:
    for name, values in columns.items():
        batch = batch.append_column(name, pa.array(values, pa.int64()))
    return batch
