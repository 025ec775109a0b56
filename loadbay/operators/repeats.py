"""Operators that null out values already seen in an earlier row of the same group.

Nearly all groups are short. Each is collected into one row, where a single hash set finds the first occurrence
of every value in every column, so the cost per row is independent of group size. Long groups use only
aggregations, which distribute a single group across the cluster.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, sort_array, struct

from loadbay.operators.sizing import (
    GroupSizes,
    hint_shuffle_join,
    get_max_slice_rows,
    split_by_group_size,
)

SHORT_GROUP_ROWS = 16_384


def get_short_group_limit(spark: SparkSession) -> int:
    """Return the maximum row count of a group that may be collected into a single row."""
    return min(SHORT_GROUP_ROWS, get_max_slice_rows(spark))


def split_short_and_long(
    df: DataFrame, group_cols: Sequence[str], group_sizes: GroupSizes | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into short groups, repartitioned by group for ``blank_in_short_groups``, and long groups (or None)."""
    short_df, long_df = (
        group_sizes.split(df)
        if group_sizes
        else split_by_group_size(df, group_cols, get_short_group_limit(df.sparkSession))
    )
    return short_df.repartition(*group_cols), long_df


def blank_in_short_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Null out repeated values in a single pass over each group, comparing values as strings.

    Values are flattened row by row, each prefixed with a one-character column tag, with a numbered delimiter
    before each row. ``array_distinct`` keeps first occurrences, so the tags remaining after a delimiter identify
    the columns with a new value in that row.
    """
    column_tags = {name: chr(0x100 + i) for i, name in enumerate(columns)}
    non_key_cols = [
        name for name in df.columns if name not in (*group_cols, *order_cols)
    ]
    tagged_expr = ", ".join(
        f"'{tag}' || string(_row.{name})" for name, tag in column_tags.items()
    )
    distinct_expr = f"array_distinct(flatten(transform(_rows, (_row, _place) -> array(' ' || _place, {tagged_expr}))))"
    new_tags_expr = f"split(substr(array_join(transform({distinct_expr}, _cell -> left(_cell, 1)), ''), 2), ' ')"
    output_exprs = {name: f"_row.{name}" for name in (*order_cols, *non_key_cols)} | {
        name: f"if(contains(_new, '{tag}'), _row.{name}, NULL)"
        for name, tag in column_tags.items()
    }
    return (
        df.groupBy(*group_cols)
        .agg(
            sort_array(collect_list(struct(*order_cols, *non_key_cols))).alias("_rows")
        )
        .selectExpr(
            *group_cols, f"inline(arrays_zip(_rows, {new_tags_expr})) AS (_row, _new)"
        )
        .selectExpr(
            *(f"{output_exprs.get(name, name)} AS {name}" for name in df.columns)
        )
    )


def find_first_occurrences(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Return the rows where a value first occurs in its group, with previously seen values set to null."""
    *leading_order_cols, last_order_col = order_cols
    prefix_cols = [*group_cols, *leading_order_cols]
    # A numeric min uses hash aggregation, which shrinks the input to the sort-based struct min.
    first_positions = (
        df.groupingSets(
            [[*prefix_cols, name] for name in columns], *prefix_cols, *columns
        )
        .agg(F.min(last_order_col).alias(last_order_col))
        .groupBy(*group_cols, *columns)
        .agg(F.min(struct(*order_cols)).alias("_first"))
    )
    return (
        first_positions.select(*group_cols, "_first.*", *columns)
        .groupBy(*group_cols, *order_cols)
        .agg(*(expr(f"max({name}) AS {name}") for name in columns))
    )


def blank_repeats(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """In each of ``columns``, null out values that occur in any earlier row of the group.

    ``group_cols`` and ``order_cols`` together must form a unique, non-null key and must not overlap ``columns``.
    """
    short_df, long_df = split_short_and_long(df, group_cols)
    blanked = blank_in_short_groups(short_df, group_cols, order_cols, columns)
    if long_df is None:
        return blanked
    first_occurrences = find_first_occurrences(long_df, group_cols, order_cols, columns)
    return blanked.unionByName(
        long_df.drop(*columns).join(
            hint_shuffle_join(first_occurrences), [*group_cols, *order_cols], "left"
        )
    )
