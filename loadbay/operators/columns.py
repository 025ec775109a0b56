"""Operators that select columns by name, type or content. Column names may contain any characters."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from loadbay.functions import quoted

EXACT_TOTAL_TYPE = "decimal(38,2)"


@dataclass(frozen=True)
class ValueCounts:
    """A DataFrame's row count (``n_rows``) and non-null count per column (``n_values``)."""

    n_rows: int
    n_values: Mapping[str, int]

    @classmethod
    def of(cls, df: DataFrame) -> "ValueCounts":
        n_rows, *non_null_counts = count_non_nulls(df).first()
        return cls(n_rows, dict(zip(df.columns, non_null_counts)))


def count_non_nulls(df: DataFrame) -> DataFrame:
    """Return one row with the row count followed by each column's non-null count.

    Plain counts allow aggregate pushdown to the data source.
    """
    return df.selectExpr("count(*)", *(f"count({quoted(name)})" for name in df.columns))


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns, raising ``ValueError`` for unknown names, which ``DataFrame.drop`` would ignore."""
    missing_cols = sorted(set(columns) - set(df.columns))
    if missing_cols:
        raise ValueError(f"No such columns: {', '.join(missing_cols)}")
    return df.drop(*columns)


def drop_incomplete_columns(
    df: DataFrame, counts: ValueCounts | None = None
) -> DataFrame:
    """Drop every column that contains a null. Scans ``df`` once if ``counts`` is not provided."""
    counts = counts or ValueCounts.of(df)
    return df.select(
        *(quoted(name) for name in df.columns if counts.n_values[name] == counts.n_rows)
    )


def find_complete_columns(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each group's ``n_rows`` and a ``complete`` array naming the ``columns`` that have no nulls."""
    names = array(
        *(when(expr(f"count({quoted(name)}) = count(*)"), name) for name in columns)
    )
    return df.groupBy(*map(quoted, group_cols)).agg(
        count("*").alias("n_rows"), array_compact(names).alias("complete")
    )


def sum_numeric_columns(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each group's ``n_rows`` and the sum of each numeric column.

    Rows with a null group key are dropped. A sum is null if all its inputs are null.
    """
    keys = [quoted(name) for name in group_cols]
    sums = (
        F.sum(quoted(name)).alias(name)
        for name in _get_numeric_columns(df)
        if name not in group_cols
    )
    return df.dropna(subset=keys).groupBy(*keys).agg(count("*").alias("n_rows"), *sums)


def compute_column_totals(df: DataFrame) -> DataFrame:
    """Return one row per column: ``name``, non-null ``n_values`` and, if numeric, an exact two-decimal ``total``."""
    numeric_cols = set(_get_numeric_columns(df))
    totals = (
        struct(
            lit(name),
            count(quoted(name)),
            (
                F.sum(col(quoted(name)).cast(EXACT_TOTAL_TYPE))
                if name in numeric_cols
                else lit(None)
            ),
        ).cast(f"struct<name: string, n_values: bigint, total: {EXACT_TOTAL_TYPE}>")
        for name in df.columns
    )
    totals_array = array(*totals).cast(
        f"array<struct<name: string, n_values: bigint, total: {EXACT_TOTAL_TYPE}>>"
    )
    return df.agg(totals_array.alias("totals")).select(inline("totals"))


def _get_numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
