"""Size-based join and partitioning strategies. Size metrics are collected by the job that materialises the table."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, count, expr

from loadbay.workspace import checkpoint, write_with_metrics

SLICE_ROWS_SETTING = "spark.loadbay.sliceRows"
BROADCAST_BYTES_SETTING = "spark.loadbay.broadcastBytes"
TASK_ROWS_SETTING = "spark.loadbay.taskRows"

# Spark streams shuffle writes for up to this many partitions. Above that, each map task buffers its rows in memory.
_STREAMED_PARTITIONS = 200
_MAX_OVERFILL = 4


def get_max_slice_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is split across tasks."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, "50000"))


def estimate_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Estimate the number of partitions needed to sort ``n_rows`` rows with bounded memory per task.

    Spark sizes partitions by compressed bytes, which is a poor estimate of memory usage for repetitive rows.
    """
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, "250000"))
    target_partitions, min_partitions = (
        math.ceil(n_rows / size)
        for size in (rows_per_task, _MAX_OVERFILL * rows_per_task)
    )
    return max(min(target_partitions, _STREAMED_PARTITIONS), min_partitions, 1)


def repartition_by_row_count(
    df: DataFrame, n_rows: int, *keys: Column | str
) -> DataFrame:
    """Repartition by ``keys`` into partitions of bounded size, given the approximate row count ``n_rows``.

    For small tables, Spark chooses the number of partitions.
    """
    n_partitions = estimate_num_partitions(df.sparkSession, n_rows)
    if n_partitions <= df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    return df.repartition(n_partitions, *keys)


def byte_size() -> Column:
    """Return an aggregate expression that estimates table size from the byte length of its rows as JSON."""
    return expr("coalesce(sum(octet_length(to_json(struct(*)))), 0)")


def fits_broadcast(df: DataFrame, n_bytes: int) -> bool:
    return n_bytes <= int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(32 * 1024 * 1024))
    )


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, for when both sides grow with order volume and neither is safe to broadcast."""
    return df.hint("merge")


def hint_join_by_size(df: DataFrame, n_bytes: int) -> DataFrame:
    """Broadcast ``df`` if ``n_bytes`` is within the broadcast threshold.

    Otherwise both sides of the join are shuffled, which lets adaptive query execution split skewed partitions.
    """
    return broadcast(df) if fits_broadcast(df, n_bytes) else hint_shuffle_join(df)


def prepare_lookup_table(df: DataFrame) -> DataFrame:
    """Checkpoint and measure the smaller side of a join, and mark it for broadcast if it is small enough."""
    checkpointed, metrics = write_with_metrics(checkpoint, df, n_bytes=byte_size())
    return hint_join_by_size(checkpointed, metrics["n_bytes"])


@dataclass(frozen=True)
class GroupSizes:
    """Checkpointed per-group ``summaries``, their count ``n_groups``, and the ``large`` group keys with a join hint."""

    summaries: DataFrame
    n_groups: int
    large: DataFrame | None

    @classmethod
    def store(
        cls, summaries: DataFrame, group_cols: Sequence[str], limit: int
    ) -> "GroupSizes":
        """Checkpoint ``summaries`` and find groups whose ``count`` exceeds ``limit``. Group keys must be non-null."""
        key_bytes = expr(
            f"sum(if(count > {limit}, octet_length(to_json(struct({', '.join(group_cols)}))), 0))"
        )
        checkpointed, metrics = write_with_metrics(
            checkpoint, summaries, n_groups=count("*"), n_bytes=key_bytes
        )
        large_keys = checkpointed.filter(f"count > {limit}").select(*group_cols)
        return cls(
            checkpointed,
            metrics["n_groups"],
            (
                hint_join_by_size(large_keys, metrics["n_bytes"])
                if metrics["n_bytes"]
                else None
            ),
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split ``df`` into rows of small groups and rows of large groups (None if there are none)."""
        if self.large is None:
            return df, None
        group_cols = self.large.columns
        return df.join(self.large, group_cols, "left_anti"), df.join(
            self.large, group_cols, "left_semi"
        )


def split_by_group_size(
    df: DataFrame, group_cols: Sequence[str], limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups with at most ``limit`` rows and larger groups (None if there are none)."""
    return GroupSizes.store(
        df.groupBy(*group_cols).count().filter(f"count > {limit}"), group_cols, limit
    ).split(df)
