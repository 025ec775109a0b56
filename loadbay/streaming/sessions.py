"""Sessionize orders by recipient to find those that can ship together.

Spark's streaming session windows emit a session only after the watermark closes it, and then drop late
lines. Here, open sessions are visible immediately, and a line arriving days late can still merge two sessions.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    countDistinct,
    expr,
    lag,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from loadbay.functions.aggregates import total
from loadbay.functions.clock import HOUR_MICROS, period_number
from loadbay.operators.sizing import byte_size, hint_join_by_size, prepare_lookup_table
from loadbay.sinks.store import Load, Store, Table
from loadbay.streaming.runner import start_load_query
from loadbay.workspace import cached

# Distinct order counts are not additive when sessions merge, so the lines are stored, pre-aggregated per batch.
VISITS = Table(
    "visits",
    "exported_at timestamp, recipient string, order_id string, batch int, n_lines bigint, cases bigint",
    key=("exported_at", "recipient", "order_id", "batch"),
)
SESSIONS = Table(
    "sessions",
    "recipient string, first_at timestamp, last_at timestamp, n_orders bigint, n_lines bigint, cases bigint",
    key=("last_at", "recipient"),
)


def track_recipient_sessions(
    lines: DataFrame, store_dir: str, interval: str | None = None, gap_hours: int = 6
) -> StreamingQuery:
    """Track each recipient's sessions. A gap of more than ``gap_hours`` starts a new session."""
    return start_load_query(
        lines, store_dir, partial(_update_sessions, gap_hours=gap_hours), interval
    )


def _update_sessions(batch: DataFrame, load: Load, gap_hours: int) -> None:
    """Recompute each recipient's sessions only for the time range affected by the batch."""
    new_visits = load.upsert(
        VISITS, _aggregate_visits(batch).withColumn("batch", lit(load.number))
    )
    new_ranges = _compute_time_ranges(new_visits, "exported_at", "exported_at")
    affected_sessions = find_mergeable_sessions(new_ranges, load.before, gap_hours)
    ranges = _compute_time_ranges(
        new_ranges.union(affected_sessions.select("recipient", "first_at", "last_at")),
        "since",
        "until",
    )
    with cached(affected_sessions), cached(ranges), cached(
        _read_visits_in_ranges(ranges, load.after)
    ) as visits:
        load.replace(SESSIONS, affected_sessions, _sessionize(visits, gap_hours))


def find_mergeable_sessions(
    ranges: DataFrame, store: Store, gap_hours: int
) -> DataFrame:
    """Return the stored sessions that lines for a ``recipient`` between ``since`` and ``until`` could extend or merge.

    Sessions are stored sorted by end time, so the scan skips those that ended too early.
    """
    n_bytes, earliest = ranges.select(byte_size(), unix_micros(F.min("since"))).first()
    cutoff = timestamp_micros(lit((earliest or 0) - gap_hours * HOUR_MICROS))
    return (
        store.current(SESSIONS)
        .filter(col("last_at") >= cutoff)
        .join(hint_join_by_size(ranges, n_bytes), "recipient")
        .filter(
            f"last_at >= since - INTERVAL {gap_hours} HOURS AND first_at <= until + INTERVAL {gap_hours} HOURS"
        )
    )


def _aggregate_visits(lines: DataFrame) -> DataFrame:
    return (
        lines.dropna(subset=["order_id", "recipient"])
        .groupBy("exported_at", "recipient", "order_id")
        .agg(count("*").alias("n_lines"), total("qty").alias("cases"))
    )


def _compute_time_ranges(
    df: DataFrame, start_column: str, end_column: str
) -> DataFrame:
    return df.groupBy("recipient").agg(
        F.min(start_column).alias("since"), F.max(end_column).alias("until")
    )


def _read_visits_in_ranges(ranges: DataFrame, store: Store) -> DataFrame:
    """Read the visits within ``ranges``. Visits are sorted by time, so the scan skips those before the first range."""
    n_bytes, earliest = ranges.select(byte_size(), unix_micros(F.min("since"))).first()
    recent = store.current(VISITS).filter(
        col("exported_at") >= timestamp_micros(lit(earliest or 0))
    )
    return recent.join(hint_join_by_size(ranges, n_bytes), "recipient").filter(
        "exported_at BETWEEN since AND until"
    )


def _sessionize(visits: DataFrame, gap_hours: int) -> DataFrame:
    """Group visits into sessions using time buckets of ``gap_hours``, which can never contain two sessions.

    The window runs over buckets rather than lines, so its size is bounded by the time range even for a hot key.
    """
    bucketed = visits.withColumn(
        "slot", period_number("exported_at", gap_hours * HOUR_MICROS)
    )
    window = Window.partitionBy("recipient").orderBy("slot")
    session_start = expr(
        f"max(if(start <= end_before + INTERVAL {gap_hours} HOURS, NULL, start))"
    )
    session_starts = (
        bucketed.groupBy("recipient", "slot")
        .agg(
            F.min("exported_at").alias("start"),
            lag(F.max("exported_at")).over(window).alias("end_before"),
        )
        .select("recipient", "slot", session_start.over(window).alias("first_at"))
    )
    return (
        bucketed.join(prepare_lookup_table(session_starts), ["recipient", "slot"])
        .groupBy("recipient", "first_at")
        .agg(
            F.max("exported_at").alias("last_at"),
            countDistinct("order_id").alias("n_orders"),
            F.sum("n_lines").alias("n_lines"),
            F.sum("cases").alias("cases"),
        )
    )
