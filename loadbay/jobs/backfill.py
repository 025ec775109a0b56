"""Split historical data into chronological batches to replay through incremental jobs in arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)

from loadbay.operators.sizing import prepare_lookup_table

DEFAULT_N_BATCHES = 3


def split_into_batches(
    df: DataFrame, timestamp_col: str, n_batches: int = DEFAULT_N_BATCHES
) -> list[DataFrame]:
    """Split ``df`` into 1 to ``n_batches`` batches of similar size, earliest first. Each row is in exactly one."""
    probabilities = [i / n_batches for i in range(1, n_batches + 1)]
    quantiles = (
        df.select(
            percentile_approx(unix_micros(timestamp_col), probabilities, 100)
        ).first()[0]
        or []
    )
    batches, remaining = [], df
    for cutoff in sorted(set(quantiles))[:-1]:
        within_cutoff = col(timestamp_col) <= timestamp_micros(lit(cutoff))
        batches.append(remaining.filter(within_cutoff))
        remaining = df.filter(~within_cutoff)
    return [*batches, remaining]


def split_into_file_batches(
    lines: DataFrame, n_batches: int = DEFAULT_N_BATCHES
) -> list[DataFrame]:
    """Split order lines into batches by arrival time, keeping each export in a single batch."""
    files = prepare_lookup_table(
        lines.groupBy("source_file").agg(F.min("arrived_at").alias("arrived_at"))
    )
    return [
        lines.join(batch, "source_file", "left_semi")
        for batch in split_into_batches(files, "arrived_at", n_batches)
    ]
