"""Split pairwise comparisons within a group into bounded-size tiles, spreading large groups across tasks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, expr, greatest, least, pmod, struct, xxhash64

from loadbay.operators.sizing import prepare_lookup_table


def replicate_to_tiles(
    members: DataFrame, group_col: str, member_col: str, weight: Column
) -> DataFrame:
    """Replicate each row of the materialized ``members`` to every ``tile`` it is in, adding ``block`` and ``side``.

    Each group is hashed into blocks whose ``weight`` sums to about 1. Each block forms a tile with only side 0, and
    each pair of blocks forms a tile with sides 0 and 1.
    """
    n_blocks = ceil(F.sum(weight)).cast("bigint").alias("_n_blocks")
    block_counts_df = prepare_lookup_table(
        members.groupBy(group_col).agg(n_blocks).filter("_n_blocks > 1")
    )
    blocked_df = members.join(block_counts_df, group_col, "left").fillna(
        {"_n_blocks": 1}
    )
    blocked_df = blocked_df.withColumn(
        "block", xxhash64(group_col, pmod(xxhash64(member_col), "_n_blocks"))
    )
    block_pairs_df = (
        blocked_df.withColumn("_nth", expr("explode(sequence(0L, _n_blocks - 1))"))
        .withColumn("other", xxhash64(group_col, "_nth"))
        .join(blocked_df.selectExpr("block AS other").distinct(), "other", "left_semi")
    )
    return with_tile(block_pairs_df).select(*members.columns, "tile", "block", "side")


def with_tile(block_pairs_df: DataFrame) -> DataFrame:
    """Derive each row's ``tile`` and ``side`` from its (``block``, ``other``) pair, then drop ``other``."""
    tile = struct(
        least("block", "other").alias("low"), greatest("block", "other").alias("high")
    )
    return block_pairs_df.withColumns(
        {"tile": tile, "side": expr("int(block > other)")}
    ).drop("other")
