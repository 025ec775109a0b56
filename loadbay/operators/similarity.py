"""Jaccard similarity self-join that uses MinHash LSH to avoid an all-pairs comparison.

Candidate pairs from LSH bands are verified by exact similarity, so there are no false positives. With the
defaults, the false negative rate is 0.4% at similarity 0.8 and negligible at 0.9.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, explode, expr, lit, xxhash64

from loadbay.operators.sizing import (
    prepare_lookup_table,
    get_max_slice_rows,
    split_by_group_size,
)
from loadbay.operators.tiles import replicate_to_tiles
from loadbay.workspace import checkpoint

BANDS = 48
HASHES_PER_BAND = 10
CROWDED_BUCKET = 64
_BLOCK_SETS = 256
_SETS_AT_ONCE = 64


def find_similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Return pairs ``id_a`` < ``id_b`` with a Jaccard ``similarity`` of at least ``threshold``.

    ``sets`` must be materialised, with an ``id`` and a ``members`` array of distinct non-negative integers.
    Buckets become skewed when their sets share only very frequent members. These are split by rare members,
    which loses no similar pairs. Buckets that are still large are compared in tiles, one task per tile.
    """
    buckets = checkpoint(
        sets.select("id", explode(_lsh_band_keys("members")).alias("bucket"))
    )
    buckets, skewed_buckets = split_by_group_size(
        buckets, ["bucket"], min(CROWDED_BUCKET, get_max_slice_rows(sets.sparkSession))
    )
    if skewed_buckets is not None:
        sub_buckets = skewed_buckets.join(_select_prefix_members(sets, threshold), "id")
        sub_buckets = checkpoint(
            sub_buckets.select("id", xxhash64("bucket", "member").alias("bucket"))
        )
        tiled = replicate_to_tiles(sub_buckets, "bucket", "id", lit(1 / _BLOCK_SETS))
        buckets = buckets.unionByName(
            tiled.select("id", xxhash64("tile").alias("bucket"))
        )
    candidates = (
        buckets.selectExpr("bucket", "id AS id_a")
        .join(buckets.selectExpr("bucket", "id AS id_b").hint("merge"), "bucket")
        .filter("id_a < id_b")
        .select("id_a", "id_b")
        .distinct()
    )
    return (
        candidates.join(sets.selectExpr("id AS id_a", "members AS a"), "id_a")
        .join(sets.selectExpr("id AS id_b", "members AS b"), "id_b")
        .selectExpr(
            "id_a",
            "id_b",
            "size(array_intersect(a, b)) / size(array_union(a, b)) AS similarity",
        )
        .filter(col("similarity") >= threshold)
    )


def _lsh_band_keys(members_col: str) -> Column:
    """Compute one bucket key per LSH band from multiply-xorshift hashes of the members."""
    rng = np.random.default_rng(0)
    multipliers_a, multipliers_b, weights = (
        rng.integers(2**63, size=(3, BANDS * HASHES_PER_BAND), dtype=np.uint64) | 1
    )

    def hash_sets(sets: pa.ListArray) -> np.ndarray:
        hashes = np.outer(
            sets.flatten().to_numpy().astype(np.uint64) + 1, multipliers_a
        )
        offsets = sets.offsets.to_numpy()
        signatures = np.minimum.reduceat(
            (hashes ^ (hashes >> 32)) * multipliers_b, offsets[:-1] - offsets[0]
        )
        return (
            (signatures * weights)
            .reshape(-1, HASHES_PER_BAND)
            .sum(axis=1)
            .view(np.int64)
        )

    @arrow_udf("array<bigint>")
    def compute_band_keys(batch: pa.Array) -> pa.Array:
        keys = [
            hash_sets(batch.slice(start, _SETS_AT_ONCE))
            for start in range(0, len(batch), _SETS_AT_ONCE)
        ]
        return pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * BANDS, np.concatenate(keys)
        )

    return compute_band_keys(members_col)


def _select_prefix_members(sets: DataFrame, threshold: float) -> DataFrame:
    """Select enough of each set's rarest members that any two similar sets share one (prefix filtering)."""
    members = sets.select("id", explode("members").alias("member"))
    ranked = (
        members.join(prepare_lookup_table(members.groupBy("member").count()), "member")
        .groupBy("id")
        .agg(
            expr("sort_array(collect_list(struct(count, member))).member AS by_rarity")
        )
    )
    prefix_length = f"size(by_rarity) - int(ceil(size(by_rarity) * {threshold})) + 1"
    return ranked.selectExpr(
        "id", f"explode(slice(by_rarity, 1, {prefix_length})) AS member"
    )
