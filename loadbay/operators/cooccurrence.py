"""Item co-occurrence counts, computed without enumerating the pairs in each basket.

The counts are the entries of ``X.T @ X``, where X is the basket-by-item incidence matrix. The product is
split into fixed-size square tiles. Each task multiplies its own baskets tile by tile and emits one partial
count per pair, so neither its memory usage nor its output size depends on item popularity.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list

TILE_ITEMS = 256


def pair_counts(basket_items: DataFrame, tile_size: int = TILE_ITEMS) -> DataFrame:
    """Count the shared baskets (``n_both``) of each co-occurring pair ``item_a`` < ``item_b``.

    ``basket_items`` must have distinct rows with a 0-based ``item`` index; all other columns form the basket key.
    Giving popular items the lowest indices keeps most baskets within one tile.
    """
    basket_cols = [name for name in basket_items.columns if name != "item"]
    baskets = (
        basket_items.groupBy(*basket_cols)
        .agg(collect_list("item").alias("items"))
        .filter("size(items) > 1")
    )
    tiles = (
        baskets.selectExpr(
            "items",
            f"array_distinct(transform(items, i -> i div {tile_size})) AS bands",
        )
        .selectExpr("items", "bands", "explode(bands) AS row_band")
        .selectExpr(
            "items",
            "row_band",
            "explode(filter(bands, band -> band >= row_band)) AS column_band",
        )
        .selectExpr(
            "row_band",
            "column_band",
            f"filter(items, i -> i div {tile_size} = row_band) AS row_items",
            f"filter(items, i -> i div {tile_size} = column_band) AS column_items",
        )
        .sortWithinPartitions("row_band", "column_band")
    )

    def multiply_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (row_band, column_band), tile_batches in groupby(
            _split_batches_by_tile(batches), key=itemgetter(0)
        ):
            counts = np.zeros((tile_size, tile_size), np.int64)
            for _, batch in tile_batches:
                left, right = (
                    _build_incidence_matrix(batch[name], tile_size)
                    for name in ("row_items", "column_items")
                )
                counts += (left.T @ right).astype(np.int64)
            a, b = np.nonzero(np.triu(counts, 1) if row_band == column_band else counts)
            yield pa.record_batch(
                {
                    "item_a": a + row_band * tile_size,
                    "item_b": b + column_band * tile_size,
                    "n": counts[a, b],
                }
            )

    partial_counts = tiles.mapInArrow(
        multiply_tiles, "item_a bigint, item_b bigint, n bigint"
    )
    return partial_counts.groupBy("item_a", "item_b").agg(F.sum("n").alias("n_both"))


def _split_batches_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    """Split sorted batches at tile boundaries."""
    for batch in batches:
        tiles = np.column_stack(
            [batch["row_band"].to_numpy(), batch["column_band"].to_numpy()]
        )
        starts = np.flatnonzero(np.diff(tiles, axis=0, prepend=-1).any(axis=1))
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield tuple(tiles[start]), batch.slice(start, stop - start)


def _build_incidence_matrix(baskets: pa.ListArray, tile_size: int) -> np.ndarray:
    matrix = np.zeros((len(baskets), tile_size), np.float32)
    basket_indices = np.repeat(
        np.arange(len(baskets)), baskets.value_lengths().to_numpy()
    )
    matrix[basket_indices, baskets.flatten().to_numpy() % tile_size] = 1
    return matrix
