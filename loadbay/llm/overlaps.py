"""Compute shingle set overlaps per fragment and aggregate them per pair of sets.

The unit of work is a tile, which compares the sets on side 0 with those on side 1, or with each other if it has
only one side. Overlap counts are shuffled as one compressed matrix per fragment. Links are emitted as a count per
set plus a spanning forest, so a large cluster of near-duplicates never expands to one row per pair.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    greatest,
    lit,
    sort_array,
    struct,
)

from loadbay.llm.shingle_sets import Shingling

_BLOCK_SHINGLES = 1_000_000
_STRIP_SHINGLES = 4096


def block_load(n_shingles_col: str, sets_per_block: int) -> Column:
    """Return the fraction of one tile side's capacity that a set uses."""
    return greatest(lit(1 / sets_per_block), col(n_shingles_col) / _BLOCK_SHINGLES)


def partial_overlaps(segments_df: DataFrame) -> DataFrame:
    """Compute the compressed ``overlaps`` matrix for each ``tile`` and ``fragment``.

    ``segments_df`` has one row per side, whose ``members`` are structs of ``side``, ``set_id`` and ``segment``.
    """

    def count_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrices = [
                zlib.compress(_overlap_matrix(members.values).tobytes(), 1)
                for members in batch["members"]
            ]
            yield pa.record_batch(
                {"tile": batch["tile"], "overlaps": pa.array(matrices, pa.binary())}
            )

    members = sort_array(flatten(collect_list("members"))).alias("members")
    schema = segments_df.select("tile").schema.add("overlaps", "binary")
    return (
        segments_df.groupBy("tile", "fragment")
        .agg(members)
        .mapInArrow(count_overlaps, schema)
    )


def summed_links(
    partials_df: DataFrame, members_df: DataFrame, shingling: Shingling
) -> DataFrame:
    """Return the linked document count (``n_links``) and component ``root`` per tile and linked ``set_id``.

    ``members_df`` has ``n_shingles``, ``n_copies``, ``n_differences`` and ``passed`` for each ``tile``, ``side`` and
    ``set_id``. The last two values come from ``crowds``; for a set outside any crowd, ``n_differences`` equals
    ``n_shingles`` and ``passed`` is empty. Links counted separately by a crowd are excluded.
    """

    def find_tile_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiles = zip(batch["members"], batch["overlaps"])
            yield pa.concat_batches(
                [
                    _find_links(members.values, parts.as_py(), shingling)
                    for members, parts in tiles
                ]
            )

    member = struct(
        "side", "set_id", "n_shingles", "n_copies", "n_differences", "passed"
    )
    members = sort_array(collect_list(member)).alias("members")
    overlaps_df = partials_df.groupBy("tile").agg(
        collect_list("overlaps").alias("overlaps")
    )
    tiles_df = members_df.groupBy("tile").agg(members).join(overlaps_df, "tile")
    return tiles_df.mapInArrow(
        find_tile_links, "set_id binary, n_links bigint, root binary"
    )


def _side_slices(members: pa.StructArray) -> tuple[slice, slice]:
    """Return the slices of a tile's members that form the rows and columns of its overlap matrix."""
    n_rows = np.count_nonzero(members.field("side").to_numpy() == 0)
    return slice(0, n_rows), slice(n_rows % len(members), len(members))


def _overlap_matrix(members: pa.StructArray, field: str = "segment") -> np.ndarray:
    """Multiply the two sides' incidence matrices, using only shingles that occur in more than one member."""
    segments = members.field(field).to_pylist()
    member_idx = np.repeat(
        np.arange(len(segments)), [len(segment) // 8 for segment in segments]
    )
    _, codes, counts = np.unique(
        np.frombuffer(b"".join(segments), np.uint64),
        return_inverse=True,
        return_counts=True,
    )
    is_shared = counts > 1
    member_idx = member_idx[is_shared[codes]]
    shingle_idx = (is_shared.cumsum() - 1)[codes[is_shared[codes]]]
    rows, columns = _side_slices(members)
    overlaps = np.zeros((rows.stop, columns.stop - columns.start), np.uint32)
    for start in range(0, is_shared.sum(), _STRIP_SHINGLES):
        in_strip = shingle_idx // _STRIP_SHINGLES == start // _STRIP_SHINGLES
        incidence = np.zeros(
            (len(segments), min(_STRIP_SHINGLES, is_shared.sum() - start)), np.float32
        )
        incidence[member_idx[in_strip], shingle_idx[in_strip] - start] = 1
        overlaps += (incidence[rows] @ incidence[columns].T).astype(np.uint32)
    return overlaps


def _find_links(
    members: pa.StructArray, partials: list[bytes], shingling: Shingling
) -> pa.RecordBatch:
    sizes = members.field("n_shingles").to_numpy()
    n_copies = members.field("n_copies").to_numpy()
    surplus = sizes - members.field("n_differences").to_numpy()
    rows, columns = _side_slices(members)
    overlaps = sum(
        np.frombuffer(zlib.decompress(partial), np.uint32).astype(np.int64)
        for partial in partials
    )
    total_size = sizes[rows, None] + sizes[columns]
    min_overlap = (surplus[rows, None] + surplus[columns]) // 2
    already_counted = shingling.linked(min_overlap, total_size) | (
        _overlap_matrix(members, "passed") > 0
    )
    linked = np.zeros((len(members), len(members)), bool)
    linked[rows, columns] = (
        shingling.linked(min_overlap + overlaps.reshape(rows.stop, -1), total_size)
        & ~already_counted
    )
    linked |= linked.T
    np.fill_diagonal(linked, False)
    ids = members.field("set_id")
    result = pa.record_batch(
        {
            "set_id": ids,
            "n_links": linked @ n_copies,
            "root": ids.take(_component_roots(linked)),
        }
    )
    return result.filter(linked.any(axis=1))


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's connected component, given a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        frontier = root = unvisited.argmax(keepdims=True)
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
