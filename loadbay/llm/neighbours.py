"""Approximate nearest neighbour search by inner product, using a hierarchical k-means tree.

The top of the tree is fitted on a bounded sample, and every vector is then assigned to a leaf. Tasks fit a
subtree for each oversized leaf, so a larger table gets more leaves rather than larger ones.

Leaves are concatenated and split into equal-sized shards, so small leaves share a shard and a leaf with many
duplicates spans several. Each query traverses the tree in best-bin-first order and is routed to the shards of the
leaves it probes. The probe count is increased until a sample of trial queries reaches the target recall, measured
against a brute-force search over all vectors.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    expr,
    floor,
    from_json,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from loadbay.llm.batches import to_matrix
from loadbay.llm.kmeans_tree import KMeansTree
from loadbay.llm.top_products import NEIGHBOUR_SCHEMA, top_k_inner_products
from loadbay.workspace import checkpoint

_SEARCH_GROWTH_FACTOR = 1.1
_QUERIES_PER_BLOCK = 2048
_QUERIES_PER_BATCH = 64
_QUERIES_PER_TASK = 50_000


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    n_trials: int = 256,
    **options: int,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's approximate top ``k`` neighbours.

    Both tables have an integer ``vec_id`` and an ``embedding``. The score is the exact inner product in double
    precision, with ties broken by the smaller id. A query never matches its own id, and matches all other vectors
    if there are at most ``k``. ``n_trials`` queries are used to calibrate the search to the target ``recall``;
    ``options`` are passed to ``TreeIndex.build``.

    Rows are skipped if the id is null, or the vector is null, zero, or has a null or non-finite component. Inner
    products require matching dimensions, so vectors are indexed and searched separately for each dimension.
    Duplicate ids resolve to their lexicographically smallest vector. Other columns are ignored, and the result is
    empty if there are no vectors or no queries.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be positive, and recall above 0 and at most 1.")
    vectors = checkpoint(_deduplicate_vectors(embeddings))
    queries = checkpoint(_deduplicate_vectors(queries))
    neighbours = _rank_top_k(
        embeddings.sparkSession.createDataFrame([], NEIGHBOUR_SCHEMA).limit(0), k
    )
    dim_col = size("embedding")
    for (dim,) in (
        queries.select(dim_col)
        .distinct()
        .intersect(vectors.select(dim_col).distinct())
        .collect()
    ):
        index = TreeIndex.build(vectors.filter(dim_col == dim), **options)
        dim_queries = queries.filter(dim_col == dim)
        neighbours = neighbours.union(
            index.search(
                dim_queries,
                k,
                index.calibrate(_sample(dim_queries, n_trials, seed=1), k, recall),
            )
        )
    return neighbours


@dataclass(frozen=True)
class TreeIndex:
    """A k-means tree, the number of vectors assigned to each node, and all ``vectors`` with their ``leaf``."""

    tree: KMeansTree
    sizes: np.ndarray
    vectors: DataFrame
    shard_rows: int

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        sample_values: int = 4_000_000,
        branching: int = 32,
        leaf_rows: int = 48,
        max_leaf_rows: int = 256,
        tree_values: int = 8_000_000,
        shard_values: int = 1_000_000,
        seed: int = 0,
    ) -> "TreeIndex":
        """Index every row. The input must be non-empty, with unique ids and valid vectors of the same dimension.

        Regardless of dimension, a sample and a shard hold about ``sample_values`` and ``shard_values`` scalars, and
        the tree, which is sent to every task, holds at most ``tree_values``. A node with more than ``leaf_rows``
        sampled vectors is split into up to ``branching`` children. A leaf exceeds ``max_leaf_rows`` vectors only if
        they are mostly duplicates or the tree is at its size limit; it is then scanned in full like any other leaf.
        """
        vectors = embeddings.select("vec_id", "embedding")
        dim, n_vectors, max_norm = vectors.select(
            F.max(size("embedding")), count("*"), F.max(_norm())
        ).first()
        sample_rows = max(sample_values // dim, 1)
        max_nodes = max(tree_values // (dim + 1), 1)
        fit = partial(
            KMeansTree.fit,
            longest=max_norm,
            branching=branching,
            leaf_rows=leaf_rows,
            seed=seed,
        )
        sample = _sample(vectors, sample_rows, seed, n_vectors)
        tree = fit(to_matrix(sample["embedding"], dim), max_nodes=max_nodes)
        n_checked = 0
        while n_checked < len(tree.children):
            index = cls._filed(tree, vectors, max(shard_values // dim, 1))
            oversized_counts = np.where(index.sizes > max_leaf_rows, index.sizes, 0)
            oversized_counts[:n_checked] = 0
            n_checked = len(tree.children)
            if oversized_counts.any():
                # At this rate a full sample leaf represents half of max_leaf_rows, leaving headroom for sampling error.
                sample_sizes = np.minimum(
                    oversized_counts * 2 * leaf_rows // max_leaf_rows, sample_rows
                )
                node_budgets = (
                    1
                    + oversized_counts
                    * (max_nodes - n_checked)
                    // oversized_counts.sum()
                )
                tree = tree.grafted(index._subtrees(fit, sample_sizes, node_budgets))
        return index

    @classmethod
    def _filed(
        cls, tree: KMeansTree, vectors: DataFrame, shard_rows: int
    ) -> "TreeIndex":
        dim = tree.centres.shape[1] - 1

        def assign_leaves(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column(
                    "leaf", pa.array(tree.leaf_of(to_matrix(batch["embedding"], dim)))
                )

        assigned = checkpoint(
            vectors.mapInArrow(
                assign_leaves, vectors.withColumn("leaf", lit(0)).schema.toNullable()
            )
        )
        counts = assigned.groupBy("leaf").count().toArrow()
        sizes = np.bincount(counts["leaf"], counts["count"], len(tree.children)).astype(
            np.int64
        )
        return cls(tree, sizes, assigned, shard_rows)

    def _subtrees(
        self,
        fit: Callable[..., KMeansTree],
        sample_sizes: np.ndarray,
        node_budgets: np.ndarray,
    ) -> dict[int, KMeansTree]:
        """Fit a subtree per leaf on executors, using about ``sample_sizes`` rows and at most ``node_budgets`` nodes."""
        dim = self.width

        def fit_leaf(rows: pa.Table) -> pa.Table:
            leaf = rows["leaf"][0].as_py()
            tree = fit(to_matrix(rows["embedding"], dim), max_nodes=node_budgets[leaf])
            ends = [child_range.stop for child_range in tree.children]
            return pa.table(
                {"leaf": [leaf], "centres": [tree.centres.ravel()], "ends": [ends]}
            )

        leaf_size, sample_size = (
            _array_literal(values)[col("leaf")] for values in (self.sizes, sample_sizes)
        )
        samples = self.vectors.filter(
            pmod(xxhash64("vec_id", "leaf"), leaf_size) < sample_size
        ).groupBy("leaf")
        subtrees = samples.applyInArrow(
            fit_leaf, "leaf bigint, centres array<double>, ends array<bigint>"
        ).toArrow()
        return {
            leaf.as_py(): KMeansTree(
                self.tree.longest,
                centres.values.to_numpy().reshape(-1, dim + 1),
                [range(*bounds) for bounds in pairwise([1, *ends.as_py()])],
            )
            for leaf, centres, ends in zip(*subtrees.columns)
        }

    @property
    def width(self) -> int:
        return self.tree.centres.shape[1] - 1

    def calibrate(self, trial_queries: pa.Table, k: int, recall: float) -> int:
        """Return the number of leaves to probe so that mean recall minus two standard errors reaches ``recall``."""
        ids = trial_queries["vec_id"].to_numpy()
        queries = to_matrix(trial_queries["embedding"], self.width)
        ground_truth = self._brute_force(ids, queries, k).toArrow()
        probe_ranks = []
        for query_id, query in zip(ids, queries):
            if leaves := ground_truth.filter(pc.field("query_id") == query_id)[
                "leaf"
            ].to_pylist():
                probe_ranks.append(self._turns(query, leaves))
        n_probes = 1
        while probe_ranks:
            recalls = np.array([np.mean(ranks <= n_probes) for ranks in probe_ranks])
            if recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls)) >= recall:
                break
            n_probes = math.ceil(n_probes * _SEARCH_GROWTH_FACTOR)
        return n_probes

    def _turns(self, query: np.ndarray, leaves: list[int]) -> np.ndarray:
        """Return the 1-based rank of each of ``leaves`` in the query's probe order, stopping once all are found."""
        traversal = enumerate(
            (leaf for leaf in self.tree.best_bins(query) if self.sizes[leaf]), 1
        )
        ranks = {}
        for leaf in leaves:
            while leaf not in ranks:
                rank, probed_leaf = next(traversal)
                ranks[probed_leaf] = rank
        return np.array([ranks[leaf] for leaf in leaves])

    def search(self, queries: DataFrame, k: int, n_probes: int) -> DataFrame:
        """Return each query's top ``k`` from its first ``n_probes`` leaves, probing more if needed to find ``k``."""
        dim = self.width
        offsets = np.zeros_like(self.sizes)
        leaves = self.tree.leaves()
        offsets[leaves] = self.sizes[leaves].cumsum() - self.sizes[leaves]
        leaf_offset, leaf_size = (
            _array_literal(values)[col("leaf")] for values in (offsets, self.sizes)
        )
        shard = floor(
            (leaf_offset + pmod(xxhash64("vec_id"), leaf_size)) / self.shard_rows
        )

        probes = checkpoint(self._probes(queries, k, n_probes, offsets))
        block_counts = checkpoint(
            probes.groupBy("shard").agg(
                ceil(count("*") / _QUERIES_PER_BLOCK).alias("n_blocks")
            )
        )
        salted_queries = probes.join(block_counts, "shard").withColumn(
            "block", pmod(xxhash64("vec_id"), "n_blocks")
        )
        shard_vectors = self.vectors.withColumn("shard", shard).join(
            block_counts.toDF("shard", "n_blocks"), "shard"
        )
        shard_vectors = shard_vectors.withColumn(
            "block", expr("explode(sequence(0, n_blocks - 1))")
        )

        def search_block(query_block: pa.Table, vectors: pa.Table) -> pa.Table:
            probed_leaves = query_block["leaves"].combine_chunks()
            queries_by_leaf = _group_by_key(
                pc.list_parent_indices(probed_leaves).to_numpy(),
                probed_leaves.flatten().to_numpy(),
            )
            vectors_by_leaf = _group_by_key(
                np.arange(len(vectors)), vectors["leaf"].to_numpy()
            )
            index_pairs = (
                (queries_by_leaf[leaf], indices)
                for leaf, indices in vectors_by_leaf.items()
                if leaf in queries_by_leaf
            )
            return top_k_inner_products(
                *_to_numpy_arrays(query_block, dim),
                *_to_numpy_arrays(vectors, dim),
                index_pairs,
                k,
            )

        cogrouped = salted_queries.groupBy("shard", "block").cogroup(
            shard_vectors.groupBy("shard", "block")
        )
        return _rank_top_k(cogrouped.applyInArrow(search_block, NEIGHBOUR_SCHEMA), k)

    def _probes(
        self, queries: DataFrame, k: int, n_probes: int, offsets: np.ndarray
    ) -> DataFrame:
        """Return one row per query and target ``shard``, with the ``leaves`` to probe in that shard."""
        tree = self.tree
        sizes = self.sizes
        dim = self.width
        first_shard = offsets // self.shard_rows
        n_shards = (offsets + sizes - 1) // self.shard_rows - first_shard + 1

        def route_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            routes = [
                list(_iter_probed_leaves(tree, sizes, query, n_probes, k))
                for query in to_matrix(batch["embedding"], dim)
            ]
            rows = np.repeat(np.arange(len(batch)), [len(route) for route in routes])
            leaves = np.concatenate(routes)
            spans = n_shards[leaves]
            shards = np.repeat(
                first_shard[leaves] - spans.cumsum() + spans, spans
            ) + np.arange(spans.sum())
            probes = pa.table(
                {
                    "row": rows.repeat(spans),
                    "shard": shards,
                    "leaf": leaves.repeat(spans).astype(np.int32),
                }
            )
            probes = (
                probes.group_by(["row", "shard"], use_threads=False)
                .aggregate([("leaf", "list")])
                .combine_chunks()
            )
            rows, shards, leaves = (
                probes[name].chunk(0) for name in ("row", "shard", "leaf_list")
            )
            return (
                batch.take(rows)
                .append_column("shard", shards)
                .append_column("leaves", leaves)
            )

        def route_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _QUERIES_PER_BATCH):
                    yield route_batch(batch.slice(start, _QUERIES_PER_BATCH))

        # Tree traversal is expensive relative to a query's byte size, so Spark must not coalesce partitions by size.
        n_tasks = max(
            queries.sparkSession.sparkContext.defaultParallelism,
            queries.count() // _QUERIES_PER_TASK,
        )
        queries = queries.select("vec_id", "embedding").repartition(n_tasks, "vec_id")
        return queries.mapInArrow(
            route_partition,
            f"{queries.schema.toNullable().toDDL()}, shard bigint, leaves array<int>",
        )

    def _brute_force(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> DataFrame:
        """Return the exact neighbours of a small set of queries, with each neighbour's ``leaf``."""
        dim = self.width

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                all_pairs = [(np.arange(len(query_ids)), np.arange(len(batch)))]
                neighbours = top_k_inner_products(
                    query_ids, queries, *_to_numpy_arrays(batch, dim), all_pairs, k
                )
                leaves = pc.take(
                    batch["leaf"], pc.index_in(neighbours["vec_id"], batch["vec_id"])
                )
                yield from neighbours.append_column("leaf", leaves).to_batches()

        vectors = self.vectors.coalesce(int(self.sizes.sum()) // self.shard_rows + 1)
        return _rank_top_k(
            vectors.mapInArrow(search_partition, f"{NEIGHBOUR_SCHEMA}, leaf int"), k
        )


def _norm() -> Column:
    """Return the L2 norm of ``embedding``, which is null, infinite or NaN if any component is."""
    return expr(
        "sqrt(aggregate(embedding, 0D, (sum, value) -> sum + double(value) * double(value)))"
    )


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    """Drop invalid rows and keep the lexicographically smallest vector for each id."""
    valid_df = df.filter(
        col("vec_id").isNotNull() & (_norm() > 0) & (_norm() < math.inf)
    )
    return valid_df.groupBy(col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _sample(
    df: DataFrame, limit: int, seed: int, n_rows: int | None = None
) -> pa.Table:
    """Return a deterministic sample of at most ``limit`` rows, independent of partitioning."""
    hash_bucket = pmod(xxhash64("vec_id", lit(seed)), max(n_rows or df.count(), 1))
    sampled_df = (
        df.filter(hash_bucket < 2 * limit + 32)
        .orderBy(hash_bucket, "vec_id")
        .limit(limit)
    )
    return sampled_df.select("vec_id", "embedding").toArrow()


def _iter_probed_leaves(
    tree: KMeansTree, sizes: np.ndarray, query: np.ndarray, n_probes: int, k: int
) -> Iterator[int]:
    n_leaves = n_vectors = 0
    for leaf in tree.best_bins(query):
        if sizes[leaf]:
            yield leaf
            n_leaves = n_leaves + 1
            n_vectors = n_vectors + sizes[leaf]
            if n_leaves >= n_probes and n_vectors > k:
                return


def _array_literal(values: np.ndarray) -> Column:
    return from_json(lit(str(values.tolist())), "array<bigint>")


def _to_numpy_arrays(
    rows: pa.Table | pa.RecordBatch, dim: int
) -> tuple[np.ndarray, np.ndarray]:
    return rows["vec_id"].to_numpy(), to_matrix(rows["embedding"], dim)


def _group_by_key(values: np.ndarray, keys: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return dict(zip(unique_keys.tolist(), np.split(values[order], starts[1:])))


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select(
        "query_id", rank.alias("rank"), *candidates.columns[1:]
    ).filter(col("rank") <= k)
