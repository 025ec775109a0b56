import math

import numpy as np
import pytest

from loadbay.llm.kmeans_tree import KMeansTree
from loadbay.llm.neighbours import TreeIndex, nearest_neighbours
from tests.helpers import values
from tests.llm.corpora import table, with_conflicting_columns


def _make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        table(spark, "vec_id bigint, embedding array<float>", rows),
        ["leaf", "norm", "score", "shard"],
    )


def _generate_clustered_vectors(n_vectors: int, spread: float) -> np.ndarray:
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(30, 16))[
        rng.integers(30, size=n_vectors)
    ] + spread * rng.normal(size=(n_vectors, 16))
    return (
        (vectors * rng.uniform(0.5, 2, (n_vectors, 1)))
        .astype(np.float32)
        .astype(np.float64)
    )


def _find_exact_neighbours(vectors: np.ndarray, k: int) -> list[tuple[int, int]]:
    def find_top_k(query_id: int) -> list[int]:
        ranked_ids = np.argsort(
            -(vectors * vectors[query_id]).sum(axis=1), kind="stable"
        )
        return ranked_ids[ranked_ids != query_id][:k].tolist()

    return [
        (query_id, neighbour_id)
        for query_id in range(0, len(vectors), 20)
        for neighbour_id in find_top_k(query_id)
    ]


@pytest.mark.parametrize("spread", [0.3, 5.0])
def test_recall_against_brute_force(spark, spread):
    vectors = _generate_clustered_vectors(6000, spread)
    embeddings_df = _make_embeddings_df(spark, enumerate(vectors.tolist()))
    neighbours = nearest_neighbours(
        embeddings_df,
        embeddings_df.filter("vec_id % 20 = 0"),
        n_trials=60,
        shard_values=16_000,
    ).collect()
    assert len(neighbours) == 300 * 20
    assert len(
        {(row.query_id, row.vec_id) for row in neighbours}
        & set(_find_exact_neighbours(vectors, 20))
    ) >= 0.9 * len(neighbours)
    assert [row.score for row in neighbours] == pytest.approx(
        [vectors[row.query_id] @ vectors[row.vec_id] for row in neighbours]
    )


def test_calibration_probes_more_leaves_for_higher_recall_but_prunes_most(spark):
    embeddings_df = _make_embeddings_df(
        spark, enumerate(_generate_clustered_vectors(6000, 0.3).tolist())
    )
    index = TreeIndex.build(embeddings_df, sample_values=48_000)
    calibration_queries = embeddings_df.filter("vec_id < 50").toArrow()
    assert index.sizes.sum() == 6000
    assert (
        index.calibrate(calibration_queries, 20, 0.3)
        < index.calibrate(calibration_queries, 20, 0.95)
        < len(index.tree.leaves()) / 3
    )


def test_best_bin_first_search_visits_every_leaf_once():
    vectors = _generate_clustered_vectors(500, 1.0)
    tree = KMeansTree.fit(
        vectors,
        np.linalg.norm(vectors, axis=1).max(),
        branching=3,
        leaf_rows=10,
        seed=0,
    )
    assert sorted(tree.best_bins(vectors[0])) == sorted(tree.leaves())
    assert set(tree.leaf_of(vectors)) <= set(tree.leaves())


@pytest.mark.parametrize("n_vectors", [2000, 20_000])
def test_leaf_size_is_bounded_when_table_exceeds_sample_size(spark, n_vectors):
    vectors = _generate_clustered_vectors(n_vectors, 0.3)
    embeddings_df = _make_embeddings_df(spark, enumerate(vectors.tolist()))
    index = TreeIndex.build(
        embeddings_df, sample_values=16 * 200, leaf_rows=16, max_leaf_rows=100
    )
    assert index.sizes.sum() == n_vectors and index.sizes.max() <= 100
    assert sorted(index.tree.best_bins(vectors[0])) == sorted(index.tree.leaves())

    n_probes = index.calibrate(
        embeddings_df.filter("vec_id % 20 = 1 AND vec_id < 2000").toArrow(), 20, 0.95
    )
    neighbours = values(
        index.search(embeddings_df.filter("vec_id % 20 = 0"), 20, n_probes),
        "query_id vec_id",
    )
    assert (
        len(set(neighbours) & set(_find_exact_neighbours(vectors, 20)))
        >= 0.9 * n_vectors
    )
    assert n_probes < len(index.tree.leaves()) / 4


def test_tree_at_size_limit_allows_oversized_leaves_and_indexes_all_vectors(spark):
    embeddings_df = _make_embeddings_df(
        spark, enumerate(_generate_clustered_vectors(3000, 0.3).tolist())
    )
    index = TreeIndex.build(
        embeddings_df,
        sample_values=16 * 100,
        leaf_rows=16,
        max_leaf_rows=50,
        tree_values=17 * 40,
    )
    assert 17 * 30 < index.tree.centres.size <= 17 * 40
    assert index.sizes.sum() == 3000 and index.sizes.max() > 50


def test_only_leaf_with_duplicate_vectors_exceeds_size_limit(spark):
    vectors = _generate_clustered_vectors(3000, 1.0)
    vectors[::3] = vectors[0]
    embeddings_df = _make_embeddings_df(spark, enumerate(vectors.tolist()))
    *_, second_largest, largest = sorted(
        TreeIndex.build(
            embeddings_df, sample_values=16 * 200, leaf_rows=16, max_leaf_rows=100
        ).sizes
    )
    assert second_largest <= 100 and 1000 <= largest <= 1100


def test_breaks_ties_by_lowest_id_when_duplicate_vectors_span_shards(strained):
    vectors = _generate_clustered_vectors(600, 1.0)
    vectors[::3] = 3 * vectors[0].round()
    embeddings_df = _make_embeddings_df(strained, enumerate(vectors.tolist()))
    neighbours_df = nearest_neighbours(
        embeddings_df,
        embeddings_df.filter("vec_id % 20 = 0"),
        k=5,
        recall=1.0,
        shard_values=800,
    )
    assert values(
        neighbours_df, "query_id vec_id", "query_id rank"
    ) == _find_exact_neighbours(vectors, 5)


def test_handles_edge_case_rows(spark):
    unusable_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [math.nan, 1],
        [math.inf, 1],
        [1, 2, 3],
    ]
    rows = [
        *enumerate(unusable_vectors, 10),
        (None, [9, 9]),
        (1, [1, 0]),
        (2, [-2, 0]),
        (2, [-2, 0]),
        (3, [0, 1]),
        (3, [5, 5]),
    ]
    embeddings_df = _make_embeddings_df(spark, rows)
    assert values(
        nearest_neighbours(embeddings_df, embeddings_df), "query_id rank vec_id score"
    ) == [
        (1, 1, 3, 0.0),
        (1, 2, 2, -2.0),
        (2, 1, 3, 0.0),
        (2, 2, 1, -2.0),
        (3, 1, 1, 0.0),
        (3, 2, 2, 0.0),
    ]
    assert nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id >= 10")
    ).isEmpty()
    assert nearest_neighbours(
        embeddings_df.filter("vec_id = 1"), embeddings_df.filter("vec_id = 1")
    ).isEmpty()


def test_finds_neighbours_for_vectors_of_less_common_dimension(spark):
    embeddings_df = _make_embeddings_df(
        spark, enumerate([[1, 0], [2, 0], [0, 1], [1, 2, 3], [1, 1, 1]])
    )
    neighbours_df = nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id IN (0, 3)")
    )
    assert values(neighbours_df, "query_id rank vec_id score") == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 0.0),
        (3, 1, 4, 6.0),
    ]
