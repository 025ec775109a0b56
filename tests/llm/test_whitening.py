"""Tests that compare whitening with double-precision LAPACK and exact integer arithmetic."""

import math

import numpy as np
import pytest

from loadbay.llm import queries
from loadbay.llm.eigen import refined_eigh
from loadbay.llm.whitening import Moments, Whitening, fit_whitening
from tests.llm.corpora import table, with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<double>"
SPECTRA = {
    "apart": np.linspace(1, 2, 40),
    "closer than float32 sees": np.r_[
        1 + 1e-9 * np.arange(6), 2 + 1e-12 * np.arange(4), np.linspace(3, 4, 10)
    ],
    "about as close as float32 sees": np.r_[
        1 + np.cumsum(np.logspace(-8, -4, 30)), 0.1, 3
    ],
    "equal": np.r_[np.ones(7), np.full(5, 2.0), np.zeros(4)],
    "all equal": np.ones(9),
    "twelve orders of magnitude": np.logspace(-6, 6, 50),
    "beyond the range of float32": np.linspace(1e60, 2e60, 8),
    "many": np.random.default_rng(1).uniform(size=300),
}


def _random_orthogonal_matrix(size, seed=0):
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]


@pytest.mark.parametrize("name", SPECTRA)
@pytest.mark.parametrize("seed", range(3))
def test_refined_eigenvectors_reach_double_precision(name, seed):
    spectrum = SPECTRA[name]
    rotation = _random_orthogonal_matrix(len(spectrum), seed)
    matrix = rotation * spectrum @ rotation.T
    eigenvalues, eigenvectors = refined_eigh(matrix)
    assert np.abs(eigenvalues - np.sort(spectrum)[::-1]).max() <= 1e-14 * spectrum.max()
    assert (
        np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max()
        <= 1e-14 * spectrum.max()
    )
    assert np.abs(eigenvectors.T @ eigenvectors - np.eye(len(spectrum))).max() <= 1e-14


def test_eigh_runs_only_in_float32_and_reruns_on_eigenvalue_clusters(monkeypatch):
    eigh_calls, original_eigh = [], np.linalg.eigh
    monkeypatch.setattr(
        np.linalg,
        "eigh",
        lambda matrix: eigh_calls.append((len(matrix), matrix.dtype))
        or original_eigh(matrix),
    )
    rotation = _random_orthogonal_matrix(5)
    _, eigenvectors = refined_eigh(
        rotation * [3, 1 + 2e-9, 1 + 1e-9, 1, 0] @ rotation.T
    )
    assert set(eigh_calls) == {(5, np.dtype("float32")), (3, np.dtype("float32"))}
    assert np.abs(eigenvectors.T @ rotation) == pytest.approx(np.eye(5), abs=1e-5)


def test_whitens_vectors_with_large_offset_and_ill_conditioned_covariance(strained):
    vectors = (
        np.random.default_rng(0).normal(size=(300, 6))
        * np.logspace(2, -2, 6)
        @ _random_orthogonal_matrix(6)
        + 1e7
    )
    df = with_conflicting_columns(
        table(strained, SCHEMA, enumerate(vectors.tolist())),
        ["vector", "whitened", "place"],
    )
    model = fit_whitening(df)
    whitened_df = model.apply(df)
    assert model.variances == pytest.approx(
        np.linalg.eigvalsh(np.cov(vectors.T, bias=True))[::-1], rel=1e-6
    )
    assert np.cov(
        [row.whitened for row in whitened_df.collect()], rowvar=False, bias=True
    ) == pytest.approx(np.eye(6), abs=1e-6)
    assert (
        whitened_df.columns == df.columns
        and Moments.of(whitened_df, "whitened").identity_error < 1e-6
    )


def test_drops_invalid_vectors_and_pads_short_ones(spark):
    valid_rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [4.0]), (3, [])]
    invalid_rows = [
        (4, None),
        (5, [None, 1.0]),
        (6, [math.nan, 1.0]),
        (7, [-math.inf, 1.0, 1.0]),
    ]
    df = table(spark, SCHEMA, valid_rows + invalid_rows)
    model = fit_whitening(df)
    assert (model.moments.n, model.moments.sums.tolist()) == (4, [6, 4])
    assert model.moments.covariance == pytest.approx(
        np.cov([[1, 1, 4, 0], [2, 2, 0, 0]], bias=True)
    )
    assert [row.vec_id for row in model.apply(df).collect()] == [1, 1, None, 3]


@pytest.mark.parametrize(
    "vectors, expected",
    [
        ([], []),
        ([[]], [[]]),
        ([[0.1, 0.7]] * 3, [[0, 0]] * 3),
        ([[0.0, 1.0], [2.0, 2.0]], [[-1, 0], [1, 0]]),
    ],
)
def test_zero_variance_components_whiten_to_zero(spark, vectors, expected):
    df = table(spark, SCHEMA, enumerate(vectors))
    assert [row.whitened for row in fit_whitening(df).apply(df).collect()] == list(
        map(pytest.approx, expected)
    )


def test_query_matches_exact_integer_arithmetic_and_lapack(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    embeddings = (
        spark.read.parquet(f"{data_dir}/embeddings.parquet").toArrow().sort_by("vec_id")
    )
    x = (
        np.floor(1024 * np.array(embeddings["embedding"].to_pylist())).astype(np.int64)
        + 100_000
    )
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = ((x - x.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues))[:, :-9:-1]

    result = (
        queries.whitened_embeddings(spark, data_dir)
        .orderBy("vec_id", "component")
        .toArrow()
    )

    actual = {
        name: result[name].to_numpy().reshape(len(x), 8) for name in result.column_names
    }
    assert (actual["component"] == np.arange(1, 9)).all() and (
        actual["n"] == len(x)
    ).all()
    assert (
        actual["deviation"].T == ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert (
        np.abs(
            actual["whitened"] * np.sign(actual["whitened"][0] * expected[0]) - expected
        ).max()
        < 1e-10
    )
    assert actual["explained"][0] == pytest.approx(
        eigenvalues[:-9:-1] / eigenvalues.sum(), rel=1e-12
    )
    assert 0 < actual["identity_error"].max() < 1e-12


def test_saved_model_round_trips_and_overwrites_previous_save(spark, tmp_path):
    df = table(
        spark,
        SCHEMA,
        enumerate(np.random.default_rng(2).normal(size=(30, 5)).tolist() + [[1.0]]),
    )
    for model in (
        fit_whitening(df.limit(0)),
        fit_whitening(df, n_components=3, fill=0.5),
    ):
        model.save(spark, f"{tmp_path}/fit [1]")
        loaded_model = Whitening.load(spark.newSession(), f"{tmp_path}/fit [1]")
        assert loaded_model.apply(df).collect() == model.apply(df).collect()
        assert np.array_equal(loaded_model.moments.covariance, model.moments.covariance)


def test_merged_moments_match_full_dataset_fit_with_large_offset(spark):
    rng = np.random.default_rng(3)
    batches = [
        [],
        (rng.normal(size=(40, 3)) + 1e7).tolist(),
        [],
        (rng.normal(5, 3, size=(7, 4)) + 1e7).tolist(),
    ]
    merged, *remaining = (
        Moments.of(table(spark, SCHEMA, enumerate(batch)), "embedding", 1e7)
        for batch in batches
    )
    for moments in remaining:
        merged = merged.merged(moments, 1e7)

    vectors = np.array([[*vector, 1e7][:4] for batch in batches for vector in batch])
    covariance = np.cov(vectors.T, bias=True)
    assert merged.n == 47 and merged.sums == pytest.approx(
        vectors.sum(axis=0), rel=1e-14
    )
    assert merged.covariance == pytest.approx(covariance, rel=1e-7)
    assert Whitening.of(merged, 2).variances == pytest.approx(
        np.linalg.eigvalsh(covariance)[:-3:-1], rel=1e-7
    )
