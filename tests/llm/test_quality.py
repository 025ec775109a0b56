import math
import random

import numpy as np
import pyarrow as pa
import pytest

from loadbay.llm.quality import FourierFeatures, fit_quality, score_quality
from loadbay.llm.text_statistics import STATISTICS, compute_text_statistics
from tests.helpers import values
from tests.llm.corpora import make_documents_df, generate_text, table

LABELS_SCHEMA = "doc_id bigint, label int"


def test_computes_statistics_for_short_and_null_text(spark):
    actual = values(
        compute_text_statistics(
            make_documents_df(spark, [(1, "Go go go go.\n#1\n#1"), (2, None)])
        ),
        "statistics",
        "doc_id",
    )
    stats = dict(zip(STATISTICS, actual[0], strict=True))
    assert stats["log_words"] == pytest.approx(math.log(7))
    assert (
        stats["distinct_word_share"],
        stats["top_word_share"],
        stats["stutter_share"],
    ) == (3 / 6, 3 / 6, 3 / 6)
    assert (stats["repeated_line_share"], stats["closed_line_share"]) == (1 / 3, 1 / 3)
    assert (
        stats["root_symbol_share"]
        == stats["root_digit_share"]
        == pytest.approx(math.sqrt(2 / 18))
    )
    assert actual[1] == [0] * len(STATISTICS)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    features = FourierFeatures.draw(np.zeros(3), np.ones(3), 20_000, 2.0, 0).of(
        pa.array(points.tolist())
    )[:, :-1]
    kernel = np.exp(-np.square(points[:, None] - points).sum(axis=2) / 8)
    assert np.abs(features @ features.T - kernel).max() < 0.03


def test_model_learns_nonlinear_decision_boundary(spark):
    rng = random.Random(0)
    lengths = [
        rng.choice([rng.randint(2, 10), rng.randint(40, 80), rng.randint(300, 500)])
        for _ in range(300)
    ]
    labels = np.array([40 <= length <= 80 for length in lengths])
    stats_df = compute_text_statistics(
        make_documents_df(
            spark,
            [
                (doc_id, generate_text(rng, length))
                for doc_id, length in enumerate(lengths)
            ],
        )
    )
    model = fit_quality(
        stats_df, table(spark, LABELS_SCHEMA, enumerate(labels[:200].astype(int)))
    )
    scores = np.array(values(model.score(stats_df), "score", "doc_id"))
    assert np.mean((scores[200:] >= 0.5) == labels[200:]) >= 0.97
    assert (np.diff(model.probabilities) >= 0).all()

    features = model.features.of(
        pa.array(values(stats_df, "statistics", "doc_id")[:200])
    )
    closed_form_weights = np.linalg.solve(
        features.T @ features + 0.1 * np.eye(features.shape[1]),
        features.T @ labels[:200],
    )
    assert model.weights == pytest.approx(closed_form_weights, abs=1e-6)


def test_scores_are_calibrated_with_noisy_labels(spark):
    rng = random.Random(1)
    texts = [
        generate_text(rng, 40) if doc_id % 2 else generate_text(rng, 40).upper()
        for doc_id in range(2000)
    ]
    labels = [
        (doc_id, int(rng.random() < (0.8 if doc_id % 2 else 0.2)))
        for doc_id in range(1600)
    ]
    scores = values(
        score_quality(
            make_documents_df(spark, enumerate(texts)),
            table(spark, LABELS_SCHEMA, labels),
        ),
        "score",
        "doc_id",
    )
    assert (np.mean(scores[1600::2]), np.mean(scores[1601::2])) == pytest.approx(
        (0.2, 0.8), abs=0.05
    )


@pytest.mark.parametrize(
    "labels, expected",
    [
        ([], 0.5),
        ([(1, None), (None, 1), (9, 0), (2, 7)], 0.5),
        ([(3, 1)], 1.0),
        ([(3, 0), (3, 1)], 0.5),
    ],
)
def test_handles_edge_case_rows_and_labels(strained, labels, expected):
    rows = [
        (1, None),
        (2, ""),
        (3, "a b"),
        (3, "a b"),
        (None, "😀"),
        (4, generate_text(random.Random(0), 400_000)),
    ]
    result_df = score_quality(
        make_documents_df(strained, rows),
        table(strained, LABELS_SCHEMA, labels),
        n_features=16,
    )
    assert values(result_df, "doc_id score") == [
        (doc_id, expected) for doc_id in (None, 1, 2, 3, 3, 4)
    ]
