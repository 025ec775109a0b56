"""A quality classifier: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features approximate a Gaussian kernel (Rahimi and Recht, "Random Features for Large-Scale
Kernel Machines", 2007). Each partition accumulates its own normal equations, so training uses every labelled row
while only fixed-size matrices are aggregated. The sums are kept per fold, which gives each row an out-of-fold
score. Those scores are used for calibration by isotonic regression.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, count, lit, pmod, xxhash64

from loadbay.llm.batches import to_matrix
from loadbay.llm.text_statistics import STATISTICS, compute_text_statistics
from loadbay.workspace import checkpoint

_FOLDS = 4
_ROWS_PER_TASK = 25_000
# Ridge targets are 0 and 1. For calibration, scores are clipped to [-1, 2] and rounded to this many bins per unit.
_SCORE_STEPS = 1000


@dataclass(frozen=True)
class FourierFeatures:
    """Cosine features whose inner products approximate exp(-d^2 / (2 * bandwidth^2)) for standardised distance d."""

    centre: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls,
        mean: np.ndarray,
        std: np.ndarray,
        n_features: int,
        bandwidth: float,
        seed: int,
    ) -> "FourierFeatures":
        rng = np.random.default_rng(seed)
        frequencies = rng.normal(size=(len(mean), n_features)) / (
            bandwidth * std[:, None]
        )
        return cls(mean, frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def of(self, statistics: pa.ListArray) -> np.ndarray:
        """Return one feature row per list of statistics, with a trailing 1 for the intercept."""
        angles = (
            to_matrix(statistics, len(self.centre)) - self.centre
        ) @ self.frequencies + self.phases
        return np.column_stack(
            [np.sqrt(2 / len(self.phases)) * np.cos(angles), np.ones(len(angles))]
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and the isotonic calibration curve that maps ridge scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``ridge_score`` and calibrated ``score`` for each ``compute_text_statistics`` row."""

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                # Round off floating-point noise, which depends on a row's position in its batch.
                ridge_score = (
                    self.features.of(batch["statistics"]) @ self.weights
                ).round(9)
                score = np.interp(
                    ridge_score, self.ridge_scores, self.probabilities
                ).clip(0, 1)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "ridge_score": ridge_score,
                        "score": score,
                    }
                )

        schema = (
            statistics.select("doc_id")
            .schema.add("ridge_score", "double")
            .add("score", "double")
        )
        return statistics.mapInArrow(score_batches, schema)


def score_quality(
    documents: DataFrame, labels: DataFrame, **options: float
) -> DataFrame:
    """Train on ``labels`` and return ``doc_id``, ``ridge_score`` and ``score`` for every row of ``documents``.

    The score is the probability of label 1 and depends only on the full text. Null text is treated as empty.
    Duplicate rows and null ids are scored normally, and other columns are ignored. See ``fit_quality`` for
    label handling and options.
    """
    statistics = checkpoint(compute_text_statistics(documents))
    return fit_quality(statistics, labels, **options).score(statistics)


def fit_quality(
    statistics: DataFrame,
    labels: DataFrame,
    n_features: int = 384,
    bandwidth: float = 4.0,
    penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit the model on every row of ``statistics`` whose ``doc_id`` has a ``label`` of 0 or 1.

    Other labels and null ids are ignored, and multiple labels for one id are averaged. With no labelled rows
    every score is 0.5; with a single class every score equals that class's label.
    """
    targets_df = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    # Assign duplicate texts to the same fold to prevent leakage into the calibration scores.
    fold = pmod(xxhash64("statistics"), lit(_FOLDS))
    train_df = checkpoint(
        statistics.join(targets_df, "doc_id").select(
            "statistics", "label", fold.alias("fold")
        )
    )
    stat_cols = [col("statistics")[i] for i in range(len(STATISTICS))]
    moments = (
        array(*(coalesce(F.round(agg(c), 4), lit(0.0)) for c in stat_cols))
        for agg in (avg, F.std)
    )
    n_examples, mean, std = train_df.select(count("*"), *moments).first()
    features = FourierFeatures.draw(
        np.array(mean), np.maximum(std, 0.05), n_features, bandwidth, seed
    )
    if n_examples == 0:
        return QualityModel(
            features, np.zeros(n_features + 1), np.zeros(1), np.full(1, 0.5)
        )

    train_df = train_df.coalesce(n_examples // _ROWS_PER_TASK + 1)
    fold_sums = _normal_equations(train_df, features)
    total = fold_sums.sum(axis=0)
    oof_weights = np.stack(
        [_solve_ridge(total - fold_sum, penalty) for fold_sum in fold_sums]
    )
    return QualityModel(
        features,
        _solve_ridge(total, penalty),
        *_calibrate(train_df, features, oof_weights),
    )


def _normal_equations(train_df: DataFrame, features: FourierFeatures) -> np.ndarray:
    """Return the augmented matrix [Z'Z | Z'y] for each fold, where Z holds its features and y its labels."""
    shape = (_FOLDS, len(features.phases) + 1, len(features.phases) + 2)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            rows = np.column_stack([features.of(batch["statistics"]), batch["label"]])
            for fold in range(_FOLDS):
                fold_rows = rows[batch["fold"].to_numpy() == fold]
                sums[fold] += fold_rows[:, :-1].T @ fold_rows
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    cells = (
        train_df.mapInArrow(sum_partition, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    return np.bincount(cells[0].to_numpy(), cells[1].to_numpy()).reshape(shape)


def _solve_ridge(equations: np.ndarray, penalty: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + penalty * np.eye(len(equations)), equations[:, -1]
    )


def _calibrate(
    train_df: DataFrame, features: FourierFeatures, oof_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic curve from out-of-fold ridge scores to labels. ``oof_weights[k]`` is trained without fold k."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ridge_score = np.einsum(
                "ij,ij->i",
                features.of(batch["statistics"]),
                oof_weights[batch["fold"].to_numpy()],
            )
            score_bin = (ridge_score.clip(-1, 2) * _SCORE_STEPS).round() / _SCORE_STEPS
            yield pa.record_batch({"step": score_bin, "label": batch["label"]})

    scored_df = train_df.mapInArrow(score_batches, "step double, label double")
    bins_df = checkpoint(
        scored_df.groupBy("step")
        .agg(avg("label").alias("label"), count("*").alias("weight"))
        .coalesce(1)
    )
    calibrator = IsotonicRegression(featuresCol="step", weightCol="weight").fit(bins_df)
    return calibrator.boundaries.toArray(), calibrator.predictions.toArray()
