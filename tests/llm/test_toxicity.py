import random

import numpy as np
import pyarrow as pa
import pytest

from loadbay.llm.batches import mix64
from loadbay.llm.subword_model import BUCKETS, GRAM_LENGTHS, Bags, SubwordModel
from loadbay.llm.toxicity import (
    cross_validate,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.helpers import values
from tests.llm.corpora import (
    make_documents_df,
    generate_text,
    table,
    insert_toxic_words,
)

LABELS_SCHEMA = "doc_id bigint, label int"
# Deliberate misspellings of the synthetic toxic words. None of them appears in the training texts.
MISSPELT_TOXIC_WORDS = ("zwixqeep", "YUXZWORRQ!", "qwozjik")


def _generate_texts(seed: int, count: int, **insults: tuple[str, ...]) -> list[str]:
    """Generate random texts, inserting toxic words into every fifth one."""
    rng = random.Random(seed)
    texts = [generate_text(rng, rng.randint(20, 200)) for _ in range(count)]
    return [
        text if doc_id % 5 else insert_toxic_words(rng, text, **insults)
        for doc_id, text in enumerate(texts)
    ]


def _fit_model(spark, rows, **options) -> SubwordModel:
    labels_df = table(
        spark,
        LABELS_SCHEMA,
        [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows]
        + [(None, 1), (1, None), (2, 9)],
    )
    return fit_toxicity(make_documents_df(spark, rows), labels_df, **options)


@pytest.fixture(scope="module")
def model(spark) -> SubwordModel:
    return _fit_model(spark, list(enumerate(_generate_texts(0, 500))))


@pytest.mark.parametrize("insults", [{}, {"insults": MISSPELT_TOXIC_WORDS}])
def test_classifies_held_out_texts_including_misspellings(spark, model, insults):
    scores = np.array(
        values(
            score_toxicity(
                make_documents_df(spark, enumerate(_generate_texts(1, 300, **insults))),
                model,
            ),
            "score",
            "doc_id",
        )
    )
    is_toxic = np.arange(300) % 5 == 0
    assert np.mean(scores[is_toxic] >= 0.5) >= 0.9
    assert np.mean(scores[~is_toxic] >= 0.5) <= 0.01


def test_training_sample_is_bounded_and_order_independent(spark, monkeypatch):
    monkeypatch.setattr(
        SubwordModel, "fit", lambda texts, labels: (texts.to_pylist(), labels.tolist())
    )
    rows = list(enumerate(_generate_texts(0, 200)))
    texts, labels = _fit_model(spark, rows, sample_rows=20)
    assert sorted(labels) == [0] * 10 + [1] * 10
    assert _fit_model(spark, rows[::-1] + rows, sample_rows=20) == (texts, labels)
    texts, _ = _fit_model(spark, rows, sample_bytes=10_000)
    assert 5_000 < len("".join(texts).encode()) <= 10_000


def test_handles_edge_case_rows(strained, model):
    rng = random.Random(2)
    text_with_toxic_suffix = f"{generate_text(rng, 200_000)} {'zwixqueep ' * 8000}"
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "ba den"),
        (4, "ba den"),
        (None, "ba den"),
        (5, text_with_toxic_suffix),
    ]
    documents_df = make_documents_df(strained, rows)
    scores = values(score_toxicity(documents_df, model), "score", "doc_id")
    assert scores[0] == scores[4] == scores[5] and scores[1] == scores[2] == scores[3]
    filtered_df = drop_toxic(documents_df, model)
    assert filtered_df.columns == documents_df.columns
    assert values(filtered_df, "doc_id text") == [(None, "ba den"), *rows[:5]]


def test_model_fitted_without_labels_drops_nothing(spark):
    documents_df = make_documents_df(spark, [(1, "ba den")])
    untrained_model = fit_toxicity(documents_df, table(spark, LABELS_SCHEMA, []))
    assert values(score_toxicity(documents_df, untrained_model), "score") == [0.5]
    assert drop_toxic(documents_df, untrained_model).count() == 1


def test_cross_validation_ranks_trained_candidate_first(spark):
    documents_df = make_documents_df(spark, enumerate(_generate_texts(0, 300)))
    labels_df = table(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    )
    trained, untrained = cross_validate(
        documents_df, labels_df, [{"steps": 0}, {}]
    ).collect()
    assert trained.candidate == 1 and trained.f1 >= 0.9
    assert (untrained.precision, untrained.recall) == (0.2, 1.0)


def test_cross_validation_does_not_reward_overfitting(spark):
    rng = random.Random(5)
    documents_df = make_documents_df(
        spark, [(doc_id, generate_text(rng, 100)) for doc_id in range(300)]
    )
    arbitrary_labels_df = table(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    )
    assert (
        cross_validate(documents_df, arbitrary_labels_df, [{"sparsity": 0}]).first().f1
        < 0.45
    )
    assert (
        cross_validate(documents_df, table(spark, LABELS_SCHEMA, []), [{}]).first().f1
        is None
    )


def _hash_ngrams(text: str) -> list[int]:
    def hash_to_bucket(ngram: str) -> int:
        hash_value = np.zeros(1, np.uint64)
        for char in ngram:
            hash_value = mix64(hash_value + np.uint64(ord(char)))
        return int(hash_value[0]) % BUCKETS

    words = [f" {word} " for word in text.split()]
    return [
        hash_to_bucket(word[i : i + n])
        for word in words
        for n in GRAM_LENGTHS
        for i in range(len(word) - n + 1)
    ]


def test_scores_match_dense_forward_pass(model):
    texts = ["", *_generate_texts(3, 6)]
    dense_embeddings = np.zeros((BUCKETS, model.embeddings.shape[1]))
    dense_embeddings[model.buckets] = model.embeddings
    means = np.array(
        [
            dense_embeddings[buckets].sum(axis=0) / (len(buckets) + 600)
            for buckets in map(_hash_ngrams, texts)
        ]
    )
    exp_logits = np.exp(means @ model.output + model.bias)
    assert model.probabilities(pa.array(texts)) == pytest.approx(
        exp_logits[:, 1] / exp_logits.sum(axis=1), rel=1e-5
    )


def test_bags_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    buckets, bags = Bags.of(pa.array(_generate_texts(4, 10))).compacted()
    weights = rng.normal(size=len(buckets))
    labels = np.arange(10) % 5 == 0

    def compute_loss(params: np.ndarray) -> float:
        return np.sum(np.logaddexp(0, bags.means(params)) - labels * bags.means(params))

    gradient = bags.gradient(1 / (1 + np.exp(-bags.means(weights))) - labels)
    for direction in rng.normal(size=(5, len(buckets))):
        slope = (
            compute_loss(weights + 1e-4 * direction)
            - compute_loss(weights - 1e-4 * direction)
        ) / 2e-4
        assert gradient @ direction == pytest.approx(slope, rel=1e-3)
