import math
import os
import random
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import asc_nulls_last, col, lit

from loadbay.llm import lattice
from loadbay.llm.lattice import Lattices, Vocabulary
from loadbay.llm.lm_scoring import score_documents
from loadbay.llm.queries import VOCABULARY_FILE
from tests.helpers import values
from tests.llm.corpora import make_documents_df, generate_text, tokenize_words

PIECES = {
    b" ": 9.0,
    b" a": 5.0,
    b"a": 7.0,
    b"b": 4.0,
    b"ab": 6.0,
    b"aba": 2.0,
    b" ba": 3.0,
    "é".encode(): 1.0,
}
WEIGHTS = {bytes([byte]): 1.0 for byte in range(256) if byte != ord("\n")} | PIECES


def _enumerate_segmentations(text: bytes) -> Iterator[tuple[float, int]]:
    """Yield the probability and piece count of every segmentation of ``text``."""
    if not text:
        yield 1.0, 0
    for piece, weight in WEIGHTS.items():
        if text.startswith(piece):
            for prob, n_pieces in _enumerate_segmentations(text[len(piece) :]):
                yield prob * weight / sum(WEIGHTS.values()), n_pieces + 1


def test_forward_backward_sums_over_all_segmentations():
    words = ["a", "ababab", "baé", "x\0y", "abaaba"]
    counts = np.array([3, 1, 2, 5, 4])
    word_segmentations = [
        list(_enumerate_segmentations(f" {word}".encode())) for word in words
    ]
    word_probs = np.array(
        [sum(prob for prob, _ in segmentations) for segmentations in word_segmentations]
    )
    expected_lengths = (
        np.array(
            [
                sum(prob * n_pieces for prob, n_pieces in segmentations)
                for segmentations in word_segmentations
            ]
        )
        / word_probs
    )
    lattices = Lattices(Vocabulary.of(PIECES), pa.array(words))
    assert lattices.log_probabilities == pytest.approx(np.log(word_probs))
    assert lattices.expected_counts(counts).sum() == pytest.approx(
        counts @ expected_lengths
    )


@pytest.mark.parametrize("chunk_bytes", [6, 7, 50])
def test_chunked_lattices_match_unchunked(monkeypatch, chunk_bytes):
    rng = random.Random(0)
    words = pa.array(
        "".join(rng.choices("aabbéx", k=length)) for length in [*range(1, 30), 300, 700]
    )
    counts = np.arange(1, len(words) + 1)
    unchunked = Lattices(Vocabulary.of(PIECES), words)
    monkeypatch.setattr(lattice, "CHUNK_BYTES", chunk_bytes)
    chunked = Lattices(Vocabulary.of(PIECES), words)
    assert chunked.log_probabilities == pytest.approx(
        unchunked.log_probabilities, rel=1e-12
    )
    assert chunked.expected_counts(counts) == pytest.approx(
        unchunked.expected_counts(counts), rel=1e-9
    )


@pytest.mark.parametrize("frequent_words", [0, 6, 1000])
def test_document_scores_match_brute_force(strained, frequent_words):
    rows = [
        (0, "AB ab\tba\x0bÉ é"),
        (1, None),
        (2, ""),
        (3, "ab bab"),
        (3, "ab bab"),
        (7, "ab new\xa0a"),
        (None, "a"),
    ]
    train_counts = Counter(
        token
        for doc_id, text in rows
        if doc_id != 7
        for token in [*tokenize_words(text), None]
    )
    eos_prob = (train_counts[None] + 1) / (train_counts.total() + 2)

    def compute_expected_row(doc_id: int | None, text: str | None) -> tuple:
        tokens = [*tokenize_words(text), None]
        base_score = sum(
            math.log10(
                (train_counts[token] + 1)
                / (train_counts.total() + len(train_counts) + 1)
            )
            for token in tokens
        )
        word_segmentations = (
            _enumerate_segmentations(f" {word}".encode()) for word in tokens[:-1]
        )
        score = sum(
            math.log10(sum(prob * (1 - eos_prob) ** n for prob, n in segmentations))
            for segmentations in word_segmentations
        )
        n_known = sum(token in train_counts for token in tokens)
        return (
            doc_id,
            doc_id == 7,
            len(tokens),
            n_known,
            train_counts.total(),
            base_score,
            score + math.log10(eos_prob),
        )

    options = {"adaptation_steps": 0, "frequent_words": frequent_words}
    result_df = score_documents(
        make_documents_df(strained, rows),
        Vocabulary.of(PIECES),
        col("doc_id") == 7,
        **options,
    )
    for actual, row in zip(
        result_df.orderBy(asc_nulls_last("doc_id")).collect(), rows, strict=True
    ):
        assert tuple(actual) == pytest.approx(compute_expected_row(*row))


def test_adaptation_improves_held_out_score_without_data_leakage(spark):
    vocabulary = Vocabulary.from_sentencepiece(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    assert np.exp(vocabulary.log_weights).sum() == pytest.approx(1)
    rng = random.Random(0)
    rows = [(doc_id, generate_text(rng, 500)) for doc_id in range(20)]

    def compute_scores(extra_rows: list[tuple], adaptation_steps: int) -> list[float]:
        documents_df = make_documents_df(spark, rows + extra_rows)
        return values(
            score_documents(
                documents_df, vocabulary, col("doc_id") >= 19, adaptation_steps
            ),
            "score",
            "doc_id",
        )

    adapted_scores = compute_scores([], 1)
    scores_with_long_texts = compute_scores(
        [(20, "q" * 30_000), (21, generate_text(rng, 200_000))], 1
    )
    assert adapted_scores[19] > compute_scores([], 0)[19]
    assert scores_with_long_texts[:20] == pytest.approx(adapted_scores)
    assert np.isfinite(scores_with_long_texts).all()


def test_empty_training_set_yields_no_known_tokens(spark):
    result_df = score_documents(
        make_documents_df(spark, [(1, "a b")]), Vocabulary.of(PIECES), lit(True)
    )
    assert values(result_df, "n_tokens n_known train_tokens base_score") == [
        (3, 0, 0, 0.0)
    ]
