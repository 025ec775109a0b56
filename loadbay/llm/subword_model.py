"""A text classifier that averages the embeddings of character n-grams and feeds them to a linear softmax.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017), with the subwords of
Bojanowski et al. (2017). Words are represented only by their n-grams, so an unseen misspelling shares most of its
vectors with the original word.
"""

import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadbay.llm.batches import Tokens, mix64

GRAM_LENGTHS = (3, 4, 5, 6)
BUCKETS = 2**20
_HASH_BATCH_WORDS = 16_384
# Pad each bag with this many zero vectors (about 35 words) so that one unusual word cannot dominate a short text.
_PADDING_GRAMS = 600
# A two-class softmax depends only on the difference between the logits, which this vector computes.
_CONTRAST = np.array([-1, 1], np.float32)


@dataclass(frozen=True)
class _SparseMatrix:
    """A CSR-style sparse matrix: the entry count of each row, and the entries' column indices and values."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray | float
    n_columns: int

    def times(self, vector: np.ndarray) -> np.ndarray:
        is_nonempty = self.lengths > 0
        sums = np.zeros(len(self.lengths), vector.dtype)
        sums[is_nonempty] = np.add.reduceat(
            vector[self.columns] * self.values,
            (self.lengths.cumsum() - self.lengths)[is_nonempty],
        )
        return sums

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        sums = np.zeros(self.n_columns, np.float32)
        np.add.at(sums, self.columns, vector.repeat(self.lengths) * self.values)
        return sums


@dataclass(frozen=True)
class Bags:
    """Bags of n-grams for a batch of texts, factored into text-by-word and word-by-bucket sparse matrices."""

    words_of_texts: _SparseMatrix
    grams_of_words: _SparseMatrix

    @classmethod
    def of(cls, texts: pa.Array, padding_grams: int = _PADDING_GRAMS) -> "Bags":
        """Build bags from lowercased, whitespace-delimited words with leading and trailing punctuation stripped."""
        words = _tokenize(texts)
        pa.default_memory_pool().release_unused()
        ngrams = _build_ngram_matrix(words.vocabulary)
        n_vocab = len(words.vocabulary)
        pairs, counts = np.unique(
            words.owners * n_vocab + words.codes, return_counts=True
        )
        text_idx, codes = np.divmod(pairs, max(n_vocab, 1))
        weights = (
            counts / (words.totals(ngrams.lengths)[text_idx] + padding_grams)
        ).astype(np.float32)
        return cls(
            _SparseMatrix(
                np.bincount(text_idx, minlength=len(texts)),
                codes.astype(np.int32),
                weights,
                n_vocab,
            ),
            ngrams,
        )

    def compacted(self) -> tuple[np.ndarray, "Bags"]:
        """Return the buckets in use and the bags restricted to those buckets, reindexed from 0."""
        is_used = np.bincount(self.grams_of_words.columns, minlength=BUCKETS) > 0
        columns = (is_used.cumsum(dtype=np.int32) - 1)[self.grams_of_words.columns]
        ngrams = replace(self.grams_of_words, columns=columns, n_columns=is_used.sum())
        return np.flatnonzero(is_used), Bags(self.words_of_texts, ngrams)

    def means(self, bucket_values: np.ndarray) -> np.ndarray:
        """Average the bucket values over each text's n-grams, returning 0 for a text with no n-grams."""
        return self.words_of_texts.times(self.grams_of_words.times(bucket_values))

    def gradient(self, text_grads: np.ndarray) -> np.ndarray:
        """Backpropagate per-text gradients through ``means``."""
        return self.grams_of_words.transposed_times(
            self.words_of_texts.transposed_times(text_grads)
        )


@dataclass(frozen=True)
class SubwordModel:
    """The nonzero ``embeddings``, their hash ``buckets`` and a two-class softmax output layer."""

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    padding_grams: int

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        dimensions: int = 8,
        steps: int = 100,
        rate: float = 3.0,
        sparsity: float = 3e-5,
        padding_grams: int = _PADDING_GRAMS,
    ) -> "SubwordModel":
        """Jointly train the embeddings and softmax layer with a class-balanced cross-entropy loss.

        Only a few words are predictive of the label, so the embeddings have an L1 penalty of ``sparsity``
        divided by the square root of the number of texts. ``rate`` is the embedding learning rate.
        """
        buckets, bags = Bags.of(texts, padding_grams).compacted()
        sample_weights = (0.5 / np.bincount(labels)[labels]).astype(np.float32)
        embeddings = _Adam(np.zeros((len(buckets), dimensions)), rate)
        output = _Adam(np.random.default_rng(0).normal(size=(dimensions, 2)), rate=0.05)
        bias = _Adam(np.zeros(2), rate=0.1)
        for step in range(steps if len(labels) else 0):
            coef = output.values @ _CONTRAST
            errors = sample_weights * (
                _softmax(bags, embeddings.values @ coef, bias.values) - labels
            ).astype(np.float32)
            bucket_grads = bags.gradient(errors)
            lr_scale = min(1.0, 2 - 2 * step / steps)
            output.step(np.outer(bucket_grads @ embeddings.values, _CONTRAST), lr_scale)
            bias.step(errors.sum() * _CONTRAST, lr_scale)
            embeddings.step(
                np.outer(bucket_grads, coef),
                lr_scale,
                sparsity / len(labels) ** 0.5 * abs(coef),
            )
        is_nonzero = embeddings.values.any(axis=1)
        return cls(
            buckets[is_nonzero],
            embeddings.values[is_nonzero],
            output.values,
            bias.values,
            padding_grams,
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of class 1 for each full text."""
        bucket_logits = np.zeros(BUCKETS)
        bucket_logits[self.buckets] = self.embeddings @ (self.output @ _CONTRAST)
        return _softmax(Bags.of(texts, self.padding_grams), bucket_logits, self.bias)


def _softmax(bags: Bags, bucket_logits: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Return class 1 probabilities. The output layer is linear, so it is applied to the embeddings before averaging."""
    return np.exp(-np.logaddexp(0, -(bags.means(bucket_logits) + bias @ _CONTRAST)))


class _Adam:
    """Parameters with their Adam moments. An L1 penalty is applied as a proximal step, which gives exact zeros."""

    def __init__(self, values: np.ndarray, rate: float) -> None:
        self.values = values.astype(np.float32)
        self._rate = rate
        self._steps = 0
        self._mean, self._square = np.zeros_like(self.values), np.zeros_like(
            self.values
        )

    def step(
        self,
        gradient: np.ndarray,
        lr_scale: float,
        l1_penalty: np.ndarray | float = 0.0,
    ) -> None:
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (np.square(gradient) - self._square)
        step_size = (
            lr_scale
            * self._rate
            / (np.sqrt(self._square / (1 - 0.99**self._steps)) + 1e-6)
        )
        updated = self.values - step_size * self._mean / (1 - 0.9**self._steps)
        self.values = updated - updated.clip(
            -step_size * l1_penalty, step_size * l1_penalty
        )


def _tokenize(texts: pa.Array) -> Tokens:
    words = pc.utf8_split_whitespace(pc.utf8_lower(texts))
    return Tokens.of(
        pa.ListArray.from_arrays(
            words.offsets, pc.ascii_trim(words.values, string.punctuation)
        )
    )


def _build_ngram_matrix(words: pa.Array) -> _SparseMatrix:
    starts = range(0, max(len(words), 1), _HASH_BATCH_WORDS)
    counts, buckets = zip(
        *(_hash_grams(words.slice(start, _HASH_BATCH_WORDS)) for start in starts)
    )
    return _SparseMatrix(np.concatenate(counts), np.concatenate(buckets), 1.0, BUCKETS)


def _hash_grams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's n-gram count and each n-gram's hash bucket. Words are space-padded to mark boundaries."""
    code_points = np.frombuffer(
        "".join(f" {word} " for word in words.to_numpy(False)).encode("utf-32-le"),
        np.uint32,
    )
    lengths = pc.utf8_length(words).to_numpy() + 2
    remaining_chars = lengths.cumsum().repeat(lengths) - np.arange(len(code_points))
    hashes = np.zeros(len(code_points), np.uint64)
    buckets = []
    for length in range(1, max(GRAM_LENGTHS) + 1):
        hashes = mix64(hashes + np.roll(code_points, 1 - length))
        if length in GRAM_LENGTHS:
            buckets.append((hashes % BUCKETS).astype(np.int32))
    fits_in_word = remaining_chars[:, None] >= np.array(GRAM_LENGTHS)
    ngram_counts = sum((lengths - length + 1).clip(min=0) for length in GRAM_LENGTHS)
    return ngram_counts, np.stack(buckets, axis=1)[fits_in_word]
