"""Build word shingle sets from texts and partition them by hash range.

Shingles are 64-bit hashes, globally ordered by hash value. A fragment is a range of hash values, and a segment
is the part of one set that falls in one fragment.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash

from loadbay.llm.batches import Tokens, mix64

# Use more fragments than linked sets can differ in, so a set can skip its empty and most frequent segments.
_SPARE_FACTOR, _SPARE_FRAGMENTS = 1.25, 8


@dataclass(frozen=True)
class Shingling:
    """Shingling settings: ``words`` per shingle, and the minimum Jaccard similarity (``threshold``) for a link."""

    words: int
    threshold: Fraction

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be above 0 and at most 1."
            )

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's sorted, distinct shingles. A text shorter than a shingle has one, or none if wordless."""
        tokens = Tokens.words(texts)
        vocab_bytes = tokens.vocabulary.cast(pa.binary()).to_numpy(False)
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )
        for word_hashes in np.split(
            vocab_hashes[tokens.codes], tokens.counts.cumsum()[:-1]
        ):
            width = min(self.words, max(len(word_hashes), 1))
            shingles = np.zeros(len(word_hashes) - width + 1, np.uint64)
            for start in range(width):
                shingles = mix64(shingles + word_hashes[start : start + len(shingles)])
            shingles.sort()
            yield np.concatenate(
                [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
            )

    def linked(self, overlap: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        return (
            overlap * self.threshold.denominator
            >= (total_size - overlap) * self.threshold.numerator
        )

    def cuts(self, shingles: np.ndarray) -> list[dict]:
        """Return a set's fine-grained partitionings, each with its segment ``signatures`` and ``slack``.

        Two linked sets both have the partitioning sized for the smaller set. In that partitioning, the
        number of differing segments does not exceed the slack of either set.
        """
        if len(shingles) == 0:
            return []
        min_match_size = math.ceil(len(shingles) * self.threshold)
        partitionings = []
        for bits in range(self._bits(min_match_size), self._bits(len(shingles)) + 1):
            signatures = np.arange(2**bits, 2 ** (bits + 1), dtype=np.uint64)
            np.add.at(
                signatures, (shingles >> np.uint64(64 - bits)).view(np.int64), shingles
            )
            slack = min(self._differences(len(shingles)), _max_differing_segments(bits))
            partitionings.append(
                {"slack": slack, "signatures": signatures.view(np.int64)}
            )
        return partitionings

    def _differences(self, size: int) -> int:
        """Return the maximum symmetric difference size between a set of this size and any set linked to it."""
        return (
            size
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.numerator
        )

    def _bits(self, size: int) -> int:
        max_diff = self._differences(size)
        return next(
            bits
            for bits in range(max_diff.bit_length(), 64)
            if _max_differing_segments(bits) >= max_diff
        )


def segments(shingles: np.ndarray, n_fragments: int) -> list[bytes]:
    """Split a sorted shingle set into ``n_fragments`` equal-width hash ranges."""
    boundaries = np.arange(1, n_fragments, dtype=np.uint64) * np.uint64(
        (2**64 - 1) // n_fragments
    )
    return [
        segment.tobytes()
        for segment in np.split(shingles, np.searchsorted(shingles, boundaries))
    ]


def _max_differing_segments(bits: int) -> int:
    """Return the maximum number of differing segments supported by a partitioning into 2^bits fragments."""
    return math.floor((2**bits - _SPARE_FRAGMENTS) / _SPARE_FACTOR) - 1
