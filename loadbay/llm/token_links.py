"""Align two tokenizations, A and B, of the same bytes for a batch of texts within a task.

The token boundaries of both encodings split a text into byte spans. Each span lies in one A token and one B token,
so it corresponds to one link: a pair of overlapping tokens. An alignment is stored as the two token id lists and
one step per link, which records whether the A token, the B token or both end there. A group ends where both do.
"""

from dataclasses import dataclass
from functools import lru_cache
from typing import Self

import numpy as np
import pyarrow as pa

from loadbay.llm.batches import pack_binary, concat_binary, unpack_binary
from loadbay.llm.byte_tokenizers import ByteTokenizer, split_words

A_ENDS, B_ENDS, BOTH_END = 1, 2, 3
# A pair of token ids is packed into one integer, with the A id shifted left by this many bits.
ID_BITS = 32


@dataclass(frozen=True)
class Aligner:
    """Aligns the output of two tokenizers. With ``by_words``, each distinct word in a batch is encoded only once."""

    a: ByteTokenizer
    b: ByteTokenizer
    by_words: bool
    id_type: type

    @classmethod
    def of(cls, a: ByteTokenizer, b: ByteTokenizer) -> Self:
        max_id = max(len(a.lengths()), len(b.lengths())) - 1
        return cls(
            a,
            b,
            a.keeps_words_apart() and b.keeps_words_apart(),
            np.min_scalar_type(max_id).type,
        )

    def align(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Return each text's packed ``a_ids``, ``b_ids`` and ``steps``, all empty if either encoding is lossy."""
        words = (
            split_words(texts)
            if self.by_words
            else pa.ListArray.from_arrays(np.arange(len(texts) + 1), texts)
        )
        encoded, offsets = words.values.dictionary_encode(), words.offsets.to_numpy()
        (a_ids, a_is_exact), (b_ids, b_is_exact) = self.a.encode(
            encoded.dictionary
        ), self.b.encode(encoded.dictionary)
        is_exact, codes = a_is_exact & b_is_exact, encoded.indices.to_numpy()
        word_alignments = self._packed(a_ids.filter(is_exact), b_ids.filter(is_exact))

        in_exact_text = np.repeat(
            np.logical_and.reduceat(is_exact[codes], offsets[:-1]), np.diff(offsets)
        )
        codes, offsets = (
            prefix_sums(is_exact)[codes[in_exact_text]],
            prefix_sums(in_exact_text)[offsets],
        )
        return {
            name: concat_binary(values.take(codes), offsets)
            for name, values in word_alignments.items()
        }

    def _packed(self, a_ids: pa.ListArray, b_ids: pa.ListArray) -> dict[str, pa.Array]:
        a_flat = a_ids.values.to_numpy()
        b_flat = b_ids.values.to_numpy()
        a_bounds = prefix_sums(self.a.lengths()[a_flat])
        b_bounds = prefix_sums(self.b.lengths()[b_flat])
        end_flags = np.zeros(a_bounds[-1] + 1, np.uint8)
        end_flags[a_bounds[1:]] |= A_ENDS
        end_flags[b_bounds[1:]] |= B_ENDS
        ends = np.flatnonzero(end_flags)
        return {
            "a_ids": pack_binary(a_flat.astype(self.id_type), a_ids.offsets.to_numpy()),
            "b_ids": pack_binary(b_flat.astype(self.id_type), b_ids.offsets.to_numpy()),
            "steps": pack_binary(
                end_flags[ends],
                np.searchsorted(ends, a_bounds[a_ids.offsets.to_numpy()], "right"),
            ),
        }


@dataclass(frozen=True)
class Alignments:
    """The concatenated alignments of a batch of texts. The offsets mark where each text's entries start."""

    a_ids: np.ndarray
    a_offsets: np.ndarray
    b_ids: np.ndarray
    b_offsets: np.ndarray
    steps: np.ndarray
    offsets: np.ndarray

    @classmethod
    def unpack(cls, batch: pa.RecordBatch, id_type: type) -> Self:
        a = unpack_binary(batch["a_ids"], id_type)
        b = unpack_binary(batch["b_ids"], id_type)
        return cls(*a, *b, *unpack_binary(batch["steps"], np.uint8))

    def pairs(self) -> np.ndarray:
        """Return the packed token id pair for each link."""
        a_idx, b_idx = (
            prefix_sums(self.steps & flag != 0)[:-1] for flag in (A_ENDS, B_ENDS)
        )
        return self.a_ids[a_idx].astype(np.int64) << ID_BITS | self.b_ids[b_idx]

    def per_text(self, link_values: np.ndarray) -> np.ndarray:
        """Sum per-link integer values for each text."""
        return np.diff(prefix_sums(link_values)[self.offsets])

    def groups(self) -> pa.Array:
        """Serialize each text's groups in the form ``a1,a2|b1;a3|b2,b3;``."""
        a_is_last, b_is_last = (
            self.steps[self.steps & flag != 0] == BOTH_END for flag in (A_ENDS, B_ENDS)
        )
        a_bounds, b_bounds = (
            np.append(0, np.flatnonzero(is_last) + 1)
            for is_last in (a_is_last, b_is_last)
        )
        # A tokens follow the B tokens of earlier groups; B tokens follow the A tokens of earlier groups and their own.
        codes = np.empty(len(a_is_last) + len(b_is_last), np.int32)
        codes[np.arange(len(a_is_last)) + b_bounds[prefix_sums(a_is_last)[:-1]]] = (
            self.a_ids * np.int32(3) + a_is_last
        )
        codes[np.arange(len(b_is_last)) + a_bounds[1:][prefix_sums(b_is_last)[:-1]]] = (
            self.b_ids * np.int32(3) + b_is_last * np.int32(2)
        )
        id_strings = _build_id_strings(int(codes.max(initial=0) // 3).bit_length())
        return concat_binary(
            id_strings.take(codes), self.a_offsets + self.b_offsets
        ).view(pa.string())


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums of ``values``, followed by the total."""
    totals = np.zeros(len(values) + 1, np.int64)
    totals[1:] = values
    return np.cumsum(totals, out=totals)


@lru_cache(4)
def _build_id_strings(bits: int) -> pa.Array:
    """Build a lookup table of every id below 2^bits in decimal, suffixed with each of the three delimiters."""
    return pa.array(
        [f"{token_id}{delimiter}" for token_id in range(2**bits) for delimiter in ",|;"]
    )
