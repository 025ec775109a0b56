"""Tokenizer wrappers that expose tokens as byte sequences, so that different tokenizers can be compared.

Each wrapper holds the contents of its vocabulary file, so executors do not need access to the file. Texts are
encoded with one prefix space and no special tokens; special-token strings are treated as plain text.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from loadbay.llm.batches import pack_binary, concat_binary, unpack_binary

SPACE = ord(" ")
# Possible lead bytes of a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = bytes([*range(SPACE + 1), 0xC2, 0xE1, 0xE2, 0xE3])
_CROSS_WORD_PATTERN = re.compile(
    b"[^ ] (?![" + re.escape(_WHITESPACE_LEAD_BYTES) + b"])"
)
_WORDS_PER_CALL = 4096


@dataclass(frozen=True)
class ByteTokenizer(ABC):
    """A tokenizer in which every token id maps to a byte sequence."""

    definition: bytes

    @classmethod
    def from_file(cls, path: str) -> Self:
        return cls(Path(path).read_bytes())

    @abstractmethod
    def spellings(self) -> Iterator[bytes]:
        """Yield the bytes of each token in id order, or empty bytes for a token that represents no text."""

    @abstractmethod
    def ids(self, texts: list[str]) -> list[list[int]]:
        """Return the token ids of ``texts``, which must already include the prefix space."""

    def keeps_words_apart(self) -> bool:
        """Return True if no token spans a ``split_words`` boundary, so texts can be encoded word by word."""
        return not any(map(_CROSS_WORD_PATTERN.search, self.spellings()))

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return the token ids of each space-prefixed text, and whether they decode back to exactly that text."""
        chunks = (
            texts[start : start + _WORDS_PER_CALL]
            for start in range(0, len(texts) + 1, _WORDS_PER_CALL)
        )
        ids = pa.concat_arrays(
            [
                pa.array(self.ids(list(chunk.to_numpy(False))), pa.list_(pa.int32()))
                for chunk in chunks
            ]
        )
        decoded = concat_binary(
            _token_bytes_table(self).take(ids.values), ids.offsets.to_numpy()
        )
        return ids, pc.equal(decoded, texts.cast(pa.binary())).to_numpy(False)

    def lengths(self) -> np.ndarray:
        """Return the byte length of each token, indexed by id."""
        return pc.binary_length(_token_bytes_table(self)).to_numpy()


class ByteLevelTokenizer(ByteTokenizer):
    """A byte-level BPE tokenizer in the JSON format of the ``tokenizers`` library."""

    def spellings(self) -> Iterator[bytes]:
        # Printable Latin-1 characters map to their own byte; the other bytes use code points starting at U+0100.
        printable = [
            byte for byte in range(256) if chr(byte).isprintable() and byte != SPACE
        ]
        code_point_to_byte = dict(
            enumerate(sorted(set(range(256)) - set(printable)), 256)
        )
        model = _load_byte_level_model(self.definition)
        for token in map(model.id_to_token, range(model.get_vocab_size())):
            yield token.translate(code_point_to_byte).encode("latin-1", "ignore")

    def ids(self, texts: list[str]) -> list[list[int]]:
        # Avoid batch encoding, which would start one thread per machine core in every task.
        model = _load_byte_level_model(self.definition)
        return [model.encode(text, add_special_tokens=False).ids for text in texts]


class SentencePieceTokenizer(ByteTokenizer):
    """A SentencePiece model, which adds the prefix space itself and represents spaces as U+2581."""

    def spellings(self) -> Iterator[bytes]:
        model = _load_sentencepiece_model(self.definition)
        for token in range(len(model)):
            piece = model.id_to_piece(token)
            if model.is_byte(token):
                yield bytes.fromhex(piece[3:-1])
            else:
                yield (
                    b""
                    if model.is_control(token) or model.is_unknown(token)
                    else piece.replace("▁", " ").encode()
                )

    def ids(self, texts: list[str]) -> list[list[int]]:
        return _load_sentencepiece_model(self.definition).encode(
            [text[1:] for text in texts], num_threads=1
        )


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split space-prefixed texts before each single space that is guaranteed to precede a word."""
    data, offsets = unpack_binary(texts, np.uint8)
    spaces = np.flatnonzero(data[1:-1] == SPACE) + 1
    is_start = np.zeros(len(data) + 1, bool)
    is_start[spaces] = (data[spaces - 1] != SPACE) & ~np.isin(
        data[spaces + 1], list(_WHITESPACE_LEAD_BYTES)
    )
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, offsets), pack_binary(data, starts).view(pa.string())
    )


@lru_cache(4)
def _token_bytes_table(tokenizer: ByteTokenizer) -> pa.Array:
    return pa.array(tokenizer.spellings(), pa.binary())


@lru_cache(2)
def _load_byte_level_model(definition: bytes) -> tokenizers.Tokenizer:
    model = tokenizers.Tokenizer.from_buffer(definition)
    model.encode_special_tokens = True
    model.no_truncation()
    model.no_padding()
    return model


@lru_cache(2)
def _load_sentencepiece_model(
    definition: bytes,
) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=definition)
