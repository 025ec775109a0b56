"""Language-independent statistics computed over the full text and used as quality features."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from loadbay.llm.batches import Tokens, to_list_array, map_texts, mix64
from loadbay.llm.documents import whole_text

_CHARACTER_KINDS = ("letter", "capital", "digit", "space", "punctuation", "symbol")
_PROSE_PUNCTUATION = ".,;:'\"()-?"

STATISTICS = (
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "repeated_trigram_share",
    "repeated_line_share",
    "closed_line_share",
    *(f"root_{kind}_share" for kind in _CHARACTER_KINDS),
)


def compute_text_statistics(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a ``statistics`` array in ``STATISTICS`` order. Null or empty text gives all zeros."""

    def compute_batch(texts: pa.Array) -> dict:
        words = Tokens.words(texts)
        lines = Tokens.of(pc.split_pattern(texts, "\n"))
        features = (
            _word_features(words)
            | _line_features(lines, words)
            | _character_features(texts)
        )
        matrix = np.column_stack([features[name] for name in STATISTICS])
        return {
            "statistics": to_list_array(matrix.ravel(), [len(STATISTICS)] * len(texts))
        }

    return map_texts(
        documents.select("doc_id", whole_text()),
        compute_batch,
        "statistics array<double>",
    )


def _word_features(words: Tokens) -> dict[str, np.ndarray]:
    codes = words.codes.astype(np.uint64)
    text_idx = words.owners
    n_words = words.counts.clip(min=1)
    distinct_word_text_idx, counts = _value_counts_per_text(text_idx, codes)
    top_count = np.zeros(words.n_texts, np.int64)
    np.maximum.at(top_count, distinct_word_text_idx, counts)
    repeat_text_idx = text_idx[1:][
        (codes[1:] == codes[:-1]) & (text_idx[1:] == text_idx[:-1])
    ]
    in_same_text = text_idx[2:] == text_idx[:-2]
    trigrams = mix64(mix64(mix64(codes[:-2] + 1) + codes[1:-1]) + codes[2:])[
        in_same_text
    ]
    trigram_text_idx, trigram_counts = _value_counts_per_text(
        text_idx[2:][in_same_text], trigrams >> np.uint64(32)
    )
    return {
        "log_words": np.log1p(words.counts),
        "log_word_length": np.log1p(
            words.totals(pc.utf8_length(words.vocabulary).to_numpy()) / n_words
        ),
        "distinct_word_share": np.bincount(
            distinct_word_text_idx, minlength=words.n_texts
        )
        / n_words,
        "top_word_share": top_count / n_words,
        "stutter_share": np.bincount(repeat_text_idx, minlength=words.n_texts)
        / n_words,
        "repeated_trigram_share": np.bincount(
            trigram_text_idx, trigram_counts - 1, words.n_texts
        )
        / n_words,
    }


def _line_features(lines: Tokens, words: Tokens) -> dict[str, np.ndarray]:
    n_lines = lines.counts.clip(min=1)
    text_idx, counts = _value_counts_per_text(
        lines.owners, lines.codes.astype(np.uint64)
    )
    last_char = pc.utf8_slice_codeunits(pc.ascii_rtrim_whitespace(lines.vocabulary), -1)
    return {
        "log_words_per_line": np.log1p(words.counts / n_lines),
        "repeated_line_share": np.bincount(text_idx, counts - 1, lines.n_texts)
        / n_lines,
        "closed_line_share": lines.totals(
            pc.is_in(last_char, pa.array(list('.?!"'))).to_numpy(False)
        )
        / n_lines,
    }


def _character_features(texts: pa.Array) -> dict[str, np.ndarray]:
    code_points = np.frombuffer(
        "".join(texts.to_pylist()).encode("utf-32-le"), np.uint32
    )
    alphabet = np.flatnonzero(np.bincount(code_points))
    kind_lookup = np.zeros(alphabet.max(initial=0) + 1, np.uint8)
    kind_lookup[alphabet] = [
        _CHARACTER_KINDS.index(_classify_character(chr(code_point)))
        for code_point in alphabet
    ]
    lengths = pc.utf8_length(texts).to_numpy()
    n_kinds = len(_CHARACTER_KINDS)
    flat_idx = (
        np.repeat(np.arange(len(texts)) * n_kinds, lengths) + kind_lookup[code_points]
    )
    ratios = np.bincount(flat_idx, minlength=len(texts) * n_kinds).reshape(
        -1, n_kinds
    ).T / lengths.clip(min=1)
    return {
        f"root_{kind}_share": np.sqrt(ratio)
        for kind, ratio in zip(_CHARACTER_KINDS, ratios)
    }


def _classify_character(character: str) -> str:
    if character.isspace():
        return "space"
    if character.isupper():
        return "capital"
    if character in _PROSE_PUNCTUATION:
        return "punctuation"
    return {"L": "letter", "M": "letter", "N": "digit"}.get(
        unicodedata.category(character)[0], "symbol"
    )


def _value_counts_per_text(
    text_idx: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count of each distinct (text, value) pair. Values must fit in 32 bits."""
    pairs, counts = np.unique(
        text_idx.astype(np.uint64) << np.uint64(32) | values, return_counts=True
    )
    return (pairs >> np.uint64(32)).astype(np.int64), counts
