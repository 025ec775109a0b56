"""Utilities for processing Arrow batches inside tasks with bounded memory."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 2 * 1024 * 1024


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Mapping[str, Sequence]],
    output_ddl: str,
    n_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Replace the non-null ``text`` column with the columns declared in ``output_ddl``.

    ``func`` receives complete texts in chunks of about ``n_bytes`` and returns one value per text for each column.
    """
    passthrough_fields = [field for field in df.schema if field.name != "text"]
    schema = StructType([*passthrough_fields, *StructType.fromDDL(output_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text", n_bytes):
            columns = {
                field.name: chunk[field.name] for field in passthrough_fields
            } | dict(func(chunk["text"]))
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(map_batches, schema)


def chunks(
    batches: Iterator[pa.RecordBatch], column: str, n_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that a string column holds at most ``n_bytes`` plus one value per chunk."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).to_numpy().astype(np.int64)
        _, starts, n_rows = np.unique(
            (lengths.cumsum() - lengths) // n_bytes,
            return_index=True,
            return_counts=True,
        )
        for start, length in zip(starts, n_rows):
            yield batch.slice(start, length)


@dataclass(frozen=True)
class Tokens:
    """The non-empty tokens of a batch of texts, in order, each with a vocabulary code and its parent text's index."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, token_lists: pa.ListArray) -> "Tokens":
        tokens = token_lists.flatten()
        is_non_empty = pc.not_equal(tokens, "")
        encoded = tokens.filter(is_non_empty).dictionary_encode()
        text_indices = pc.list_parent_indices(token_lists).filter(is_non_empty)
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            text_indices.to_numpy(),
            len(token_lists),
        )

    @classmethod
    def words(cls, texts: pa.Array) -> "Tokens":
        """Tokenize by lowercasing A-Z and splitting on ASCII whitespace."""
        return cls.of(pc.ascii_split_whitespace(pc.ascii_lower(texts)))

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.bincount(self.owners, minlength=self.n_texts)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, indexed by vocabulary code, over the tokens of each text."""
        return np.bincount(self.owners, values[self.codes], self.n_texts).astype(
            np.float64
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to distribute 64-bit values uniformly."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def to_list_array(
    values: pa.Array | np.ndarray, lengths: Sequence[int]
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(np.cumsum([0, *lengths], dtype=np.int32), values)


def to_matrix(lists: pa.ListArray | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert lists of ``width`` numbers to a float64 matrix with one row per list."""
    return np.asarray(pc.list_flatten(lists), dtype=np.float64).reshape(
        len(lists), width
    )


def pack_binary(numbers: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each slice of ``numbers`` between consecutive ``offsets`` into one binary value."""
    bounds = (offsets * numbers.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(numbers)],
    )


def unpack_binary(values: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Invert ``pack_binary``, returning the numbers (zero-copy) and their offsets. Strings unpack to their bytes."""
    values = values.cast(pa.binary())
    _, bounds, data = values.buffers()
    offsets = np.frombuffer(bounds, np.int32, len(values) + 1, 4 * values.offset)
    numbers = np.frombuffer(data[offsets[0] : offsets[-1]], dtype)
    return numbers, (offsets - offsets[0]) // numbers.itemsize


def concat_binary(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate each slice of binary ``values`` between consecutive ``offsets`` into one value."""
    data, bounds = unpack_binary(values, np.uint8)
    return pack_binary(data, bounds[offsets])
