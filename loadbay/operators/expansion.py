"""An Arrow-based flat map over rows, for file processing that no Spark data source supports."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_ROWS = 10_000
# Keep batches small: a worker holds several copies of each while serialising and sending it.
_BATCH_BYTES = 1024 * 1024


def expand_rows(
    df: DataFrame, expand_fn: Callable[[dict], Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map ``expand_fn`` over the rows, streaming its output to Spark in Arrow batches of bounded size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    binary_indices = [
        i for i, field in enumerate(arrow_schema) if pa.types.is_binary(field.type)
    ]

    def expand_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for record in (
            record
            for batch in batches
            for row in batch.to_pylist()
            for record in expand_fn(row)
        ):
            buffer.append(record)
            n_bytes += sum(len(record[i] or b"") for i in binary_indices)
            if len(buffer) == _BATCH_ROWS or n_bytes >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*buffer)), arrow_schema)
                buffer, n_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), arrow_schema)

    return df.mapInArrow(expand_partition, schema)
