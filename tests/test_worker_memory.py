"""Tests for the size of Arrow batches that Python workers hold in memory. All test files are synthetic."""

import pyarrow as pa
import pytest
from pyspark import AccumulatorParam

from loadbay.layouts import COMMON37
from loadbay.queries.catalog import discover_queries, get_reference_sql
from loadbay.sources.archive import restore_folder
from tests.comparison import assert_same_table, run_sql
from tests.odd_tables import START, csv_text, write_tables

MIB = 1024 * 1024


@pytest.fixture(scope="module")
def long_exports(tmp_path_factory) -> str:
    """Create a data folder whose archive contains 24 exports of about 0.5 MB each."""
    base_row = {
        "sku": "A",
        "product_name": "paine",
        "qty": 1,
        "disclaimer": "ăx" * 8_000,
    }
    content = csv_text(
        COMMON37, [{"order_id": f"nr. {n}", **base_row} for n in range(20)]
    )
    files = [
        {"source_file": f"day/{n}.csv", "arrived_at": START, "content": content}
        for n in range(24)
    ]
    return write_tables(tmp_path_factory.mktemp("long"), drop_files=files)


@pytest.fixture
def largest_batch(spark, long_exports, monkeypatch):
    """Provide a function that checks a query against its SQL and returns the peak worker input/output batch bytes."""

    class MaxAccumulatorParam(AccumulatorParam):
        def zero(self, value):
            return 0

        def addInPlace(self, value1, value2):
            return max(value1, value2)

    session = spark.newSession()
    max_batch_bytes = spark.sparkContext.accumulator(0, MaxAccumulatorParam())
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    dataframe_cls = type(session.range(0))
    map_in_arrow = dataframe_cls.mapInArrow

    def track_sizes(batches):
        for batch in batches:
            max_batch_bytes.add(batch.nbytes)
            yield batch

    def instrumented_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df.coalesce(1),
            lambda batches: track_sizes(func(track_sizes(batches))),
            schema,
        )

    def run_query(name: str) -> int:
        query = discover_queries()[name]
        assert_same_table(
            query(session, long_exports).toArrow(),
            run_sql(get_reference_sql(query), long_exports),
        )
        return max_batch_bytes.value

    monkeypatch.setattr(dataframe_cls, "mapInArrow", instrumented_map_in_arrow)
    return run_query


def test_folder_ingestion_limits_batch_size(largest_batch):
    assert 0 < largest_batch("ingest_exports") < 2 * MIB


def test_restore_folder_preserves_bytes_across_chunk_boundaries(either, tmp_path):
    sizes = (0, 1, 1023, 1024, 1025, 128 * 1024, 128 * 1024 + 1, 16 * MIB + 1)
    files = {
        f"{size}.csv": (bytes(range(251)) * (size // 251 + 1))[:size] for size in sizes
    }
    archive = pa.table({"source_file": list(files), "content": list(files.values())})
    restore_folder(either.createDataFrame(archive), str(tmp_path))
    assert {path.name: path.read_bytes() for path in tmp_path.iterdir()} == files


def test_glob_scan_keeps_batches_smaller_than_one_export(largest_batch):
    assert 0 < largest_batch("scan_glob") < MIB // 8


def test_dispatching_new_files_limits_batch_size(largest_batch):
    assert 0 < largest_batch("stream_dispatch_new_files") < 2 * MIB


def test_streaming_new_files_limits_batch_size(largest_batch):
    assert 0 < largest_batch("stream_new_files") < 2 * MIB


def test_streaming_ingestion_limits_batch_size(largest_batch):
    assert 0 < largest_batch("stream_ingest_exports") < 2 * MIB
