"""Tests for jobs on a file system accessible only through Spark. Exports are synthetic, some deliberately malformed."""

import csv
import uuid
from pathlib import Path

import pytest
from pyspark import TaskContext

from loadbay.filesystem import TASK_ACCESS_SETTING, Location
from loadbay.jobs import folder_runs, ingest, publish
from loadbay.layouts import COMMON37, MANIFEST, WAREHOUSE13, Layout
from loadbay.plans.manifests import courier_manifests
from loadbay.sinks.documents import DocumentWriter
from loadbay.sinks.formats import FORMATS
from loadbay.sinks.shelves import WITHDRAWN_DIR
from loadbay.sinks.store import Store
from loadbay.sources import spark_files
from loadbay.sources.documents import read_documents
from loadbay.sources.drop_folder import SPLIT_BYTES_SETTING, DropFolder
from loadbay.streaming.folder import ingest_arrivals
from tests.comparison import assert_same_table
from tests.helpers import (
    write_files,
    read_csv_documents,
    make_lines_df,
    records,
    values,
)
from tests.odd_tables import csv_text

ROWS = records(
    "order_id sku qty", ("nr. 9", "B", 2), ("nr. 1/B", "A", 1), ("nr. 9", "A", 3)
)
FILES = {
    "day [1]/a+b 100%.csv": csv_text(COMMON37, ROWS) + "cut,off\n",
    "x=1/ș.csv": csv_text(
        Layout("reversed", dict(reversed(COMMON37.headers.items()))), ROWS[:1]
    ),
    "empty.csv": "",
    "readme.txt": "hello",
}


@pytest.fixture
def mounted(spark, tmp_path) -> str:
    """Mount tmp_path in ViewFS and return its URI."""
    mount_table = uuid.uuid4().hex
    spark.sparkContext._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.as_uri()
    )
    assert not Location(spark, f"viewfs://{mount_table}/data").opens_in_tasks()
    return f"viewfs://{mount_table}/data"


def _read_documents_by_folder(root_dir: Path) -> dict[str, list[list[str]]]:
    """Return non-withdrawn documents keyed by parent folder, asserting one document per folder."""
    files = {
        path: rows
        for path, rows in read_csv_documents(root_dir).items()
        if WITHDRAWN_DIR not in path
    }
    documents = {path.rpartition("/")[0]: rows for path, rows in files.items()}
    assert len(documents) == len(files)
    return documents


def test_dispatch_on_viewfs_matches_local_output_after_rerun(spark, tmp_path, mounted):
    input_dir = write_files(tmp_path / "in", FILES)
    local_index = folder_runs.dispatch_folder(
        spark, input_dir, f"{tmp_path}/local", "7", by_name=True
    )
    for _ in range(2):
        index = folder_runs.dispatch_folder(
            spark, f"{mounted}/in", f"{mounted}/out", "7", by_name=True
        )

    assert_same_table(index.drop("path").toArrow(), local_index.drop("path").toArrow())
    actual = _read_documents_by_folder(tmp_path / "out/7")
    expected = read_csv_documents(tmp_path / "local/7")
    assert len(actual) == len(expected) == 6
    key = "source_file kind order_id"
    assert [actual[path] for path in values(index, "path", key)] == [
        expected[path] for path in values(local_index, "path", key)
    ]


def test_special_characters_round_trip_after_task_retry(spark, tmp_path, mounted):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost on purpose")

    texts = [
        " edges ",
        'a "b", c',
        "two\nlines\r\n",
        "cr\r",
        "back\\slash\\",
        "",
        None,
        "ș😀",
        "#1",
        "\t",
        '"',
    ]
    lines = make_lines_df(
        spark,
        ({"order_id": f"{n:02}", "barcode": text} for n, text in enumerate(texts)),
    )
    manifests = courier_manifests(lines)
    publish.write_manifests(
        manifests.mapInArrow(fail_first_attempt, manifests.schema), mounted, "7"
    )
    assert [
        row.barcode
        for row in read_documents(spark, f"{mounted}/manifests", MANIFEST).collect()
    ] == texts
    header, *body = _read_documents_by_folder(tmp_path)["manifests/source_file=a.csv"]
    assert header == list(MANIFEST.headers.values()) and [row[0] for row in body] == [
        text or "" for text in texts
    ]


def test_rerun_replaces_or_withdraws_documents_only_for_reprocessed_exports(
    spark, tmp_path, mounted
):
    full_csv = csv_text(WAREHOUSE13, ROWS)
    short_csv = csv_text(WAREHOUSE13, ROWS[:1])
    for day, files in enumerate(
        (
            dict.fromkeys(["a.csv", "b.csv", "c.csv"], full_csv),
            {"a.csv": short_csv, "b.csv": ""},
        )
    ):
        write_files(tmp_path / str(day), files)
        folder_runs.consolidate_folder(spark, f"{mounted}/{day}", f"{mounted}/out")
    row_counts = {
        path: len(rows) - 1
        for path, rows in _read_documents_by_folder(tmp_path / "out").items()
    }
    assert row_counts == {
        "pick_lists/source_file=a.csv": 1,
        "pick_lists/source_file=c.csv": 3,
    }
    assert len(read_csv_documents(tmp_path / "out" / WITHDRAWN_DIR)) == 2


def test_spark_text_source_matches_default_reader_for_large_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(spark_files, "_BLOCK_LINES", 3)
    rows = [{"city": "a\r\n\n" * (n % 5), "qty": n} for n in range(40)]
    body = csv_text(WAREHOUSE13, rows, csv.QUOTE_MINIMAL, "\r\n")
    files = {
        "marked.csv": f'\ufeff{body}"open',
        "open.csv": f'{body}"open\n',
        "blank.csv": "\n" * 600,
        **FILES,
    }
    input_dir = write_files(tmp_path, files)
    session = spark.newSession()
    session.conf.set(TASK_ACCESS_SETTING, "false")
    session.conf.set(SPLIT_BYTES_SETTING, "500")
    session.conf.set("spark.sql.files.maxPartitionBytes", "400")
    actual, expected = (
        DropFolder(s, input_dir).read().entries().drop("n_fields")
        for s in (session, spark)
    )
    assert_same_table(actual.toArrow(), expected.toArrow())


def test_streaming_ingest_loads_files_once_and_reports_unreadable_paths(
    spark, tmp_path, mounted
):
    for name in ("a.csv", "b:c.csv"):
        write_files(tmp_path / "in", {name: csv_text(COMMON37, ROWS)})
        ingest_arrivals(spark, f"{mounted}/in", f"{mounted}/store").awaitTermination()
    log = Store(spark, f"{mounted}/store").appended(ingest.LOG)
    assert values(log, "source_file status n_accepted") == [
        ("a.csv", "loaded", 3),
        ("b:c.csv", "unreadable", None),
    ]


def test_xlsx_output_is_rejected_before_writing(spark, tmp_path, mounted):
    with pytest.raises(ValueError, match="no .xlsx"):
        publish.publish_manifests(
            courier_manifests(make_lines_df(spark, ROWS)),
            mounted,
            DocumentWriter(FORMATS["xlsx"]),
        )
    assert not list(tmp_path.iterdir())


def test_reads_hidden_folders_and_reports_hidden_files_as_unreadable(
    spark, tmp_path, mounted
):
    expected = {
        ".c.csv": "unreadable",
        "_a.csv": "unreadable",
        "_d/.e/b.csv": "common37",
        "_k=1/b.csv": "common37",
    }
    write_files(tmp_path, dict.fromkeys(expected, csv_text(COMMON37, ROWS)))
    assert values(
        DropFolder(spark, mounted).read().files, "source_file layout"
    ) == list(expected.items())
