"""Tests for resolving columns by header name. Exports are synthetic, some deliberately malformed."""

import csv
import random

from loadbay.jobs import folder_runs, ingest
from loadbay.layouts import AWB30, COMMON36, COMMON37, WAREHOUSE13, Layout
from loadbay.sinks.tables import read_table
from loadbay.sources.archive import read_archive
from loadbay.sources.drop_folder import SPLIT_BYTES_SETTING
from loadbay.sources.parsing import get_accepted_lines, parse_records, get_rejections
from tests.helpers import write_files, read_csv_documents, values
from tests.odd_tables import csv_text, generate_edge_case_tables

LINE = {
    "order_id": "nr. 1",
    "sku": "A",
    "qty": 2,
    "weight_g": 1500,
    "courier_service": "Standard",
}


def _shuffle_layout(layout: Layout, seed: int, **extra_headers: str) -> Layout:
    headers = [*layout.headers.items(), *extra_headers.items()]
    return Layout("rearranged", dict(random.Random(seed).sample(headers, len(headers))))


def _parse_files(spark, files):
    archive = spark.createDataFrame(files.items(), ["source_file", "content"])
    return parse_records(read_archive(archive).by_header_name())


def test_reordered_and_extra_columns_do_not_change_output(spark, tmp_path):
    lines = [
        {**line, "own": 'x,"y"\n', "weight_g": 1500}
        for line in generate_edge_case_tables()["order_lines"][:60]
    ]
    files = {
        "plain/a.csv": csv_text(COMMON37, lines),
        "moved/a.csv": csv_text(_shuffle_layout(COMMON37, 1), lines, csv.QUOTE_MINIMAL),
        "added/a.csv": csv_text(
            _shuffle_layout(
                COMMON37, 2, own="Lot", again="Lot", blank="", odd='A "b",\nc'
            ),
            lines,
        ),
    }
    folder_runs.dispatch_folder(
        spark,
        write_files(tmp_path / "in", files),
        str(tmp_path / "out"),
        "7",
        by_name=True,
    )
    for kind in ("pick_lists", "manifests"):
        baseline, reordered, extended = (
            read_csv_documents(tmp_path / "out/7" / kind / name)
            for name in ("plain", "moved", "added")
        )
        assert baseline and reordered == baseline and extended == baseline


def test_manifest_is_written_only_for_files_with_courier_columns(spark, tmp_path):
    service_header = COMMON37.headers["courier_service"]
    layouts = {
        "draft": _shuffle_layout(COMMON36, 3),
        "narrow": _shuffle_layout(WAREHOUSE13, 4, courier_service=service_header),
    }
    input_dir = write_files(
        tmp_path / "in",
        {f"{name}.csv": csv_text(layout, [LINE]) for name, layout in layouts.items()},
    )
    index = folder_runs.dispatch_folder(
        spark, input_dir, str(tmp_path / "out"), "7", by_name=True
    )
    assert values(index, "path") == [
        "manifests/draft.csv",
        "pick_lists/draft/nr. 1.csv",
        "pick_lists/narrow/nr. 1.csv",
    ]
    pick_lists = read_table(spark, f"{tmp_path}/out/7", "pick_lists")
    assert values(pick_lists, "source_file qty courier_service") == [
        ("draft.csv", 2, None),
        ("narrow.csv", 2, "Standard"),
    ]


def test_skipped_file_reports_missing_and_duplicate_headers(spark):
    def make_export(**headers):
        return csv_text(Layout("own", {**WAREHOUSE13.headers, **headers}), [LINE])

    files = {
        "case.csv": make_export(qty="cantitate", city="Oras "),
        "courier.csv": csv_text(AWB30, [LINE]),
        "empty.csv": "",
        "twice.csv": make_export(weight_g="Greutate", other="Greutate"),
    }
    parsed = _parse_files(spark, files)
    assert get_accepted_lines(parsed).isEmpty()
    assert values(
        get_rejections(parsed), "source_file reason missing_headers repeated_headers"
    ) == [
        ("case.csv", "bad_header", ["Cantitate", "Oras"], []),
        ("courier.csv", "bad_header", list(WAREHOUSE13.headers.values()), []),
        ("empty.csv", "bad_header", list(WAREHOUSE13.headers.values()), []),
        ("twice.csv", "bad_header", [], ["Greutate"]),
    ]


def test_validates_records_against_file_header_and_ignores_unknown_columns(spark):
    layout = _shuffle_layout(WAREHOUSE13, 5, weight_g="Greutate", own="Paleti")
    content = (
        csv_text(layout, [{**LINE, "own": "doi"}, {**LINE, "weight_g": "greu"}])
        + "," * 12
    )
    parsed = _parse_files(spark, {"a.csv": content})
    assert values(get_accepted_lines(parsed), "line_seq qty weight_g") == [(1, 2, 1500)]
    assert values(get_rejections(parsed), "record_no reason bad_column n_fields") == [
        (2, "bad_number", "weight_g", 15),
        (3, "field_count", None, 13),
    ]


def test_column_mapping_is_opt_in_and_applies_to_every_file_split(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(SPLIT_BYTES_SETTING, "900")
    content = csv_text(
        _shuffle_layout(COMMON37, 6), [{**LINE, "qty": n} for n in range(1, 60)]
    )
    input_dir = write_files(tmp_path / "in", {"a.csv": content})
    by_name_store = ingest.ingest_folder(
        session, input_dir, f"{tmp_path}/by-name", by_name=True
    )
    assert values(ingest.read_loaded_lines(by_name_store), "line_seq qty weight_g") == [
        (n, n, 1500) for n in range(1, 60)
    ]
    strict_store = ingest.ingest_folder(spark, input_dir, f"{tmp_path}/strict")
    assert values(ingest.read_load_log(strict_store), "status") == ["bad_header"]
