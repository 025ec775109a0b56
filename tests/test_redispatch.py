"""Tests for updating documents after export corrections. Exports are synthetic; one is deliberately malformed."""

import pytest

from loadbay.jobs import folder_runs, publish
from loadbay.jobs.redispatch import SKIPPED, redispatch_folder
from loadbay.layouts import COMMON37
from loadbay.plans.manifests import courier_manifests
from loadbay.plans.reconciliation import build_manifest_corrections
from loadbay.sinks.shelves import WITHDRAWN_DIR
from loadbay.sinks.store import Load, Store
from loadbay.sources.drop_folder import SPLIT_BYTES_SETTING, DropFolder
from tests.helpers import (
    write_files,
    read_csv_documents,
    make_lines_df,
    get_modification_times,
    records,
    stop,
    values,
)
from tests.odd_tables import csv_text


def _make_export_csv(**qty_by_order: int) -> str:
    return csv_text(
        COMMON37,
        [
            {"order_id": order_id, "sku": "A", "qty": qty}
            for order_id, qty in qty_by_order.items()
        ],
    )


FIRST_RUN_FILES = {
    "same.csv": _make_export_csv(a=1),
    "edited.csv": _make_export_csv(a=1, b=1),
    "emptied.csv": _make_export_csv(a=1),
    "mended.csv": "?",
}
SECOND_RUN_FILES = {
    **FIRST_RUN_FILES,
    "edited.csv": _make_export_csv(a=2, c=1),
    "emptied.csv": _make_export_csv(),
    "mended.csv": _make_export_csv(a=5),
}


def test_redispatch_reprocesses_only_changed_exports_and_matches_full_run(
    spark, tmp_path
):
    output_dir = tmp_path / "out"
    redispatch_folder(
        spark, write_files(tmp_path / "in", FIRST_RUN_FILES), str(output_dir), "7"
    )
    unchanged_mtimes = {
        path: mtime
        for path, mtime in get_modification_times(output_dir).items()
        if "same" in str(path)
    }
    original_pick_list = (output_dir / "pick_lists/edited/b.csv").read_bytes()
    assert values(Store(spark, str(output_dir)).current(SKIPPED), "source_file") == [
        "mended.csv"
    ]

    input_dir = write_files(tmp_path / "in", SECOND_RUN_FILES)
    actions_df = redispatch_folder(spark, input_dir, str(output_dir), "7")

    assert len(FIRST_RUN_FILES["edited.csv"]) == len(SECOND_RUN_FILES["edited.csv"])
    assert values(actions_df, "source_file order_id action cases") == [
        ("edited.csv", "", "replaced", 3),
        ("edited.csv", "a", "replaced", 2),
        ("edited.csv", "b", "withdrawn", None),
        ("edited.csv", "c", "added", 1),
        ("emptied.csv", "", "withdrawn", None),
        ("emptied.csv", "a", "withdrawn", None),
        ("mended.csv", "", "added", 5),
        ("mended.csv", "a", "added", 5),
        ("same.csv", "", "kept", 1),
        ("same.csv", "a", "kept", 1),
    ]
    folder_runs.dispatch_folder(spark, input_dir, f"{tmp_path}/fresh", "7")
    assert read_csv_documents(output_dir) | {"index.csv": None} == read_csv_documents(
        tmp_path / "fresh/7"
    ) | {"index.csv": None}
    assert (
        len(unchanged_mtimes) == 2
        and unchanged_mtimes.items() <= get_modification_times(output_dir).items()
    )
    assert [
        path.read_bytes()
        for path in (output_dir / WITHDRAWN_DIR).rglob("b.csv.withdrawn")
    ] == [original_pick_list]
    assert Store(spark, str(output_dir)).current(SKIPPED).isEmpty()

    mtimes_before_rerun = get_modification_times(output_dir)
    assert (
        values(redispatch_folder(spark, input_dir, str(output_dir), "8"), "action")
        == ["kept"] * 7
    )
    assert get_modification_times(output_dir) == mtimes_before_rerun


def test_failed_run_is_rolled_back_when_export_is_reverted_before_restart(
    spark, tmp_path, monkeypatch
):
    def redispatch(content):
        return redispatch_folder(
            spark,
            write_files(tmp_path / "in", {"x.csv": content}),
            f"{tmp_path}/out",
            "7",
        )

    redispatch(_make_export_csv(a=1, b=1))
    expected = read_csv_documents(tmp_path / "out")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Load, "upsert", stop)
        redispatch(_make_export_csv(a=9, c=1))
    assert "pick_lists/x/c.csv" in read_csv_documents(tmp_path / "out")

    assert values(redispatch(_make_export_csv(a=1, b=1)), "action") == ["replaced"] * 3
    assert read_csv_documents(tmp_path / "out") == expected


def test_unchanged_export_is_reprocessed_when_by_name_is_enabled(spark, tmp_path):
    reordered_csv = _make_export_csv(a=1).replace(
        '"Cod bare","Plic"', '"Plic","Cod bare"'
    )
    folders = write_files(tmp_path / "in", {"x.csv": reordered_csv}), f"{tmp_path}/out"
    assert redispatch_folder(spark, *folders, "7").isEmpty()
    assert (
        values(redispatch_folder(spark, *folders, "7", by_name=True), "action")
        == ["added"] * 2
    )


def test_large_file_fingerprint_depends_on_block_content_and_order(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(SPLIT_BYTES_SETTING, "4")
    contents = [
        "aaa\nbbb\nccc\n",
        "aaa\nbbb\nccc\n",
        "bbb\naaa\nccc\n",
        "aaa\nbbb\nccd\n",
        "ccc\n",
        "",
    ]
    folder = DropFolder(
        session,
        write_files(
            tmp_path, {f"{n}.csv": content for n, content in enumerate(contents)}
        ),
    )
    fingerprints = values(folder.fingerprints(), "fingerprint", "source_file")
    assert list(map(fingerprints.index, fingerprints)) == [0, 0, 2, 3, 4, 5]


def test_reconsolidation_withdraws_documents_only_for_emptied_exports(spark, tmp_path):
    for day, files in enumerate(
        (
            dict.fromkeys(["a.csv", "b.csv"], _make_export_csv(a=1)),
            {"c.csv": ""},
            {"a.csv": _make_export_csv()},
        )
    ):
        folder_runs.consolidate_folder(
            spark, write_files(tmp_path / str(day), files), f"{tmp_path}/out"
        )
    assert list(read_csv_documents(tmp_path / "out")) == ["pick_lists/b.csv"]


def test_republishing_removes_documents_for_deleted_rows(spark, tmp_path):
    initial_rows = records("source_file qty", ("a.csv", 1), ("b.csv", 2), ("c.csv", 3))
    for rows in (initial_rows, initial_rows[:2]):
        publish.publish_manifests(
            courier_manifests(make_lines_df(spark, rows)), str(tmp_path)
        )
        publish.publish_corrections(
            build_manifest_corrections(make_lines_df(spark, rows)), str(tmp_path)
        )
    assert list(read_csv_documents(tmp_path)) == [
        "corrections/book/b.csv",
        "corrections/cancel/b.csv",
        "manifests/a.csv",
        "manifests/b.csv",
    ]
