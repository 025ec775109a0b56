"""Tests for watched folders with reordered columns and replaced or temporarily unreadable files. Exports are synthetic."""

import os

import pytest

from loadbay.cli import main
from loadbay.filesystem import TASK_ACCESS_SETTING
from loadbay.jobs import ingest
from loadbay.layouts import COMMON37, WAREHOUSE13, Layout
from loadbay.sinks.store import Store
from loadbay.sources.drop_folder import DropFolder
from loadbay.streaming import folder
from tests.helpers import write_files, read_csv_documents, values
from tests.odd_tables import START, csv_text

LINE = {"order_id": "nr. 1", "sku": "A", "product_name": "paine", "qty": 2}
REVERSED_LAYOUT = Layout(
    "reversed", {"own": "Lot", **dict(reversed(COMMON37.headers.items()))}
)


def _ingest(spark, tmp_path, **options) -> Store:
    folder.ingest_arrivals(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", **options
    ).awaitTermination()
    return Store(spark, f"{tmp_path}/out")


def test_watch_dispatch_resolves_columns_by_header_name(spark, tmp_path):
    layouts = {"plain": COMMON37, "moved": REVERSED_LAYOUT, "narrow": WAREHOUSE13}
    input_dir = write_files(
        tmp_path / "in",
        {f"{name}.csv": csv_text(layout, [LINE]) for name, layout in layouts.items()},
    )
    main(["watch-dispatch", input_dir, f"{tmp_path}/out", "--by-name"])
    manifests = read_csv_documents(tmp_path / "out/manifests")
    pick_lists = read_csv_documents(tmp_path / "out/pick_lists")
    assert (
        list(manifests) == ["moved.csv", "plain.csv"]
        and manifests["moved.csv"] == manifests["plain.csv"]
    )
    assert (
        pick_lists["moved/nr. 1.csv"]
        == pick_lists["narrow/nr. 1.csv"]
        == pick_lists["plain/nr. 1.csv"]
    )


@pytest.mark.parametrize("task_access", ["true", "false"])
def test_replaced_export_is_reported_once_and_not_reloaded(
    spark, tmp_path, capsys, task_access
):
    session = spark.newSession()
    session.conf.set(TASK_ACCESS_SETTING, task_access)
    write_files(
        tmp_path / "in",
        dict.fromkeys(["a.csv", "b.csv"], csv_text(REVERSED_LAYOUT, [LINE])),
    )
    os.utime(tmp_path / "in/a.csv", (START.timestamp(), START.timestamp()))
    assert folder.get_replaced_files(_ingest(session, tmp_path, by_name=True)).isEmpty()

    write_files(
        tmp_path / "in", {"a.csv": csv_text(REVERSED_LAYOUT, [{**LINE, "qty": 3}])}
    )
    for _ in range(2):
        store = _ingest(session, tmp_path, by_name=True)

    assert len(store.loads) == 2
    assert values(store.appended(ingest.LINES), "source_file qty") == [
        ("a.csv", 2),
        ("b.csv", 2),
    ]
    main(["watch-status", store.path])
    assert capsys.readouterr().out == "replaced: a.csv\n"


def test_unreadable_export_is_deferred_and_loaded_exactly_once_when_readable(
    spark, tmp_path, monkeypatch
):
    share_dir = tmp_path / "share"
    offline_dir = tmp_path / "offline"
    original_read = DropFolder.read
    write_files(
        share_dir, dict.fromkeys(["back.csv", "resent.csv"], csv_text(COMMON37, [LINE]))
    )
    write_files(tmp_path / "in", {"old/a.csv": csv_text(COMMON37, [LINE])})
    (tmp_path / "in/old/back.csv").symlink_to(share_dir / "back.csv")
    (tmp_path / "in/resent.csv").symlink_to(share_dir / "resent.csv")
    # This backdated folder is not listed again, so retrying its file depends on the state saved in the store.
    os.utime(tmp_path / "in/old", (START.timestamp(), START.timestamp()))

    with monkeypatch.context() as patch:
        patch.setattr(
            DropFolder,
            "read",
            lambda *args: share_dir.rename(offline_dir) and original_read(*args),
        )
        _ingest(spark, tmp_path)
    store = _ingest(spark, tmp_path)
    assert len(store.loads) == 1
    assert values(store.current(folder.UNREAD), "source_file") == [
        "old/back.csv",
        "resent.csv",
    ]

    offline_dir.rename(share_dir)
    write_files(share_dir, {"resent.csv": csv_text(COMMON37, [{**LINE, "qty": 30}])})
    for _ in range(2):
        store = _ingest(spark, tmp_path)

    assert (
        len(store.loads) == 2
        and values(ingest.read_load_log(store), "status") == ["loaded"] * 3
    )
    assert values(store.appended(ingest.LINES), "qty", "source_file") == [2, 2, 30]
    assert (
        store.current(folder.UNREAD).isEmpty()
        and folder.get_replaced_files(store).isEmpty()
    )
    assert ingest.read_quarantine(store).isEmpty()
