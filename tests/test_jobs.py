"""End-to-end tests for the batch jobs. Exports are synthetic, and one is deliberately malformed."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from loadbay.jobs import backfill, folder_runs, incremental, ingest
from loadbay.jobs.address_history import ADDRESS_HISTORY, update_address_history
from loadbay.jobs.current_orders import (
    CURRENT_ORDERS,
    read_current_orders,
    merge_exports,
)
from loadbay.jobs.migration import migrate_layouts, read_migrated_lines
from loadbay.jobs.validation import validate_lines
from loadbay.layouts import COMMON37, WAREHOUSE13
from loadbay.queries import loading
from loadbay.sinks.store import Load, Store
from loadbay.sinks.tables import read_table
from loadbay.sources import tables
from tests.comparison import assert_same_table, run_sql
from tests.helpers import (
    write_files,
    read_csv_documents,
    make_lines_df,
    get_modification_times,
    records,
    stop,
    values,
)
from tests.odd_tables import START, csv_text

ROWS = records(
    "order_id sku product_name qty recipient",
    ("nr. 9", "B", "paine", 2, "Client A"),
    ("nr. 10", "A", "lapte", 1, "Client A"),
    ("nr. 9", "A", "lapte", 3, "Client A"),
)
FILES = {
    "day/a.csv": csv_text(COMMON37, ROWS) + "cut,off\n",
    "copy/a.csv": csv_text(COMMON37, ROWS[:1]),
    "old.csv": csv_text(WAREHOUSE13, ROWS),
}


def test_dispatch_output_matches_index_and_is_idempotent(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", FILES)
    run_dir = tmp_path / "out" / "7"
    for _ in range(2):
        index = folder_runs.dispatch_folder(
            spark, input_dir, str(tmp_path / "out"), "7"
        )

    assert values(index, "path name n_rows cases") == [
        ("manifests/copy/a.csv", "AWB_7", 1, 2),
        ("manifests/day/a.csv", "AWB_7", 2, 6),
        ("pick_lists/copy/a/nr. 9.csv", "Client A_7", 1, 2),
        ("pick_lists/day/a/nr. 10.csv", "Client A_7", 1, 1),
        ("pick_lists/day/a/nr. 9.csv", "Client A_7", 2, 5),
    ]
    documents = read_csv_documents(run_dir)
    assert [tuple(row[:2]) for row in documents.pop("index.csv")] == [
        ("Nume", "Fisier"),
        *values(index, "name path"),
    ]
    assert {path: len(rows) - 1 for path, rows in documents.items()} == dict(
        values(index, "path n_rows")
    )
    assert [row[:3] for row in documents["pick_lists/day/a/nr. 9.csv"][1:]] == [
        ["nr. 9", "A", "3"],
        ["", "B", "2"],
    ]
    skipped = read_table(spark, str(run_dir), folder_runs.SKIPPED)
    assert values(skipped, "source_file reason") == [
        ("day/a.csv", "field_count"),
        ("old.csv", "other_layout"),
    ]


def test_consolidate_rerun_overwrites_document_for_corrected_export(spark, tmp_path):
    for files in (FILES, {"day/a.csv": csv_text(COMMON37, ROWS[1:2])}):
        folder_runs.consolidate_folder(
            spark, write_files(tmp_path / "in", files), str(tmp_path / "out")
        )
    documents = read_csv_documents(tmp_path / "out" / "pick_lists")
    assert {
        path: [row[:2] for row in rows[1:]] for path, rows in documents.items()
    } == {
        "copy/a.csv": [["nr. 9", "B"]],
        "day/a.csv": [["nr. 10", "A"]],
        "old.csv": [["nr. 9", "A"], ["", "B"], ["nr. 10", "A"]],
    }
    assert len(documents["old.csv"][0]) == 13


def test_consolidating_new_folder_preserves_existing_documents(spark, tmp_path):
    def consolidate(day):
        input_dir = write_files(tmp_path / day, {f"{day}.csv": FILES["old.csv"]})
        folder_runs.consolidate_folder(spark, input_dir, str(tmp_path / "out"))
        return {
            path.name: path.read_bytes()
            for path in (tmp_path / "out" / "pick_lists").iterdir()
        }

    monday_content = consolidate("monday")["monday.csv"]
    assert consolidate("tuesday") == {
        "monday.csv": monday_content,
        "tuesday.csv": monday_content,
    }


def test_dispatch_rerun_with_removed_order_writes_to_new_attempt_dir(spark, tmp_path):
    for rows in (ROWS, ROWS[1:2], ROWS[1:2]):
        input_dir = write_files(tmp_path / "in", {"a.csv": csv_text(COMMON37, rows)})
        index = folder_runs.dispatch_folder(
            spark, input_dir, str(tmp_path / "out"), "7"
        )
    documents = read_csv_documents(tmp_path / "out" / "7")
    assert values(index, "path") == [
        "attempt-2/manifests/a.csv",
        "attempt-2/pick_lists/a/nr. 10.csv",
    ]
    assert [path for path in documents if path.startswith("attempt")] == [
        "attempt-2/index.csv",
        *values(index, "path"),
    ]
    assert all(len(rows) > 1 for rows in documents.values())


def test_dispatch_with_cod_adds_cash_on_delivery_to_pick_lists(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in",
        {"a.csv": csv_text(COMMON37, [{**ROWS[0], "cod_account": "12.5"}])},
    )
    folder_runs.dispatch_folder(
        spark, input_dir, str(tmp_path / "out"), "7", with_cod=True
    )
    assert (
        dict(zip(*read_csv_documents(tmp_path / "out")["7/pick_lists/a/nr. 9.csv"]))[
            "Ramburs curier"
        ]
        == "12.50"
    )


def test_writes_notes_for_single_order(spark, tmp_path):
    notes = folder_runs.write_folder_notes(
        spark, write_files(tmp_path / "in", FILES), str(tmp_path / "out"), "7", "nr. 10"
    )
    assert values(notes, "source_file note") == [("day/a.csv", "(1bax.x lapte - )")]
    assert read_csv_documents(tmp_path / "out") == {
        "7/note_lines/day/a.csv": [
            ["Nr. comanda", "Cod produs", "Cantitate", "Denumire", "Observatii"],
            ["nr. 10", "A", "1", "lapte", "1bax.x lapte - "],
        ]
    }


@pytest.mark.parametrize("output", ["in", "in/out", "in/../in/out", "."])
def test_rejects_overlapping_input_and_output_paths(spark, tmp_path, output):
    with pytest.raises(ValueError, match="overlap"):
        folder_runs.consolidate_folder(
            spark, write_files(tmp_path / "in", FILES), f"{tmp_path}/{output}"
        )


@pytest.mark.parametrize("run_id", ["", "..", "a/b"])
def test_run_id_must_be_valid_folder_name(run_id):
    with pytest.raises(ValueError, match="run id"):
        folder_runs.run_folder("out", run_id)


def test_reingesting_file_replaces_only_its_lines_and_rejections(spark, tmp_path):
    ingest.ingest_folder(
        spark, write_files(tmp_path / "first", FILES), str(tmp_path / "store")
    )
    updated_files = {"day/a.csv": csv_text(COMMON37, ROWS[2:]), "old.csv": ""}
    store = ingest.ingest_folder(
        spark, write_files(tmp_path / "second", updated_files), str(tmp_path / "store")
    )
    assert values(ingest.read_loaded_lines(store), "source_file qty") == [
        ("copy/a.csv", 2),
        ("day/a.csv", 3),
    ]
    assert values(ingest.read_quarantine(store), "source_file reason") == [
        ("old.csv", "bad_header")
    ]
    assert values(ingest.read_load_log(store), "status", "source_file") == [
        "loaded",
        "loaded",
        "bad_header",
    ]


def test_incremental_run_recovers_from_failure_and_next_run_is_noop(
    spark, tmp_path, monkeypatch
):
    lines = make_lines_df(
        spark,
        (
            {"source_file": name, "sku": "A"}
            for name in ("done.csv", "new.csv", "Done.csv")
        ),
    )
    processed = spark.createDataFrame(
        [("done.csv", START, None)] * 2, tables.SCHEMAS["processed_files"]
    )

    def run(run_id):
        return incremental.dispatch_new_files(
            lines, incremental.open_ledger(processed, str(tmp_path)), run_id
        )

    incremental.open_ledger(processed, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Load, "append", stop)
        run("1")
    assert values(run("2"), "source_file n_manifest_rows") == [
        ("Done.csv", 1),
        ("new.csv", 1),
    ]
    assert list(read_csv_documents(tmp_path)) == [
        "runs/1/manifests/Done.csv",
        "runs/1/manifests/new.csv",
    ]
    ledger_entries = Store(spark, str(tmp_path)).appended(incremental.LEDGER)
    assert values(ledger_entries, "run_id") == [None, None, "2", "2"]

    mtimes_before = get_modification_times(tmp_path)
    assert run("3").isEmpty()
    assert get_modification_times(tmp_path) == mtimes_before


def test_validation_preserves_all_lines_and_counts_rule_violations(
    spark, data_root, tmp_path
):
    lines = tables.order_lines(spark, str(data_root / "sf0.001"))
    result = validate_lines(lines, str(tmp_path))
    assert_same_table(
        result.passing.union(result.quarantine.drop("rules")).toArrow(), lines.toArrow()
    )
    counts_sql = f"SELECT rule, count(*) AS n_lines FROM ({loading.VALIDATE_ORDER_LINES_SQL}) GROUP BY rule"
    assert_same_table(
        result.rule_counts.toArrow(), run_sql(counts_sql, data_root / "sf0.001")
    )


def test_migration_rerun_for_one_day_preserves_other_days(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    next_day = START + timedelta(days=1)
    for rows in (
        records("exported_at sku", (START, "A"), (next_day, "B")),
        records("exported_at sku", (next_day, "C")),
    ):
        migrate_layouts(
            {WAREHOUSE13.name: make_lines_df(spark, rows).drop("weight_g")}, store
        )
    assert values(read_migrated_lines(store), "export_day sku") == [
        (START.date(), "A"),
        (next_day.date(), "C"),
    ]


def test_current_orders_upsert_is_idempotent_and_independent_of_load_order(
    spark, odd_dir, tmp_path
):
    store = Store(spark, str(tmp_path))
    early_batch, late_batch = backfill.split_into_file_batches(
        tables.order_lines(spark, odd_dir), 2
    )
    for batch in (late_batch, early_batch, late_batch):
        merge_exports(batch, store)
    assert_same_table(
        read_current_orders(store).toArrow(),
        run_sql(loading.UPSERT_CURRENT_ORDERS_SQL, odd_dir),
    )
    assert store.scan(CURRENT_ORDERS, store.loads[-1:]).isEmpty()


def test_late_arriving_stale_export_does_not_restore_deleted_order_lines(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path))
    for hour, sku in ((1, "A"), (3, None), (2, "B")):
        row = {
            "source_file": f"{hour}.csv",
            "exported_at": START + timedelta(hours=hour),
            "sku": sku,
        }
        merge_exports(make_lines_df(spark, [row]), store)
    assert read_current_orders(store).isEmpty()


def test_address_history_handles_late_arriving_lines_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    store = Store(spark, str(tmp_path))
    lines = tables.order_lines(spark, odd_dir)
    is_early = col("exported_at") < START + timedelta(hours=10)
    for batch_filter in (~is_early, is_early, ~is_early):
        update_address_history(lines.filter(batch_filter), store)
    expected = run_sql(loading.RECIPIENT_ADDRESS_HISTORY_SQL, odd_dir)
    assert_same_table(store.current(ADDRESS_HISTORY).toArrow(), expected)
    assert store.scan(ADDRESS_HISTORY, store.loads[-1:]).isEmpty()
