import pytest

from loadbay.cli import main
from loadbay.jobs.current_orders import read_current_orders
from loadbay.jobs.line_store import open_lines
from loadbay.jobs.migration import read_migrated_lines
from loadbay.layouts import COMMON37
from loadbay.sinks.store import Store
from loadbay.streaming.overdue import FILE_STATUS
from tests.helpers import write_files, make_line_rows, make_lines_df, values
from tests.odd_tables import csv_text, write_tables

pytestmark = pytest.mark.usefixtures("spark")

LINE = {"order_id": "nr. 1", "sku": "A", "product_name": "paine", "qty": 2}


@pytest.mark.parametrize(
    "command, options, result, message",
    [
        (
            "dispatch",
            "--run-id 7 --with-notes --format xlsx",
            "7/manifests/a.xlsx",
            "1 manifest, 1 pick_list",
        ),
        (
            "dispatch",
            "--run-id 7 --by-name",
            "7/manifests/a.csv",
            "skipped: 1 bad_header",
        ),
        ("redispatch", "--with-notes", "pick_lists/a/nr. 1.csv", "documents: 2 added"),
        ("load-any", "", "tables/records/v1", "columns: 1 integer, 36 text"),
        ("consolidate", "", "pick_lists/a.csv", "skipped: 1 bad_header"),
        ("notes", "--run-id 7", "7/note_lines/a.csv", "skipped: 1 bad_header"),
        ("ingest", "", "lines/load=0", "1 bad_header, 1 loaded"),
        ("watch-dispatch", "", "pick_lists/a/nr. 1.csv", ""),
        ("watch-ingest", "", "lines/load=0", ""),
    ],
)
def test_folder_commands_write_expected_output(
    tmp_path, capsys, command, options, result, message
):
    input_dir = write_files(
        tmp_path / "in", {"a.csv": csv_text(COMMON37, [LINE]), "empty.csv": ""}
    )
    main([command, input_dir, str(tmp_path / "out [1]"), *options.split()])
    assert (tmp_path / "out [1]" / result).exists()
    assert message in capsys.readouterr().out


def test_table_commands_write_expected_output(spark, tmp_path, capsys):
    data_dir = write_tables(tmp_path / "data", order_lines=make_line_rows([LINE]))
    main(["query", "packing_notes", data_dir, "--save-to", f"{tmp_path}/notes"])
    assert values(spark.read.parquet(f"{tmp_path}/notes"), "note") == [
        "(2bax.x paine - )"
    ]

    main(["dispatch-new", data_dir, f"{tmp_path}/new"])
    assert "new exports: 1" in capsys.readouterr().out

    main(["validate", data_dir, f"{tmp_path}/checked"])
    assert "missing_weight_g" in capsys.readouterr().out

    main(["fetch", f"{tmp_path}/new/runs/1", "a.csv", "nr. 1"])
    assert "paine" in capsys.readouterr().out

    main(["by-recipient", f"{tmp_path}/new/runs/1"])
    assert "pick lists: 1" in capsys.readouterr().out

    main(["store-lines", data_dir, f"{tmp_path}/by-order"])
    assert values(
        open_lines(spark, f"{tmp_path}/by-order").product_totals(), "product qty"
    ) == [("A", 2)]

    main(["migrate", data_dir, f"{tmp_path}/all"])
    assert values(
        read_migrated_lines(Store(spark, f"{tmp_path}/all")), "layout sku"
    ) == [("common37", "A")]


def test_incremental_commands_read_parquet_directories(spark, tmp_path):
    lines_df = make_lines_df(spark, [LINE])
    lines_df.write.parquet(f"{tmp_path}/lines")
    main(["update", "current-orders", f"{tmp_path}/lines", f"{tmp_path}/orders"])
    assert values(
        read_current_orders(Store(spark, f"{tmp_path}/orders")), "product qty"
    ) == [("A", 2)]

    lines_df.selectExpr("source_file", "arrived_at AS processed_at").write.parquet(
        f"{tmp_path}/ledger"
    )
    main(
        [
            "track-overdue",
            f"{tmp_path}/lines",
            f"{tmp_path}/ledger",
            f"{tmp_path}/files",
        ]
    )
    assert values(Store(spark, f"{tmp_path}/files").current(FILE_STATUS), "status") == [
        "on_time"
    ]

    main(["track", "pick-totals", f"{tmp_path}/lines", f"{tmp_path}/board"])
    assert values(
        spark.read.parquet(f"{tmp_path}/board/pick_totals"), "product cases"
    ) == [("A", 2)]


def test_list_command_prints_queries_with_descriptions(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert "pick_list" in descriptions and "None" not in descriptions.values()
