"""The streaming jobs with input in the worst order, and with stops at the worst moments."""

import os
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from loadbay.filesystem import Location
from loadbay.jobs import ingest
from loadbay.layouts import COMMON37
from loadbay.queries import streams
from loadbay.sinks import store as store_module
from loadbay.sinks.store import Store
from loadbay.sources import tables
from loadbay.sources.drop_folder import DropFolder
from loadbay.streaming import boards, folder, overdue, sessions, shipments
from tests.comparison import assert_same_table, run_sql
from tests.helpers import (
    write_files,
    read_csv_documents,
    make_lines_df,
    get_modification_times,
    stop,
    values,
)
from tests.odd_tables import START, csv_text

EXPORT = csv_text(
    COMMON37, [{"order_id": "nr. 1", "sku": "A", "product_name": "paine", "qty": 2}]
)
LINE_JOBS = [
    (boards.track_pick_totals, boards.PICK_TOTALS, streams.STREAM_PICK_TOTALS_SQL),
    (
        boards.track_hourly_dispatch,
        boards.HOURLY_DISPATCH,
        streams.STREAM_HOURLY_DISPATCH_SQL,
    ),
    (
        shipments.track_current_shipments,
        shipments.CURRENT_SHIPMENTS,
        streams.STREAM_CURRENT_SHIPMENTS_SQL,
    ),
    (
        sessions.track_recipient_sessions,
        sessions.SESSIONS,
        streams.STREAM_RECIPIENT_SESSIONS_SQL,
    ),
    (shipments.release_orders_once, None, streams.STREAM_SHIP_ONCE_SQL),
]


@pytest.fixture
def with_stops(monkeypatch):
    """Runs a job whose second batch dies twice: just before its commit, and just after."""
    touch, attempts = Location.touch, []

    def unreliable_touch(marker):
        if "batch-1" not in marker.absolute_path:
            return touch(marker)
        store = Path(marker.absolute_path).parent
        attempts.append(store)
        nth = attempts.count(store)
        created = nth != 1 and touch(marker)
        return stop() if nth in (1, 2) else created

    def run(start):
        for _ in range(2):
            with pytest.raises(StreamingQueryException, match="on purpose"):
                start().awaitTermination()
        start().awaitTermination()

    monkeypatch.setattr(Location, "touch", unreliable_touch)
    return run


def _record_loaded_files(exports, taken: list):
    """Stands in for a load that rejects nothing."""
    taken.append(values(exports.files, "source_file"))
    return exports.files.selectExpr("source_file", "'' AS reason").limit(0)


def _make_stream(rows, inbox: Path):
    rows.write.mode("append").parquet(str(inbox))
    return rows.sparkSession.readStream.schema(rows.schema).parquet(str(inbox))


def test_line_streams_survive_stops_and_orders_scattered_over_batches(
    spark, odd_dir, tmp_path, with_stops
):
    lines = tables.order_lines(spark, odd_dir)

    def check(job, table, statement):
        store_dir = str(tmp_path / job.__name__)
        for batch in range(3):
            stream = _make_stream(
                lines.filter(f"pmod(hash(line_seq), 3) = {batch}"),
                Path(f"{store_dir}-inbox"),
            )
            if batch == 1:
                with_stops(lambda: job(stream, store_dir))
            else:
                job(stream, store_dir).awaitTermination()
        store = Store(spark, store_dir)
        result = (
            store.current(table) if table else shipments.get_release_decisions(store)
        )
        assert_same_table(result.toArrow(), run_sql(statement, odd_dir))

    with ThreadPoolExecutor(len(LINE_JOBS)) as pool:
        list(pool.map(check, *zip(*LINE_JOBS)))


def test_a_late_line_unites_two_sessions_and_leaves_a_third(spark, tmp_path):
    for hours, expected in (((0, 12, 19), [(1, 1)] * 3), ((6,), [(1, 3), (1, 1)])):
        lines = make_lines_df(
            spark,
            (
                {"recipient": "A", "exported_at": START + timedelta(hours=h)}
                for h in hours
            ),
        )
        sessions.track_recipient_sessions(
            _make_stream(lines, tmp_path / "in"), f"{tmp_path}/out"
        ).awaitTermination()
        stored = Store(spark, f"{tmp_path}/out").current(sessions.SESSIONS)
        assert values(stored, "n_orders n_lines", "first_at") == expected


def test_a_batch_skips_the_stored_sessions_that_ended_before_its_reach(
    spark, tmp_path, capsys
):
    lines = make_lines_df(
        spark,
        (
            {"recipient": "A", "exported_at": START + timedelta(days=day)}
            for day in range(50)
        ),
    )
    sessions.track_recipient_sessions(
        _make_stream(lines, tmp_path / "in"), f"{tmp_path}/out"
    ).awaitTermination()
    spans = lines.selectExpr(
        "'A' AS recipient", "max(exported_at) AS since", "max(exported_at) AS until"
    )
    reached = sessions.find_mergeable_sessions(
        spans, Store(spark, f"{tmp_path}/out"), gap_hours=6
    )
    reached.explain("formatted")
    assert "GreaterThanOrEqual(last_at," in capsys.readouterr().out
    assert reached.count() == 1


def _count_scanned_rows(result) -> int:
    """Run a query that is planned without adaptive execution, and add up the output of its file scans."""
    result.collect()
    leaves = result._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def test_a_batch_reads_as_many_stored_sessions_after_a_long_history_as_after_a_short_one(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    store, n_read = Store(session, str(tmp_path)), []
    for day in range(1, 9):
        noon = f"TIMESTAMP '2024-01-{day:02} 12:00:00'"
        rows = session.range(0, 500, 1, 1).selectExpr(
            "string(id)", noon, noon, "1L", "1L", "1L"
        )
        with store.load() as load:
            load.upsert(sessions.SESSIONS, rows.toDF(*sessions.SESSIONS.columns))
        if day in (2, 8):
            spans = session.range(1).selectExpr(
                "string(id) AS recipient", f"{noon} AS since", f"{noon} AS until"
            )
            n_read.append(
                _count_scanned_rows(
                    sessions.find_mergeable_sessions(spans, store, gap_hours=6)
                )
            )
    assert n_read == [500, 500]


def test_the_names_that_a_folder_stream_has_seen_are_merged_and_not_forgotten(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MERGE_FACTOR", 2)
    taken = []
    monkeypatch.setattr(
        folder, "load_exports", lambda exports, _: _record_loaded_files(exports, taken)
    )
    for arrived in (["a.csv"], ["b.csv"], []):
        input_dir = write_files(tmp_path / "in", dict.fromkeys(arrived, EXPORT))
        folder.ingest_arrivals(spark, input_dir, f"{tmp_path}/out").awaitTermination()
    assert taken == [["a.csv"], ["b.csv"]]
    seen = Store(spark, f"{tmp_path}/out").current(folder.FILES)
    assert {uri.split("/")[-2] for uri in seen.inputFiles()} == {"load=1"}


def test_ledger_entries_may_come_before_their_files(
    spark, odd_dir, tmp_path, with_stops
):
    files = tables.drop_files(spark, odd_dir)
    entries = tables.processed_files(spark, odd_dir)
    arrivals = _make_stream(files.limit(0), tmp_path / "files")
    ledger = _make_stream(entries, tmp_path / "ledger")
    overdue.track_overdue_files(arrivals, ledger, f"{tmp_path}/out").awaitTermination()
    _make_stream(files, tmp_path / "files")
    with_stops(lambda: overdue.track_overdue_files(arrivals, ledger, f"{tmp_path}/out"))
    stored = Store(spark, f"{tmp_path}/out").current(overdue.FILE_STATUS)
    assert_same_table(
        stored.toArrow(), run_sql(streams.STREAM_OVERDUE_FILES_SQL, odd_dir)
    )


def test_each_export_is_dispatched_once_across_stops(spark, tmp_path, with_stops):
    input_dir = write_files(tmp_path / "in [1]", {"a.csv": EXPORT, "empty.csv": ""})
    output = tmp_path / "out"
    folder.dispatch_arrivals(spark, input_dir, str(output), "1").awaitTermination()
    first = get_modification_times(output / "manifests")

    write_files(Path(input_dir), {"copy/a.csv": EXPORT})
    with_stops(lambda: folder.dispatch_arrivals(spark, input_dir, str(output), "2"))

    store = Store(spark, str(output))
    assert values(store.appended(folder.DOCUMENTS), "path name") == [
        ("manifests/a.csv", "AWB_1"),
        ("manifests/copy/a.csv", "AWB_2"),
        ("pick_lists/a/nr. 1.csv", "1"),
        ("pick_lists/copy/a/nr. 1.csv", "2"),
    ]
    assert list(read_csv_documents(output)) == values(
        store.appended(folder.DOCUMENTS), "path"
    )
    assert "(2bax.x paine - )" in read_csv_documents(output)["manifests/copy/a.csv"][1]
    assert first.items() <= get_modification_times(output / "manifests").items()
    assert values(store.appended(folder.SKIPPED), "source_file") == ["empty.csv"]


def test_each_file_is_logged_once_across_stops_even_without_text(
    spark, tmp_path, with_stops
):
    input_dir = write_files(tmp_path / "in", {"a.csv": EXPORT + "cut,off"})
    store_dir = str(tmp_path / "store")
    folder.ingest_arrivals(spark, input_dir, store_dir).awaitTermination()
    write_files(Path(input_dir), {"empty.csv": "", "readme.txt": "hello"})
    with_stops(lambda: folder.ingest_arrivals(spark, input_dir, store_dir))

    store = Store(spark, store_dir)
    assert values(
        store.appended(ingest.LOG), "source_file status n_accepted n_rejected"
    ) == [
        ("a.csv", "loaded", 1, 1),
        ("empty.csv", "bad_header", None, None),
        ("readme.txt", "ignored", None, None),
    ]
    assert store.appended(ingest.LINES).count() == 1


def test_exports_under_any_name_are_loaded_by_the_batch_job_and_by_the_stream(
    spark, tmp_path
):
    names = [".c.csv", "_a.csv", "_d/b.csv", "d.csv/100% #1+{a,b}.csv", "x 10:15.csv"]
    for arrived in (names[:1], [], names[1:]):
        input_dir = write_files(tmp_path / "in", dict.fromkeys(arrived, EXPORT))
        folder.ingest_arrivals(
            spark, input_dir, f"{tmp_path}/stream"
        ).awaitTermination()
    streamed = Store(spark, f"{tmp_path}/stream")
    assert len(streamed.loads) == 2
    for store in (
        streamed,
        ingest.ingest_folder(spark, input_dir, f"{tmp_path}/batch"),
    ):
        assert values(ingest.read_loaded_lines(store), "source_file") == names


def test_a_store_whose_stream_lost_its_progress_is_not_fed_again(spark, tmp_path):
    with Store(spark, f"{tmp_path}/out").load("batch-0"):
        pass
    with pytest.raises(RuntimeError, match="is missing"):
        boards.track_pick_totals(
            _make_stream(make_lines_df(spark, [{}]), tmp_path / "in"), f"{tmp_path}/out"
        )


def test_a_trigger_lists_only_the_folders_that_have_changed_however_long_the_history(
    spark, tmp_path, monkeypatch
):
    taken = []
    monkeypatch.setattr(
        folder, "load_exports", lambda exports, _: _record_loaded_files(exports, taken)
    )
    input_dir = write_files(
        tmp_path / "in",
        {f"old/{day}/{n}.csv": "" for day in range(30) for n in range(5)},
    )
    for path in [tmp_path / "in", *(tmp_path / "in").rglob("*")]:
        os.utime(path, (START.timestamp(), START.timestamp()))
    folder.ingest_arrivals(spark, input_dir, f"{tmp_path}/out").awaitTermination()

    write_files(tmp_path / "in", {"old/7/late.csv": "", "new/1/a.csv": ""})
    listing = DropFolder(spark, input_dir).access.listing(
        Store(spark, f"{tmp_path}/out").current(folder.FOLDERS)
    )
    assert (
        values(listing.folders, "folder") == ["", "new/", "new/1/", "old/7/"]
        and listing.files.count() == 7
    )
    folder.ingest_arrivals(spark, input_dir, f"{tmp_path}/out").awaitTermination()

    # A coarse clock may give a folder the same time again when a file comes right after the listing.
    before = (tmp_path / "in/new/1").stat()
    write_files(tmp_path / "in", {"new/1/b.csv": ""})
    os.utime(tmp_path / "in/new/1", ns=(before.st_atime_ns, before.st_mtime_ns))
    folder.ingest_arrivals(spark, input_dir, f"{tmp_path}/out").awaitTermination()
    assert len(taken[0]) == 150 and taken[1:] == [
        ["new/1/a.csv", "old/7/late.csv"],
        ["new/1/b.csv"],
    ]


def test_a_backlog_is_worked_off_in_loads_of_bounded_size_across_a_stop(
    spark, tmp_path, monkeypatch
):
    def take(exports, load):
        return stop() if load.number == 1 else _record_loaded_files(exports, taken)

    taken, session = [], spark.newSession()
    monkeypatch.setattr(folder, "load_exports", take)
    session.conf.set(folder.BATCH_BYTES_SETTING, "25")
    names = sorted(f"{n}.csv" for n in range(60))
    input_dir = write_files(tmp_path / "in", dict.fromkeys(names, "x"))
    os.utime(input_dir, (START.timestamp(), START.timestamp()))
    with pytest.raises(StreamingQueryException, match="on purpose"):
        folder.ingest_arrivals(session, input_dir, f"{tmp_path}/out").awaitTermination()
    folder.ingest_arrivals(session, input_dir, f"{tmp_path}/out").awaitTermination()
    assert (
        len(taken) == 3
        and max(map(len, taken)) <= 30
        and sorted(sum(taken, [])) == names
    )
