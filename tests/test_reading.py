"""Test reading exports. All files are synthetic, and some are intentionally malformed."""

import csv
import io
import random

import pyarrow.parquet as pq
import pytest

from loadbay.layouts import COMMON37, WAREHOUSE13
from loadbay.sources import records, tables, task_files
from loadbay.sources.archive import read_archive, restore_folder
from loadbay.sources.drop_folder import SPLIT_BYTES_SETTING, DropFolder
from loadbay.sources.parsing import (
    get_accepted_lines,
    parse_records,
    get_rejections,
    get_records_with_fields,
)
from tests.comparison import assert_same_table
from tests.helpers import write_files, values
from tests.odd_tables import csv_text, generate_edge_case_tables


@pytest.mark.parametrize(
    "quoting, ending", [(csv.QUOTE_ALL, "\n"), (csv.QUOTE_MINIMAL, "\r\n")]
)
def test_multi_split_read_preserves_record_content_and_order(
    spark, tmp_path, quoting, ending
):
    rng = random.Random(1)
    tokens = [
        "a",
        " ",
        ",",
        '"',
        "\n",
        "\n\n",
        "\r\n",
        "\r",
        "\\",
        "😀",
        "NA",
        "#",
        "\0",
    ]
    texts = [
        "".join(rng.choices(tokens, k=rng.choice([1, 2, 5, 400]))) for _ in range(120)
    ]
    content = csv_text(
        WAREHOUSE13,
        [{"order_id": text, "phone": text} for text in texts],
        quoting,
        ending,
    )
    session = spark.newSession()
    session.conf.set(SPLIT_BYTES_SETTING, "700")

    exports = DropFolder(
        session, write_files(tmp_path, {"big.csv": "\ufeff" + content})
    ).read()

    lines = get_accepted_lines(parse_records(exports))
    assert values(lines, "line_seq order_id phone") == [
        (n, text, text) for n, text in enumerate(texts, 1)
    ]


def test_record_parsing_matches_stdlib_csv(spark, odd_dir):
    rows = get_records_with_fields(
        read_archive(tables.drop_files(spark, odd_dir))
    ).collect()
    contents = {
        row["source_file"]: row["content"]
        for row in generate_edge_case_tables()["drop_files"]
    }
    for source_file in {row.source_file for row in rows}:
        stream = io.StringIO(contents[source_file].removeprefix("\ufeff"), newline="")
        file_records = sorted(
            (row.record_no, row.fields)
            for row in rows
            if row.source_file == source_file
        )
        unescaped = [
            [field.replace('""', '"') for field in fields] for _, fields in file_records
        ]
        assert unescaped == list(filter(None, csv.reader(stream)))[1:]


def test_restored_folder_matches_archive(spark, odd_dir, tmp_path):
    archive = tables.drop_files(spark, odd_dir)
    folder = str(tmp_path / "drop [1] 100%")
    restore_folder(archive, folder)
    restored = DropFolder(spark, folder).read()
    archived = read_archive(archive)
    assert_same_table(restored.files.toArrow(), archived.files.toArrow())
    assert_same_table(restored.records.toArrow(), archived.records.toArrow())


def test_restore_folder_prevents_path_traversal(spark, tmp_path):
    names = sorted(
        ["../up.csv", "/root.csv", "a//b.csv", "a/./c.csv", "x._COPYING_", "end/"]
    )
    folder = tmp_path / "drop"
    restore_folder(
        spark.createDataFrame(
            [(name, "x") for name in names], ["source_file", "content"]
        ),
        str(folder),
    )
    assert list(tmp_path.iterdir()) == [folder]
    assert values(DropFolder(spark, str(folder)).find(), "source_file") == names


def test_long_field_is_not_truncated(spark, tmp_path):
    long_note = 'say "yes",\n' * 50_000
    exports = DropFolder(
        spark,
        write_files(tmp_path, {"a.csv": csv_text(COMMON37, [{"notes": long_note}])}),
    ).read()
    assert values(get_accepted_lines(parse_records(exports)), "notes") == [long_note]


def test_rejections_keep_record_number_and_content_and_postal_codes_keep_leading_zeros(
    spark, tmp_path
):
    header = csv_text(WAREHOUSE13, [])
    body = ["too,short", "", "nr. 1,,,,doi,,,,,,,,", "nr. 1,,,,2,,,012345 ,,,,,"]
    files = {"a.csv": header + "\n".join(body), "b.csv": "", "c.txt": header}
    exports = DropFolder(spark, write_files(tmp_path, files)).read()
    parsed = parse_records(exports)
    assert values(get_accepted_lines(parsed), "line_seq qty postal_code weight_g") == [
        (3, 2, "012345 ", None)
    ]
    assert values(
        get_rejections(parsed), "source_file record_no reason bad_column content"
    ) == [
        ("a.csv", 1, "field_count", None, body[0]),
        ("a.csv", 2, "bad_number", "qty", body[2]),
        ("b.csv", 0, "bad_header", None, None),
    ]


def test_loads_multi_split_records_and_rejects_unterminated_record_in_chunks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(records, "PART_BYTES", 5000)
    session = spark.newSession()
    session.conf.set(SPLIT_BYTES_SETTING, "700")
    unterminated_record = 'nr. 1,"a,b",c,"' + "ș, and on\r\n" * 3000
    content = (
        csv_text(WAREHOUSE13, [{"city": "line\n" * n} for n in (1, 3000, 600)])
        + unterminated_record
    )
    exports = DropFolder(session, write_files(tmp_path, {"a.csv": content})).read()
    parsed = parse_records(exports)
    assert values(get_accepted_lines(parsed), "city", "line_seq") == [
        "line\n" * n for n in (1, 3000, 600)
    ]
    parts = values(get_rejections(parsed), "part_no record_no reason n_fields content")
    assert [part[:4] for part in parts] == [
        (n, 4, "field_count", 4) for n in range(len(parts))
    ]
    assert max(len(part[4].encode()) for part in parts) <= 5000
    assert "".join(part[4] for part in parts) == unterminated_record


@pytest.mark.parametrize("split_bytes", ["90", "1000000"])
def test_quote_in_unquoted_field_is_literal(spark, tmp_path, split_bytes):
    session = spark.newSession()
    session.conf.set(SPLIT_BYTES_SETTING, split_bytes)
    expected = {
        'tava 12" inox': 'tava 12" inox',
        '"two\nlines"': "two\nlines",
        "plain": "plain",
        'a "b" c': 'a "b" c',
    }
    raw_names = random.Random(0).choices(list(expected), k=100)
    content = csv_text(WAREHOUSE13, []) + "".join(
        f"nr. 1,,,{name},1,,,,,,,,\n" for name in raw_names
    )
    lines = get_accepted_lines(
        parse_records(
            DropFolder(session, write_files(tmp_path, {"a.csv": content})).read()
        )
    )
    assert values(lines, "product_name", "line_seq") == [
        expected[name] for name in raw_names
    ]


def test_unreadable_file_is_reported_without_failing_the_read(spark, tmp_path):
    folder = DropFolder(
        spark, write_files(tmp_path, {"a.csv": csv_text(WAREHOUSE13, [{"qty": 1}])})
    )
    exports = folder.read(
        folder.find().union(spark.sql("VALUES ('gone since the listing.csv', 9L)"))
    )
    parsed = parse_records(exports)
    assert values(get_accepted_lines(parsed), "source_file") == ["a.csv"]
    assert values(get_rejections(parsed), "source_file reason") == [
        ("gone since the listing.csv", "unreadable")
    ]


def test_changing_split_size_between_passes_preserves_records(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(SPLIT_BYTES_SETTING, "700")
    content = csv_text(WAREHOUSE13, [{"qty": n} for n in range(1, 100)])
    exports = DropFolder(session, write_files(tmp_path, {"a.csv": content})).read()
    session.conf.set(SPLIT_BYTES_SETTING, "900")
    assert values(get_accepted_lines(parse_records(exports)), "line_seq qty") == [
        (n, n) for n in range(1, 100)
    ]


def test_invalid_utf8_bytes_decode_to_replacement_character(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        csv_text(WAREHOUSE13, [{"city": "Târg", "qty": 2}]).encode("latin-1")
    )
    lines = get_accepted_lines(parse_records(DropFolder(spark, str(tmp_path)).read()))
    assert values(lines, "city qty") == [("T\ufffdrg", 2)]


@pytest.mark.parametrize("split_bytes", ["3000", "30000", "100000000"])
def test_backlog_parsing_matches_stdlib_csv_at_any_split_size(
    spark, data_root, tmp_path, split_bytes
):
    session = spark.newSession()
    session.conf.set(SPLIT_BYTES_SETTING, split_bytes)
    restore_folder(tables.backlog_files(session, f"{data_root}/sf0.01"), str(tmp_path))
    actual = values(
        get_records_with_fields(DropFolder(session, str(tmp_path)).read()),
        "source_file record_no fields",
    )
    expected = [
        (file["source_file"], record_no, fields)
        for file in pq.read_table(
            data_root / "sf0.01" / "backlog_files.parquet"
        ).to_pylist()
        for stream in [io.StringIO(file["content"].removeprefix("\ufeff"), newline="")]
        for record_no, fields in enumerate(filter(None, csv.reader(stream)))
        if record_no
    ]
    assert [
        (*key, [field.replace('""', '"') for field in fields])
        for *key, fields in actual
    ] == sorted(expected)


def test_deep_directory_listing_is_complete_and_distributed_across_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(task_files, "FOLDERS_PER_WALK", 2)
    names = sorted(f"only/one/{a}/{b}/x/{a}{b}.csv" for a in "abcdefgh" for b in "12")
    folder = DropFolder(
        spark, write_files(tmp_path, dict.fromkeys([*names, "only/z.txt"], ""))
    )
    listing = folder.find("[a-h]?.csv").selectExpr("*", "spark_partition_id() AS task")
    assert (
        values(listing, "source_file") == names
        and len(set(values(listing, "task"))) > 1
    )
