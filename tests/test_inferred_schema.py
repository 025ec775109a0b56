"""Tests for loading with schema inference. Files are synthetic, some deliberately malformed."""

import csv
import io
import re
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from loadbay.jobs.inferred_load import load_inferred
from loadbay.operators.columns import find_complete_columns, sum_numeric_columns
from loadbay.plans.inferred_schema import infer_columns, parse_csv_entries
from loadbay.queries.loading import load_inferred_schema
from loadbay.sinks.tables import read_table
from loadbay.sources.archive import read_archive
from tests.helpers import write_files, values


def _read_entries(spark, *contents):
    files = [(f"{n}.csv", content) for n, content in enumerate(contents)]
    return parse_csv_entries(
        read_archive(spark.createDataFrame(files, ["source_file", "content"]))
    )


def test_sums_inferred_numeric_columns_and_preserves_leading_zeros(either, tmp_path):
    files = {
        "a.csv": "Nr. comanda,Paleti,Cod postal\n"
        + "nr. 1,2,123456\n" * 18
        + "Nr. comanda,Paleti,Cod postal\nx\n",
        "b/c.csv": 'Cod postal,"Taxa, ""lei""",Paleti,Nr. comanda\n012345,1.5,doi,nr. 2\n,-4,7,nr. 2\n',
        "header only.csv": "Unused,Paleti\n",
        "repeated.csv": "A,A\n1,2\n",
        "unnamed.csv": "A,\n1,2\n",
        "one.csv": "A\n1\n",
        "other.txt": "A,B\n1,2\n",
    }
    result = load_inferred(
        either, write_files(tmp_path / "in", files), f"{tmp_path}/out"
    )

    assert values(
        result.columns, "header column_type n_files n_values n_rejected total"
    ) == [
        ("Cod postal", "text", 2, 19, 0, None),
        ("Nr. comanda", "text", 2, 20, 0, None),
        ("Paleti", "integer", 2, 19, 1, 43),
        ('Taxa, "lei"', "decimal", 1, 2, 0, Decimal("-2.5")),
    ]
    stored_df = read_table(either, f"{tmp_path}/out", "records")
    assert {row["Cod postal"] for row in stored_df.collect()} == {
        "123456",
        "012345",
        None,
    }
    assert (
        dict(stored_df.dtypes)["Paleti"],
        dict(stored_df.dtypes)['Taxa, "lei"'],
    ) == ("bigint", "decimal(18,2)")
    sums = sum_numeric_columns(stored_df.drop("record_no"), ["Nr. comanda"])
    assert sorted(map(tuple, sums.collect())) == [
        ("nr. 1", 18, None, 36),
        ("nr. 2", 2, Decimal("-2.5"), 7),
    ]
    assert values(
        find_complete_columns(stored_df, ["Nr. comanda"], ["Cod postal"]), "complete"
    ) == [[], ["Cod postal"]]
    assert values(result.rejected_values, "source_file record_no header value") == [
        ("b/c.csv", 1, "Paleti", "doi")
    ]
    assert values(result.skipped, "source_file record_no reason") == [
        ("a.csv", 20, "field_count"),
        *(
            (name, 0, "bad_header")
            for name in ("one.csv", "repeated.csv", "unnamed.csv")
        ),
    ]


def test_infers_column_types_across_all_files(spark):
    columns = {
        "just enough": (["1"] * 19 + ["x"], "integer"),
        "too few": (["1"] * 18 + ["x", ""], "text"),
        "one point": (["1"] * 19 + ["0.25"], "decimal"),
        "point in no number": (["0"] * 19 + ["1.234"], "integer"),
        "one code": (["1"] * 19 + ["00.5"], "text"),
        "padded": (["1 "] * 20, "text"),
        "empty": ([""] * 20, "text"),
    }
    header, *rows = map(
        ",".join, zip(*([name, *cells] for name, (cells, _) in columns.items()))
    )
    entries = _read_entries(
        spark, "\n".join([header, *rows[:17]]), "\n".join([header, *rows[17:]])
    )
    assert [
        (column.header, column.column_type) for column in infer_columns(entries)
    ] == [(name, column_type) for name, (_, column_type) in columns.items()]


def test_colliding_headers_get_unique_column_names_and_totals_keep_precision(
    spark, tmp_path
):
    content = "kg,KG,kg_2,source_file,a`.b\n" + f"{'9' * 16},2,3,x,4\n" * 1000
    result = load_inferred(
        spark, write_files(tmp_path / "in", {"a.csv": content}), f"{tmp_path}/out"
    )
    assert result.records.columns == [
        "source_file",
        "record_no",
        "kg",
        "KG_2",
        "kg_2_2",
        "source_file_2",
        "a`.b",
    ]
    assert result.records.schema["KG_2"].metadata == {"header": "KG"}
    totals = {
        "kg": 1000 * (10**16 - 1),
        "KG": 2000,
        "kg_2": 3000,
        "source_file": None,
        "a`.b": 4000,
    }
    assert dict(values(result.columns, "header total")) == totals


def test_exceeding_max_columns_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 3"):
        infer_columns(_read_entries(spark, "a,b\n1,2", "c,d\n1,2"), max_columns=3)


def test_drop_folder_totals_match_stdlib_csv_reference(spark, data_root):
    columns = defaultdict(list)
    for file in pq.read_table(data_root / "sf0.01" / "drop_files.parquet").to_pylist():
        text = io.StringIO(file["content"].removeprefix("\ufeff"), newline="")
        header, *rows = list(filter(None, csv.reader(text))) or [[]]
        if (
            file["source_file"].endswith(".csv")
            and len(set(header) - {""}) == len(header) > 1
        ):
            for name, cells in zip(
                header,
                zip(
                    *(row for row in rows if len(row) == len(header) and row != header)
                ),
            ):
                columns[name] += filter(None, cells)

    actual = load_inferred_schema(spark, f"{data_root}/sf0.01").collect()

    assert {row.header: row.n_values + row.n_rejected for row in actual} == {
        h: len(v) for h, v in columns.items()
    }
    totals = {row.header: row.total for row in actual if row.column_type != "text"}
    assert {"Cantitate", "Colet"} <= totals.keys() and "Cod postal" not in totals
    for header, total in totals.items():
        assert total == sum(
            Decimal(cell)
            for cell in columns[header]
            if re.fullmatch(r"-?\d{1,16}(\.\d\d?)?", cell)
        )
