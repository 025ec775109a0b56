"""Helpers for building small test inputs and inspecting results."""

import csv
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.odd_tables import ARROW_SCHEMAS, START

_LINE_DEFAULTS = {
    "source_file": "a.csv",
    "exported_at": START,
    "arrived_at": START,
    "order_id": "nr. 1",
    "qty": 1,
}


def records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_line_rows(rows: Iterable[Mapping]) -> list[dict]:
    """Build order lines in the given sequence. By default, they share one order and export and have a quantity of 1."""
    return [
        {**_LINE_DEFAULTS, "line_seq": 2 * index, **row}
        for index, row in enumerate(rows)
    ]


def make_lines_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(make_line_rows(rows), ARROW_SCHEMAS["order_lines"])
    )


def values(df: DataFrame, columns: str, order_by: str | None = None) -> list:
    """Collect ``columns`` as tuples, or as scalars for a single column. Rows are sorted by ``columns`` by default."""
    rows = df.orderBy(*(order_by or columns).split()).select(*columns.split()).collect()
    return [tuple(row) if len(row) > 1 else row[0] for row in rows]


def write_files(folder: Path, files: Mapping[str, str]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content.encode())
    return str(folder)


def read_csv_documents(folder: Path) -> dict[str, list[list[str]]]:
    """Read every CSV file under ``folder`` with the standard library's parser."""
    documents = {}
    for path in sorted(filter(Path.is_file, folder.rglob("*.csv"))):
        with path.open(newline="", encoding="utf-8") as file:
            documents[path.relative_to(folder).as_posix()] = list(csv.reader(file))
    return documents


def get_modification_times(folder: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def stop(*_arguments: object, **_options: object) -> None:
    """Simulate a job failure when patched in place of one of its steps."""
    raise ConnectionError("stopped on purpose")
