"""Small edge-case tables with ties, nulls and unusual strings. All names, contacts and malformed files are synthetic."""

import csv
import io
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from loadbay.layouts import (
    AWB30,
    COLUMN_TYPES,
    COMMON36,
    COMMON37,
    LINE_COLUMNS,
    MONEY_TYPE,
    ORDER_COLUMNS,
    STRING_TYPE,
    WAREHOUSE13,
    INTEGER_TYPE,
    Layout,
)

TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
ARROW_TYPES = {
    STRING_TYPE: pa.string(),
    INTEGER_TYPE: pa.int64(),
    MONEY_TYPE: pa.decimal128(18, 2),
}
LINE_METADATA_FIELDS = [
    ("source_file", pa.string()),
    ("line_seq", pa.int64()),
    ("exported_at", TIMESTAMP_TYPE),
    ("arrived_at", TIMESTAMP_TYPE),
]
ARCHIVE_SCHEMA = pa.schema(
    [
        ("source_file", pa.string()),
        ("arrived_at", TIMESTAMP_TYPE),
        ("content", pa.string()),
    ]
)
ARROW_SCHEMAS = {
    **{
        table: pa.schema(
            LINE_METADATA_FIELDS
            + [(name, ARROW_TYPES[COLUMN_TYPES[name]]) for name in layout.columns]
        )
        for table, layout in (
            ("order_lines", COMMON37),
            ("warehouse_lines", WAREHOUSE13),
            ("courier_lines", AWB30),
        )
    },
    "drop_files": ARCHIVE_SCHEMA,
    "backlog_files": ARCHIVE_SCHEMA,
    "processed_files": pa.schema(
        [
            ("source_file", pa.string()),
            ("processed_at", TIMESTAMP_TYPE),
            ("run_id", pa.string()),
        ]
    ),
}

START = datetime(2024, 5, 30, 23, tzinfo=UTC)
ONE_MICROSECOND = timedelta(microseconds=1)
# Boundary cases: timestamps exactly 1, 6 and 24 hours apart, and one microsecond over each interval.
TIMESTAMPS = [
    START + timedelta(hours=h) + n * ONE_MICROSECOND
    for h in (0, 1, 2, 7, 13, 24, 25, 48, 80, 700)
    for n in (0, 1)
]

ORDER_IDS = [
    f"nr. {n}"
    for n in (*range(1, 40), 100, 999, 1000, 1073, 10730, "007", "9" * 18, "9" * 19)
]
ORDER_IDS += [None, "", "NR. 9 ", "nr. 12\n", "nr. 5/B", "../up", "ș😀", "～"]
VALUES_BY_COLUMN = {
    "sku": [
        "ZTBAX0002KG390",
        "ZTBAX0002KG400",
        "ZTBAX0002XX005",
        "ZTBAX0012KG328",
        "ZTBAX0012KG42N",
        "ZTBAX0002",
    ]
    + [
        "ZTBAX0002KG-12",
        "ZTBAX0002KG12\n",
        "ZTBAX0007KG100",
        "ZTBAX0001",
        "ztbax0001",
        "ZT",
        "",
        "😀" * 14,
        None,
    ],
    "uom": ["ZTBAX0001", "ZTSET0002", "ZTB", "Z", "", None],
    "product_name": [
        "6 buc./bax  ardei de CASA - LEVONI",
        "X TARANESTI - PALMIERI",
        "Y (cutie de prezentare)",
    ]
    + ["a   b - PALMIERI", "ddee", "😀" * 300, "", None],
    "qty": [1, 1, 2, 3, 60, 119, 0, -2, None],
    "weight_g": [
        1000,
        1001,
        240_000,
        260_001,
        600_000,
        0,
        -1500,
        9_007_199_254_741_001,
        None,
    ],
    "recipient": [
        "Client A",
        "client a",
        " Client  A ",
        'Hanul "B", 24/7',
        "Ș\nC",
        "",
        None,
    ],
    "address": ["Str. Unu nr.1", "STR. UNU NR.1", "bl. C\\2", "", None],
    "postal_code": ["012345 ", "12345", "1234", " ", "", "\u00a0", None],
    "phone": ["+999 111 222 333 ", "0111222333", "0444555666", "12", "-", None],
    "recipient_email": [
        "a@x.example",
        " A@X.example ",
        "Ș@x.example",
        "a@@b",
        "a b@c",
        "@",
        "none",
        None,
    ],
    "email": ['"quoted"', '""twice""', '"', '""', "plain", '"two\nlines"', None],
}
DEFAULT_VALUES_BY_TYPE = {
    STRING_TYPE: ["x", "X", " ", "", "NA", None],
    INTEGER_TYPE: [0, 1, None],
    MONEY_TYPE: [Decimal("0.00"), Decimal("-1.50"), Decimal("243.30"), None],
}


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write the tables to `folder` as Parquet and return its path. Omitted tables are empty; omitted columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in ARROW_SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def csv_text(
    layout: Layout, rows: list[dict], quoting: int = csv.QUOTE_ALL, ending: str = "\n"
) -> str:
    buffer = io.StringIO()
    writer = csv.writer(buffer, quoting=quoting, lineterminator=ending)
    writer.writerow(layout.headers.values())
    writer.writerows([row.get(name) for name in layout.columns] for row in rows)
    return buffer.getvalue()


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    lines = _generate_export_lines(
        rng,
        ["a.csv", "b.csv", "B.csv", "sub/a.csv", "c (2).csv", "d.txt", "e%20f.csv"],
        14,
    )
    lines += _generate_export_lines(rng, ["large.csv"], 70)
    lines += _generate_near_duplicates(rng, lines)
    drop_files = _generate_drop_files(rng)
    source_files = sorted(
        {row["source_file"] for row in lines + drop_files} - {"large.csv", "B.csv"}
    ) + ["gone.csv"]
    return {
        "order_lines": rng.sample(lines, len(lines)),
        "warehouse_lines": [line for line in lines if rng.random() < 0.8]
        + [{**lines[0], "source_file": "old.csv", "order_id": "nr. 555"}],
        "courier_lines": [
            {**line, "exported_at": rng.choice([line["exported_at"], *TIMESTAMPS[:5]])}
            for line in lines
        ],
        "drop_files": drop_files,
        "backlog_files": drop_files[:4],
        "processed_files": [
            {
                "source_file": rng.choice(source_files),
                "processed_at": rng.choice(TIMESTAMPS[:8]),
            }
            for _ in range(60)
        ],
    }


def _sample_value(rng: random.Random, column: str) -> object:
    return rng.choice(
        VALUES_BY_COLUMN.get(column) or DEFAULT_VALUES_BY_TYPE[COLUMN_TYPES[column]]
    )


def _generate_export_lines(
    rng: random.Random, source_files: list[str], n_orders: int
) -> list[dict]:
    lines = []
    for source_file in source_files:
        file_timestamps = {
            "exported_at": rng.choice(TIMESTAMPS),
            "arrived_at": rng.choice(TIMESTAMPS),
        }
        file_lines: list[dict] = [{}]
        for _ in range(n_orders):
            order = {
                "order_id": rng.choice(ORDER_IDS),
                **{name: _sample_value(rng, name) for name in ORDER_COLUMNS},
            }
            for _ in range(rng.choice([1, 1, 2, 3, 12])):
                varying_columns = [
                    *LINE_COLUMNS,
                    *rng.sample(ORDER_COLUMNS, rng.choice([0, 0, 0, 2])),
                ]
                line = order | {
                    name: _sample_value(rng, name) for name in varying_columns
                }
                file_lines.insert(
                    (
                        len(file_lines)
                        if rng.random() < 0.9
                        else rng.randrange(len(file_lines))
                    ),
                    line,
                )
                file_lines += [line] * (rng.random() < 0.1)
        for index, line in enumerate(file_lines):
            timestamp_overrides = {
                name: rng.choice(TIMESTAMPS)
                for name in file_timestamps
                if rng.random() < 0.2
            }
            lines.append(
                {
                    "source_file": source_file,
                    "line_seq": index**3 - 5,
                    **file_timestamps,
                    **timestamp_overrides,
                    **line,
                }
            )
    return lines


def _generate_near_duplicates(rng: random.Random, lines: list[dict]) -> list[dict]:
    """Generate copied, reversed and null-to-empty variants of an export, plus one order repeated under many IDs."""
    original_lines = [line for line in lines if line["source_file"] == "b.csv"]
    template = {
        **original_lines[1],
        "recipient": "Client A",
        "address": "Str. Unu nr.1",
        "sku": "ZTBAX0001",
    }
    return [
        *({**line, "source_file": "copy1/b.csv"} for line in original_lines),
        *(
            {**line, "source_file": "copy2/b.csv", "line_seq": line["line_seq"] * 2}
            for line in original_lines
        ),
        *(
            {**line, "source_file": "reversed.csv", "line_seq": -line["line_seq"]}
            for line in original_lines
        ),
        *(
            {**line, "source_file": "emptied.csv", "notes": line.get("notes") or ""}
            for line in original_lines
        ),
        *(
            {
                **template,
                "source_file": "again.csv",
                "line_seq": n,
                "order_id": f"nr. {2000 + n}",
            }
            | {"qty": rng.choice([0, None, 1]), "exported_at": rng.choice(TIMESTAMPS)}
            for n in range(30)
        ),
    ]


def _generate_drop_files(rng: random.Random) -> list[dict]:
    def generate_csv(layout: Layout = COMMON37, **options: object) -> str:
        return csv_text(layout, _generate_export_lines(rng, [""], 5), **options)

    header = csv_text(COMMON37, [])
    numeric_edge_cases = [
        "+1",
        " 1",
        "1.0",
        "1e3",
        "-0",
        "007",
        "9" * 17,
        "1\n",
        "doi",
        "1.234",
        "1.",
        ".5",
        '1"',
        "١",
    ]
    contents = {
        "plain_20240701_101500.csv": generate_csv(),
        "deep/er/minimal_20240230_101500.csv": generate_csv(quoting=csv.QUOTE_MINIMAL),
        "crlf [1] {a}+b_20240701_235960.csv": "\ufeff\r\n"
        + generate_csv(ending="\r\n")
        + "\r\n\n",
        "_hidden/.dot: 100%.csv": generate_csv(),
        "ș😀_00000101_000000_20240701_101500.csv": generate_csv(COMMON36),
        "old.csv": "\n\n"
        + generate_csv(WAREHOUSE13, quoting=csv.QUOTE_MINIMAL).rstrip("\n"),
        "courier.csv": generate_csv(AWB30),
        "twice.csv": generate_csv() + " \n" + generate_csv(),
        "counts.csv": header + "a,b\n" + "," * 37 + "\n" + "," * 36 + "\n" + '""\n',
        "numbers.csv": csv_text(
            COMMON37,
            [
                {name: text}
                for text in numeric_edge_cases
                for name in ("qty", "cod_account")
            ],
        ),
        "breaks.csv": csv_text(
            COMMON37,
            [{"order_id": "nr. 1", "sku": "A", "notes": 'a\n\n"b",\r\n' * 9 + "\rc"}]
            * 3,
        ),
        "cut.csv": generate_csv()[:-40],
        "unclosed.csv": header + "," * 36 + '"runs\nto the,end\n',
        "unclosed_marked.csv": "\ufeff" + header + "," * 36 + '"runs\r\n\r\non',
        "header.csv": header,
        "header_cut.csv": header[:-2],
        "header_open.csv": header[:-2] + "\n",
        "semicolons.csv": generate_csv().replace('","', '";"'),
        "swapped.csv": generate_csv().replace('"Cod bare","Plic"', '"Plic","Cod bare"'),
        "empty.csv": "",
        "mark.csv": "\ufeff",
        "blank.csv": "\n\r\n\n",
        "tiny.csv": "x",
        "upper.CSV": generate_csv(),
        "partial.csv.tmp": generate_csv(),
        "packed.csv.gz": "not really packed",
        "empty.txt": "",
    }
    return [
        {
            "source_file": name,
            "arrived_at": rng.choice(TIMESTAMPS[:6]),
            "content": content,
        }
        for name, content in contents.items()
    ]
