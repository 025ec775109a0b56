import zipfile
from decimal import Decimal
from xml.etree import ElementTree

from pyspark import TaskContext
from pyspark.sql.functions import col, lit

from loadbay.functions.file_names import document_path
from loadbay.jobs import publish
from loadbay.layouts import AWB30, COD_PICK_LIST, MANIFEST, Layout
from loadbay.plans.manifests import courier_manifests
from loadbay.plans.pick_lists import pick_lists
from loadbay.plans.reconciliation import build_manifest_corrections
from loadbay.sinks import formats
from loadbay.sinks.documents import DocumentSpec, DocumentWriter
from loadbay.sinks.files import write_files
from loadbay.sinks.formats import FORMATS
from loadbay.sources.documents import read_documents
from tests.helpers import read_csv_documents, make_lines_df, records, values

EDGE_CASE_TEXTS = [
    " edges ",
    'a "b", c',
    "two\nlines\r\n",
    "back\\slash\\",
    "",
    None,
    "ș😀",
    "=1+1 <&> ]]>",
]
SIMPLE_LAYOUT = Layout("simple", {"n": "N", "text": "Text"})


def test_manifest_uses_courier_headers_and_round_trips(either, tmp_path):
    lines = make_lines_df(
        either,
        (
            {"order_id": str(n), "address": text}
            for n, text in enumerate(EDGE_CASE_TEXTS)
        ),
    )
    publish.publish_manifests(courier_manifests(lines), str(tmp_path))

    header, *rows = read_csv_documents(tmp_path)["manifests/a.csv"]
    assert header == list(AWB30.headers.values()) and len(header) == 30
    assert header[:6] == [
        "Cod bare",
        "Plic",
        "Colet",
        "Greutate",
        "ClientDest",
        "AdresaDest",
    ]
    assert [row[5] for row in rows] == [text or "" for text in EDGE_CASE_TEXTS]
    assert [
        row.address
        for row in read_documents(either, f"{tmp_path}/manifests", MANIFEST).collect()
    ] == EDGE_CASE_TEXTS


def test_corrections_write_one_document_per_export_and_action(spark, tmp_path):
    versions = records(
        "source_file order_id qty weight_g barcode",
        ("a.csv", "same", 1, 1001, "x"),
        ("b.csv", "same", 1, 2000, "y"),
        ("a.csv", "more", 1, None, "old"),
        ("b.csv", "more", 2, None, "new"),
        ("c.csv", "more", 2, None, "copy"),
    )
    corrections = publish.publish_corrections(
        build_manifest_corrections(make_lines_df(spark, versions)), str(tmp_path)
    )
    assert values(corrections, "action order_id previous_file") == [
        ("book", "more", "a.csv"),
        ("cancel", "more", "a.csv"),
    ]
    assert {
        path: [row[:3] for row in rows[1:]]
        for path, rows in read_csv_documents(tmp_path).items()
    } == {
        "corrections/book/b.csv": [["new", "", "2"]],
        "corrections/cancel/b.csv": [["old", "", "1"]],
    }


def test_pick_lists_use_export_headers():
    headers = list(COD_PICK_LIST.headers.values())
    assert headers[:5] == ["Nr. comanda", "Cod produs", "Cantitate", "UM", "Denumire"]
    assert headers[13:] == ["EmailDest", "Ramburs curier", "Serviciu curier"]


def test_large_document_is_single_sorted_file_with_one_header(spark, tmp_path):
    df = spark.range(260_000, 0, -1).selectExpr("id AS n", "'x' AS text")
    for n_rows in (260_000, 50_001):
        spec = DocumentSpec(SIMPLE_LAYOUT, ["text"], lit("long"), "n")
        assert (
            DocumentWriter().write(df.filter(col("n") <= n_rows), spec, str(tmp_path))
            == 1
        )
        assert list(tmp_path.iterdir()) == [tmp_path / "long.csv"]
        assert [row[0] for row in read_csv_documents(tmp_path)["long.csv"]] == [
            "N",
            *map(str, range(1, n_rows + 1)),
        ]


def test_workbook_starts_new_sheet_only_at_row_limit(either, tmp_path, monkeypatch):
    monkeypatch.setattr(formats, "SHEET_ROWS", 12)
    df = either.range(1, 25).selectExpr("id AS n", "'</row>' AS text")
    writer = DocumentWriter(FORMATS["xlsx"], piece_rows=10)
    writer.write(
        df, DocumentSpec(SIMPLE_LAYOUT, ["text"], lit("long"), "n"), str(tmp_path)
    )
    with zipfile.ZipFile(tmp_path / "long.xlsx") as workbook:
        relationships = ElementTree.fromstring(
            workbook.read("xl/_rels/workbook.xml.rels")
        )
        sheets = [
            ElementTree.fromstring(workbook.read(f"xl/{rel.get('Target')}"))[0]
            for rel in relationships
        ]
    first_cells = [["".join(row[0].itertext()) for row in sheet] for sheet in sheets]
    assert first_cells == [
        ["N", *map(str, range(1, 13))],
        ["N", *map(str, range(13, 25))],
    ]


def test_workbook_writes_numeric_columns_as_numbers_and_others_as_text(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "012345", "bell\a"]
    rows = [(n, text, Decimal("1.50")) for n, text in enumerate(texts, 1)]
    df = spark.createDataFrame(rows, "n long, text string, cod decimal(18,2)")
    layout = Layout("priced", {**SIMPLE_LAYOUT.headers, "cod": "Cash & more"})
    DocumentWriter(FORMATS["xlsx"]).write(
        df, DocumentSpec(layout, ["cod"], lit("book"), "n"), str(tmp_path)
    )

    with zipfile.ZipFile(tmp_path / "book.xlsx") as workbook:
        parts = {
            name: ElementTree.fromstring(workbook.read(name))
            for name in workbook.namelist()
        }
    sheet = parts["xl/" + parts["xl/_rels/workbook.xml.rels"][0].get("Target")]
    header, *body = (
        [(cell.get("t"), "".join(cell.itertext())) for cell in row] for row in sheet[0]
    )
    assert [text for _, text in header] == ["N", "Text", "Cash & more"]
    assert body == [
        [
            (None, str(n)),
            (
                (None, "")
                if text is None
                else ("inlineStr", text.replace("\a", "_x0007_"))
            ),
            (None, "1.50"),
        ]
        for n, text in enumerate(texts, 1)
    ]


def test_unsafe_order_ids_and_recipients_get_unique_paths_within_output_dir(
    spark, tmp_path
):
    ids = [
        "nr. 1",
        "nr. 1/B",
        "nr. 1-B",
        "../../up",
        "..",
        "",
        " ",
        "_x",
        "a:b*?",
        "nul\0",
        "😀" * 300,
        "x" * 300,
    ]
    lines = make_lines_df(
        spark,
        (
            {"order_id": order_id, "sku": "A", "recipient": "Bar 24/7"}
            for order_id in ids
        ),
    )
    index = publish.write_order_pick_lists(
        pick_lists(lines), str(tmp_path / "out"), "7"
    )

    documents = read_csv_documents(tmp_path)
    assert {
        row.order_id: documents[f"out/{row.path}"][1][0] for row in index.collect()
    } == {i: i for i in ids}
    assert len(documents) == len(ids)
    assert set(values(index, "name")) == {"Bar 24/7_7"}


def test_document_paths_are_unique_per_export(spark):
    names = [
        "a.csv",
        "a",
        "a~.csv",
        "a.CSV",
        "x/a.csv",
        "x-a.csv",
        "x//a.csv",
        "../a.csv",
        "a.txt",
        "a.txt.csv",
    ]
    paths = make_lines_df(spark, ({"source_file": name} for name in names)).select(
        document_path("source_file")
    )
    assert paths.distinct().count() == len(names)


def test_task_retry_after_partial_write_produces_complete_file(spark, tmp_path):
    def fail_once(stream, chunks):
        stream.write(b"attempt %d " % TaskContext.get().attemptNumber())
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost on purpose")
        stream.writelines(chunks)

    chunks_df = spark.range(3).selectExpr("id || '.csv' AS path", "'done' AS text")
    assert write_files(chunks_df, str(tmp_path), fail_once) == 3
    assert read_csv_documents(tmp_path) == {
        f"{n}.csv": [["attempt 1 done"]] for n in range(3)
    }


def test_fetch_pick_list_returns_only_requested_order_from_latest_write(
    spark, tmp_path
):
    for skus in ("XYZW", "CAB"):
        lines = make_lines_df(
            spark,
            ({"order_id": order_id, "sku": sku} for sku in skus for order_id in "12"),
        )
        publish.store_pick_lists(pick_lists(lines), str(tmp_path))
    rows = publish.fetch_pick_list(spark, str(tmp_path), "a.csv", "2").collect()
    assert [(row.order_id, row.sku) for row in rows] == [
        ("2", "A"),
        ("2", "B"),
        ("2", "C"),
    ]
