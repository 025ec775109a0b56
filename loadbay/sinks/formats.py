"""Document file formats. Spark serializes each row to text; the writing task only adds the file structure."""

import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import NumericType, StructField, StructType

from loadbay.functions.csv_text import format_csv_record, format_csv_header


@dataclass(frozen=True)
class DocumentFormat:
    """A file extension, a row serializer for a given schema, and a function that writes headers and rows to a file.

    ``is_compact`` is true if a serialized row is smaller than its source columns.
    """

    suffix: str
    render_row: Callable[[StructType], Column]
    write: Callable[[Sequence[str], pa.NativeFile, Iterable[bytes]], None]
    is_compact: bool = False


def _csv_row(columns: StructType) -> Column:
    return format_csv_record(columns.names)


def _write_csv(
    headers: Sequence[str], stream: pa.NativeFile, rows: Iterable[bytes]
) -> None:
    stream.write(format_csv_header(headers).encode())
    stream.writelines(rows)


# Workbook boilerplate, as specified by ECMA-376 (Office Open XML).
_XML = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_SCHEMAS = "http://schemas.openxmlformats.org"
_MAIN = f"{_SCHEMAS}/spreadsheetml/2006/main"
_RELATIONS = f"{_SCHEMAS}/officeDocument/2006/relationships"
_CONTENT = "application/vnd.openxmlformats"
_TYPES = (
    f'<Types xmlns="{_SCHEMAS}/package/2006/content-types">'
    f'<Default Extension="rels" ContentType="{_CONTENT}-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" '
    f'ContentType="{_CONTENT}-officedocument.spreadsheetml.sheet.main+xml"/>{{}}</Types>'
)
_SHEET_TYPE = f'<Override PartName="/xl/{{}}" ContentType="{_CONTENT}-officedocument.spreadsheetml.worksheet+xml"/>'
# Maximum rows per sheet, excluding the header.
SHEET_ROWS = 2**20 - 1
_ROW_END = b"</row>"
# Text cells are never evaluated, which prevents formula injection from a remark that starts with "=".
_TEXT_CELL = '<c t="inlineStr"><is><t xml:space="preserve">{}</t></is></c>'
# Text cell escapes for characters that XML reserves, normalizes or forbids.
_XML_ESCAPES = (
    ("&", "&amp;"),
    ("<", "&lt;"),
    (">", "&gt;"),
    (r"\r", "&#13;"),
    (r"_(?=x\p{XDigit}{4})", "_x005F_"),
)
_FORBIDDEN = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"


def _xlsx_row(columns: StructType) -> Column:
    return expr(f"concat('<row>', {', '.join(map(_xlsx_cell, columns))}, '</row>')")


def _xlsx_cell(column: StructField) -> str:
    value = f"string({column.name})"
    template = "<c><v>{}</v></c>"
    if not isinstance(column.dataType, NumericType):
        template = _TEXT_CELL
        for pattern, replacement in _XML_ESCAPES:
            value = f"regexp_replace({value}, r'{pattern}', '{replacement}')"
        value = f"""aggregate(
            array_distinct(regexp_extract_all(string({column.name}), r'{_FORBIDDEN}', 0)), {value},
            (_text, _sign) -> replace(_text, _sign, format_string('_x%04X_', ascii(_sign))))"""
    prefix, suffix = template.split("{}")
    return f"nvl('{prefix}' || {value} || '{suffix}', '<c/>')"


def _write_xlsx(
    headers: Sequence[str], stream: pa.NativeFile, rows: Iterable[bytes]
) -> None:
    header = "".join(_TEXT_CELL.format(escape(text)) for text in headers)
    sheet_prefix = (
        f'{_XML}<worksheet xmlns="{_MAIN}"><sheetData><row>{header}</row>'.encode()
    )
    sheets = []
    with zipfile.ZipFile(
        stream, "w", zipfile.ZIP_DEFLATED, compresslevel=1
    ) as workbook:
        for sheet_number, chunks in groupby(_split_by_sheet(rows), key=itemgetter(0)):
            sheets.append(f"worksheets/sheet{sheet_number}.xml")
            with workbook.open(f"xl/{sheets[-1]}", "w", force_zip64=True) as sheet:
                sheet.writelines(
                    chain(
                        [sheet_prefix],
                        map(itemgetter(1), chunks),
                        [b"</sheetData></worksheet>"],
                    )
                )
        for name, xml in _build_workbook_parts(sheets).items():
            with workbook.open(name, "w") as part:
                part.write(f"{_XML}{xml}".encode())


def _split_by_sheet(chunks: Iterable[bytes]) -> Iterator[tuple[int, bytes]]:
    """Split chunks of complete rows at the sheet row limit, yielding ``(sheet_number, chunk)`` pairs."""
    n_rows = 0
    for chunk in chunks:
        while chunk:
            n_free_rows = SHEET_ROWS - n_rows % SHEET_ROWS
            n_chunk_rows = chunk.count(_ROW_END)
            overflow = (
                chunk.split(_ROW_END, n_free_rows)[-1]
                if n_chunk_rows > n_free_rows
                else b""
            )
            yield n_rows // SHEET_ROWS + 1, chunk[: len(chunk) - len(overflow)]
            n_rows = n_rows + min(n_chunk_rows, n_free_rows)
            chunk = overflow


def _build_workbook_parts(sheets: Sequence[str]) -> dict[str, str]:
    sheets_xml = "".join(
        f'<sheet name="Sheet{n}" sheetId="{n}" r:id="rId{n}"/>'
        for n in range(1, len(sheets) + 1)
    )
    return {
        "[Content_Types].xml": _TYPES.format("".join(map(_SHEET_TYPE.format, sheets))),
        "_rels/.rels": _build_relationships_xml("officeDocument", ["xl/workbook.xml"]),
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN}" xmlns:r="{_RELATIONS}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": _build_relationships_xml("worksheet", sheets),
    }


def _build_relationships_xml(kind: str, targets: Sequence[str]) -> str:
    links = (
        f'<Relationship Id="rId{n}" Type="{_RELATIONS}/{kind}" Target="{to}"/>'
        for n, to in enumerate(targets, 1)
    )
    return f'<Relationships xmlns="{_SCHEMAS}/package/2006/relationships">{"".join(links)}</Relationships>'


FORMATS = {
    "csv": DocumentFormat(".csv", _csv_row, _write_csv, is_compact=True),
    "xlsx": DocumentFormat(".xlsx", _xlsx_row, _write_xlsx),
}
