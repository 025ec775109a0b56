"""The order export schema and the CSV layouts derived from it.

Code uses the English column names throughout. The Romanian headers appear only in files.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

STRING_TYPE = "string"
INTEGER_TYPE = "bigint"
MONEY_TYPE = "decimal(18,2)"

# Every export column in file order: name, CSV header, type.
EXPORT_FIELDS = (
    ("barcode", "Cod bare", STRING_TYPE),
    ("envelopes", "Plic", INTEGER_TYPE),
    ("order_id", "Nr. comanda", STRING_TYPE),
    ("sku", "Cod produs", STRING_TYPE),
    ("uom", "UM", STRING_TYPE),
    ("product_name", "Denumire", STRING_TYPE),
    ("qty", "Cantitate", INTEGER_TYPE),
    ("weight_g", "Greutate", INTEGER_TYPE),
    ("recipient", "Destinatar", STRING_TYPE),
    ("address", "Adresa de livrare", STRING_TYPE),
    ("dest_country", "TaraDest", STRING_TYPE),
    ("postal_code", "Cod postal", STRING_TYPE),
    ("city", "Oras", STRING_TYPE),
    ("county", "Judet", STRING_TYPE),
    ("country", "Tara", STRING_TYPE),
    ("contact", "Persoana de contact", STRING_TYPE),
    ("phone", "Telefon", STRING_TYPE),
    ("recipient_email", "EmailDest", STRING_TYPE),
    ("notes", "Observatii", STRING_TYPE),
    ("client_ref", "SerieClient", STRING_TYPE),
    ("cod_cash", "RambursNumerar", MONEY_TYPE),
    ("cod_account", "RambursContColector", MONEY_TYPE),
    ("cod_other", "RambursAltTip", STRING_TYPE),
    ("payment_instrument", "InstrumentPlata", STRING_TYPE),
    ("payment_value", "ValoareInstrumentPlata", MONEY_TYPE),
    ("shipping_payer", "PlatitorExpeditie", STRING_TYPE),
    ("saturday_delivery", "LivrareSambata", STRING_TYPE),
    ("open_on_delivery", "DeschidereColet", STRING_TYPE),
    ("email", "Email", STRING_TYPE),
    ("contents", "Continut", STRING_TYPE),
    ("declared_value", "ValoareDeclarata", MONEY_TYPE),
    ("disclaimer", "Disclaimer", STRING_TYPE),
    ("sender_ref1", "RefExp1", STRING_TYPE),
    ("recipient_ref1", "RefDest1", STRING_TYPE),
    ("recipient_ref2", "RefDest2", STRING_TYPE),
    ("billing_ref", "ReferintaFacturare", STRING_TYPE),
    ("courier_service", "Serviciu curier", STRING_TYPE),
)

# Header overrides for the courier layout.
COURIER_HEADERS = {
    "qty": "Colet",
    "recipient": "ClientDest",
    "address": "AdresaDest",
    "city": "OrasDest",
    "county": "JudetDest",
    "contact": "PersContactDest",
    "phone": "TelefonDest",
}

EXPORT_HEADERS = {name: header for name, header, _ in EXPORT_FIELDS}
COLUMN_TYPES = {name: data_type for name, _, data_type in EXPORT_FIELDS}
EXPORT_COLUMNS = tuple(COLUMN_TYPES)

# Each export is an independent batch, so an order has a composite key of source file and order id.
ORDER_KEY = ("source_file", "order_id")
# Line-level columns. All others repeat the order-level value on each line, so weights and amounts are never summed.
LINE_COLUMNS = ("barcode", "sku", "uom", "product_name", "qty")
ORDER_COLUMNS = tuple(
    name for name in EXPORT_COLUMNS if name not in ("order_id", *LINE_COLUMNS)
)
DELIVERY_COLUMNS = (
    "recipient",
    "address",
    "postal_code",
    "city",
    "county",
    "country",
    "contact",
    "phone",
)

_COURIER_EXCLUDED_COLUMNS = (
    "order_id",
    "sku",
    "uom",
    "product_name",
    "postal_code",
    "country",
    "courier_service",
)


@dataclass(frozen=True)
class Layout:
    """A CSV file layout: an ordered mapping of column names to headers."""

    name: str
    headers: Mapping[str, str]

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(self.headers)


def _build_layout(
    name: str, columns: Iterable[str], /, **header_overrides: str
) -> Layout:
    headers = EXPORT_HEADERS | header_overrides
    return Layout(name, {column: headers[column] for column in columns})


# Input layouts of the files in the drop folder.
COMMON37 = _build_layout("common37", EXPORT_COLUMNS)
COMMON36 = _build_layout("common36", EXPORT_COLUMNS[:-1])
WAREHOUSE13 = _build_layout(
    "warehouse13", ("order_id", "sku", "uom", "product_name", "qty", *DELIVERY_COLUMNS)
)
AWB30 = _build_layout(
    "awb30",
    (name for name in EXPORT_COLUMNS if name not in _COURIER_EXCLUDED_COLUMNS),
    **COURIER_HEADERS,
)
ORDER_LAYOUTS = (COMMON37, COMMON36, WAREHOUSE13)
KNOWN_LAYOUTS = (*ORDER_LAYOUTS, AWB30)

# Output layouts of the documents that the jobs write.
MANIFEST = Layout(
    "manifest",
    {
        {"qty": "parcels", "weight_g": "weight_kg"}.get(column, column): header
        for column, header in AWB30.headers.items()
    },
)
CONSOLIDATED_PICK_LIST = _build_layout(
    "consolidated_pick_list",
    ("order_label", "sku", "qty", "uom", "product_name", *DELIVERY_COLUMNS),
    order_label=EXPORT_HEADERS["order_id"],
)
PICK_LIST = _build_layout(
    "pick_list",
    (*CONSOLIDATED_PICK_LIST.columns, "courier_service"),
    **CONSOLIDATED_PICK_LIST.headers,
)
COD_PICK_LIST = _build_layout(
    "cod_pick_list",
    (
        *CONSOLIDATED_PICK_LIST.columns,
        "recipient_email",
        "courier_cod",
        "courier_service",
    ),
    **CONSOLIDATED_PICK_LIST.headers,
    courier_cod="Ramburs curier",
)
NOTE_LINES = _build_layout(
    "note_lines",
    ("order_id", "sku", "qty", "product_name", "note_line"),
    note_line=EXPORT_HEADERS["notes"],
)
DOCUMENT_INDEX = _build_layout(
    "document_index",
    ("name", "path", "source_file", "order_id", "n_rows", "cases"),
    name="Nume",
    path="Fisier",
    source_file="Export",
    n_rows="Randuri",
    cases=EXPORT_HEADERS["qty"],
)


def schema_of(columns: Iterable[str], **extra_types: str) -> str:
    """Return the DDL schema for ``columns``. ``extra_types`` supplies the types of non-export columns."""
    types = COLUMN_TYPES | extra_types
    return ", ".join(f"{column} {types[column]}" for column in columns)
