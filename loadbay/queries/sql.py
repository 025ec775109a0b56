"""DuckDB SQL fragments shared by the SQL equivalents of the Spark queries.

The SQL is deliberately simple: it uses full-partition windows and joins where the Spark plans slice and aggregate.
"""

from collections.abc import Iterable, Sequence

from loadbay.layouts import (
    COLUMN_TYPES,
    DELIVERY_COLUMNS,
    KNOWN_LAYOUTS,
    MANIFEST,
    MONEY_TYPE,
    INTEGER_TYPE,
)


def format_columns(template: str, columns: Iterable[str], separator: str = ", ") -> str:
    """Format ``template`` with each column and join the results with ``separator``."""
    return separator.join(template.format(column) for column in columns)


def comma_separated(columns: Iterable[str]) -> str:
    return ", ".join(columns)


PICK_CELLS = ("product_name", *DELIVERY_COLUMNS)
CARRIED_COLUMNS = tuple(
    name for name in MANIFEST.columns if name not in ("barcode", "parcels", "weight_kg")
)

PRODUCT = "substr(sku, 1, 9)"
EXPORT_DAY = "make_timestamp(epoch_us(exported_at))::DATE"
EXPORT_MONTH = f"date_trunc('month', {EXPORT_DAY})::DATE"
BILLED_KG = "ceil(weight_g::DECIMAL(30, 0) * 0.001)::BIGINT"
HAS_CASE_WEIGHT = "length(sku) = 14 AND regexp_full_match(right(sku, 3), '[0-9]{3}')"
CASE_KG = f"CASE WHEN {HAS_CASE_WEIGHT} THEN right(sku, 3)::INT / 100 END"
WEIGHT_TOKEN = f"CASE WHEN {HAS_CASE_WEIGHT} THEN sku[12] || '.' || sku[13] || replace(sku[14], '0', '') || 'kg,' END"
CLEAN_NAME = """replace(replace(replace(replace(replace(replace(replace(product_name,
    'de', ''), ' TARANESTI - PALMIERI', ' PALMIERI'), ' - LEVONI', ' LEVONI'), ' - PALMIERI', ''),
    '(cutie  prezentare)', ''), 'buc./bax ', ''), '  ', ' ')"""
MAILBOX = "translate(trim(recipient_email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

# The first line of each order within each export, with order-level aggregates.
ORDERS = """(
    SELECT *, sum(qty) OVER whole::BIGINT AS parcels, min(exported_at) OVER whole AS version_at
    FROM order_lines WHERE order_id IS NOT NULL
    WINDOW whole AS (PARTITION BY source_file, order_id)
    QUALIFY line_seq = min(line_seq) OVER whole)"""

# The earliest line for each order ID across all exports.
PLACED_ORDERS = """(
    SELECT * FROM order_lines WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at, source_file, line_seq) = 1)"""

PICKED_LINES = f"(SELECT *, {PRODUCT} AS product FROM order_lines WHERE order_id IS NOT NULL AND sku IS NOT NULL)"

PRODUCT_QUANTITIES = f"(SELECT source_file, order_id, product, sum(qty)::BIGINT AS qty FROM {PICKED_LINES} GROUP BY ALL)"


def pick_list_sql(table: str, columns: Sequence[str]) -> str:
    mask_template = (
        "CASE WHEN row_number() OVER (PARTITION BY source_file, order_id, {0} ORDER BY sku, line_seq) = 1 "
        "THEN {0} END AS {0}"
    )
    return f"""(
    WITH items AS (
        SELECT * REPLACE ({PRODUCT} AS sku), {PRODUCT} AS product
        FROM {table} WHERE order_id IS NOT NULL AND sku IS NOT NULL),
    totals AS (SELECT source_file, order_id, product, sum(qty)::BIGINT AS qty FROM items GROUP BY ALL),
    blanked AS (SELECT source_file, order_id, {format_columns(mask_template, ("product", "uom", *columns))} FROM items)
    SELECT source_file, order_id,
           row_number() OVER (PARTITION BY source_file, order_id ORDER BY product) AS row_no,
           CASE WHEN row_no = 1 THEN order_id END AS order_label,
           product AS sku, qty, substr(uom, 3, 3) AS uom, {comma_separated(columns)}
    FROM totals JOIN blanked USING (source_file, order_id, product))"""


def consolidated_sql(table: str) -> str:
    return f"""(
    SELECT source_file, row_number() OVER (PARTITION BY source_file ORDER BY first_seq, sku) AS position,
           order_id, order_label, sku, qty, uom, {comma_separated(PICK_CELLS)}
    FROM {pick_list_sql(table, PICK_CELLS)}
    JOIN (SELECT source_file, order_id, min(line_seq) AS first_seq FROM {table} GROUP BY ALL)
    USING (source_file, order_id))"""


def manifest_sql(table: str) -> str:
    return f"""(
    WITH shipments AS (
        SELECT *, {BILLED_KG} AS weight_kg FROM {table}
        QUALIFY row_number() OVER (
            PARTITION BY source_file, order_id, weight_g, {comma_separated(CARRIED_COLUMNS)} ORDER BY line_seq) = 1),
    totals AS (SELECT source_file, order_id, sum(qty)::BIGINT AS parcels FROM {table} GROUP BY ALL)
    SELECT source_file, row_number() OVER (PARTITION BY source_file ORDER BY order_id, line_seq) AS row_no,
           order_id, {comma_separated(MANIFEST.columns)}
    FROM shipments JOIN totals USING (source_file, order_id))"""


def note_lines_sql(table: str) -> str:
    return f"""(
    SELECT source_file, order_id, product AS sku, qty, product_name,
           qty || 'bax.x ' || {CLEAN_NAME} || coalesce('(' || tokens || ')', '') || ' - ' AS note_line
    FROM (
        SELECT source_file, order_id, {PRODUCT} AS product, sum(qty)::BIGINT AS qty,
               first(product_name ORDER BY line_seq) AS product_name,
               string_agg({WEIGHT_TOKEN}, '' ORDER BY line_seq)
                   FILTER ({PRODUCT} IN ('ZTBAX0002', 'ZTBAX0012')) AS tokens
        FROM {table} WHERE order_id IS NOT NULL AND sku IS NOT NULL GROUP BY 1, 2, 3))"""


def notes_sql(table: str) -> str:
    return f"""(
    SELECT source_file, order_id, count(*) AS n_products, sum(qty)::BIGINT AS cases,
           substr('(' || string_agg(note_line, '' ORDER BY sku) || ')', 1, 511) AS note
    FROM {note_lines_sql(table)} GROUP BY ALL)"""


def manifest_with_notes_sql(table: str) -> str:
    return f"""(
    SELECT manifest.* REPLACE (coalesce(note, notes) AS notes)
    FROM {manifest_sql(table)} AS manifest LEFT JOIN {notes_sql(table)} USING (source_file, order_id))"""


_LAYOUT_ROWS = comma_separated(
    f"('{layout.name}', {list(layout.headers.values())}, {list(layout.columns)})"
    for layout in KNOWN_LAYOUTS
)
_NUMBER_FORMATS = {
    INTEGER_TYPE: "-?[0-9]{1,16}",
    MONEY_TYPE: r"-?[0-9]{1,16}(\.[0-9][0-9]?)?",
}
_NUMBER_CHECKS = " ".join(
    f"WHEN NOT regexp_full_match({name}, '{_NUMBER_FORMATS[data_type]}') THEN '{name}'"
    for name, data_type in COLUMN_TYPES.items()
    if data_type in _NUMBER_FORMATS
)
_ORDER_LAYOUT_FILES_SQL = (
    "SELECT * FROM files WHERE layout IN ('common37', 'common36', 'warehouse13')"
)
_WAREHOUSE_HEADER_FILES_SQL = """
    SELECT source_file, 'any' AS layout, [names[list_position(headers, field)] FOR field IN fields] AS names
    FROM records, layouts WHERE record_no = 0 AND layouts.layout = 'common37'
        AND list_has_all(fields, (SELECT headers FROM layouts WHERE layout = 'warehouse13'))
        AND len([field FOR field IN fields IF field IN headers]) = len(list_intersect(fields, headers))"""

# Leading CTEs that parse drop_files into files, records and the lines that pass validation.
WITH_EXPORTS = rf"""
WITH layouts(layout, headers, names) AS (VALUES {_LAYOUT_ROWS}),
texts AS (
    SELECT source_file, list_filter(
        regexp_extract_all(
            regexp_replace(content, '^\x{{FEFF}}', ''), '((?:"[^"]*(?:"|$)|[^"\n])*?)\r?(?:\n|$)', 1),
        lambda record: record <> '') AS texts
    FROM drop_files WHERE ends_with(source_file, '.csv')),
records AS MATERIALIZED (
    SELECT source_file, place - 1 AS record_no, list_transform(
        regexp_extract_all(',' || text, ',((?:"[^"]*"?|[^",])*)', 1),
        lambda field: CASE WHEN starts_with(field, '"')
            THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"') ELSE field END) AS fields
    FROM (SELECT source_file, unnest(texts) AS text, generate_subscripts(texts, 1) AS place FROM texts)),
files AS (
    SELECT texts.source_file, names, len(texts) - 1 AS n_records,
           CASE WHEN len(texts) = 0 THEN 'empty' ELSE coalesce(layout, 'unknown') END AS layout
    FROM texts
    LEFT JOIN records ON records.source_file = texts.source_file AND record_no = 0
    LEFT JOIN layouts ON fields = headers),
order_files AS ({_ORDER_LAYOUT_FILES_SQL}),
judged AS MATERIALIZED (
    SELECT *, CASE WHEN len(fields) <> len(names) THEN NULL {_NUMBER_CHECKS} END AS bad_column,
           CASE WHEN len(fields) <> len(names) THEN 'field_count'
                WHEN bad_column IS NOT NULL THEN 'bad_number' END AS reason
    FROM (
        SELECT *, {format_columns("nullif(fields[list_position(names, '{0}')], '') AS {0}", COLUMN_TYPES)}
        FROM records JOIN order_files USING (source_file) WHERE record_no > 0)),
accepted AS MATERIALIZED (
    SELECT source_file, record_no AS line_seq, layout,
           {comma_separated(f"try_cast({name} AS {data_type}) AS {name}" for name, data_type in COLUMN_TYPES.items())}
    FROM judged WHERE reason IS NULL),
current_lines AS (SELECT * FROM accepted WHERE layout = 'common37')
"""
# Variant of WITH_EXPORTS for files that have all warehouse headers, in any position, and no duplicate export headers.
WITH_NAMED_EXPORTS = WITH_EXPORTS.replace(
    _ORDER_LAYOUT_FILES_SQL, _WAREHOUSE_HEADER_FILES_SQL
)
