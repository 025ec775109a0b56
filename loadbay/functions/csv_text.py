"""CSV parsing and formatting: comma-delimited, optionally quoted fields, with quotes escaped by doubling.

A quote opens a quoted field only at the start of the field and is literal elsewhere. An unterminated quoted field
extends to the end of the input.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    contains,
    expr,
    get,
    lit,
    nullif,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

# Matches a comma followed by the contents of a quoted or unquoted field. The quantifiers are possessive, so a field
# of any length is matched in one pass, without recursion.
_FIELD_PATTERN = r',"?+((?<=")[^"]*+(?:""[^"]*+)*+|[^,]*+)'
_QUOTED_FIELD_PATTERN = r'(?<![^,\n])"[^"]*+(?:""[^"]*+)*+"?+'
_RECORD_PATTERN = rf'(?:[^"\r\n]++|{_QUOTED_FIELD_PATTERN}|"|\r(?!\n|\z))++'


def split_records(text: Column | str) -> Column:
    """Split CSV text into records, dropping line terminators and empty lines."""
    return regexp_extract_all(text, lit(_RECORD_PATTERN), 0)


def count_separators(record: Column | str) -> Column:
    """Count the commas outside quoted fields in a record."""
    return regexp_count(regexp_replace(record, _QUOTED_FIELD_PATTERN, ""), lit(","))


def split_fields(record: Column | str) -> Column:
    """Split a record into fields and strip their enclosing quotes. Embedded quotes remain escaped.

    Unlike ``from_csv``, this preserves the field count, so missing fields can be distinguished from empty ones.
    """
    parsed_fields = regexp_extract_all(concat(lit(","), record), lit(_FIELD_PATTERN))
    return when(contains(record, lit('"')), parsed_fields).otherwise(split(record, ","))


def unescape(field: Column) -> Column:
    """Unescape doubled quotes in a field returned by ``split_fields``."""
    return replace(field, lit('""'), lit('"'))


def select_fields(fields: str, indices: str) -> Column:
    """Return the unescaped field at each of the ``indices``; null if it is empty or the index is out of range."""
    return transform(
        indices, lambda index: unescape(nullif(get(fields, index), lit("")))
    )


def format_csv_header(headers: Iterable[str]) -> str:
    return ",".join(f'"{header}"' for header in headers) + "\n"


def format_csv_record(columns: Iterable[str]) -> Column:
    """Format the columns as a CSV record. Only non-null values are quoted, so empty strings differ from nulls."""
    fields = (
        f"""nvl('"' || replace(string({name}), '"', '""') || '"', '')"""
        for name in columns
    )
    return expr(rf"concat_ws(',', {', '.join(fields)}) || '\n'")
