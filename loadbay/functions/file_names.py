"""File name and path helpers for exports and the documents generated from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    endswith,
    left,
    lit,
    ltrim,
    regexp_like,
    regexp_replace,
    regexp_substr,
    rtrim,
    sha2,
    split,
    substring,
    substring_index,
    transform,
    translate,
    try_make_timestamp,
    when,
)

from loadbay.functions import as_column
from loadbay.functions.addresses import ACCENTED_LETTERS, normalize_address

EXPORT_SUFFIX = ".csv"
MANIFEST_TITLE = "AWB"

# Matches names that are valid on every file system. Excludes "~", which is reserved for the derived names below.
SAFE_NAME_PATTERN = r"[A-Za-z0-9][A-Za-z0-9 ._()-]{0,149}"


def is_export(path: Column | str) -> Column:
    return endswith(path, lit(EXPORT_SUFFIX))


def file_name(path: Column | str) -> Column:
    return substring_index(path, "/", -1)


def export_stem(path: Column | str) -> Column:
    """Strip the extension from an export path. Directories are kept so that same-named files do not collide."""
    return left(path, F.length(path) - len(EXPORT_SUFFIX))


def parse_name_timestamp(name: Column | str) -> Column:
    """Parse the ``_yyyyMMdd_HHmmss`` UTC timestamp in a file name; null if missing or invalid."""
    timestamp_str = regexp_substr(name, lit("_[0-9]{8}_[0-9]{6}"))
    year, month, day, hour, minute, second = (
        substring(timestamp_str, start, length).cast("int")
        for start, length in ((2, 4), (6, 2), (8, 2), (11, 2), (13, 2), (15, 2))
    )
    timestamp = try_make_timestamp(year, month, day, hour, minute, second, lit("UTC"))
    return when((year > 0) & (second < 60), timestamp)


def document_name(title: Column | str, run_id: str) -> Column:
    """Build a document's display name: ``<title>_<run id>``, or just the run id if the title is null."""
    return concat_ws("_", title, lit(run_id))


def safe_name(text: Column | str) -> Column:
    """Convert text to a valid path segment. Safe names are unchanged; others become a slug plus a hash."""
    slug = substring(regexp_replace(text, "[^A-Za-z0-9]+", "-"), 1, 40)
    hashed_name = concat(slug, lit("~"), substring(sha2(text, 256), 1, 32))
    return when(
        regexp_like(text, lit(rf"\A{SAFE_NAME_PATTERN}\z")), as_column(text)
    ).otherwise(hashed_name)


def sanitize_file_name(text: Column | str) -> Column:
    """Reduce text to at most 80 ASCII letters, digits and spaces for a file name. Different inputs may collide."""
    accented, base, _ = map("".join, zip(*ACCENTED_LETTERS))
    unaccented = translate(
        normalize_address(text), accented + accented.upper(), base + base.upper()
    )
    sanitized = ltrim(regexp_replace(unaccented, "[^A-Za-z0-9]+", " "))
    return coalesce(rtrim(substring(sanitized, 1, 80)), lit(""))


def document_path(source_file: Column | str) -> Column:
    """Build the relative path, without extension, of an export's document. The path is unique per export."""
    stem = when(is_export(source_file), export_stem(source_file)).otherwise(
        as_column(source_file)
    )
    path = array_join(transform(split(stem, "/"), safe_name), "/")
    return concat(path, when(is_export(source_file), "").otherwise("~"))
