"""Column expressions for parsing and resolving URLs and for extracting canonical links and redirects from HTML."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    btrim,
    coalesce,
    concat,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    translate,
    when,
)

_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:"
# Match comments and scripts without capturing them, so that tags inside them are skipped.
_HEAD_TAGS = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*))"
)
_CANONICAL = r"""(?is)^link.*\srel\s*=\s*(?:["'](?:[^"']*\s)?)?canonical(?![\w-])"""
_REFRESH = r"""(?is)^meta.*\shttp-equiv\s*=\s*["']?refresh\b"""
_HREF = r"""(?i)\shref\s*=\s*("[^"]*"|'[^']*'|\S+)"""
_REFRESH_URL = r"""(?i)[;,\s]url\s*=\s*["']?([^"']+)"""


def extract_host(url: Column) -> Column:
    """Extract the host between the first ``://`` and ``/``, ``?`` or ``#``, lowercasing A-Z. Empty if missing."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def path(url: Column) -> Column:
    """Extract the path between the host and ``?`` or ``#``. Empty if the URL is null or lacks ``://``."""
    return _extract_url_part(url, 2)


def address(url: Column) -> Column:
    """Normalise a URL to its host, path and query, dropping the scheme and fragment. Null if it has no host."""
    return concat(
        nullif(extract_host(url), lit("")), path(url), _extract_url_part(url, 3)
    )


def extract_aliases(html: Column) -> Column:
    """Extract the unresolved targets of a page's canonical links and meta refresh redirects."""

    def extract_target(tag: Column) -> Column:
        canonical = when(tag.rlike(_CANONICAL), regexp_extract(tag, _HREF, 1))
        raw_target = canonical.when(
            tag.rlike(_REFRESH), regexp_extract(tag, _REFRESH_URL, 1)
        )
        return replace(btrim(raw_target, lit("\"' \t\r\n")), lit("&amp;"), lit("&"))

    return F.filter(
        transform(regexp_extract_all(html, lit(_HEAD_TAGS), 1), extract_target),
        lambda url: url != "",
    )


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve ``reference`` against ``base`` to an absolute URL."""
    origin = regexp_extract(base, r"(?s)^.*?://[^/?#]*", 0)
    base_dir = regexp_extract(path(base), r"(?s)^(.*)/", 1)
    ref_path = regexp_extract(reference, r"^[^?#]*", 0)
    absolute_path = when(reference.startswith("/"), ref_path).otherwise(
        concat(base_dir, lit("/"), ref_path)
    )
    return (
        when(reference.rlike(_SCHEME), reference)
        .when(
            reference.startswith("//"),
            concat(regexp_extract(base, _SCHEME, 0), reference),
        )
        .when(reference.startswith("#") | (reference == ""), base)
        .when(reference.startswith("?"), concat(origin, path(base), reference))
        .otherwise(
            concat(
                origin,
                _remove_dot_segments(absolute_path),
                substr(reference, length(ref_path) + 1),
            )
        )
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS, group)


def _remove_dot_segments(absolute_path: Column) -> Column:
    """Resolve the ``.`` and ``..`` segments of an absolute path."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent_case = when(segment == "..", regexp_replace(acc, r"/[^/]*\z", ""))
        return parent_case.when(segment == ".", acc).otherwise(
            concat(acc, lit("/"), segment)
        )

    terminated_path = regexp_replace(absolute_path, r"/\.\.?\z", "$0/")
    return aggregate(
        split(substr(terminated_path, lit(2)), "/"), lit(""), apply_segment
    )
