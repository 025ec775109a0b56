"""Shared helpers for document tables with ``doc_id`` and ``text`` columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    md5,
    struct,
    unhex,
    xxhash64,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def whole_text() -> Column:
    """Return ``text`` sanitised for the models: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def fingerprint(text: Column | str) -> Column:
    """Return a 128-bit hash to shuffle in place of the text. A 64-bit hash would collide across billions of texts."""
    return unhex(md5(text))


def document_key() -> Column:
    """Return a non-null join key that sorts by ``doc_id`` and distinguishes different texts with the same id."""
    return struct(col("doc_id"), xxhash64("text").alias("text_hash"))


def held_out(n_folds: int, fold: int = 0) -> Column:
    """Return whether the CRC-32 of the ``doc_id`` string modulo ``n_folds`` equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def pack_rows(documents: DataFrame, **columns: Column) -> DataFrame:
    """Nest each row in a ``row`` struct so that the derived ``columns`` can be added without name collisions."""
    return documents.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in columns.items())
    )
