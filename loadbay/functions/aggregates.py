"""Aggregates that support partial aggregation before the shuffle, so skewed keys cost no more than others."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    concat_ws,
    conv,
    lit,
    sha2,
    struct,
    substring,
    to_json,
)

MONEY_SUM_TYPE = "decimal(28,2)"
_HEX_DIGITS_PER_WORD = 15
_FINGERPRINT_WORDS = 3


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def sum_money(amount: Column | str) -> Column:
    """Sum monetary amounts with ``total``, casting to a fixed decimal type so re-aggregation does not widen it."""
    return total(amount).cast(MONEY_SUM_TYPE)


def row_digest(*columns: Column | str) -> Column:
    """Hash the columns with SHA-256, preserving column boundaries and distinguishing null from an empty string."""
    return sha2(to_json(struct(*columns)), 256)


def set_fingerprint(digest: Column | str) -> Column:
    """Aggregate any number of distinct ``row_digest`` values into an order-independent 180-bit fingerprint."""
    words = (
        conv(
            substring(digest, 1 + word * _HEX_DIGITS_PER_WORD, _HEX_DIGITS_PER_WORD),
            16,
            10,
        )
        for word in range(_FINGERPRINT_WORDS)
    )
    return concat_ws("-", *(F.hex(bit_xor(word.cast("bigint"))) for word in words))
