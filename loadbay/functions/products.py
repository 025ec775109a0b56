"""Product codes, names and weights.

A base SKU is a nine-character product code whose characters 3 to 5 are the unit of measure. Cases sold by weight
append two letters and the case weight in hundredths of a kilogram: ``ZTBAX0002KG328`` weighs 3.28 kg.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    length,
    lit,
    replace,
    substring,
    when,
)

from loadbay.functions import as_column

PRODUCT_LENGTH = 9
WEIGHED_SKU_LENGTH = 14

# The products whose case weights are listed in packing notes.
WEIGHED_PRODUCTS = ("ZTBAX0002", "ZTBAX0012")

# Literal replacements, applied in order, that shorten a product name for a packing note.
NAME_REPLACEMENTS = (
    ("de", ""),
    (" TARANESTI - PALMIERI", " PALMIERI"),
    (" - LEVONI", " LEVONI"),
    (" - PALMIERI", ""),
    ("(cutie  prezentare)", ""),
    ("buc./bax ", ""),
    ("  ", " "),
)


def base_sku(sku: Column | str) -> Column:
    """Return the base SKU, without any case weight suffix."""
    return substring(sku, 1, PRODUCT_LENGTH)


def is_product(sku: Column | str, products: Sequence[str]) -> Column:
    """Check whether the base SKU is in ``products``. Prefix filters allow predicate pushdown, unlike a substring."""
    has_prefix = reduce(
        or_, (as_column(sku).startswith(product) for product in products), lit(False)
    )
    return has_prefix & base_sku(sku).isin(list(products))


def unit_of_measure(sku: Column | str) -> Column:
    """Extract the unit of measure from a SKU, such as ``BAX`` for a case."""
    return substring(sku, 3, 3)


def case_hundredths(sku: Column | str) -> Column:
    """Extract the case weight from a SKU, in hundredths of a kilogram; null if the SKU encodes no weight."""
    suffix = substring(sku, -3, 3)
    has_weight = (length(sku) == WEIGHED_SKU_LENGTH) & suffix.rlike("[0-9]{3}")
    return when(has_weight, suffix.try_cast("int"))


def case_weight(sku: Column | str) -> Column:
    """Extract the case weight from a SKU, in kilograms."""
    return case_hundredths(sku) / 100


def weight_token(sku: Column | str) -> Column:
    """Format the case weight for a packing note: ``3.28kg,``, ``3.9kg,`` or ``4.0kg,``."""
    return concat(case_weight(sku).cast("string"), lit("kg,"))


def clean_product_name(
    name: Column | str, replacements: Sequence[tuple[str, str]] = NAME_REPLACEMENTS
) -> Column:
    """Shorten a product name with one case-sensitive pass per replacement, including matches inside words."""
    cleaned = as_column(name)
    for old, new in replacements:
        cleaned = replace(cleaned, lit(old), lit(new))
    return cleaned


def billed_kg(grams: Column | str) -> Column:
    """Round grams up to whole kilograms, using integer arithmetic to avoid precision loss on large values."""
    grams = as_column(grams)
    return call_function("div", grams, lit(1000)) + (grams % 1000 > 0).cast("bigint")
