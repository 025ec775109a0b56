"""Parsing and normalization of free-text Romanian street addresses."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    expr,
    length,
    lit,
    lower,
    ltrim,
    nullif,
    nvl2,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    split,
    substr,
    translate,
    trim,
    try_element_at,
    upper,
    when,
)

# The courier's canonical street types, mapped to the variants customers use (lowercase, no diacritics).
STREET_TYPES = {
    "Aleea": ("aleea", "alee", "al"),
    "Bulevardul": ("bulevardul", "b-dul", "bdul", "blvd", "bld", "bd"),
    "Calea": ("calea", "cal"),
    "Drumul": ("drumul",),
    "Intrarea": ("intrarea", "intr"),
    "Piața": ("piata", "p-ta"),
    "Splaiul": ("splaiul", "spl"),
    "Strada": ("strada", "str"),
    "Șoseaua": ("soseaua", "sos"),
}

# Romanian accented letters as (precomposed letter, base letter, possible combining marks).
ACCENTED_LETTERS = (
    ("ă", "a", "\u0306"),
    ("â", "a", "\u0302"),
    ("î", "i", "\u0302"),
    ("ș", "s", "\u0326\u0327"),
    ("ț", "t", "\u0326\u0327"),
)

_HOUSE_NUMBER_PATTERN = r"([0-9]+(?:[a-z]| [a-z](?=,|\z))?(?: ?[-/] ?[0-9]+[a-z]?)?(?: ?bis)?)(?![\p{L}0-9])"
# Capture groups: street, house number, directions. Without "nr.", the number must end the first phrase.
_MARKED_NUMBER_ADDRESS_PATTERN = rf"(?i)\A(.*?)[ ,]*\b(?:nr|num[aăĂ]r(?:ul)?)\.? ?{_HOUSE_NUMBER_PATTERN}[ ,;]*(.*)\z"
# A year immediately after the street name is part of the name, as in "Bd. 1 Decembrie 1918".
_BARE_NUMBER_ADDRESS_PATTERN = rf"(?i)\A([^,]*?)(?:(?:, | (?!(?:1[0-9]|20)[0-9][0-9]\b)){_HOUSE_NUMBER_PATTERN})?(?: ?, ?(.*))?\z"

# Building and site unit designators. A number or letter following one is not the house number.
UNIT_WORDS = (
    "bl",
    "bloc",
    "sc",
    "scara",
    "et",
    "etaj",
    "ap",
    "apartament",
    "hala",
    "corp",
    "poarta",
    "km",
    "sector",
)
_UNIT_PATTERN = rf"""(?i)[ ,;]+(?:(?:{"|".join(UNIT_WORDS)})[. ]*(?:nr\b|-?[0-9]|(?<=[. ])"?[a-z][0-9]*\b)|parter\b)"""


def normalize_address(text: Column | str) -> Column:
    """Collapse whitespace to single spaces and convert accented letters to their standard precomposed form."""
    normalized = translate(trim(regexp_replace(text, r"(?U)\s+", " ")), "şţŞŢ", "șțȘȚ")
    for accented, base, marks in ACCENTED_LETTERS:
        normalized = regexp_replace(normalized, f"{base}[{marks}]", accented)
        normalized = regexp_replace(
            normalized, f"{base.upper()}[{marks}]", accented.upper()
        )
    return normalized


def normalized_name_key(text: Column | str) -> Column:
    """Build a match key from a name's letters (lowercased, without diacritics) and numbers.

    Numbers keep their signs and separators, so "1-2", "1,2" and "12" produce different keys.
    """
    unaccented = translate(lower(text), "ăâîșțşţ", "aaistst")
    return array_join(
        regexp_extract_all(
            unaccented, lit(r"\p{L}+|-?[0-9]+(?:[^\p{L}0-9]++[0-9]++)*+"), 0
        ),
        "",
    )


def parse_address(address: Column | str) -> tuple[Column, Column, Column]:
    """Parse a normalized address into street, house number and directions; each is null if absent.

    The street and number are extracted only from the text before the first unit designator.
    """
    street_part = split(address, _UNIT_PATTERN, 2)[0]
    has_number_marker = regexp_like(street_part, lit(_MARKED_NUMBER_ADDRESS_PATTERN))
    street, number, remainder = (
        when(
            has_number_marker,
            regexp_extract(street_part, _MARKED_NUMBER_ADDRESS_PATTERN, group),
        ).otherwise(regexp_extract(street_part, _BARE_NUMBER_ADDRESS_PATTERN, group))
        for group in (1, 2, 3)
    )
    number = regexp_replace(upper(replace(number, lit(" "))), "BIS$", " bis")
    directions = ltrim(
        concat(remainder, substr(address, length(street_part) + 1)), lit(" ,;")
    )
    return tuple(nullif(part, lit("")) for part in (street, number, directions))


def parse_street(street: Column | str) -> tuple[Column, Column]:
    """Split a street into its canonical street type (null if absent) and the rest of its name."""
    first_word_pattern = r"\A([^ .]+)[ .]+(?=.)"
    aliases = {
        alias.replace("-", ""): canonical
        for canonical, variants in STREET_TYPES.items()
        for alias in variants
    }
    type_lookup = expr(
        f"map_from_arrays(array{tuple(aliases)}, array{tuple(aliases.values())})"
    )
    canonical = try_element_at(
        type_lookup, normalized_name_key(regexp_extract(street, first_word_pattern, 1))
    )
    return canonical, nvl2(
        canonical, regexp_replace(street, first_word_pattern, ""), street
    )
