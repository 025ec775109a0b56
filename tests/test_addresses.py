"""Tests for address standardisation and contact cleaning. All names and addresses are synthetic."""

import re

from loadbay.plans.addresses import clean_contacts, standard_addresses
from loadbay.sources import tables
from tests.comparison import assert_same_table
from tests.helpers import make_lines_df, values


def _run_standardisation(spark, addresses, columns):
    result_df = standard_addresses(
        make_lines_df(
            spark, ({"order_id": str(n), "address": a} for n, a in enumerate(addresses))
        )
    )
    return {row[0]: row[1:] for row in values(result_df, f"address {columns}")}


def test_addresses_are_split_into_street_number_and_directions(spark):
    expected = {
        "str. Unu nr.12": ("Strada Unu", "12", None, True),
        "BD. DOI NR.23 BIS, parter": ("Bulevardul Doi", "23 bis", "parter", True),
        'B-dul 1 Mai 1918, nr. 5a, corp "A", et. 2': (
            "Bulevardul 1 Mai 1918",
            "5A",
            'corp "A", et. 2',
            True,
        ),
        "Calea Trei 10 - 12, bl. C\\2": ("Calea Trei", "10-12", "bl. C\\2", True),
        " Str.Patru\nnr 7  hala 3 ": ("Strada Patru", "7", "hala 3", True),
        "Strajerilor, 4": ("Strajerilor", "4", None, True),
        "Aleea Cinci, langa moara": ("Aleea Cinci", None, "langa moara", False),
        "Str. Morii 7 bl. A ap. 4": ("Strada Morii", "7", "bl. A ap. 4", True),
        "Str. Morii 7, hala nr. 3": ("Strada Morii", "7", "hala nr. 3", True),
        "Str. Morii sector 1": ("Strada Morii", None, "sector 1", False),
        "Str. Poarta Alba 164 A": ("Strada Poarta Alba", "164A", None, True),
        "Bd. 1 Decembrie 1918": ("Bulevardul 1 Decembrie 1918", None, None, False),
        "Bd. 1 Decembrie 1918 66, et. -1": (
            "Bulevardul 1 Decembrie 1918",
            "66",
            "et. -1",
            True,
        ),
        "nr. 9": (None, "9", None, False),
        " ": (None, None, None, False),
    }
    assert (
        _run_standardisation(
            spark, [*expected, None], "street number directions is_complete"
        )
        == expected
    )


def test_spelling_variants_map_to_one_standard_address(either):
    spellings = [
        "Șos. Țepeș nr.1, parter",
        "Șos. Țepeș nr.1, parter",
        "ŞOS. ŢEPEŞ NR.1, PARTER",
        "S\u0326os. T\u0326epes\u0326  nr. 1,parter",
        "soseaua Tepes 1, parter",
    ]
    actual = _run_standardisation(either, spellings, "standard_address")
    assert set(actual.values()) == {("Șoseaua Țepeș, nr. 1, parter",)}


def test_directions_differing_only_in_punctuation_remain_distinct(spark):
    directions = ["ap. 1-2", "ap. 12", "km 1,5", "km 15", "et. -1", "et. 1"]
    expected = {f"Str. Morii nr. 7, {text}": (text,) for text in directions}
    assert _run_standardisation(spark, expected, "directions") == expected


def test_standardisation_preserves_numbers(spark, data_root):
    address_book_df = spark.read.parquet(f"{data_root}/sf0.01/address_book.parquet")
    lines_df = address_book_df.selectExpr(
        "*",
        "'book' AS source_file",
        "string(address_id) AS order_id",
        "address_id AS line_seq",
    )
    for raw_address, standard_address in values(
        standard_addresses(lines_df), "address standard_address"
    ):
        numbers_before, numbers_after = (
            re.findall(r"-?\d+(?:,\d+)?", re.sub(r"\s*-\s*", "-", text))
            for text in (raw_address, standard_address or "")
        )
        assert numbers_before == numbers_after, raw_address


def test_long_directions_are_not_truncated(spark):
    directions = "apoi la stanga, " * 500 + "poarta verde"
    assert list(
        _run_standardisation(
            spark, [f"Str. Unu nr.1, {directions}"], "directions"
        ).values()
    ) == [(directions,)]


def test_standardisation_merges_variants_into_complete_addresses_and_is_idempotent(
    spark, data_root
):
    rows = standard_addresses(
        tables.order_lines(spark, str(data_root / "sf0.01"))
    ).collect()
    standardised = {row.standard_address for row in rows}
    assert all(row.is_complete for row in rows) and len(standardised) < len(
        {row.address for row in rows}
    )
    assert _run_standardisation(spark, standardised, "standard_address") == {
        address: (address,) for address in standardised
    }


def test_clean_contacts_is_idempotent(spark, odd_dir):
    cleaned_df = clean_contacts(tables.order_lines(spark, odd_dir))
    assert_same_table(
        clean_contacts(cleaned_df.selectExpr("*", "1 AS line_seq")).toArrow(),
        cleaned_df.toArrow(),
    )
