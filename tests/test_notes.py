import pytest
from pyspark.sql.functions import format_string

from loadbay.functions.products import clean_product_name, weight_token
from loadbay.plans.notes import (
    NoteStyle,
    note_lines,
    packing_notes,
    find_truncated_notes,
)
from tests.helpers import make_lines_df, records, values


def test_note_sorts_products_by_sku_and_case_weights_by_line(spark):
    rows = records(
        "sku product_name qty",
        ("ZTBAX0010", "4 buc./bax file de SOMN", 1),
        ("ZTBAX0002KG410", "8 buc./bax  terina de CERB - LEVONI", 1),
        ("ZTBAX0002KG005", "another name", 2),
    )
    assert values(packing_notes(make_lines_df(spark, rows)), "note") == [
        "(3bax.x 8 terina CERB LEVONI(4.1kg,0.05kg,) - 1bax.x 4 file SOMN - )"
    ]


def test_clean_product_name_applies_literal_replacements_in_order(spark):
    expected = {
        "2 buc./bax  carnati de CERB TARANESTI - PALMIERI": "2 carnati CERB PALMIERI",
        "9 buc./bax pate de FAZAN - PALMIERI": "9 pate FAZAN",
        "3 buc./bax  hribi (cutie de prezentare)": "3 hribi ",
        "ardei DE casa": "ari DE casa",
        "bucx/bax   a": "bucx/bax  a",
    }
    lines = make_lines_df(spark, ({"product_name": name} for name in expected))
    assert (
        dict(lines.select("product_name", clean_product_name("product_name")).collect())
        == expected
    )


def test_weight_token_uses_minimal_decimal_places(spark):
    tokens = spark.range(1000).select(
        "id", weight_token(format_string("ZTBAX0002KG%03d", "id"))
    )
    assert dict(tokens.collect()) == {n: f"{n / 100}kg," for n in range(1000)}


def test_only_valid_weights_of_weighed_products_are_listed(spark):
    skus = [
        "ZTBAX0002",
        "ZTBAX0002KG42N",
        "ZTBAX0007KG300",
        "ZTBAX0012KG42N",
        "ZTBAX0012XX400",
    ]
    lines = make_lines_df(spark, ({"sku": sku, "product_name": "x"} for sku in skus))
    assert values(note_lines(lines), "note_line", "sku") == [
        "2bax.x x - ",
        "1bax.x x - ",
        "2bax.x x(4.0kg,) - ",
    ]


def test_order_without_complete_lines_has_null_note(spark):
    rows = records("sku product_name qty", ("A", None, 1), ("B", "x", None))
    assert values(packing_notes(make_lines_df(spark, rows)), "order_id note") == [
        ("nr. 1", None)
    ]


@pytest.mark.parametrize(
    "rows",
    [
        [{"sku": f"ZTBAX0002KG{n % 10}00", "product_name": ""} for n in range(400)],
        [
            {"sku": f"{n:03}", "product_name": "" if n > 100 else None}
            for n in range(300)
        ],
        [{"sku": "A", "product_name": "😀" * 600}],
    ],
    ids=["shortest tokens", "shortest lines after null ones", "wide characters"],
)
def test_long_note_is_truncated_to_511_characters(spark, rows):
    lines = make_lines_df(spark, rows)
    full_note = (
        "(" + "".join(filter(None, values(note_lines(lines), "note_line", "sku"))) + ")"
    )
    assert values(packing_notes(lines), "note") == [full_note[:511]]
    assert values(find_truncated_notes(lines), "full_length") == [len(full_note)]


def test_report_distinguishes_truncated_parenthesis_from_truncated_product(spark):
    lines = make_lines_df(
        spark,
        (
            {"order_id": str(n), "sku": "A", "product_name": "x" * n}
            for n in (499, 500, 501)
        ),
    )
    assert values(
        find_truncated_notes(lines), "full_length n_cut cut_cases first_cut_sku"
    ) == [
        (512, 0, 0, None),
        (513, 1, 1, "A"),
    ]


def test_replacements_weighed_products_and_max_length_are_configurable(spark):
    style = NoteStyle(
        replacements=[("a", "o")], weighed_products=["QQBAX0001"], max_length=20
    )
    lines = make_lines_df(spark, [{"sku": "QQBAX0001KG150", "product_name": "ardei"}])
    assert values(packing_notes(lines, style), "note") == ["(1bax.x ordei(1.5kg,"]
