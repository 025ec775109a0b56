"""Tests that approximate queries stay within their error bounds of the exact results."""

import re
from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest

from loadbay.plans.customers import find_heavy_buyers, find_similar_names
from loadbay.queries import assortment, logistics, recipients
from loadbay.queries.sql import BILLED_KG, EXPORT_DAY, ORDERS, PLACED_ORDERS, PRODUCT
from tests.comparison import assert_same_table, run_sql
from tests.helpers import make_lines_df, values


@pytest.fixture(params=["large", "odd"])
def setup(request, spark, strained, data_root, odd_dir):
    return (
        (spark, str(data_root / "sf0.1"))
        if request.param == "large"
        else (strained, odd_dir)
    )


def _query_rows(sql, data_dir):
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def test_distinct_counts_are_within_five_percent(setup):
    exact_rows = _query_rows(
        f"""SELECT {PRODUCT}, period, count(*), count(DISTINCT recipient), count(DISTINCT order_id)
            FROM (SELECT *, unnest([strftime({EXPORT_DAY}, '%Y-%m'), 'all']) AS period FROM order_lines)
            WHERE sku IS NOT NULL GROUP BY ALL ORDER BY ALL""",
        setup[1],
    )
    approx_rows = values(
        assortment.approx_recipients_per_product(*setup),
        "product period n_lines n_recipients n_orders",
    )
    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05)


def test_weight_quantile_rank_error_is_within_half_a_percent(setup):
    weights_by_county = dict(
        _query_rows(
            f"""SELECT county, list(weight_g ORDER BY weight_g) FROM {ORDERS}
                WHERE county IS NOT NULL AND weight_g IS NOT NULL GROUP BY county""",
            setup[1],
        )
    )
    approx_rows = logistics.approx_shipment_quantiles(*setup).collect()
    assert {row.county: row.n_orders for row in approx_rows} == {
        county: len(weights) for county, weights in weights_by_county.items()
    }
    for county, n, *estimates in approx_rows:
        for quantile, weight_g in zip((0.5, 0.9, 0.99), estimates):
            assert weight_g in weights_by_county[county]
            assert (
                bisect_left(weights_by_county[county], weight_g) / n - 0.005 <= quantile
            )
            assert (
                bisect_right(weights_by_county[county], weight_g) / n + 0.005
                >= quantile
            )


def test_heavy_buyers_have_full_recall_and_bounded_count_error(setup):
    counts_sql = f"SELECT recipient, {PRODUCT}, count(*) FROM order_lines WHERE recipient || sku IS NOT NULL GROUP BY ALL"
    exact_counts = {
        (recipient, product): n
        for recipient, product, n in _query_rows(counts_sql, setup[1])
    }
    n_lines = sum(exact_counts.values())
    approx_counts = {
        (recipient, product): n
        for recipient, product, n in recipients.approx_heavy_buyers(*setup).collect()
    }
    assert {
        pair for pair, n in exact_counts.items() if n >= n_lines / 1000
    } <= approx_counts.keys()
    assert all(
        exact_counts[pair] >= n_lines / 1250
        and abs(n - exact_counts[pair]) <= n_lines / 5000
        for pair, n in approx_counts.items()
    )


def test_finds_heavy_buyer_at_exact_threshold_among_infrequent_buyers(spark):
    recipient_expr = "CASE WHEN id % 1000 = 0 THEN 'steady' WHEN id % 1300 = 1 THEN 'light' ELSE string(id) END"
    lines_df = spark.range(400_000).selectExpr(
        f"{recipient_expr} AS recipient", "'A' AS sku"
    )
    assert values(find_heavy_buyers(lines_df), "recipient n_lines") == [
        ("steady", pytest.approx(400, abs=80))
    ]


def test_bin_packing_assigns_every_order_and_leaves_no_mergeable_pallets(setup):
    assignments = logistics.load_courier_pallets(*setup).toArrow()
    orders_sql = f"""SELECT order_id, {EXPORT_DAY} AS day, county, {BILLED_KG} AS weight_kg FROM {PLACED_ORDERS}
                 WHERE county IS NOT NULL AND weight_g > 0"""
    assert_same_table(
        assignments.drop_columns("pallet_no"), run_sql(orders_sql, setup[1])
    )
    pallets = (
        assignments.to_pandas()
        .groupby(["day", "county", "pallet_no"])
        .weight_kg.agg(["sum", "size"])
        .reset_index()
    )
    pickups = pallets.groupby(["day", "county"])
    assert ((pallets["sum"] <= 500) | (pallets["size"] == 1)).all()
    assert (pallets.pallet_no == pickups.cumcount() + 1).all()
    assert all(
        len(loads) == 1 or sum(sorted(loads)[:2]) > 500
        for loads in pickups["sum"].agg(list)
    )


def _find_exact_similar_pairs(names):
    normalised = {name: re.sub("[^A-Za-z0-9]", "", name).lower() for name in names}
    trigrams = {
        name: {text[i : i + 3] for i in range(len(text) - 2)}
        for name, text in normalised.items()
        if len(text) > 2
    }
    pairs = combinations(sorted(trigrams), 2)
    scored_pairs = (
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in pairs
    )
    return {pair for pair in scored_pairs if pair[2] >= 0.8}


def test_similar_names_have_no_false_positives_and_high_recall(either, data_root):
    stored_names = [
        name
        for (name,) in _query_rows(
            "SELECT DISTINCT recipient FROM order_lines", data_root / "sf0.01"
        )
        if name
    ]
    # Add synthetic variants: truncated names near the similarity threshold, and names with few or no trigrams.
    names = {*stored_names, *(name[:-6] for name in stored_names)}
    names |= {"", "a", "Șș😀", "ABC", "a.b.c", "abcabc", "bcabca", "abcdef", "abcdefg"}
    lines_df = make_lines_df(
        either, ({"recipient": name} for name in [*names, *names, None])
    )
    approx_pairs = values(find_similar_names(lines_df), "name_a name_b similarity")
    exact_pairs = _find_exact_similar_pairs(names)
    assert (
        len(approx_pairs) == len(set(approx_pairs)) and set(approx_pairs) <= exact_pairs
    )
    assert len(approx_pairs) >= 0.98 * len(exact_pairs) > 300
    assert all(similarity < 1 for _, _, similarity in exact_pairs - set(approx_pairs))
