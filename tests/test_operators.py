"""Test the generic operators against native window functions and brute-force implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lag, lead, lit, row_number, struct

from loadbay.operators import slices as slices_module
from loadbay.operators.columns import drop_columns, drop_incomplete_columns
from loadbay.operators.components import connected_components
from loadbay.operators.cooccurrence import pair_counts
from loadbay.operators.packing import pack_next_fit, pack_best_fit_decreasing
from loadbay.operators.sizing import BROADCAST_BYTES_SETTING, SLICE_ROWS_SETTING
from loadbay.operators.sliced_window import SlicedWindow
from loadbay.operators.slices import Cuts
from tests.comparison import assert_same_table
from tests.helpers import values


@pytest.mark.parametrize("group", [["key"], []], ids=["grouped", "whole table"])
def test_sliced_window_matches_native_window(either, group):
    choice = random.Random(2).choice
    df = either.createDataFrame(
        [
            (
                choice([None, "hot", "hot", str(n)]),
                choice([None, "", "a", "😀"]),
                n,
                choice([None, -3, n]),
            )
            for n in range(150)
        ],
        "key string, kind string, n long, amount long",
    )
    sliced = (
        SlicedWindow.over(df, group, ["kind", "n"])
        .row_number("place")
        .sum_before("sum", "amount")
        .max_before("max", "amount")
        .previous("before", "amount")
        .following("after", "amount")
        .totals(whole=F.sum("amount"))
        .totals(per=["kind"], part=F.min("amount"))
    )
    ordered_window = Window.partitionBy(*group).orderBy("kind", "n")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_columns = {
        "place": row_number().over(ordered_window).cast("long"),
        "sum": coalesce(F.sum("amount").over(preceding_window), lit(0)),
        "max": F.max("amount").over(preceding_window),
        "before": lag(struct("amount")).over(ordered_window),
        "after": lead(struct("amount")).over(ordered_window),
        "whole": F.sum("amount").over(Window.partitionBy(*group)),
        "part": F.min("amount").over(Window.partitionBy(*group, "kind")),
    }
    assert (
        sliced.rows.orderBy("n").collect()
        == df.withColumns(expected_columns).orderBy("n").collect()
    )


def test_only_hot_key_is_split_and_slices_are_balanced(spark):
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, "2000")
    df = session.range(90_000).selectExpr(
        "if(id % 3 = 0, 'hot', string(id div 100)) AS key", "string(id) AS id"
    )
    cuts = Cuts.measure(df, ["key"], ["id"])
    slice_counts = df.groupBy("key", cuts.slice_number()).count()
    assert values(df.filter(cuts.in_cut_group()).select("key").distinct(), "key") == [
        "hot"
    ]
    assert max(values(slice_counts, "count")) < 4000


def test_long_keys_reduce_cut_points_without_changing_row_numbers(
    strained, monkeypatch
):
    monkeypatch.setattr(slices_module, "MAX_CUT_BYTES", 5000)
    df = strained.range(90).selectExpr("repeat('k', 1000) AS key", "id")
    window = SlicedWindow.over(df, ["key"], ["id"])
    assert len(window.cuts.points) == 4
    assert values(window.row_number("place").rows, "place", "id") == list(range(1, 91))


@pytest.mark.parametrize("n_chars, is_broadcast", [(1, True), (1000, False)])
def test_string_summaries_are_broadcast_only_within_size_limit(
    spark, capsys, n_chars, is_broadcast
):
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, "3")
    session.conf.set(BROADCAST_BYTES_SETTING, "5000")
    df = session.range(30).selectExpr(
        "'hot' AS key", "id", f"repeat(string(id), {n_chars}) AS text"
    )
    result = SlicedWindow.over(df, ["key"], ["id"]).previous("before", "text").rows
    result.explain()
    assert ("Broadcast" in capsys.readouterr().out) == is_broadcast
    assert values(result, "before.text", "id") == [
        None,
        *(str(n) * n_chars for n in range(29)),
    ]


def test_next_fit_matches_sequential_implementation(either):
    rng = random.Random(3)
    sizes_by_key = {
        key: rng.choices([0, 0, 1, 2, 5, 9, 10, 11, 40], k=count)
        for key, count in (("a", 200), ("b", 2))
    }
    sizes_by_key["zeros"] = [0] * 20
    expected = []
    for key, sizes in sizes_by_key.items():
        bins = [[]]
        for size in sizes:
            if bins[-1] and sum(bins[-1]) + size > 10:
                bins.append([])
            bins[-1].append(size)
            expected.append((key, len(expected), size, len(bins), sum(bins[-1])))
    df = either.createDataFrame(
        [row[:3] for row in expected], "key string, n long, size long"
    )
    assert (
        values(
            pack_next_fit(df, ["key"], "n", "size", 10, df),
            "key n size bin_no bin_load",
        )
        == expected
    )


def test_best_fit_respects_capacity_and_leaves_no_mergeable_bins(either):
    rng = random.Random(4)
    size_choices = {
        "tiny": [1],
        "mixed": range(1, 130),
        "halves": [49, 50, 51],
        "crumbs": [1, 60, 60, 60],
    }
    rows = [
        (f"{key}{n}", i, rng.choice(sizes))
        for key, sizes in size_choices.items()
        for n in (1, 9, 70)
        for i in range(n)
    ]
    df = either.createDataFrame(rows, "key string, n long, size long")
    packed = values(
        pack_best_fit_decreasing(df, ["key"], "n", "size", 100, df), "key n size bin_no"
    )

    assert [row[:3] for row in packed] == sorted(rows)
    bins_by_key = defaultdict(lambda: defaultdict(list))
    for key, _, size, bin_no in packed:
        bins_by_key[key][bin_no].append(size)
    for bins in bins_by_key.values():
        assert sorted(bins) == list(range(1, len(bins) + 1))
        assert all(sum(sizes) <= 100 or len(sizes) == 1 for sizes in bins.values())
        assert all(sum(a) + sum(b) > 100 for a, b in combinations(bins.values(), 2))


def test_connected_components_handles_long_chains_and_large_stars(either):
    chain = random.Random(5).sample(range(100), 100)
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in range(200, 240)),
        (500, 500),
        (601, 600),
        (600, 601),
    ]
    roots = dict(
        connected_components(either.createDataFrame(edges, "a long, b long")).collect()
    )
    assert roots == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(201, 240), 999], 200
    ) | {601: 600}


@pytest.mark.parametrize("tile_items", [4, 256])
def test_pair_counts_match_brute_force(either, tile_items):
    rng = random.Random(6)
    baskets = [rng.sample(range(19), rng.choice([1, 2, 3, 19])) for _ in range(80)]
    df = either.createDataFrame(
        [(n, i) for n, items in enumerate(baskets) for i in items], "n long, item long"
    )
    expected = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    assert {(a, b): n for a, b, n in pair_counts(df, tile_items).collect()} == expected


def test_drops_columns_with_any_null_but_keeps_empty_strings(spark):
    df = spark.createDataFrame(
        [("", 1, None), ("NA", None, None)], "text string, some long, none long"
    )
    assert [row.asDict() for row in drop_incomplete_columns(df).collect()] == [
        {"text": ""},
        {"text": "NA"},
    ]


def test_drop_columns_raises_on_unknown_column(spark):
    df = spark.range(1).withColumn("other", lit(1))
    assert_same_table(drop_columns(df, ["other"]).toArrow(), spark.range(1).toArrow())
    with pytest.raises(ValueError, match="othre"):
        drop_columns(df, ["othre"])
