"""Correctness and performance tests for blanking repeated cell values."""

import random
import time

from loadbay.operators.repeats import blank_repeats
from tests.helpers import values


def test_blank_repeats_matches_reference_loop_including_sentinel_like_values(either):
    rng = random.Random(0)
    sample_values = [
        None,
        "",
        " ",
        " 0",
        " 1",
        "0",
        "\u0100",
        "\u0101",
        "\u0100x",
        "x",
        "X",
        "😀",
    ]
    rows = [
        (rng.choice([0, 0, 1, n]), n, *rng.choices(sample_values, k=2))
        for n in range(200)
    ]
    seen, expected = set(), []
    for group, position, *cells in rows:
        expected.append(
            (
                position,
                *(
                    None if (group, *cell) in seen else cell[1]
                    for cell in enumerate(cells)
                ),
            )
        )
        seen |= {(group, *cell) for cell in enumerate(cells)}
    df = either.createDataFrame(rows[::-1], "grp int, place int, a string, b string")
    assert (
        values(blank_repeats(df, ["grp"], ["place"], ["a", "b"]), "place a b")
        == expected
    )


def test_runtime_per_line_is_similar_for_small_and_large_orders(spark):
    def measure_runtime(lines_per_order):
        column_exprs = (f"string(id * {factor}) AS c{factor}" for factor in range(1, 7))
        lines_df = spark.range(40_000).selectExpr(
            f"id DIV {lines_per_order} AS grp", "id", *column_exprs
        )
        start = time.perf_counter()
        blank_repeats(lines_df, ["grp"], ["id"], lines_df.columns[2:]).write.format(
            "noop"
        ).mode("append").save()
        return time.perf_counter() - start

    small_order_seconds, large_order_seconds = map(
        min, zip(*((measure_runtime(4), measure_runtime(1000)) for _ in range(4)))
    )
    assert large_order_seconds < 2 * small_order_seconds
