"""Data skew tests: work that grows superlinearly with its input must be distributed across tasks."""

from collections import defaultdict
from itertools import combinations, product

from pyspark.sql.functions import expr, spark_partition_id

from loadbay.operators import similarity
from loadbay.operators.tiles import replicate_to_tiles
from loadbay.plans.warehouse import parcel_labels
from tests.helpers import make_lines_df, records, values


def test_each_pair_in_group_is_assigned_to_exactly_one_bounded_tile(either):
    # One skewed group holds a third of the rows. The small groups leave some blocks empty.
    members = either.range(600).selectExpr("id", "if(id < 200, 0, id DIV 3) AS grp")
    tiles = defaultdict(lambda: ([], []))
    for row in replicate_to_tiles(
        members, "grp", "id", expr("if(grp = 0, 0.1, 1)")
    ).collect():
        tiles[row.tile][row.side].append(row.id)

    pairs = [
        pair
        for left, right in tiles.values()
        for pair in (product(left, right) if right else combinations(left, 2))
    ]
    expected = [
        [a.id, b.id] for a, b in combinations(members.collect(), 2) if a.grp == b.grp
    ]
    assert sorted(map(sorted, pairs)) == expected
    assert max(len(side) for sides in tiles.values() for side in sides) < 25


def test_finds_all_similar_pairs_when_bucket_spans_multiple_blocks(spark, monkeypatch):
    monkeypatch.setattr(similarity, "_BLOCK_SETS", 20)
    sets = spark.range(70).selectExpr("id", "sequence(1L, 5L) AS members")
    assert values(similarity.find_similar_sets(sets, 0.8), "id_a id_b") == list(
        combinations(range(70), 2)
    )


def test_labels_for_high_quantity_line_are_distributed_across_partitions(spark):
    labels = parcel_labels(
        make_lines_df(spark, records("sku qty", ("A", 2), ("B", 400_000), ("C", 1)))
    )
    assert max(values(labels.groupBy(spark_partition_id()).count(), "count")) < 150_000
    stats = labels.selectExpr(
        "count(*)", "count(DISTINCT parcel_no)", "max(parcel_no)", "min(n_parcels)"
    )
    assert set(stats.first()) == {400_003}
