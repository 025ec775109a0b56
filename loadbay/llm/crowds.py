"""Similarity self-join within a crowd (a loose cluster, e.g. pages from one template) without comparing all pairs.

Each set is stored as its symmetric difference from the crowd's majority shingles. Two sets then differ in all of
their differences except those they share. A set's ``excess`` measures how far its differences exceed its share of
the budget allowed by the threshold, and two sets are linked if their shared differences offset both excesses.

1. Pairs whose excesses sum to 0 or less are guaranteed to be linked. These links are counted from a histogram.
2. Any other link requires a known number of shared differences, so one of them must be among the rarest few of both
   sets (prefix filtering). The crowd is partitioned into one group per prefix element. Large groups are split
   recursively on the next shared difference for as long as that reduces the cost.
3. A pair can appear in several groups. To deduplicate, it is counted only in the group of its first shared
   differences, which is the one where the differences skipped by its two sets are disjoint.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    get,
    lpad,
    posexplode,
    size,
    transform,
    unhex,
    when,
    xxhash64,
)

from loadbay.llm.batches import to_list_array
from loadbay.llm.overlaps import block_load
from loadbay.operators.tiles import replicate_to_tiles
from loadbay.workspace import checkpoint, write_with_metrics, stage

# Split a group only if the total cost of its subgroups is at most this fraction of its own cost.
_MAX_SPLIT_COST_RATIO = 0.75
# Changing one word changes several shingles, so further differences may co-occur in more than this fraction of a group.
_FREQUENCY_THRESHOLD = 0.25


@dataclass(frozen=True)
class Crowds:
    """Staged crowd ``members``, and the ``gain``: the amount of excess offset by one shared difference."""

    members: DataFrame
    gain: int

    @classmethod
    def of(cls, sets: DataFrame, threshold: Fraction) -> "Crowds":
        """Build from materialized rows of ``crowd``, ``set_id``, ``n_shingles``, ``n_copies`` and ``segments``."""
        numer = threshold.numerator
        denom = threshold.denominator
        members = (
            sets.withColumn("n_fragments", size("segments"))
            .drop("segments")
            .join(_differences(sets), "set_id", "left")
            .fillna({"n_differences": 0})
            .withColumn("shared", coalesce("shared", array()))
            .withColumn(
                "excess",
                (denom + numer) * col("n_differences")
                - (denom - numer) * col("n_shingles"),
            )
        )
        return cls(stage(members, "differences"), 2 * (denom + numer))

    def sure_links(self) -> DataFrame:
        """Return, per ``set_id``, the ``n_links`` that require no shared difference and a ``root`` it links to."""
        histogram = self.members.groupBy("crowd", "excess").agg(
            F.sum("n_copies").alias("n"), F.min("set_id").alias("id")
        )
        stacked = histogram.selectExpr(
            "crowd", "id", "stack(2, excess, n, -excess, NULL) AS (level, n)"
        )
        window = Window.partitionBy("crowd").orderBy("level")
        first_id = first(when(col("n").isNotNull(), col("id")), ignorenulls=True)
        cumulative = stacked.withColumns(
            {"n_reached": F.sum("n").over(window), "root": first_id.over(window)}
        )
        cumulative = cumulative.filter("n IS NULL").selectExpr(
            "crowd", "-level AS excess", "n_reached", "root"
        )
        return (
            self.members.join(stage(cumulative, "reach"), ["crowd", "excess"])
            .selectExpr(
                "set_id", "n_reached - if(excess <= 0, n_copies, 0) AS n_links", "root"
            )
            .filter("n_links > 0")
        )

    def segments(self) -> DataFrame:
        """Pack the differences that each ``set_id`` shares with other sets into ``segments`` for overlap counting."""

        def pack_segment(fragment: Column) -> Column:
            return _packed(
                F.filter(
                    "shared", lambda difference: difference["fragment"] == fragment
                )["shingle"]
            )

        segments = transform(expr("sequence(0, n_fragments - 1)"), pack_segment)
        return self.members.select("set_id", segments.alias("segments"))

    def tiles(self, block_size: int) -> DataFrame:
        """Build tiles covering all remaining links, with each set's ``n_differences`` and skipped ones (``passed``)."""
        grouped = stage(
            self._groups(block_size).withColumn("passed", _packed(col("passed"))),
            "groups",
        )
        return replicate_to_tiles(
            grouped, "group_id", "set_id", block_load("n_differences", block_size)
        ).drop("group_id")

    def _groups(self, block_size: int) -> DataFrame:
        """Build the final groups. Excluding those in ``ahead``, a pair shares at most ``n_common`` differences."""
        set_cols = ["set_id", "n_shingles", "n_differences"]
        candidates = self.members.selectExpr(
            "xxhash64(crowd) AS group_id",
            *set_cols,
            "excess",
            "0 AS n_common",
            "CAST(array() AS array<bigint>) AS passed",
            "shared.shingle AS ahead",
        )
        final_groups = []
        while True:
            candidates = self._hopeful(candidates, block_size)
            # The position past the end of the array covers pairs that share no further differences.
            prefixes = candidates.filter(col("n_sets") > block_size).selectExpr(
                "*", "explode(sequence(0, spare)) AS place"
            )
            prefixes = prefixes.withColumn(
                "part", xxhash64("group_id", get("ahead", "place"))
            )
            to_split, metrics = write_with_metrics(
                checkpoint,
                _find_groups_to_split(prefixes, block_size),
                n_groups=count("*"),
            )
            final_groups.append(
                candidates.join(to_split, "group_id", "left_anti").select(
                    "group_id", *set_cols, "passed"
                )
            )
            if not metrics["n_groups"]:
                return reduce(DataFrame.union, final_groups)
            subgroups = prefixes.join(to_split, "group_id", "left_semi").selectExpr(
                "part AS group_id",
                *set_cols,
                "excess",
                "n_common + 1 AS n_common",
                "concat(passed, slice(ahead, 1, place)) AS passed",
                "slice(ahead, place + 2, size(ahead)) AS ahead",
            )
            candidates = stage(subgroups, "parts")

    def _hopeful(self, candidates: DataFrame, block_size: int) -> DataFrame:
        """Keep the candidates that may have a non-guaranteed link among the ``n_sets`` sets in their group.

        Differences that are frequent within a group cannot split it and are treated as shared. ``spare`` is the
        maximum number of remaining differences (``ahead``) that a matching set can lack.
        """
        group_stats = candidates.groupBy("group_id").agg(
            count("*").alias("n_sets"),
            F.min("excess").alias("lowest"),
            F.max("excess").alias("highest"),
        )
        group_stats = stage(group_stats.filter("n_sets > 1"), "group-sizes")
        large_groups = candidates.join(
            group_stats.filter(col("n_sets") > block_size), "group_id"
        )
        diffs = large_groups.select(
            "group_id", "n_sets", explode("ahead").alias("shingle")
        )
        frequent = (
            diffs.groupBy(*diffs.columns)
            .count()
            .filter(col("count") > _FREQUENCY_THRESHOLD * col("n_sets"))
        )
        frequent = frequent.groupBy("group_id").agg(
            collect_list("shingle").alias("frequent")
        )
        rare = coalesce(array_except("ahead", "frequent"), "ahead")
        min_overlap = (
            f"greatest((excess + lowest + {self.gain - 1}) DIV {self.gain}, 1)"
        )
        return (
            candidates.join(
                stage(group_stats.join(frequent, "group_id", "left"), "frequent"),
                "group_id",
            )
            .withColumns(
                {
                    "n_common": col("n_common") + size("ahead") - size(rare),
                    "ahead": rare,
                }
            )
            .withColumn(
                "spare",
                expr(f"int(size(ahead) - greatest({min_overlap} - n_common, 0))"),
            )
            .filter("spare >= 0 AND excess + highest > 0")
        )


def _differences(sets: DataFrame) -> DataFrame:
    """Return each set's ``n_differences`` from its crowd's majority shingles, and the ``shared`` ones, rarest first."""

    @arrow_udf("array<bigint>")
    def unpack_shingles(segments: pa.Array) -> pa.Array:
        shingles = np.frombuffer(b"".join(segments.to_pylist()), np.int64)
        return to_list_array(
            shingles, pc.binary_length(segments).to_numpy() // shingles.itemsize
        )

    keys = ["crowd", "fragment"]
    fragments = sets.select(
        "crowd", "set_id", posexplode("segments").alias("fragment", "segment")
    )
    fragments = fragments.select(
        *keys, "set_id", unpack_shingles("segment").alias("shingles")
    )
    counts = (
        fragments.select(*keys, explode("shingles").alias("shingle"))
        .groupBy(*keys, "shingle")
        .count()
        .join(
            stage(sets.groupBy("crowd").agg(count("*").alias("n_sets")), "crowd-sizes"),
            "crowd",
        )
        .selectExpr(
            *keys,
            "shingle",
            "2 * count > n_sets AS is_usual",
            "least(count, n_sets - count) AS n_holders",
        )
    )
    counts = stage(counts.filter("is_usual OR n_holders > 1"), "shingle-counts")
    majority = stage(
        counts.filter("is_usual")
        .groupBy(*keys)
        .agg(collect_list("shingle").alias("usual")),
        "usual",
    )
    diff_expr = "nvl2(usual, concat(array_except(shingles, usual), array_except(usual, shingles)), shingles)"
    shared_expr = "sort_array(collect_list(nvl2(n_holders, struct(n_holders, shingle, fragment), NULL))) AS shared"
    return (
        fragments.join(majority, keys, "left")
        .selectExpr(*keys, "set_id", f"explode({diff_expr}) AS shingle")
        .join(counts.filter("n_holders > 1"), [*keys, "shingle"], "left")
        .groupBy("set_id")
        .agg(count("*").alias("n_differences"), expr(shared_expr))
    )


def _find_groups_to_split(prefixes: DataFrame, block_size: int) -> DataFrame:
    def estimate_cost(size_col: str) -> Column:
        """Estimate a group's cost, assuming that shuffling a set costs as much as comparing it with a quarter block."""
        return col(size_col) * (col(size_col) + block_size / 4)

    subgroup_sizes = prefixes.groupBy("group_id", "n_sets", "part").count()
    costs = subgroup_sizes.groupBy("group_id", "n_sets").agg(
        F.sum(estimate_cost("count")).alias("in_parts")
    )
    return costs.filter(
        col("in_parts") <= _MAX_SPLIT_COST_RATIO * estimate_cost("n_sets")
    ).select("group_id")


def _packed(shingles: Column) -> Column:
    return unhex(
        array_join(
            transform(shingles, lambda shingle: lpad(F.hex(shingle), 16, "0")), ""
        )
    )
