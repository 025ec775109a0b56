"""Exact Jaccard self-join of documents on word shingles, using vertical partitioning.

As in Rong et al., "Fast and Scalable Distributed Set Similarity Joins for Big Data Analytics" (2017), the global
shingle ordering is partitioned into fragments. Overlaps are counted per fragment and summed per pair.

Candidate pairs come from a finer segmentation (a "cut") of the same ordering. Linked sets differ in few shingles,
so all but a few of their segments are equal. Whole segments are rare even when their shingles are common, so:

1. Texts with more unique segments than are allowed to differ have no links. This filter prunes most texts.
2. The rest are deduplicated by shingle set. Linked sets share one of their rarest segments (prefix filtering).
3. Sets are assigned to size-bounded blocks, with likely matches co-located. Two blocks form a tile if any of their
   sets share such a segment, and the tile contains only those sets. No pair appears in two tiles.
4. Candidate groups that span several blocks are first compared with a pivot, their most representative set. Sets
   close to it form a core, whose members are known to be connected and skip pairwise comparison.
5. When many sets fall outside the core, ``crowds`` links them by their differences from the group's majority shingles.
"""

from dataclasses import replace
from fractions import Fraction
from functools import partial, reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_first,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    inline,
    lit,
    pmod,
    posexplode,
    row_number,
    struct,
    when,
    xxhash64,
)

from loadbay.llm.batches import map_texts
from loadbay.llm.crowds import Crowds
from loadbay.llm.documents import fingerprint, pack_rows, whole_text
from loadbay.llm.overlaps import block_load, partial_overlaps, summed_links
from loadbay.llm.shingle_sets import Shingling, segments
from loadbay.operators.components import connected_components
from loadbay.operators.sizing import prepare_lookup_table
from loadbay.operators.tiles import with_tile
from loadbay.workspace import checkpoint, write_with_metrics, stage, staging

_CUTS = "cuts array<struct<slack: bigint, signatures: array<bigint>>>"
# A set has at most one cut per hash bit.
_MAX_CUTS = 64
# Up to this many blocks, comparing a group's sets directly is cheaper than computing their differences.
_FEW_BLOCKS = 2


def similarity_classes(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    n_fragments: int = 8,
    block_sets: int = 512,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` per input row.

    Two rows are linked if their shingle sets have a Jaccard similarity of at least ``threshold``. ``n_links``
    counts the other rows that a row links to, and ``component_id`` is the smallest id in its connected component.
    ``n_fragments`` and ``block_sets`` size the units of work and do not affect the result.

    The full text is tokenised on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words``
    words forms a single shingle. A text that is null or has no words has no shingles and no links.
    Duplicate rows are treated like any other copies. Null ids are passed through but never used as the
    ``component_id`` of a component that has a non-null id. Other columns are ignored.
    """
    shingling = Shingling(shingle_words, Fraction(threshold).limit_denominator())
    # Jaccard distance is a metric, so all sets within half the allowed distance of a pivot link to each other.
    return _classify(
        documents, shingling, (1 + shingling.threshold) / 2, n_fragments, block_sets
    ).select("doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    n_fragments: int = 8,
    block_sets: int = 512,
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) from each ``similarity_classes`` cluster, unchanged.

    Rows without words belong to no cluster and are always kept.
    """
    shingling = Shingling(shingle_words, Fraction(threshold).limit_denominator())
    # Exact link counts are not needed here, so a core can include every set that links to its pivot.
    linked = _classify(
        documents, shingling, shingling.threshold, n_fragments, block_sets
    ).filter("n_links > 0")
    first = F.min(
        struct(col("doc_id").isNull(), struct("doc_id", "text_id").alias("member"))
    )
    representatives = prepare_lookup_table(
        linked.groupBy("class_id").agg(first["member"].alias("member")).select("member")
    )
    linked_texts = prepare_lookup_table(linked.select("text_id").distinct())
    rows = pack_rows(documents, doc_id=col("doc_id"), text_id=fingerprint(whole_text()))
    representative_rows = rows.withColumn("member", struct("doc_id", "text_id")).join(
        representatives, "member", "left_semi"
    )
    unlinked_rows = rows.join(linked_texts, "text_id", "left_anti")
    return (
        unlinked_rows.select("row")
        .union(representative_rows.dropDuplicates(["member"]).select("row"))
        .select("row.*")
    )


def _classify(
    documents: DataFrame,
    shingling: Shingling,
    core_threshold: Fraction,
    n_fragments: int,
    block_sets: int,
) -> DataFrame:
    """Compute the ``similarity_classes`` result, plus each row's ``text_id`` and ``class_id``.

    A core contains the sets with at least ``core_threshold`` similarity to its pivot. All its pairs count as links.
    """
    texts = documents.select(
        "doc_id", fingerprint(whole_text()).alias("text_id"), whole_text()
    )
    with staging(documents.sparkSession):
        rows = stage(
            texts.select("doc_id", "text_id", xxhash64("text_id").alias("text_hash")),
            "rows",
        )
        rows = stage(
            rows.join(
                stage(_find_isolated_texts(texts, shingling), "loners"),
                "text_hash",
                "left",
            ),
            "screened",
        )
        isolated = rows.filter("n_shingles IS NOT NULL")
        candidates = rows.filter("n_shingles IS NULL")
        candidate_texts = texts.drop("doc_id").join(
            prepare_lookup_table(candidates.select("text_id").distinct()),
            "text_id",
            "left_semi",
        )
        segmented = stage(
            _segment_shingle_sets(
                candidate_texts.dropDuplicates(["text_id"]), shingling, n_fragments
            ),
            "cut",
        )
        members = candidates.select("text_id", "doc_id").join(
            segmented.select("text_id", "n_shingles", "set_id"), "text_id"
        )
        members = members.union(
            isolated.select(
                "text_id", "doc_id", "n_shingles", col("text_id").alias("set_id")
            )
        )
        copy_counts = stage(
            members.groupBy("set_id").agg(
                count("*").alias("n_copies"), F.min("doc_id").alias("first")
            ),
            "copies",
        )

        links = _find_links(
            segmented.dropDuplicates(["set_id"]),
            copy_counts.drop("first"),
            shingling,
            core_threshold,
            block_sets,
        )
        classes = stage(_assign_classes(copy_counts, stage(links, "links")), "classes")
        has_words = col("n_shingles") > 0
        return checkpoint(
            members.join(classes, "set_id").select(
                "doc_id",
                "text_id",
                "n_shingles",
                "class_id",
                when(has_words, col("component_id"))
                .otherwise(col("doc_id"))
                .alias("component_id"),
                when(has_words, col("n_links")).otherwise(0).alias("n_links"),
            )
        )


def _find_isolated_texts(texts: DataFrame, shingling: Shingling) -> DataFrame:
    """Return ``text_hash`` and ``n_shingles`` for texts with more than ``slack`` unique segments in every cut.

    This is the only shuffle that scales with the total word count, so signatures carry just a ``doc_id`` and a cut
    number. Other metadata goes in one extra row per cut, whose signature is the text's hash. Duplicate ids are
    treated as inconclusive.
    """

    def compute_cuts(batch: pa.Array) -> dict:
        sets = list(shingling.sets(batch))
        return {
            "n_shingles": list(map(len, sets)),
            "cuts": list(map(shingling.cuts, sets)),
        }

    cuts = map_texts(texts, compute_cuts, f"n_shingles bigint, {_CUTS}").selectExpr(
        "doc_id",
        "text_id",
        "n_shingles",
        "size(cuts) AS n_cuts",
        "posexplode(cuts) AS (cut_no, cut)",
    )
    signatures = cuts.selectExpr(
        "doc_id",
        f"n_cuts * {_MAX_CUTS} + cut_no AS cut",
        "n_shingles",
        "cut.slack",
        "posexplode(concat(array(xxhash64(text_id) ^ cut_no), cut.signatures)) AS (place, signature)",
    )
    signature_stats = signatures.groupBy("signature").agg(
        expr("min(doc_id) AS doc_id"),
        expr("min(cut) AS cut"),
        expr("min(if(place = 0, n_shingles, 0)) AS n_shingles"),
        expr("min(if(place = 0, slack, 0)) AS slack"),
        expr("count(*) = 1 AS is_own"),
    )
    cut_stats = (
        signature_stats.filter("is_own")
        .groupBy("doc_id", "cut")
        .agg(
            expr(
                f"max(if(n_shingles > 0, signature, NULL)) ^ (cut % {_MAX_CUTS}) AS text_hash"
            ),
            expr("max(n_shingles) AS n_shingles"),
            expr(
                "count_if(n_shingles > 0) = 1 AND count(*) - 1 > max(slack) AS is_proven"
            ),
        )
    )
    is_isolated = expr(f"count(*) = max(cut DIV {_MAX_CUTS}) AS is_loner")
    return (
        cut_stats.filter("is_proven")
        .groupBy("text_hash", "n_shingles")
        .agg(is_isolated)
        .filter("is_loner")
        .drop("is_loner")
    )


def _segment_shingle_sets(
    texts: DataFrame, shingling: Shingling, n_fragments: int
) -> DataFrame:
    """Compute each text's ``set_id``, ``segments`` for overlap counting and finer ``cuts`` for candidate generation."""

    def segment_batch(batch: pa.Array) -> dict:
        sets = list(shingling.sets(batch))
        return {
            "set_id": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "n_shingles": [len(shingles) for shingles in sets],
            "segments": [segments(shingles, n_fragments) for shingles in sets],
            "cuts": [shingling.cuts(shingles) for shingles in sets],
        }

    return map_texts(
        texts,
        segment_batch,
        f"set_id binary, n_shingles bigint, segments array<binary>, {_CUTS}",
    )


def _find_links(
    sets: DataFrame,
    copy_counts: DataFrame,
    shingling: Shingling,
    core_threshold: Fraction,
    block_sets: int,
) -> DataFrame:
    """Return ``n_links`` and a connected ``root`` for each linked ``set_id`` in each tile or core."""

    def aggregate_links(
        tiles: DataFrame,
        segmented: DataFrame,
        threshold: Fraction = shingling.threshold,
    ) -> DataFrame:
        tile_members = stage(tiles.join(copy_counts, "set_id"), "rosters")
        overlaps = partial_overlaps(_build_fragments(tile_members, segmented))
        return summed_links(
            overlaps, tile_members, replace(shingling, threshold=threshold)
        )

    def compare_sets(
        tiles: DataFrame, threshold: Fraction = shingling.threshold
    ) -> DataFrame:
        return aggregate_links(
            tiles.selectExpr("*", "n_shingles AS n_differences", "X'' AS passed"),
            sets,
            threshold,
        )

    rarest, max_frequency = _rarest_segments(sets)
    home_groups = _assign_home_groups(rarest)
    n_buckets = max_frequency // block_sets**2 + 1
    block_assignments = _assign_blocks(home_groups, block_sets)
    large_groups = block_assignments.filter("n_blocks > 1")
    if large_groups.isEmpty():
        return compare_sets(
            _build_tiles(
                block_assignments.withColumn("core", lit(None).cast("binary")),
                n_buckets,
            )
        )

    cores = (
        compare_sets(_build_pivot_tiles(large_groups), core_threshold)
        .selectExpr("set_id", "root AS core")
        .distinct()
    )
    cores = stage(cores.join(copy_counts, "set_id"), "cores")
    non_core = stage(
        _find_non_core_sets(large_groups, cores, _FEW_BLOCKS * block_sets), "loose"
    )
    crowd_links = []
    if not non_core.isEmpty():
        members = non_core.join(
            sets.select("set_id", "n_shingles", "segments"), "set_id"
        ).join(copy_counts, "set_id")
        crowds = Crowds.of(stage(members, "crowds"), shingling.threshold)
        crowd_links = [
            stage(
                crowds.sure_links().union(
                    aggregate_links(crowds.tiles(block_sets), crowds.segments())
                ),
                "crowd-links",
            )
        ]
        cores = stage(cores.join(non_core, "set_id", "left_anti"), "cores")
    # Links within each ``crowd`` and ``core`` are now known. The suffix byte stops crowd and pivot ids from colliding.
    resolved = cores.select("set_id", "core").union(
        non_core.selectExpr("set_id", "concat(crowd, X'00')")
    )
    subgroups = home_groups.join(resolved, "set_id", "left").withColumn(
        "home", struct("home", "core")
    )
    return reduce(
        DataFrame.union,
        [
            compare_sets(
                _build_tiles(_assign_blocks(subgroups, block_sets), n_buckets)
            ),
            _core_links(cores),
            *crowd_links,
        ],
    )


def _find_non_core_sets(
    large_groups: DataFrame, cores: DataFrame, size_threshold: int
) -> DataFrame:
    """Return ``set_id`` and ``crowd`` for non-core sets in groups that have more than ``size_threshold`` of them.

    A group's core members are included too if its non-core sets outnumber them.
    """
    membership = large_groups.select("set_id", "home").join(
        cores.select("set_id", "core"), "set_id", "left"
    )
    sizes = membership.groupBy("home").agg(
        expr("count_if(core IS NULL) AS n_outside"), count("core").alias("n_inside")
    )
    candidates = membership.join(
        stage(sizes.filter(col("n_outside") > size_threshold), "loose-homes"), "home"
    )
    return candidates.filter("core IS NULL OR n_inside < n_outside").selectExpr(
        "set_id", "home AS crowd"
    )


def _core_links(cores: DataFrame) -> DataFrame:
    """Count each ``core`` member's links to the documents of all other members, using the pivot as ``root``."""
    totals = stage(
        cores.groupBy("core").agg(F.sum("n_copies").alias("in_core")), "core-sizes"
    )
    return cores.join(totals, "core").selectExpr(
        "set_id", "in_core - n_copies AS n_links", "core AS root"
    )


def _rarest_segments(sets: DataFrame) -> tuple[DataFrame, int]:
    """Return the shared signatures among each cut's ``slack`` + 1 rarest, and their maximum frequency.

    A signature's ``leader`` is the smallest ``set_id`` that contains it.
    """
    cuts = sets.select("set_id", "n_shingles", inline("cuts"))
    signatures = cuts.withColumn("signature", explode("signatures")).drop("signatures")
    frequencies = signatures.groupBy("signature").agg(
        count("*").alias("n_holders"), F.min("set_id").alias("leader")
    )
    rarity_window = Window.partitionBy("set_id", "slack").orderBy(
        asc_nulls_first("n_holders"), "signature"
    )
    rarest = (
        signatures.join(
            stage(frequencies.filter("n_holders > 1"), "holders"), "signature", "left"
        )
        .withColumn("rank", row_number().over(rarity_window))
        .filter("rank <= slack + 1 AND n_holders > 1")
    )
    max_frequency = coalesce(F.max("n_holders"), lit(0))
    staged, metrics = write_with_metrics(
        partial(stage, purpose="rarest"), rarest.drop("slack"), most=max_frequency
    )
    return staged, metrics["most"]


def _assign_home_groups(rarest: DataFrame) -> DataFrame:
    """Collect each set's ``signatures`` and use their smallest leader as ``home``, a key that groups likely matches.

    ``typicality`` is high when a set has few unique segments and even its rarest shared segments are frequent.
    """
    home_groups = rarest.groupBy("set_id", "n_shingles").agg(
        F.min("leader").alias("home"),
        collect_set("signature").alias("signatures"),
        (avg("n_holders") / F.min("rank")).alias("typicality"),
    )
    return stage(home_groups, "homes")


def _assign_blocks(home_groups: DataFrame, block_sets: int) -> DataFrame:
    """Compute ``n_blocks`` for each ``home`` group and hash each of its sets to a ``block``."""
    load = block_load("n_shingles", block_sets)
    sizes = stage(
        home_groups.groupBy("home").agg(ceil(F.sum(load)).alias("n_blocks")),
        "home-sizes",
    )
    return home_groups.join(sizes, "home").withColumn(
        "block", xxhash64("home", pmod(xxhash64("set_id"), "n_blocks"))
    )


def _build_pivot_tiles(block_assignments: DataFrame) -> DataFrame:
    """Build one tile per block, pairing its sets only with the most representative set of their ``home`` group."""
    group_pivots = block_assignments.groupBy("home").agg(
        F.max(struct("typicality", "set_id", "n_shingles")).alias("pivot")
    )
    tile_pivots = (
        block_assignments.selectExpr("block AS tile", "home")
        .distinct()
        .join(group_pivots, "home")
        .select("tile", "pivot.*")
    )
    return tile_pivots.selectExpr(
        "tile", "0 AS side", "xxhash64(set_id) AS block", "set_id", "n_shingles"
    ).union(
        block_assignments.selectExpr(
            "block AS tile", "1 AS side", "block", "set_id", "n_shingles"
        )
    )


def _build_tiles(block_assignments: DataFrame, n_buckets: int) -> DataFrame:
    """Return ``tile``, ``side``, ``block``, ``set_id`` and ``n_shingles`` for each set in each tile.

    Blocks of the same ``core`` are never paired. A block's sets all belong to one core or to none. The block lists
    collected per signature and per set are split across ``n_buckets`` buckets.
    """
    signatures = block_assignments.select(
        "set_id",
        "n_shingles",
        "block",
        "core",
        explode("signatures").alias("signature"),
    )
    signatures = stage(signatures, "placed")
    buckets = signatures.groupBy(
        "signature",
        col("core").alias("other_core"),
        expr(f"pmod(block, {n_buckets}) AS list_no"),
    )
    inverted_index = buckets.agg(collect_set("block").alias("others"))
    candidate_blocks = (
        signatures.join(stage(inverted_index, "meeting"), "signature")
        .filter("(core = other_core) IS NOT TRUE")
        .groupBy("set_id", "n_shingles", "block", "list_no")
        .agg(explode(array_distinct(flatten(collect_set("others")))).alias("other"))
    )
    return with_tile(candidate_blocks).select(
        "tile", "side", "block", "set_id", "n_shingles"
    )


def _build_fragments(tile_members: DataFrame, sets: DataFrame) -> DataFrame:
    """Return the ``members`` of each side of each ``tile`` with their segments, per ``fragment``.

    Each block is split into fragments once. These are shuffled to its tiles whole, not as one row per set and tile.
    """
    block_segments = (
        tile_members.select("set_id", "block")
        .distinct()
        .join(sets.select("set_id", "segments"), "set_id")
    )
    blocks = (
        block_segments.select(
            "block", "set_id", posexplode("segments").alias("fragment", "segment")
        )
        .groupBy("block", "fragment")
        .agg(collect_list(struct("set_id", "segment")).alias("held"))
    )
    sides = tile_members.groupBy("tile", "side", "block").agg(
        collect_list("set_id").alias("wanted")
    )
    filter_expr = "filter(held, one -> array_contains(wanted, one.set_id))"
    members_expr = f"transform({filter_expr}, one -> struct(side, one.set_id AS set_id, one.segment AS segment)) AS members"
    return sides.join(blocks, "block").selectExpr("tile", "fragment", members_expr)


def _assign_classes(copy_counts: DataFrame, links: DataFrame) -> DataFrame:
    """Compute ``class_id``, ``component_id`` and ``n_links`` for the documents of each ``set_id``."""
    roots = connected_components(links.select("set_id", "root")).toDF("set_id", "root")
    link_counts = links.groupBy("set_id").agg(F.sum("n_links").alias("to_others"))
    sets = copy_counts.join(roots, "set_id", "left").join(link_counts, "set_id", "left")
    sets = stage(
        sets.selectExpr(
            "set_id",
            "first",
            "coalesce(root, set_id) AS class_id",
            "n_copies - 1 + coalesce(to_others, 0) AS n_links",
        ),
        "sets",
    )
    return sets.join(
        stage(
            sets.groupBy("class_id").agg(F.min("first").alias("component_id")), "names"
        ),
        "class_id",
    )
