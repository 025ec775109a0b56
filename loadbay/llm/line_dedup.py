"""Corpus-wide removal of exact and near-duplicate lines.

Implements a deletion-neighbourhood join (Bocek et al., "Fast Similarity Search in Large Dictionaries", 2007) using
only DataFrame functions. A deletion variant of a line has ``max_edits`` gaps, each deleting zero or one character.
Its hash key encodes the gap positions, so two lines share a key if and only if they are within the edit distance
threshold. Each line is therefore compared only with the first occurrence of each of its keys.

A line has more variants than characters, so three pruning steps run first. None of them loses a match:

1. Deduplicate identical lines.
2. Skip lines with no shared segment. Lines within k edits share one of k + 1 segments, at nearly the same offset.
3. Delete a whole block at the last gap first. Expand it to single-character deletions only if the rest of the
   line matches another line.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    first,
    get,
    least,
    left,
    levenshtein,
    lit,
    log2,
    posexplode,
    reverse,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from loadbay.llm.documents import WHITE_SPACE, document_key, fingerprint, pack_rows
from loadbay.operators.sizing import prepare_lookup_table
from loadbay.workspace import stage, staging


def dedup_lines(documents: DataFrame, max_edits: int = 1) -> DataFrame:
    """Return every row of ``documents`` with duplicate lines removed and ``n_lines`` and ``n_removed`` added.

    A line is removed if any earlier line, ordered by ``doc_id`` and then position, is identical or within
    ``max_edits`` insertions, deletions and substitutions. The threshold is independent of length, so "page 2" is
    a duplicate of "page 1". Each additional edit multiplies the number of variants by the line length.

    Lines are split on line feeds, trimmed and compared in full, regardless of length. Blank lines are kept, and
    null text stays null and has zero lines. Null ids sort first. Rows with the same id and text are treated as one
    document and get the same result; different texts with the same id are ordered by hash. Other columns pass
    through, except that existing ``n_lines`` and ``n_removed`` columns are overwritten.
    """
    row = (
        col("row")
        .withField("n_lines", col("n_lines"))
        .withField("n_removed", col("n_removed"))
    )
    return (
        _remove_duplicate_lines(documents, max_edits)
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_repeated_lines(documents: DataFrame, max_edits: int = 1) -> DataFrame:
    """Deduplicate as in ``dedup_lines``, but add no columns and drop documents that become blank."""
    has_text = btrim("row.text", lit(WHITE_SPACE)) != ""
    return (
        _remove_duplicate_lines(documents, max_edits)
        .filter((col("n_removed") == 0) | has_text)
        .select("row.*")
    )


def _remove_duplicate_lines(documents: DataFrame, max_edits: int) -> DataFrame:
    """Return each document as a ``row`` struct with deduplicated text, plus ``n_lines`` and ``n_removed``."""
    if max_edits < 0:
        raise ValueError("max_edits must not be negative.")
    document_lines = documents.select(
        document_key().alias("document"), split("text", "\n").alias("lines")
    )
    with staging(documents.sparkSession):
        duplicates = _find_duplicate_lines(document_lines, max_edits)
        removals = prepare_lookup_table(
            duplicates.groupBy("place.document").agg(
                collect_set("place.line_no").alias("removed")
            )
        )
    rows = pack_rows(documents, document=document_key()).join(
        removals, "document", "left"
    )
    retained_line_nos = array_except(sequence(lit(0), size("lines") - 1), "removed")
    deduped_text = array_join(
        transform(retained_line_nos, lambda line_no: get("lines", line_no)), "\n"
    )
    # Produce the lines with a generator; otherwise a downstream filter on the text would re-split it once per line.
    return rows.withColumn("lines", explode(array(split("row.text", "\n")))).select(
        col("row").withField("text", coalesce(deduped_text, "row.text")).alias("row"),
        expr("bigint(coalesce(array_size(lines), 0)) AS n_lines"),
        expr("bigint(coalesce(array_size(removed), 0)) AS n_removed"),
    )


def _find_duplicate_lines(documents: DataFrame, max_edits: int) -> DataFrame:
    """Return the position (``place``) of every exact or near-duplicate line."""
    lines = _add_line_positions(
        documents.select("document", posexplode("lines").alias("line_no", "line"))
    )
    segment_keys = when(lit(max_edits > 0), array(*_segment_probe_keys(max_edits)))
    hashed_lines = stage(
        lines.filter("line != ''").select(
            "place", fingerprint("line").alias("id"), segment_keys.alias("pieces")
        ),
        "lines",
    )
    distinct_lines = stage(
        hashed_lines.groupBy("id").agg(
            F.min("place").alias("first"),
            first("pieces").alias("pieces"),
            count("*").alias("n"),
        ),
        "distinct-lines",
    )
    exact_duplicates = hashed_lines.join(
        distinct_lines.filter("n > 1").select("id", "first"), "id"
    ).filter("place != first")

    candidates = _filter_shared_keys(
        distinct_lines.selectExpr("first AS place", "explode(pieces) AS key")
    )
    candidate_lookup = prepare_lookup_table(
        candidates.groupBy("place.document").agg(
            collect_set("place.line_no").alias("wanted")
        )
    )
    candidate_lines = documents.join(candidate_lookup, "document").selectExpr(
        "document",
        "inline(transform(wanted, n -> struct(n AS line_no, lines[n] AS line)))",
    )
    near_duplicates = _find_near_duplicates(
        stage(
            _add_line_positions(candidate_lines).drop("length").distinct(),
            "suspect-lines",
        ),
        max_edits,
    )
    return exact_duplicates.select("place").union(near_duplicates)


def _add_line_positions(lines: DataFrame) -> DataFrame:
    trimmed = btrim("line", lit(WHITE_SPACE))
    with_positions = lines.select(
        struct("document", "line_no").alias("place"), trimmed.alias("line")
    )
    return with_positions.withColumn("length", F.length("line").cast("bigint"))


def _segment_probe_keys(max_edits: int) -> Iterator[Column]:
    """Yield a key for each substring that could match a segment of a line up to ``max_edits`` characters shorter.

    The shift ranges follow Li et al., "Pass-Join: A Partition-based Method for Similarity Joins" (2011).
    """
    for length_diff in range(max_edits + 1):
        length = f"(length - {length_diff})"
        for segment in range(max_edits + 1):
            start, end = (
                f"({length} * {bound} DIV {max_edits + 1})"
                for bound in (segment, segment + 1)
            )
            n_remaining = max_edits - segment
            for shift in range(
                max(-segment, length_diff - n_remaining),
                min(segment, length_diff + n_remaining) + 1,
            ):
                yield expr(
                    f"xxhash64({length}, {segment}, substring(line, {start} + {shift + 1}, {end} - {start}))"
                )


def _find_first_occurrences(keyed_rows: DataFrame) -> DataFrame:
    """Return the ``earliest`` position of each ``key`` that occurs at multiple positions."""
    occurrences = keyed_rows.groupBy("key").agg(
        F.min("place").alias("earliest"), F.max("place").alias("latest")
    )
    return stage(
        occurrences.filter("earliest != latest").drop("latest"), "first-holders"
    )


def _filter_shared_keys(keyed_rows: DataFrame) -> DataFrame:
    """Keep rows whose ``key`` occurs more than once. The counts are staged so the join can split skewed keys."""
    shared_keys = stage(
        keyed_rows.groupBy("key").count().filter("count > 1").select("key"),
        "shared-keys",
    )
    return keyed_rows.join(shared_keys, "key", "left_semi")


def _find_near_duplicates(lines: DataFrame, max_edits: int) -> DataFrame:
    """Given distinct lines, return the ``place`` of each one within ``max_edits`` of an earlier line."""
    variants = stage(_generate_deletion_variants(lines, max_edits), "variants")
    pairs = (
        variants.join(_find_first_occurrences(variants), "key")
        .filter("place != earliest")
        .select("place", "earliest")
    )
    text_pairs = (
        pairs.distinct()
        .join(lines, "place")
        .join(lines.toDF("earliest", "other"), "earliest")
    )
    verified = stage(
        text_pairs.select(
            "place", _within_edit_distance("line", "other", max_edits).alias("near")
        ),
        "verified",
    )
    return verified.filter("near").select("place").distinct()


def _generate_deletion_variants(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the ``place`` and ``key`` of each deletion variant. ``rest`` tracks the suffix after the latest gap."""
    variants = lines.selectExpr("place", "0L AS key", "line AS rest")
    for _ in range(max_edits - 1):
        variants = (
            _with_deletion(variants)
            .withColumn("gap", expr("explode(sequence(0, kept))"))
            .selectExpr(
                "place",
                "xxhash64(key, left(rest, gap)) AS key",
                "substring(rest, gap + deleted + 1) AS rest",
            )
        )
    # Block width scales with the square root of the length, keeping hashing well below quadratic on very long lines.
    blocks = (
        _with_deletion(variants)
        .withColumn("width", expr("int(2 * sqrt(kept)) + 1"))
        .withColumn("start", expr("explode(sequence(0, kept, width))"))
        .selectExpr(
            "place",
            "deleted",
            "xxhash64(key, kept, left(rest, start), substring(rest, start + width + deleted)) AS key",
            "substring(rest, start + 1, width + deleted - 1) AS block",
        )
    )
    return (
        _filter_shared_keys(blocks)
        .withColumn("gap", expr("explode(sequence(0, length(block) - deleted))"))
        .selectExpr(
            "place",
            "xxhash64(key, left(block, gap), substring(block, gap + deleted + 1)) AS key",
        )
    )


def _with_deletion(variants: DataFrame) -> DataFrame:
    """Expand each variant for 0 or 1 characters ``deleted`` at the next gap, with the number ``kept`` in ``rest``."""
    expanded = variants.withColumn("deleted", explode(lit([0, 1])))
    return expanded.withColumn("kept", F.length("rest") - col("deleted")).filter(
        "kept >= 0"
    )


def _within_edit_distance(left_col: str, right_col: str, max_edits: int) -> Column:
    """Check the edit distance after stripping the common prefix and suffix, as Spark's Levenshtein is quadratic."""

    def strip_prefix_and_reverse(pair: Column) -> Column:
        min_length = least(F.length(pair[0]), F.length(pair[1]))
        steps = transform(
            sequence(log2(min_length + 1).cast("int"), lit(0)),
            lambda n: F.pow(2, n).cast("int"),
        )

        def extend_prefix(length: Column, step: Column) -> Column:
            return when(
                left(pair[0], length + step) == left(pair[1], length + step),
                length + step,
            ).otherwise(length)

        def reverse_suffixes(prefix_length: Column) -> Column:
            return transform(
                pair, lambda text: reverse(substr(text, prefix_length + 1))
            )

        return aggregate(steps, lit(0), extend_prefix, reverse_suffixes)

    return aggregate(
        lit(["start", "end"]),
        array(left_col, right_col),
        lambda pair, _: strip_prefix_and_reverse(pair),
        lambda pair: levenshtein(pair[0], pair[1], max_edits) >= 0,
    )
