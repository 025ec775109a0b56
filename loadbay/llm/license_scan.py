"""Detect licence text in documents by diagonal voting, using only built-in DataFrame functions.

1. Each word n-gram in a document is hashed and joined to an index of n-gram positions in the templates.
2. Each match votes for its diagonal: document position minus template position. All n-grams of an exact copy
   vote for the same diagonal, and each inserted or deleted word shifts the rest to an adjacent one.
3. Each diagonal is merged into the strongest peak within the template's tolerance.
4. Bands with enough votes are verified: the span is reconstructed from the matched n-grams and compared with the
   template by edit distance. This rejects hash collisions and out-of-order words.

Texts are read once and never shuffled, and no group is larger than one document's votes for one template.
"""

import math
import re
import string
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    decode,
    element_at,
    exists,
    explode,
    expr,
    least,
    levenshtein,
    lit,
    lpad,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from loadbay.llm.documents import document_key, pack_rows, whole_text
from loadbay.llm.license_templates import TEMPLATES, Template
from loadbay.operators.sizing import prepare_lookup_table

# A word is a run of ASCII alphanumeric or non-ASCII characters. Separators are listed individually because Java's
# regex engine uses a lookup table for single characters but tests ranges sequentially, which takes four times as long.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
WORD_PATTERN = f"[^{_SEPARATORS}]+"
# Fuzzy matches that start within this many words of each other are treated as the same passage.
_SAME_PASSAGE_WORDS = 8
_SPANS_TYPE = "array<struct<first_word: bigint, n_words: bigint, template: int, label: string, score: double>>"


def scan_licenses(
    documents: DataFrame, templates: Sequence[Template] = TEMPLATES, ngram_size: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, licence ``spans``, their sorted ``labels`` and the best ``score`` per input row.

    Each span has a zero-based ``first_word``, ``n_words``, the ``template`` index, that template's ``label`` and a
    ``score`` of 1 - edits / template length, in words. A word counts as unchanged only if it is part of a matching
    n-gram of ``ngram_size`` words, or of the whole template if that is shorter.
    For zero-tolerance templates, every exact copy is found, including overlapping ones. When several templates
    with a tolerance match the same passage, only the top-scoring ones are kept.

    Words are runs of ASCII alphanumeric or non-ASCII characters, with A-Z lowercased. Texts are never truncated.
    Null, empty and unmatched texts have no spans and a score of 0. Duplicate rows get the same result, null ids
    are passed through, empty input gives empty output, and other columns are ignored.
    """
    matches = _find_spans(documents, templates, ngram_size)
    n_words = regexp_count(whole_text(), lit(WORD_PATTERN)).cast("bigint")
    rows = documents.select(
        document_key().alias("document"), n_words.alias("n_words")
    ).join(matches, "document", "left")
    return rows.withColumn("spans", coalesce("spans", array())).selectExpr(
        "document.doc_id",
        "n_words",
        "spans",
        "sort_array(array_distinct(spans.label)) AS labels",
        "coalesce(array_max(spans.score), 0D) AS score",
    )


def license_passages(
    documents: DataFrame, templates: Sequence[Template] = TEMPLATES, ngram_size: int = 3
) -> DataFrame:
    """Return one row per ``scan_licenses`` span, with its ``doc_id`` and the verbatim ``passage``.

    Passages from duplicate rows are deduplicated, and texts without spans produce no rows. Each text is joined and
    tokenised once, regardless of how many spans it has.
    """
    matches = prepare_lookup_table(_find_spans(documents, templates, ngram_size))
    texts = documents.select(document_key().alias("document"), whole_text()).join(
        matches, "document"
    )
    # Each token is a word plus its trailing separators.
    tokens = regexp_extract_all("text", lit(f"{WORD_PATTERN}[{_SEPARATORS}]*"), 0)

    def add_passage(span: Column) -> Column:
        last_position = (span["first_word"] + span["n_words"]).cast("int")
        prefix = array_join(
            F.slice("pieces", span["first_word"] + 1, span["n_words"] - 1), ""
        )
        return span.withField(
            "passage",
            concat(
                prefix,
                regexp_extract(element_at("pieces", last_position), WORD_PATTERN, 0),
            ),
        )

    tokenised = texts.select(
        "document", "spans", explode(array(tokens)).alias("pieces")
    )
    passages = tokenised.select(
        "document", explode(transform("spans", add_passage)).alias("span")
    )
    return passages.distinct().select("document.doc_id", "span.*")


def drop_licensed(
    documents: DataFrame,
    labels: Collection[str],
    templates: Sequence[Template] = TEMPLATES,
    ngram_size: int = 3,
) -> DataFrame:
    """Drop the rows that ``scan_licenses`` tags with any of ``labels``, leaving the rest unchanged.

    Null and empty texts are kept, as are duplicates of retained rows. Raises ``ValueError`` for a label that no
    template has, since a typo would otherwise let through documents that should be excluded.
    """
    if unknown_labels := set(labels) - {template.label for template in templates}:
        raise ValueError(f"No template has the labels {sorted(unknown_labels)}.")
    matches = _find_spans(documents, templates, ngram_size)
    excluded_keys = prepare_lookup_table(
        matches.filter(
            exists("spans", lambda span: span["label"].isin(*labels))
        ).select("document")
    )
    return (
        pack_rows(documents, document=document_key())
        .join(excluded_keys, "document", "left_anti")
        .select("row.*")
    )


def _find_spans(
    documents: DataFrame, templates: Sequence[Template], ngram_size: int
) -> DataFrame:
    """Return the sorted ``spans`` for each ``document`` with at least one match."""
    lengths = [len(re.findall(WORD_PATTERN, template.text)) for template in templates]
    if ngram_size < 1 or not lengths or 0 in lengths:
        raise ValueError(
            "gram_words must be positive, and there must be templates, each with a word."
        )
    widths = sorted({min(ngram_size, length) for length in lengths})
    catalog = prepare_lookup_table(
        _build_template_catalog(documents.sparkSession, templates, lengths, ngram_size)
    )
    index = _explode_ngrams(
        catalog.select("template", "width", "words"), widths
    ).filter("gram_width = width")
    index = prepare_lookup_table(
        index.selectExpr("hash", "template", "place AS template_place")
    )

    votes = _explode_ngrams(
        documents.select(document_key().alias("document"), _words()), widths
    ).join(index, "hash")
    spans = _keep_best_matches(
        _verify_bands(
            _merge_diagonals(_group_votes_by_diagonal(votes), catalog), catalog
        )
    )
    span = struct("first_word", "n_words", "template", "label", "score")
    return spans.groupBy("document").agg(
        sort_array(collect_list(span)).cast(_SPANS_TYPE).alias("spans")
    )


def _words() -> Column:
    """Tokenise the text into ``words``. The generator expression stops the optimiser from re-splitting on each use."""
    lowercased = translate(whole_text(), string.ascii_uppercase, string.ascii_lowercase)
    return explode(array(regexp_extract_all(lowercased, lit(WORD_PATTERN), 0))).alias(
        "words"
    )


def _build_template_catalog(
    spark: SparkSession,
    templates: Sequence[Template],
    lengths: Sequence[int],
    ngram_size: int,
) -> DataFrame:
    """Build one row per ``template`` with its ``label``, ``words``, ``length``, ``max_edits`` and n-gram ``width``."""
    columns = {
        "label": [template.label for template in templates],
        "text": [template.text for template in templates],
        "max_edits": [
            math.floor(template.tolerance * length)
            for template, length in zip(templates, lengths)
        ],
    }
    arrays = spark.range(0, 1, 1, 1).select(
        *(lit(values).alias(name) for name, values in columns.items())
    )
    rows = arrays.select(
        posexplode(arrays_zip(*columns)).alias("template", "row")
    ).select("template", "row.*")
    return rows.select("template", "label", "max_edits", _words()).withColumns(
        {"length": size("words"), "width": least(size("words"), lit(ngram_size))}
    )


def _explode_ngrams(texts: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Explode ``words`` into one row per position (``place``) and ``gram_width``, with its ``gram`` and ``hash``."""
    names = [f"word_{offset}" for offset in range(max(widths))]
    shifted = (
        F.slice("words", offset + 1, size("words")).alias(name)
        for offset, name in enumerate(names)
    )
    ngrams = texts.select(
        "*", posexplode(arrays_zip(*shifted)).alias("place", "gram")
    ).drop("words")
    word_columns = [f"gram.{name}" for name in names]
    hashes = array(*(xxhash64(lit(width), *word_columns[:width]) for width in widths))
    return ngrams.select(
        "*", posexplode(hashes).alias("nth_width", "hash")
    ).withColumns(
        {
            "gram_width": lit(list(widths))[col("nth_width")],
            "gram": array(*word_columns),
        }
    )


def _group_votes_by_diagonal(votes: DataFrame) -> DataFrame:
    """Collect the matched n-grams (``voters``) per ``diagonal`` as a set, so that duplicate rows count only once."""
    voter = struct("place", F.slice("gram", 1, "gram_width").alias("gram"))
    return votes.groupBy(
        "document", "template", expr("place - template_place AS diagonal")
    ).agg(
        collect_set(voter).alias("voters"),
        F.min("template_place").alias("opens_at"),
        F.max("template_place").alias("closes_at"),
    )


def _merge_diagonals(diagonals: DataFrame, catalog: DataFrame) -> DataFrame:
    """Merge nearby diagonals into bands, each with the template's estimated span from ``first_word`` to ``end``.

    One edit invalidates at most ``width`` n-grams, which gives a lower bound on the votes a match must have.
    """
    # Window frame bounds must be constants, so scale the diagonals by each template's edit tolerance.
    tolerance_window = (
        Window.partitionBy("document", "template")
        .orderBy(expr("diagonal / (max_edits + 0.5D)"))
        .rangeBetween(-1, 1)
    )
    strength = expr("struct(size(voters) AS votes, -diagonal AS earliness)")
    return (
        diagonals.join(catalog, "template")
        .drop("words", "label")
        .repartition("document")
        .withColumn("is_peak", strength == F.max(strength).over(tolerance_window))
        .withColumn(
            "peak", F.max(when(col("is_peak"), strength)).over(tolerance_window)
        )
        .filter("peak IS NOT NULL")
        .groupBy("document", "template", "peak")
        .agg(
            expr("flatten(collect_list(voters)) AS voters"),
            expr(
                "greatest(min_by(diagonal, struct(opens_at, -size(voters), diagonal)), 0) AS first_word"
            ),
            expr(
                "max_by(diagonal + length, struct(closes_at, size(voters), diagonal)) AS end"
            ),
            expr("max(length - width + 1 - width * max_edits) AS needed"),
        )
        .filter("size(voters) >= needed AND end > first_word")
    )


def _verify_bands(bands: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep the bands within ``max_edits`` of their template, add a ``score`` and trim spans to the matched words."""

    def encode_words(words: Column) -> Column:
        """Encode each word as one character for word-level edit distance. Words not in the template share a code."""
        codes = transform(
            words,
            lambda word: lpad(F.hex(array_position("words", word) + 0x10000), 8, "0"),
        )
        return decode(unhex(array_join(codes, "")), "UTF-32")

    words_by_position_expr = """map_from_entries(array_distinct(flatten(transform(
        voters, voter -> transform(voter.gram, (word, offset) -> struct(voter.place + offset, word))))))"""
    span = expr(
        "transform(sequence(first_word, end - 1), place -> coalesce(seen[place], ''))"
    )
    return (
        bands.join(catalog, "template")
        .withColumn("seen", explode(array(expr(words_by_position_expr))))
        .withColumn(
            "edits",
            explode(array(levenshtein(encode_words(span), encode_words(col("words"))))),
        )
        .filter("edits <= max_edits")
        .withColumn(
            "places",
            expr(
                "filter(map_keys(seen), place -> place >= first_word AND place < end)"
            ),
        )
        .selectExpr(
            "document",
            "array_min(places) AS first_word",
            "array_max(places) - array_min(places) + 1 AS n_words",
            "template",
            "label",
            "1 - edits / length AS score",
            "max_edits > 0 AS is_adapted",
        )
    )


def _keep_best_matches(spans: DataFrame) -> DataFrame:
    passage_window = Window.partitionBy("document", "is_adapted").orderBy("first_word")
    best_score = F.max("score").over(
        passage_window.rangeBetween(-_SAME_PASSAGE_WORDS, _SAME_PASSAGE_WORDS)
    )
    return spans.withColumn("best", best_score).filter("score = best")
