"""Find documents that contain benchmark test items, using only built-in DataFrame functions.

A short item and a long document have near-zero Jaccard similarity even if one contains the other, so fixed-length
signatures would miss the match. Following Zhu et al., "LSH Ensemble" (2016), documents are instead partitioned by
size, and the MinHash search is tuned per partition:

- An item's signature is its k smallest shingle hashes. If a document may lack m of the item's shingles, it must
  contain at least k - m of those min-hashes.
- Longer documents are more likely to match a min-hash by chance and cost more to verify. Larger partitions
  therefore require more matching min-hashes, and extend the signature by the same amount.
- A document's signature is also its smallest hashes, up to the largest min-hash used in its partition.

There are no false negatives at or above the threshold. Candidates are verified against the actual shingle words.
"""

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    concat,
    conv,
    count,
    count_distinct,
    element_at,
    explode,
    expr,
    greatest,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    row_number,
    size,
    when,
    xxhash64,
)

from loadbay.llm.documents import fingerprint, pack_rows, whole_text
from loadbay.operators.sizing import prepare_lookup_table
from loadbay.workspace import checkpoint, stage, staging

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Scripts written without spaces between words: Thai, Lao, Myanmar, Khmer, kana and Han ideographs.
UNSPACED_SCRIPT_PATTERN = r"[\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{20000}-\x{3FFFF}]"
# Each document belongs to the first partition p for which it has fewer than 4^p shingles.
_PARTITIONS = range(1, 17)


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Find document-item pairs where the document contains at least ``threshold`` of the item's distinct shingles.

    ``benchmark`` has ``item_id`` and ``text``. The result has ``doc_id``, ``item_id``, ``shared_shingles``,
    ``item_shingles`` and their ratio, ``containment``. Words are lowercased runs of letters and digits, so matching
    ignores punctuation and line breaks. In scripts without spaces, each character is a word. Texts are never
    truncated. An item with fewer than ``shingle_words`` words is a single shingle and matches wherever those words
    appear consecutively. Texts that are null or have no words match nothing. Null ids are preserved, duplicate rows
    produce one pair, and other columns are ignored.
    """
    leaks = _find_leaks_by_text(documents, benchmark, shingle_words, threshold)
    doc_text_ids = documents.select("doc_id", _text_id().alias("text_id")).distinct()
    containment = col("shared_shingles") / col("item_shingles")
    return doc_text_ids.join(leaks, "text_id").select(
        "doc_id",
        "item_id",
        "shared_shingles",
        "item_shingles",
        containment.alias("containment"),
    )


def drop_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Drop documents that contain a benchmark item, as defined by ``find_leaks``, leaving other rows unchanged."""
    leaked_ids = (
        _find_leaks_by_text(documents, benchmark, shingle_words, threshold)
        .select("text_id")
        .distinct()
    )
    return (
        pack_rows(documents, text_id=_text_id())
        .join(prepare_lookup_table(leaked_ids), "text_id", "left_anti")
        .select("row.*")
    )


def _text_id() -> Column:
    return fingerprint(whole_text())


def _find_leaks_by_text(
    documents: DataFrame, benchmark: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Find leaks per distinct ``text_id``, so that duplicate texts are verified only once."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1."
        )
    ratio = Fraction(threshold).limit_denominator()
    min_overlap = expr(
        f"(item_shingles * {ratio.numerator} + {ratio.denominator - 1}) DIV {ratio.denominator}"
    )
    texts = documents.select(_text_id().alias("text_id"), whole_text())
    item_texts = benchmark.select("item_id", _text_id().alias("item"), whole_text())
    with staging(documents.sparkSession):
        items = (
            _explode_shingles(
                item_texts.select("item", "text").distinct(), shingle_words
            )
            .select("item", "shingle")
            .distinct()
        )
        items = items.withColumn(
            "item_shingles", count("*").over(Window.partitionBy("item"))
        )
        items = stage(items.withColumn("needed", min_overlap), "item-shingles")
        widths = items.selectExpr(
            "size(array_compact(array(shingle.*))) AS width"
        ).distinct()
        short_widths = sorted(
            row.width for row in widths.filter(col("width") < shingle_words).collect()
        )
        candidates = stage(
            _find_candidates(
                _explode_shingles(texts, shingle_words, short_widths), items
            ),
            "candidates",
        )

        candidate_texts = texts.join(
            prepare_lookup_table(candidates.select("text_id").distinct()),
            "text_id",
            "left_semi",
        )
        text_shingles = _explode_shingles(
            stage(candidate_texts.dropDuplicates(["text_id"]), "suspects"),
            shingle_words,
            short_widths,
        )
        shared = candidates.join(items, "item").join(
            text_shingles, ["text_id", "shingle"], "left_semi"
        )
        counts = shared.groupBy("text_id", "item", "item_shingles", "needed").agg(
            count("*").alias("shared_shingles")
        )
        return checkpoint(
            counts.filter("shared_shingles >= needed").join(
                item_texts.drop("text").distinct(), "item"
            )
        )


def _explode_shingles(
    texts: DataFrame, shingle_words: int, short_widths: Sequence[int] = ()
) -> DataFrame:
    """Explode ``text`` into one row per ``shingle`` (a struct of words), with a ``partition`` based on shingle count.

    Shingles of each of the ``short_widths`` are also emitted. Like a short text's shingle, they are padded with nulls.
    """
    # Most texts contain nothing above U+0DFF, so a cheap check lets them skip the replacement.
    spaced = when(
        col("text").rlike(r"[^\x00-\x{DFF}]"),
        regexp_replace("text", UNSPACED_SCRIPT_PATTERN, " $0 "),
    )
    words = regexp_extract_all(
        lower(spaced.otherwise(col("text"))), lit(_WORD_PATTERN), 0
    )
    # Emit the words through a generator, or the optimizer would split the text again at every reference.
    tokenized = texts.withColumn("words", explode(array(words)))
    tokenized = tokenized.withColumn(
        "size", greatest(size("words") - (shingle_words - 1), lit(1))
    )
    tokenized = tokenized.withColumn(
        "partition", length(conv(col("size").cast("string"), 10, 4))
    )

    def build_shingles(width: int) -> Column:
        n_shingles = greatest(size("words") - (width - 1), lit(1))
        shifted = (
            F.slice("words", start + 1, n_shingles * int(start < width))
            for start in range(shingle_words)
        )
        return arrays_zip(
            *(column.alias(f"word_{start}") for start, column in enumerate(shifted))
        )

    shingles = reduce(
        concat, map(build_shingles, short_widths), build_shingles(shingle_words)
    )
    return tokenized.withColumn("shingle", explode(shingles)).drop(
        "text", "words", "size"
    )


def _required_minhash_matches() -> Column:
    """Return the number of min-hashes that must match between an item and a document in this ``partition``."""
    return expr("least(partition, (needed + 7) DIV 8)")


def _in_signature() -> Column:
    """Check that ``rank`` is in the item's signature for ``partition``, whose documents must be large enough to match."""
    signature_length = (
        col("item_shingles") - col("needed") + _required_minhash_matches()
    )
    return (col("rank") <= signature_length) & (col("needed") < F.pow(4, "partition"))


def _find_candidates(shingles: DataFrame, items: DataFrame) -> DataFrame:
    """Return the ``text_id`` and ``item`` pairs with enough matching min-hashes for the text's partition."""
    ranked = items.select(
        "item", "item_shingles", "needed", xxhash64("shingle").alias("hash")
    )
    ranked = ranked.withColumn(
        "rank", row_number().over(Window.partitionBy("item").orderBy("hash"))
    )
    minhashes = checkpoint(
        ranked.withColumn("partition", explode(lit(list(_PARTITIONS)))).filter(
            _in_signature()
        )
    )
    max_hashes = dict(minhashes.groupBy("partition").agg(F.max("hash")).collect())
    upper_bounds = array(
        *(lit(max_hashes.get(partition)).cast("bigint") for partition in _PARTITIONS)
    )
    index = prepare_lookup_table(
        minhashes.filter(col("partition") == _PARTITIONS[-1]).drop("partition")
    )

    signatures = shingles.select(
        "text_id", "partition", xxhash64("shingle").alias("hash")
    )
    return (
        signatures.filter(col("hash") <= element_at(upper_bounds, col("partition")))
        .join(index, "hash")
        .filter(_in_signature())
        .groupBy("text_id", "item", _required_minhash_matches().alias("agreements"))
        .agg(count_distinct("rank").alias("agreeing"))
        .filter("agreeing >= agreements")
        .select("text_id", "item")
    )
