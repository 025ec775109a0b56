"""Corpus operators with their production settings. Each query takes ``(spark, data_dir)`` and reads its full table.

Queries that can be expressed in SQL have an equivalent DuckDB statement named ``<QUERY>_SQL``.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    expr,
    get,
    ifnull,
    lit,
    posexplode,
    try_add,
    try_multiply,
    zip_with,
)

from loadbay.llm import (
    decontamination,
    jaccard_join,
    line_dedup,
    lm_scoring,
    mixing,
    neighbours,
    quality,
    toxicity,
)
from loadbay.llm.alignment import align_tokenizers
from loadbay.llm.byte_tokenizers import ByteLevelTokenizer, SentencePieceTokenizer
from loadbay.llm.chat_format import chat_digests, format_chats
from loadbay.llm.chat_parts import text_parts
from loadbay.llm.documents import held_out
from loadbay.llm.lattice import Vocabulary
from loadbay.llm.license_scan import scan_licenses
from loadbay.llm.license_templates import COMMON_NAMES, TEMPLATES
from loadbay.llm.tables import read_table
from loadbay.llm.url_filter import classify_pages
from loadbay.llm.whitening import Moments, fit_whitening, is_finite
from loadbay.workspace import stage

LABEL_FOLDS = 5
VOCABULARY_FILE = "piece_bpe_32k.model"
BYTE_VOCABULARY_FILE = "byte_bpe_50k.json"
# The host, path and verdict of each URL rule.
URL_RULES = """VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
    ('com', '/fr/', 'allow'), ('com', '/de/', 'block')"""
# Scale and offset used to quantize embeddings to fixed point before whitening.
FIXED_POINT_STEPS = 1024
FIXED_POINT_OFFSET = 100_000

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+')"""


def _shingles_sql(words_col: str, width: int) -> str:
    return f"""list_distinct([array_to_string({words_col}[i:i + {width - 1}], ' ')
        FOR i IN range(1, greatest(len({words_col}) - {width - 2}, least(len({words_col}), 1) + 1))])"""


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    if not (directory := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"Pass tokenizer_dir, or set TOKENIZER_DIR, to name the folder that holds {name}."
        )
    return os.path.join(directory, name)


def read_training_labels(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``doc_id`` and the label column ``name`` as ``label``, excluding the held-out fold (one of five)."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(~held_out(LABEL_FOLDS))
        .select("doc_id", col(name).alias("label"))
    )


def weighted_mix(documents: DataFrame) -> mixing.Mix:
    """Mix sources with cyclic weights 3, 1, 2, a budget of 1.5 times the total word count and at most two epochs."""
    return mixing.mix_sources(
        documents,
        mixing.assign_cyclic_weights(documents, (3, 1, 2)),
        budget=1.5,
        max_epochs=2,
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that match an earlier corpus line exactly or to within one character."""
    return line_dedup.dedup_lines(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict from its matching rule, falling back to the aliases that the pages declare."""
    rules_df = spark.sql(URL_RULES).toDF("host", "path", "verdict")
    return classify_pages(read_table(spark, data_dir, "pages"), rules_df)


# Only valid for pages that declare no canonical link and no redirect.
URL_VERDICTS_SQL = f"""
WITH rules(rule_host, rule_path, verdict) AS ({URL_RULES}),
located AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict,
       NULL::VARCHAR AS blocked_alias
FROM located LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""


def text_chat_digests(turns_df: DataFrame) -> DataFrame:
    """Format conversations with plain ``text`` turns and compute digests of the content read back from the output."""
    return chat_digests(
        format_chats(turns_df.withColumn("parts", text_parts(col("text"))))
    )


def lattice_likelihood(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's log probability under a model trained with one of seven folds held out.

    The vocabulary is read from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
    """
    vocabulary = Vocabulary.from_sentencepiece(
        tokenizer_path(VOCABULARY_FILE, tokenizer_dir)
    )
    return lm_scoring.score_documents(
        read_table(spark, data_dir, "documents"), vocabulary, held_out(7, fold=2)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality. Scores of 0.3 or more are predicted positive."""
    documents = read_table(spark, data_dir, "documents")
    return _scores_to_predictions(
        quality.score_quality(
            documents, read_training_labels(spark, data_dir, "quality")
        ),
        0.3,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic. Scores of 0.5 or more are predicted positive."""
    documents = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(
        documents, read_training_labels(spark, data_dir, "toxic")
    )
    return _scores_to_predictions(toxicity.score_toxicity(documents, model), 0.5)


def _scores_to_predictions(scores_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scores_df.select(
        "doc_id",
        held_out(LABEL_FOLDS).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 20 = 0"), k=20
    )


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and link count, linking at Jaccard similarity >= 0.9 on three-word shingles."""
    return jaccard_join.similarity_classes(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


JACCARD_CLASSES_SQL = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, {_shingles_sql("words", 3)} AS shingles
    FROM (SELECT doc_id, {_WORDS_SQL} AS words FROM documents)),
held AS (SELECT doc_id, len(shingles) AS n, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM held a JOIN held b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 90 * (a.n + b.n - count(*))),
reach AS (
    SELECT doc_id, doc_id AS reached FROM sets
    UNION SELECT links.doc_id, reached FROM links JOIN reach ON reach.doc_id = links.other)
SELECT doc_id, len(shingles) AS n_shingles,
       (SELECT min(reached) FROM reach WHERE reach.doc_id = sets.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
FROM sets"""


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (document, test item) pairs where the document contains at least 80% of the item's five-word shingles."""
    return decontamination.find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


_LETTER_WORDS_SQL = (
    r"regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{M}\p{N}]+') AS words"
)

BENCHMARK_LEAKS_SQL = f"""
WITH held AS (
    SELECT doc_id, unnest({_shingles_sql("words", 5)}) AS shingle
    FROM (SELECT doc_id, {_LETTER_WORDS_SQL} FROM documents)),
items AS (
    SELECT item_id, {_shingles_sql("words", 5)} AS shingles
    FROM (SELECT DISTINCT item_id, {_LETTER_WORDS_SQL} FROM benchmark))
SELECT doc_id, item_id, count(*) AS shared_shingles, item_shingles, count(*) / item_shingles AS containment
FROM held JOIN (SELECT item_id, len(shingles) AS item_shingles, unnest(shingles) AS shingle FROM items) USING (shingle)
GROUP BY doc_id, item_id, item_shingles HAVING 5 * count(*) >= 4 * item_shingles"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the mix, along with its source's size and target."""
    return weighted_mix(read_table(spark, data_dir, "documents")).report()


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, returning metrics and a digest of its groups."""
    aligned = align_tokenizers(
        read_table(spark, data_dir, "documents"),
        ByteLevelTokenizer.from_file(
            tokenizer_path(BYTE_VOCABULARY_FILE, tokenizer_dir)
        ),
        SentencePieceTokenizer.from_file(
            tokenizer_path(VOCABULARY_FILE, tokenizer_dir)
        ),
    )
    digests_df = aligned.groups().selectExpr(
        "text_id", "if(groups = '', '', sha2(groups, 256)) AS groups_sha256"
    )
    return aligned.per_document(
        stage(aligned.measures().join(digests_df, "text_id"), "text-measures")
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each finite embedding to fixed point and return its whitened value on each of the top eight components.

    ``deviation`` is the exact squared distance from the mean, multiplied by n squared, or null on 64-bit
    overflow. ``identity_error`` is computed over the whitened values of all rows.
    """
    embeddings = read_table(spark, data_dir, "embeddings").filter(
        is_finite("embedding")
    )
    fixed_point = f"transform(embedding, c -> try_add(floor({FIXED_POINT_STEPS} * double(c)), {FIXED_POINT_OFFSET}))"
    vectors_df = embeddings.select("vec_id", "embedding").selectExpr(
        "vec_id", f"explode(array({fixed_point})) AS x"
    )
    model = fit_whitening(vectors_df, "x", n_components=8, fill=FIXED_POINT_OFFSET)

    n = lit(model.moments.n).cast("bigint")
    sums = lit(model.moments.sums)
    centred = zip_with(
        "x",
        sums,
        lambda x, total: try_multiply(n, ifnull(x, lit(FIXED_POINT_OFFSET))) - total,
    )
    deviation = aggregate(
        centred, expr("0L"), lambda acc, x: try_add(acc, try_multiply(x, x))
    )
    df = stage(
        model.apply(vectors_df, "x").select(
            "vec_id", deviation.alias("deviation"), "whitened"
        ),
        "whitened",
    )
    return df.select(
        "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        expr("place + 1 AS component"),
        n.alias("n"),
        "deviation",
        "whitened",
        get(lit(model.explained), "place").alias("explained"),
        lit(Moments.of(df, "whitened").identity_error).alias("identity_error"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licences. The ``base`` columns cover only the usual names of the four most common."""
    scanned_df = scan_licenses(read_table(spark, data_dir, "documents"))
    common_ids = [TEMPLATES.index(template) for template in COMMON_NAMES]
    return scanned_df.withColumn(
        "base", F.filter("spans", lambda span: span["template"].isin(common_ids))
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )
