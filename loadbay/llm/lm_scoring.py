"""Document likelihood scoring under a subword unigram model, marginalised over all segmentations.

Subword pieces never span whitespace, so a document's lattice is the concatenation of its word lattices, and its log
probability is the sum of theirs. The forward algorithm therefore runs once per distinct word in the corpus.
Frequent words are then looked up map-side, which removes the skewed keys from the join used for the remaining words.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from loadbay.llm.batches import Tokens, to_list_array, chunks, map_texts
from loadbay.llm.documents import whole_text
from loadbay.llm.lattice import Lattices, Vocabulary
from loadbay.workspace import checkpoint, stage, staging

_LATTICE_BYTES = 256 * 1024
_FREQUENT_WORD_BYTES = 32
_SUM_COLUMNS = ("n_known", "base_score", "score")


@dataclass(frozen=True)
class _TrainingStats:
    """Text and word counts for the training set. Each text contributes one end token."""

    n_texts: int
    n_words: int
    n_distinct_words: int

    @property
    def n_tokens(self) -> int:
        return self.n_words + self.n_texts

    def base_score(self, count: np.ndarray | int) -> np.ndarray:
        n_distinct = self.n_distinct_words + (self.n_texts > 0)
        return np.log10((count + 1) / (self.n_tokens + n_distinct + 1))


def score_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    is_held_out: Column,
    adaptation_steps: int = 1,
    prior_count: float = 100_000,
    frequent_words: int = 1_000_000,
) -> DataFrame:
    """Score every row of ``documents`` using models trained on the rows where ``is_held_out`` is false.

    - ``score``: log10 probability of the text and its end token, summed over all segmentations. The vocabulary
      weights act as a prior of ``prior_count`` pieces and are adapted to the training set by ``adaptation_steps``
      iterations of expectation maximisation. With zero iterations they are used as is; the set of pieces is fixed.
    - ``base_score``: baseline log10 probability under a word unigram model with add-one smoothing.
    - ``n_tokens``: word count plus one end token. ``n_known`` of these occur among the ``train_tokens`` training
      tokens.

    Words are split on ASCII whitespace, with A-Z lowercased and no length limit. Null text is treated as empty and
    has only the end token. A null ``is_held_out`` is treated as false. Duplicate rows are counted and returned once
    per occurrence; ``doc_id`` is only passed through, and other columns are ignored. ``frequent_words`` caps the
    number of short words sent to tasks for map-side lookup and does not affect the results.
    """
    texts = documents.select(
        "doc_id", is_held_out.eqNullSafe(True).alias("held_out"), whole_text()
    )
    with staging(documents.sparkSession):
        word_counts = stage(_count_words(texts), "words")
        n_train_words, n_distinct, n_total_words = word_counts.selectExpr(
            "sum(in_training)", "count_if(in_training > 0)", "sum(in_all)"
        ).first()
        stats = _TrainingStats(
            texts.filter("NOT held_out").count(), n_train_words or 0, n_distinct
        )
        model, n_pieces = vocabulary, stats.n_words
        for _ in range(adaptation_steps):
            piece_counts = _expected_piece_counts(word_counts, model)
            model, n_pieces = (
                vocabulary.adapted(piece_counts, prior_count),
                piece_counts.sum(),
            )
        eos_probability = (stats.n_texts + 1) / (n_pieces + stats.n_texts + 2)
        scoring_model = Vocabulary(
            model.edges, model.log_weights + math.log1p(-eos_probability)
        )
        word_scores = stage(
            _score_words(word_counts, scoring_model, stats), "word-scores"
        )
        is_frequent = (
            col("in_all") * float(frequent_words) >= (n_total_words or 0)
        ) & (octet_length("word") <= _FREQUENT_WORD_BYTES)
        sums = checkpoint(
            _sum_per_text(
                texts, word_scores.filter(is_frequent), word_scores.filter(~is_frequent)
            )
        )
    return sums.select(
        "doc_id",
        "held_out",
        (col("n_words") + 1).alias("n_tokens"),
        (col("n_known") + int(stats.n_texts > 0)).cast("bigint").alias("n_known"),
        lit(stats.n_tokens).cast("bigint").alias("train_tokens"),
        (col("base_score") + float(stats.base_score(stats.n_texts))).alias(
            "base_score"
        ),
        (col("score") + math.log10(eos_probability)).alias("score"),
    )


def _count_words(texts: DataFrame) -> DataFrame:
    """Count each ``word`` in the training set (``in_training``) and in the full corpus (``in_all``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text"):
            words = Tokens.words(chunk["text"])
            train_codes = words.codes[~chunk["held_out"].to_numpy(False)[words.owners]]
            counts = [
                np.bincount(codes, minlength=len(words.vocabulary))
                for codes in (train_codes, words.codes)
            ]
            yield pa.record_batch(
                [words.vocabulary, *counts], ["word", "in_training", "in_all"]
            )

    partial_counts = texts.drop("doc_id").mapInArrow(
        count_partition, "word string, in_training bigint, in_all bigint"
    )
    return partial_counts.groupBy("word").agg(
        F.sum("in_training").alias("in_training"), F.sum("in_all").alias("in_all")
    )


def _expected_piece_counts(word_counts: DataFrame, model: Vocabulary) -> np.ndarray:
    """Return the expected count of each piece in the training set, with one value per vocabulary entry."""

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(model.edges))
        for chunk in chunks(batches, "word", _LATTICE_BYTES):
            counts += Lattices(model, chunk["word"]).expected_counts(
                chunk["in_training"].to_numpy()
            )
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "count": counts[counts != 0]}
        )

    partial_counts = word_counts.filter("in_training > 0").mapInArrow(
        run_e_step, "piece bigint, count double"
    )
    # Decimal addition is order-independent, so reruns produce the same model.
    totals = (
        partial_counts.groupBy("piece")
        .agg(expr("double(sum(CAST(count AS decimal(28, 9)))) AS count"))
        .toArrow()
    )
    return np.bincount(
        totals["piece"].to_numpy(), totals["count"].to_numpy(), len(model.edges)
    )


def _score_words(
    word_counts: DataFrame, model: Vocabulary, stats: _TrainingStats
) -> DataFrame:
    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "word", _LATTICE_BYTES):
            counts = chunk["in_training"].to_numpy()
            log10_marginals = Lattices(
                model, chunk["word"]
            ).log_probabilities / math.log(10)
            metrics = [
                (counts > 0).astype(np.float64),
                stats.base_score(counts),
                log10_marginals,
            ]
            yield pa.record_batch(
                [chunk["word"], chunk["in_all"], *metrics],
                ["word", "in_all", *_SUM_COLUMNS],
            )

    return word_counts.mapInArrow(
        score_partition,
        "word string, in_all bigint, n_known double, base_score double, score double",
    )


def _sum_per_text(
    texts: DataFrame, frequent_scores: DataFrame, rare_scores: DataFrame
) -> DataFrame:
    lookup = frequent_scores.select("word", *_SUM_COLUMNS).toArrow().combine_chunks()

    def sum_frequent_scores(chunk: pa.Array) -> dict:
        words = Tokens.words(chunk)
        indices = pc.index_in(words.vocabulary, lookup["word"]).fill_null(-1).to_numpy()
        is_rare = indices[words.codes] < 0
        rare_words = to_list_array(
            words.vocabulary.take(words.codes[is_rare]),
            words.totals(indices < 0).astype(np.int64),
        )
        sums = {
            name: words.totals(np.append(lookup[name].to_numpy(), 0.0)[indices])
            for name in _SUM_COLUMNS
        }
        return {"n_words": words.counts, "others": rare_words, **sums}

    added_schema = "n_words bigint, others array<string>, n_known double, base_score double, score double"
    partial_sums = stage(
        map_texts(texts, sum_frequent_scores, added_schema).withColumn(
            "row_id", monotonically_increasing_id()
        ),
        "partial",
    )
    rare_sums = (
        partial_sums.select("row_id", explode("others").alias("word"))
        .join(rare_scores, "word")
        .groupBy("row_id")
        .agg(struct(*(F.sum(name).alias(name) for name in _SUM_COLUMNS)).alias("rest"))
    )
    totals = (
        expr(f"{name} + coalesce(rest.{name}, 0) AS {name}") for name in _SUM_COLUMNS
    )
    return partial_sums.join(rare_sums, "row_id", "left").select(
        "doc_id", "held_out", "n_words", *totals
    )
