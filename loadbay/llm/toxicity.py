"""Toxicity scoring with a subword model trained on a bounded sample of labelled documents."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, octet_length, xxhash64

from loadbay.llm.batches import map_texts
from loadbay.llm.documents import pack_rows, whole_text
from loadbay.llm.subword_model import SubwordModel
from loadbay.workspace import checkpoint

SAMPLE_ROWS = 6000
SAMPLE_BYTES = 20 * 2**20


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    **hyperparams: float,
) -> SubwordModel:
    """Fit a toxicity model on the full text of documents whose ``doc_id`` has a ``label`` of 0 or 1.

    Each class is capped at half of ``sample_rows`` and half of ``sample_bytes``; any single text larger than that
    byte limit is skipped. Sampling depends on text content, not row order. Other labels and null ids are ignored.
    Texts are deduplicated and treated as toxic if any duplicate is labelled toxic. With no labelled text, every
    score is 0.5. ``hyperparams`` are passed to ``SubwordModel.fit``; use ``cross_validate`` to tune them.
    """
    return SubwordModel.fit(
        *_sample_labelled_texts(documents, labels, sample_rows, sample_bytes),
        **hyperparams,
    )


def cross_validate(
    documents: DataFrame,
    labels: DataFrame,
    param_grid: Sequence[Mapping[str, float]],
    n_folds: int = 3,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> DataFrame:
    """Return ``precision``, ``recall`` and ``f1`` at threshold 0.5 per ``candidate``, an index into ``param_grid``.

    The ``fit_toxicity`` sample is split into stratified folds and each text is scored out of fold, so
    hyperparameters can be tuned from the training labels alone. Each fit runs as a separate Spark task.
    Results are sorted by descending F1, and a metric is null if its denominator is zero.
    """
    if n_folds < 2 or not param_grid:
        raise ValueError("Cross-validation needs two folds and one candidate at least.")
    spark = documents.sparkSession
    n_fits = len(param_grid) * n_folds
    texts, targets = _sample_labelled_texts(
        documents, labels, sample_rows, sample_bytes
    )
    folds = targets.argsort(kind="stable").argsort() % n_folds

    def evaluate_fold(candidate: int, fold: int) -> dict[str, int]:
        is_train = folds != fold
        model = SubwordModel.fit(
            texts.filter(is_train), targets[is_train], **param_grid[candidate]
        )
        flagged = model.probabilities(texts.filter(~is_train)) >= 0.5
        toxic = targets[~is_train] == 1
        return {
            "candidate": candidate,
            "flagged": flagged.sum(),
            "toxic": toxic.sum(),
            "hits": flagged[toxic].sum(),
        }

    def run_fits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [
                    evaluate_fold(*divmod(fit, n_folds))
                    for fit in batch["id"].to_pylist()
                ]
            )

    fits = spark.range(n_fits, numPartitions=n_fits)
    counts = checkpoint(
        fits.mapInArrow(
            run_fits, "candidate bigint, flagged bigint, toxic bigint, hits bigint"
        )
    )
    metrics = counts.groupBy("candidate").agg(
        expr("try_divide(sum(hits), sum(flagged)) AS precision"),
        expr("try_divide(sum(hits), sum(toxic)) AS recall"),
        expr("try_divide(2 * sum(hits), sum(flagged + toxic)) AS f1"),
    )
    return metrics.orderBy(desc("f1"), "candidate")


def score_toxicity(documents: DataFrame, model: SubwordModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the toxicity probability assuming balanced classes, for every row.

    The score depends only on the full text, which is never truncated. Its n-gram average is smoothed with 600 zero
    vectors (about 35 words), so a short text scores closer to the model's bias than the same text repeated.
    Null texts and texts without words are scored by the bias alone.

    Duplicate rows and null ids are scored normally, and other columns are ignored.
    """
    return _with_toxicity_score(documents.select("doc_id", whole_text()), model)


def drop_toxic(
    documents: DataFrame, model: SubwordModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``documents`` that score below ``threshold``, unchanged.

    A model with no learned n-grams has no evidence of toxicity, so it keeps every row.
    """
    if len(model.buckets) == 0:
        return documents
    return (
        _with_toxicity_score(pack_rows(documents, text=whole_text()), model)
        .filter(col("score") < threshold)
        .select("row.*")
    )


def _sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, sample_rows: int, sample_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    texts = documents.select("doc_id", whole_text())
    text_stats = texts.select(
        "doc_id", xxhash64("text").alias("lot"), octet_length("text").alias("n_bytes")
    )
    labelled = text_stats.join(
        labels.select("doc_id", "label").filter("label IN (0, 1)"), "doc_id"
    )
    labelled = checkpoint(
        labelled.groupBy("lot", "n_bytes").agg(
            F.max("label").cast("int").alias("label")
        )
    )

    def sample_class(label: int) -> pa.Table:
        eligible = labelled.filter(
            (col("label") == label) & (col("n_bytes") <= sample_bytes // 2)
        )
        candidates = eligible.orderBy("lot").limit(sample_rows // 2).toArrow()
        return candidates.filter(
            candidates["n_bytes"].to_numpy().cumsum(dtype=np.int64) <= sample_bytes // 2
        )

    sample_keys = documents.sparkSession.createDataFrame(
        pa.concat_tables([sample_class(0), sample_class(1)]).select(["lot", "label"])
    )
    sample = texts.select("text", xxhash64("text").alias("lot")).join(
        broadcast(sample_keys), "lot"
    )
    table = sample.dropDuplicates(["lot"]).toArrow().sort_by("lot")
    return table["text"].combine_chunks(), table["label"].to_numpy()


def _with_toxicity_score(df: DataFrame, model: SubwordModel) -> DataFrame:
    # Round off floating-point noise, which depends on the other texts in the batch.
    return map_texts(
        df, lambda texts: {"score": model.probabilities(texts).round(9)}, "score double"
    )
