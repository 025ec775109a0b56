"""Build a training mix from raw documents, removing toxic text, repeated lines, near duplicates and benchmark leaks.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory with the ``labels`` and ``benchmark``
tables. Every stage except the last preserves its input columns, whatever their names. Empty input gives empty output.
Text is never truncated, and nulls in columns that a stage does not read pass through.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from loadbay.llm.decontamination import drop_leaks
from loadbay.llm.jaccard_join import drop_near_duplicates
from loadbay.llm.line_dedup import drop_repeated_lines
from loadbay.llm.queries import read_training_labels, weighted_mix
from loadbay.llm.tables import read_table
from loadbay.llm.toxicity import drop_toxic, fit_toxicity
from loadbay.sinks.tables import write_parquet
from loadbay.workspace import new_folder_path, stage, staging


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop documents that score 0.5 or more.

    Null and empty texts get the same score, as do duplicate rows. Nothing is dropped if there are no labels.
    """
    return drop_toxic(
        docs, fit_toxicity(docs, read_training_labels(spark, sf_dir, "toxic"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that differ from an earlier line by at most one character, and drop documents left blank.

    ``n_chars`` is recomputed. Texts that were already null or blank are preserved. Rows with the same id and text
    are processed identically and left for the next stage to deduplicate.
    """
    deduped = drop_repeated_lines(docs)
    return (
        deduped.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of five-word shingles, keeping the smallest id in each group.

    Exact duplicate rows are also reduced to one. Rows whose text is null or has no words are always kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all rows, including duplicates, that contain 80% of a benchmark item. Null and empty texts are kept."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by weight, returning one row per draw with its ``epoch`` and ``position`` in the mix.

    Existing columns with those names are overwritten. Texts without words are never sampled, a null source is
    treated as its own source, and duplicate rows are sampled independently.
    """
    return weighted_mix(docs).draw(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared directory.

    Only the final output is retained.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (final_name, final_transform) = STAGES
    with staging(spark):
        for name, transform in filter_stages:
            docs = stage(transform(spark, docs, sf_dir), name)
        return write_parquet(
            final_transform(spark, docs, sf_dir), new_folder_path(spark, final_name)
        )
