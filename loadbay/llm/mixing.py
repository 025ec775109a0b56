"""Mixing sources to target weights by weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is its source's
cumulative word count divided by the source's weight. The queues are merged in finish-time order, and the stream
is truncated at the budget. Every prefix of the stream follows the target weights, and an exhausted source's share
is redistributed to the others.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    spark_partition_id,
    struct,
    xxhash64,
)

from loadbay.llm.documents import WORD_PATTERN, document_key, pack_rows
from loadbay.operators.sizing import prepare_lookup_table
from loadbay.operators.sliced_window import SlicedWindow
from loadbay.workspace import checkpoint


@dataclass(frozen=True)
class Mix:
    """A weighted mix of sources.

    ``stream`` has one row per sample: 1-based ``position``, ``doc_id``, ``source``, ``epoch``, ``size`` and ``finish``.
    """

    sized: DataFrame
    targets: DataFrame
    stream: DataFrame

    def report(self) -> DataFrame:
        """Return sampling statistics for each document.

        The columns are ``doc_id``, ``size``, ``source_size``, the source's ``target``, ``taken`` (words sampled)
        and ``source``.
        """
        sampled_words = self.stream.groupBy("row_id").agg(F.sum("size").alias("taken"))
        rows = (
            self.sized.join(self.targets, "queue")
            .join(sampled_words, "row_id", "left")
            .fillna(0, ["taken"])
        )
        return rows.select(
            "document.doc_id", "size", "source_size", "target", "taken", "queue.source"
        )

    def draw(self, documents: DataFrame) -> DataFrame:
        """Return one row of the original ``documents`` per sample, with ``epoch`` and ``position`` set."""
        rows = pack_rows(
            documents, document=document_key(), queue=_source_join_key()
        ).dropDuplicates(["document", "queue"])
        row = (
            col("row")
            .withField("epoch", col("epoch"))
            .withField("position", col("position"))
        )
        return (
            rows.join(self.stream, ["document", "queue"])
            .select(row.alias("row"))
            .select("row.*")
        )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> Mix:
    """Sample up to ``budget`` times the word count of ``documents``, allocated by the ``weight`` of each ``source``.

    Documents are sampled whole, at most ``max_epochs`` times. A source's target is capped at ``max_epochs`` times
    its size, and the excess is redistributed by weight. Each queue ends at the document boundary nearest its target,
    and truncating at the budget can only remove a document that ends past that target. Every source is therefore
    within one of its own documents of its target, regardless of document lengths in other sources. The result is
    deterministic for a given seed and independent of partitioning.

    Size is the number of words in the full text, split on ASCII whitespace. Null text has size zero, and documents
    without words are never sampled. Null is a valid source. Sources without a positive weight are not sampled, and
    a source with multiple weights uses the largest. Duplicate rows and rows with null ids are treated as ordinary
    documents. Ties in finish time are broken by source. Other columns are ignored.
    """
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "budget must not be negative, and max_epochs must be positive."
        )
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast(
        "bigint"
    )
    doc_sizes = documents.select(
        document_key().alias("document"),
        _source_join_key().alias("queue"),
        word_count.alias("size"),
    )
    doc_sizes = checkpoint(
        doc_sizes.withColumn("row_id", monotonically_increasing_id())
    )

    valid_weights = weights.filter("weight > 0 AND weight < double('inf')")
    sources = doc_sizes.groupBy("queue").agg(F.sum("size").alias("source_size"))
    sources = sources.join(
        valid_weights.groupBy(_source_join_key().alias("queue")).agg(
            F.max("weight").cast("double").alias("weight")
        ),
        "queue",
        "left",
    )
    sources = checkpoint(
        sources.withColumn(
            "supply", expr(f"nvl2(weight, {max_epochs} * source_size, 0)")
        )
    )
    budget_words = budget * (sources.select(F.sum("source_size")).first()[0] or 0)
    target = least(
        col("supply").cast("double"),
        col("weight") * _water_filling_level(sources, budget_words),
    )
    sources = (
        SlicedWindow.over(sources, [], ["queue"])
        .sum_before("earlier_supply", "supply")
        .rows
    )
    targets = prepare_lookup_table(sources.withColumn("target", target))

    candidates = doc_sizes.join(targets, "queue").filter("size > 0 AND supply > 0")
    candidates = candidates.withColumn(
        "epoch", explode(lit(list(range(1, max_epochs + 1))))
    )
    candidates = candidates.withColumn("lot", xxhash64("document", "epoch", lit(seed)))
    queued = _add_global_positions(
        candidates, ["queue", "epoch", "lot", "document", "row_id"]
    )
    source_running_total = col("words_so_far") - col("earlier_supply")
    queued = queued.filter(source_running_total - col("size") / 2 <= col("target"))
    scheduled = queued.select(
        "row_id",
        "document",
        "queue",
        "epoch",
        "size",
        (source_running_total / col("weight")).alias("finish"),
    )
    stream = _add_global_positions(scheduled, ["finish", "queue"]).filter(
        col("words_so_far") <= budget_words
    )
    return Mix(
        doc_sizes,
        targets,
        stream.withColumns(
            {"doc_id": col("document.doc_id"), "source": col("queue.source")}
        ),
    )


def assign_cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign weights from ``pattern`` round-robin to the sources, sorted by code point with null last."""
    sources = checkpoint(
        documents.select("source", col("source").isNull().alias("unnamed")).distinct()
    )
    numbered = (
        SlicedWindow.over(sources, [], ["unnamed", "source"]).row_number("number").rows
    )
    pattern_index = ((col("number") - 1) % len(pattern)).cast("int")
    return numbered.select(
        "source",
        lit([float(weight) for weight in pattern])[pattern_index].alias("weight"),
    )


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return struct("source")


def _water_filling_level(sources: DataFrame, budget_words: float) -> float:
    """Return the words per unit of weight that fill the budget, with each source capped at its ``supply``.

    Sources are exhausted in order of supply per unit of weight. For each source, assume all earlier ones are
    exhausted and the rest share the remaining budget. This gives a lower bound on the true level, which is exact
    for the first source that is not exhausted.
    """
    weighted = sources.filter("weight IS NOT NULL").withColumn(
        "dry_at", expr("supply / weight")
    )
    total_weight = weighted.select(F.sum("weight")).first()[0]
    window = SlicedWindow.over(weighted, [], ["dry_at", "queue"])
    prefix_sums = (
        window.sum_before("dry_supply", "supply")
        .sum_before("dry_weight", "weight")
        .rows
    )
    level = (budget_words - col("dry_supply")) / greatest(
        lit(total_weight) - col("dry_weight"), "weight"
    )
    return prefix_sums.select(F.max(level)).first()[0] or 0.0


def _add_global_positions(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a global row number (``position``) and running total (``words_so_far``) without a single-partition sort.

    Rows are range-partitioned and checkpointed, so partition assignments are stable across later tasks and retries.
    Only the partition totals are brought together, one row per shuffle partition.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*order_by).withColumn("range", spark_partition_id())
    )
    offset_window = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = partitioned.groupBy("range").agg(
        F.sum(count("*")).over(offset_window).alias("position"),
        F.sum(F.sum("size")).over(offset_window).alias("words_so_far"),
    )
    partition_window = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(broadcast(offsets.fillna(0)), "range").withColumns(
        {
            "position": col("position") + count("*").over(partition_window),
            "words_so_far": col("words_so_far") + F.sum("size").over(partition_window),
        }
    )
