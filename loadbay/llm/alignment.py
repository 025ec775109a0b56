"""Token alignment between two tokenizers over a corpus, for transferring a model to another vocabulary.

Tokenization is by far the most expensive step, so the corpus is first deduplicated by its full text. Each distinct
text is tokenized and aligned once, then staged. Corpus counts weight it by its number of occurrences, and its
metrics are joined back to the documents at the end. Duplicates are aggregated map-side before the shuffle, so no
text becomes a hot key.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, explode, expr, lit, posexplode, rtrim
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadbay.llm.batches import to_list_array, chunks, map_texts
from loadbay.llm.byte_tokenizers import ByteTokenizer
from loadbay.llm.documents import fingerprint
from loadbay.llm.token_links import BOTH_END, ID_BITS, Aligner, Alignments
from loadbay.workspace import stage

METRICS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")

_CHUNK_BYTES = 8 * 1024 * 1024
_CHUNK_LINKS = 512 * 1024


def align_tokenizers(
    documents: DataFrame, tokenizer_a: ByteTokenizer, tokenizer_b: ByteTokenizer
) -> "Alignment":
    """Encode the full text of each document, prefixed with one space, with both tokenizers and align the tokens.

    A link is an A token and a B token whose byte ranges overlap. Token boundaries shared by both tokenizers split a
    text into groups. A text has no tokens if it is null, empty or invalid UTF-8, or if it does not round-trip byte
    for byte through both tokenizers. Duplicate rows are all counted, null ids are preserved, empty input produces
    empty results, and other columns are ignored.
    """
    aligner = Aligner.of(tokenizer_a, tokenizer_b)
    aligner_bc = documents.sparkSession.sparkContext.broadcast(aligner)
    text_counts = (
        documents.select("text")
        .where("text != '' AND is_valid_utf8(text)")
        .groupBy("text")
        .count()
    )
    prefixed = text_counts.select(
        fingerprint("text").alias("text_id"),
        expr("count AS n_copies"),
        expr("' ' || text AS text"),
    )
    aligned = map_texts(
        prefixed,
        lambda chunk: aligner_bc.value.align(chunk),
        "a_ids binary, b_ids binary, steps binary",
        _CHUNK_BYTES,
    )
    stored = _StoredTexts(stage(aligned, "aligned"), aligner.id_type)
    return Alignment(
        documents.select("doc_id", fingerprint("text").alias("text_id")),
        stored,
        _count_token_pairs(stored),
    )


@dataclass(frozen=True)
class _StoredTexts:
    """Staged rows with the ``text_id``, ``n_copies`` and packed alignment of each distinct text."""

    rows: DataFrame
    id_type: type

    def map(
        self, func: Callable[[pa.RecordBatch, Alignments], Mapping], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each chunk of rows and its unpacked alignments, and return the resulting columns."""
        id_type = self.id_type
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in chunks(batches, "steps", _CHUNK_LINKS):
                yield from pa.table(
                    func(chunk, Alignments.unpack(chunk, id_type)), arrow_schema
                ).to_batches()

        return self.rows.mapInArrow(map_batches, schema)


@dataclass(frozen=True)
class Alignment:
    """An aligned corpus. Results have one row per distinct ``text_id``; ``per_document`` joins them to documents.

    ``pair_counts`` holds every linked ``a_id`` and ``b_id`` pair with its corpus-wide link ``count``. ``is_best``
    flags the highest count for each B id, including ties, and so defines the lookup table for translating ids.
    """

    holders: DataFrame
    texts: _StoredTexts
    pair_counts: DataFrame

    def per_document(self, per_text: DataFrame) -> DataFrame:
        """Join per-text results to each ``doc_id``, filling in 0 or an empty string for texts without tokens."""
        return (
            self.holders.join(per_text, "text_id", "left")
            .drop("text_id")
            .fillna(
                {
                    name: "" if dtype == "string" else 0
                    for name, dtype in per_text.dtypes
                    if name != "text_id"
                }
            )
        )

    def groups(self) -> DataFrame:
        """Return each text's ``groups`` with their A and B ids in order, formatted as ``a1,a2|b1;a3|b2,b3``."""
        formatted = self.texts.map(
            lambda chunk, links: {
                "text_id": chunk["text_id"],
                "groups": links.groups(),
            },
            "text_id binary, groups string",
        )
        return formatted.withColumn("groups", rtrim("groups", lit(";")))

    def translations(self) -> DataFrame:
        """Map each ``b_id`` to every linked ``a_id``, with the pair's fraction of that B id's links as ``weight``.

        The weights for each B id sum to 1. Ids that never occur are omitted.
        """
        totals = self.pair_counts.groupBy("b_id").agg(F.sum("count").alias("total"))
        # Safe to broadcast: at most one row per token in B's vocabulary.
        return self.pair_counts.join(broadcast(totals), "b_id").selectExpr(
            "b_id", "a_id", "count / total AS weight"
        )

    def carry_embeddings(self, embeddings: DataFrame) -> DataFrame:
        """Initialize an ``embedding`` for each ``b_id``, given one ``embedding`` row per ``a_id``.

        Each result is the mean of the linked A ids' vectors, weighted by ``translations``. Missing values are
        ignored per dimension. A B id is omitted if none of its linked A ids has a vector.
        """
        means = (
            embeddings.select("a_id", "embedding")
            .join(self.translations(), "a_id")
            .select("b_id", "weight", posexplode("embedding").alias("place", "entry"))
            .groupBy("b_id", "place")
            .agg(
                expr(
                    "sum(weight * entry) / sum(if(entry IS NULL, NULL, weight)) AS entry"
                )
            )
        )
        return means.groupBy("b_id").agg(
            expr("sort_array(collect_list(struct(place, entry))).entry AS embedding")
        )

    def measures(self, max_broadcast_pairs: int = 1_000_000) -> DataFrame:
        """Compute ``METRICS`` per text: token, group, link and best-link counts, and the sum of its links' counts.

        The ``max_broadcast_pairs`` most frequent pairs (17 bytes each) are broadcast, since they would be hot keys
        in a join. The remaining pairs are joined. This limit does not affect the result.
        """
        top_pairs = self.pair_counts.orderBy(desc("count"), "pair").limit(
            max_broadcast_pairs
        )
        frequent = (
            top_pairs.select("pair", "count", "is_best").toArrow().sort_by("pair")
        )
        frequent_bc = self.holders.sparkSession.sparkContext.broadcast(
            _FrequentPairs.of(frequent)
        )
        metrics_ddl = ", ".join(f"{name} bigint" for name in METRICS)
        partial_metrics = self.texts.map(
            lambda chunk, links: {
                "text_id": chunk["text_id"],
                **frequent_bc.value.measure(links),
            },
            f"text_id binary, {metrics_ddl}, rare_pairs array<bigint>",
        )
        partial_metrics = stage(partial_metrics, "measures")
        if frequent.num_rows < max_broadcast_pairs:
            return partial_metrics.drop("rare_pairs")
        rare = partial_metrics.select(
            "text_id", explode("rare_pairs").alias("pair")
        ).join(self.pair_counts, "pair")
        rare_metrics = rare.selectExpr(
            "text_id", "bigint(is_best) AS n_best", "count AS count_sum"
        )
        combined = partial_metrics.drop("rare_pairs").unionByName(
            rare_metrics, allowMissingColumns=True
        )
        return stage(
            combined.groupBy("text_id").agg(
                *(F.sum(name).alias(name) for name in METRICS)
            ),
            "measures",
        )


@dataclass(frozen=True)
class _FrequentPairs:
    """A sorted lookup table of pair counts, ending in a zero-count sentinel used for all other pairs."""

    pairs: np.ndarray
    counts: np.ndarray
    is_best: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "_FrequentPairs":
        sentinel = (np.iinfo(np.int64).max, 0, False)
        return cls(
            *(
                np.append(column.to_numpy(), value)
                for column, value in zip(table.columns, sentinel)
            )
        )

    def measure(self, links: Alignments) -> dict:
        """Compute partial metrics per text from this lookup table, returning unmatched links as ``rare_pairs``."""
        pairs = links.pairs()
        encoded = pa.array(pairs).dictionary_encode()
        distinct_pairs = encoded.dictionary.to_numpy()
        codes = encoded.indices.to_numpy().astype(np.intp)
        lookup_indices = np.searchsorted(self.pairs, distinct_pairs)
        is_missing = self.pairs[lookup_indices] != distinct_pairs
        lookup_indices[is_missing] = -1
        rare_indices = np.flatnonzero(is_missing[codes])
        return {
            "n_a": np.diff(links.a_offsets),
            "n_b": np.diff(links.b_offsets),
            "n_groups": links.per_text(links.steps == BOTH_END),
            "n_links": np.diff(links.offsets),
            "n_best": links.per_text(self.is_best[lookup_indices][codes]),
            "count_sum": links.per_text(self.counts[lookup_indices][codes]),
            "rare_pairs": to_list_array(
                pairs[rare_indices],
                np.diff(np.searchsorted(rare_indices, links.offsets)),
            ),
        }


def _count_token_pairs(texts: _StoredTexts) -> DataFrame:
    def count_pairs(chunk: pa.RecordBatch, links: Alignments) -> dict:
        weights = np.repeat(chunk["n_copies"].to_numpy(), np.diff(links.offsets))
        weighted = pa.table({"pair": links.pairs(), "count": weights})
        totals = weighted.group_by("pair", use_threads=False).aggregate(
            [("count", "sum")]
        )
        return {"pair": totals["pair"], "count": totals["count_sum"]}

    counts = (
        texts.map(count_pairs, "pair bigint, count bigint")
        .groupBy("pair")
        .agg(F.sum("count").alias("count"))
    )
    id_exprs = (
        f"int(shiftright(pair, {ID_BITS})) AS a_id",
        f"int(pair % {2**ID_BITS}) AS b_id",
    )
    counts = stage(counts.selectExpr("pair", *id_exprs, "count"), "pair-counts")
    max_counts = counts.groupBy("b_id").agg(F.max("count").alias("highest"))
    # Safe to broadcast: at most one row per token in B's vocabulary.
    return counts.join(broadcast(max_counts), "b_id").selectExpr(
        *counts.columns, "count = highest AS is_best"
    )
