"""Tests for the built-in queries on stored and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pytest

import corpus_pipeline
from loadbay.llm import queries
from loadbay.llm.tables import SCHEMAS, read_table
from loadbay.llm.url_filter import classify_pages
from tests.comparison import assert_same_table
from tests.llm.corpora import table

QUERIES = (
    queries.deduplicated_lines,
    queries.url_verdicts,
    queries.lattice_likelihood,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.nearest_embeddings,
    queries.jaccard_classes,
    queries.benchmark_leaks,
    queries.source_mix,
    queries.tokenizer_alignment,
    queries.whitened_embeddings,
    queries.license_labels,
    corpus_pipeline.run,
)


@pytest.mark.parametrize("name", ["url_verdicts", "jaccard_classes", "benchmark_leaks"])
def test_query_matches_reference_sql(spark, data_root, name):
    query = getattr(queries, name)
    reference_sql = getattr(queries, f"{name.upper()}_SQL")
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_root}/sf0.01/{name}.parquet").create_view(
                name
            )
        assert_same_table(
            query(spark, f"{data_root}/sf0.01").toArrow(),
            connection.sql(reference_sql).to_arrow_table(),
        )


@pytest.mark.parametrize(
    "query, label",
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_classifiers_are_accurate_on_held_out_documents(spark, data_root, query, label):
    data_dir = f"{data_root}/sf0.1"
    result = (
        query(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .toArrow()
    )
    y_true = result[label].to_numpy()
    y_pred = result["predicted"].to_numpy()
    assert (
        min(np.mean(y_pred[y_true == class_id] == class_id) for class_id in (0, 1))
        >= 0.8
    )
    assert np.mean(y_pred == y_true) >= 0.95


def test_empty_tables_give_empty_results(spark, tmp_path):
    for name, schema in SCHEMAS.items():
        table(spark, schema, []).write.parquet(f"{tmp_path}/{name}.parquet")
    with ThreadPoolExecutor(4) as pool:
        assert list(
            pool.map(lambda query: query(spark, str(tmp_path)).collect(), QUERIES)
        ) == [[]] * len(QUERIES)
    rules_df = table(spark, "host string, path string, verdict string", [])
    assert (
        classify_pages(read_table(spark, str(tmp_path), "pages"), rules_df).collect()
        == []
    )
