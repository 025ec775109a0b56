import random

import pytest

import corpus_pipeline
from loadbay.llm.tables import SCHEMAS
from loadbay.workspace import stage
from tests.llm.corpora import (
    collect_by_id,
    generate_text,
    table,
    with_conflicting_columns,
    insert_toxic_words,
)

NEAR_COPY, COPY, LEAK, FOOTED, EMPTY, NULL, LONG = range(300, 307)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory) -> dict:
    """Return the input and each stage's output for 300 regular documents (every tenth is toxic) plus edge cases."""
    rng = random.Random(0)
    data_dir = tmp_path_factory.mktemp("corpus")
    benchmark_item = generate_text(rng, 20)
    footer = generate_text(rng, 12)
    texts = {
        doc_id: (
            generate_text(rng, 120)
            if doc_id % 10
            else insert_toxic_words(rng, generate_text(rng, 120))
        )
        for doc_id in range(300)
    }
    texts[1] += f"\n{footer}"
    texts |= {
        NEAR_COPY: f"{texts[2]} and a few more words",
        COPY: texts[3],
        LEAK: f"{generate_text(rng, 80)} {benchmark_item} {generate_text(rng, 80)}",
        FOOTED: f"{generate_text(rng, 80)}\n{footer}.",
        EMPTY: "",
        NULL: None,
        LONG: generate_text(rng, 100_000),
        None: generate_text(rng, 50),
    }
    rows = [
        (doc_id, text, None, rng.choice(["a", "b", None]), text and len(text) or None)
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, None, int(doc_id % 10 == 0)) for doc_id in range(250)]
    for name, table_rows in {
        "labels": labels,
        "benchmark": [(1, benchmark_item)],
    }.items():
        table(spark, SCHEMAS[name], table_rows).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    stage_outputs = {
        "input": with_conflicting_columns(
            table(spark, SCHEMAS["documents"], [*rows, rows[4]])
        )
    }
    for name, transform in corpus_pipeline.STAGES:
        stage_outputs[name] = stage(
            transform(spark, list(stage_outputs.values())[-1], str(data_dir)), name
        )
    return stage_outputs


@pytest.mark.parametrize(
    "before, after, dropped",
    [
        ("input", "toxicity", set(range(0, 300, 10))),
        ("toxicity", "line_dedup", {COPY}),
        ("line_dedup", "near_duplicates", {NEAR_COPY}),
        ("near_duplicates", "decontamination", {LEAK}),
    ],
)
def test_each_filter_drops_only_expected_documents(outputs, before, after, dropped):
    assert (
        collect_by_id(outputs[before]).keys() - collect_by_id(outputs[after]).keys()
        == dropped
    )
    assert outputs[after].dtypes == outputs["input"].dtypes


def test_mixing_uses_cleaned_documents(outputs):
    clean_by_id = collect_by_id(outputs["decontamination"])
    assert outputs["decontamination"].count() == len(clean_by_id)
    assert "\n" in clean_by_id[1].text and "\n" not in clean_by_id[FOOTED].text
    assert clean_by_id[FOOTED].n_chars == len(clean_by_id[FOOTED].text)
    mixed_rows = outputs["mixing"].orderBy("position").collect()
    assert [row.position for row in mixed_rows] == list(range(1, len(mixed_rows) + 1))
    assert {row.epoch for row in mixed_rows} == {1, 2}
    assert all(
        row.text and row.text == clean_by_id[row.doc_id].text for row in mixed_rows
    )
