import heapq
import random

import pytest
from pyspark.sql.functions import lit, xxhash64

from loadbay.llm.documents import document_key
from loadbay.llm.mixing import mix_sources, assign_cyclic_weights
from tests.helpers import values
from tests.llm.corpora import INTERNAL_COLUMN_NAMES, table, with_conflicting_columns

WEIGHTS = {"a": 3.0, "b": 1.0, "scarce": 4.0, None: 2.0}


def _make_documents_df(spark, rows):
    return with_conflicting_columns(
        table(spark, "doc_id bigint, source string, text string", rows),
        [*INTERNAL_COLUMN_NAMES, "epoch"],
    )


def _make_weights_df(spark, rows):
    return table(spark, "source string, weight double", rows)


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = random.Random(0)
    return [
        (doc_id, source, "w " * rng.randint(1, 30))
        for doc_id, source in enumerate(rng.choices(list(WEIGHTS), [9, 9, 1, 6], k=600))
    ]


def _build_reference_schedule(queues: dict, targets: dict, budget: int) -> list[tuple]:
    """Schedule documents by earliest virtual finish time (weighted fair queuing) until the budget is exhausted."""

    def iter_finish_times(source):
        cumulative_size = 0
        for doc_id, size in queues[source]:
            if abs(cumulative_size + size - targets[source]) > abs(
                cumulative_size - targets[source]
            ):
                return
            cumulative_size += size
            yield cumulative_size / WEIGHTS[source], source or "", doc_id, size

    stream = []
    for finish_time, _, doc_id, size in heapq.merge(*map(iter_finish_times, queues)):
        if (budget := budget - size) >= 0:
            stream.append((len(stream) + 1, doc_id, finish_time))
    return stream


def test_stream_matches_weighted_fair_queuing(either, corpus):
    documents_df = _make_documents_df(either, corpus)
    queues = {source: [] for source in WEIGHTS}
    for epoch in (1, 2):
        for row in documents_df.orderBy(
            xxhash64(document_key(), lit(epoch), lit(0))
        ).collect():
            queues[row.source].append((row.doc_id, len(row.text.split())))
    mix = mix_sources(documents_df, _make_weights_df(either, WEIGHTS.items()))
    stream = mix.stream.orderBy("position").collect()
    budget = sum(len(text.split()) for _, _, text in corpus)
    expected = _build_reference_schedule(
        queues, dict(values(mix.report(), "source target")), budget
    )
    assert [
        (sample.position, sample.doc_id, sample.finish) for sample in stream
    ] == expected
    scarce_ids = sorted(doc_id for doc_id, source, _ in corpus if source == "scarce")
    sampled_ids = [sample.doc_id for sample in stream if sample.source == "scarce"]
    assert (
        sorted(sampled_ids[: len(scarce_ids)])
        == sorted(sampled_ids[len(scarce_ids) :])
        == scarce_ids
        != sampled_ids[: len(scarce_ids)]
    )


def test_redistributes_unused_budget_of_exhausted_source(spark, corpus):
    report = (
        mix_sources(
            _make_documents_df(spark, corpus),
            _make_weights_df(spark, WEIGHTS.items()),
            budget=1.1,
        )
        .report()
        .collect()
    )
    sizes, targets = (
        {row.source: row[column] for row in report}
        for column in ("source_size", "target")
    )
    remaining_budget = 1.1 * sum(sizes.values()) - 2 * sizes["scarce"]
    assert targets == pytest.approx(
        {
            "scarce": 2 * sizes["scarce"],
            "a": remaining_budget / 2,
            "b": remaining_budget / 6,
            None: remaining_budget / 3,
        }
    )
    for source, target in targets.items():
        assert sum(
            row.taken for row in report if row.source == source
        ) == pytest.approx(target, abs=30)
    assert all(row.taken in (0, row.size, 2 * row.size) for row in report)


def test_mix_depends_on_seed_but_not_input_order(spark, corpus):
    def get_mixed_ids(rows: list[tuple], seed: int) -> list[int]:
        mix = mix_sources(
            _make_documents_df(spark, rows),
            _make_weights_df(spark, WEIGHTS.items()),
            seed=seed,
        )
        return values(mix.stream, "doc_id", "position")

    assert (
        get_mixed_ids(corpus[::-1], 0)
        == get_mixed_ids(corpus, 0)
        != get_mixed_ids(corpus, 1)
    )


def test_weights_cycle_in_code_point_order_with_nulls_last(either):
    sources = ["", "B", "a", "é", "\uffff", "😀", None]
    weights_df = assign_cyclic_weights(
        _make_documents_df(either, [(1, source, "w") for source in sources * 2]),
        (3, 1, 2),
    )
    assert dict(weights_df.collect()) == dict(zip(sources, [3, 1, 2, 3, 1, 2, 3]))


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "a", "x"),
        (1, "a", None),
        (2, "a", " "),
        (3, None, "x y"),
        (3, None, "x y"),
        (4, "off", "x"),
        (5, "new", "x"),
    ]
    documents_df = _make_documents_df(spark, [*rows, (6, "a", "w\n" * 300_000)])
    mix = mix_sources(
        documents_df,
        _make_weights_df(spark, [("a", 1.0), ("a", None), (None, 1.0), ("off", 0.0)]),
        budget=9.0,
    )
    assert values(mix.report(), "doc_id size target taken") == [
        (None, 1, 600_002, 2),
        (1, 0, 600_002, 0),
        (2, 0, 600_002, 0),
        (3, 2, 8, 4),
        (3, 2, 8, 4),
        (4, 1, 0, 0),
        (5, 1, 0, 0),
        (6, 300_000, 600_002, 600_000),
    ]
    sampled_rows = values(mix.draw(documents_df), "doc_id epoch size")
    assert sampled_rows == [
        (doc_id, epoch, "extra")
        for doc_id, epochs in [(None, "12"), (3, "1122"), (6, "12")]
        for epoch in map(int, epochs)
    ]


def test_long_document_does_not_prevent_other_source_from_meeting_target(spark):
    rows = [
        (0, "a", "w " * 20_000),
        *((doc_id, "b", "w " * 100) for doc_id in range(1, 201)),
    ]
    report_df = mix_sources(
        _make_documents_df(spark, rows),
        _make_weights_df(spark, [("a", 2.0), ("b", 1.0)]),
    ).report()
    assert sum(values(report_df.filter("source = 'b'"), "taken")) == 13_300
