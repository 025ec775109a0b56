import random
from fractions import Fraction

import pytest

from loadbay.llm.decontamination import drop_leaks, find_leaks
from tests.helpers import values
from tests.llm.corpora import (
    make_documents_df,
    generate_text,
    apply_word_edits,
    make_shingles,
    table,
    with_conflicting_columns,
)


def _make_benchmark_df(spark, rows):
    return with_conflicting_columns(
        table(spark, "item_id bigint, text string", rows), ["item", "doc_id", "size"]
    )


@pytest.mark.parametrize("width, threshold", [(5, "0.8"), (2, "0.5"), (3, "1")])
def test_find_leaks_matches_brute_force(either, width, threshold):
    rng = random.Random(width)
    items = [
        generate_text(rng, length)
        for length in (1, 2, 3, 4, 5, 6, 9, 14, 15, 30, 60, 120, 300)
    ]
    texts = [
        " ".join(
            [
                generate_text(rng, padding),
                apply_word_edits(rng, rng.choice(items), rng.randint(0, 4)),
                generate_text(rng, padding),
            ]
        )
        for padding in rng.choices([0, 3, 40, 600], k=150)
    ]
    item_shingle_sets = [make_shingles(item.split(), width) for item in items]
    doc_shingle_sets = [
        set().union(*(make_shingles(text.split(), n) for n in range(1, width + 1)))
        for text in texts
    ]
    expected = [
        (doc_id, item_id, len(doc_shingles & item_shingles), len(item_shingles))
        for doc_id, doc_shingles in enumerate(doc_shingle_sets)
        for item_id, item_shingles in enumerate(item_shingle_sets)
        if len(doc_shingles & item_shingles) >= Fraction(threshold) * len(item_shingles)
    ]
    leaks_df = find_leaks(
        make_documents_df(either, enumerate(texts)),
        _make_benchmark_df(either, enumerate(items)),
        width,
        float(threshold),
    )
    assert len(expected) > 20
    assert values(leaks_df, "doc_id item_id shared_shingles item_shingles") == expected


def test_handles_edge_case_rows(spark):
    item = "Which river runs through the old town of Bademo?"
    contaminated_text = f"{generate_text(random.Random(0), 300_000)} WHICH river, runs\nthrough the (old) town of bademo"
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, contaminated_text),
        (5, item),
        (5, item),
        (None, item),
        (6, "yes it does"),
        (7, "Yes."),
    ]
    documents_df = make_documents_df(spark, rows)
    benchmark_df = _make_benchmark_df(
        spark, [(1, item), (1, item), (2, None), (3, "?!"), (None, "yes")]
    )
    leaks = values(find_leaks(documents_df, benchmark_df), "doc_id item_id containment")
    assert leaks == [
        (None, 1, 1.0),
        (4, 1, 1.0),
        (5, 1, 1.0),
        (6, None, 1.0),
        (7, None, 1.0),
    ]
    clean_df = drop_leaks(documents_df, benchmark_df)
    assert clean_df.columns == documents_df.columns
    assert values(clean_df, "doc_id") == [1, 2, 3]
    assert drop_leaks(documents_df, _make_benchmark_df(spark, [])).count() == len(rows)


def test_finds_short_and_cjk_items_in_long_documents(spark):
    padding = generate_text(random.Random(0), 5000)
    texts = [
        "So, who wrote Moby-Dick then",
        "他问白鲸记是谁写的呢",
        "Who wrote Moby Duck? 白鲸记是谁译的",
    ]
    documents_df = make_documents_df(
        spark,
        ((doc_id, f"{padding} {text} {padding}") for doc_id, text in enumerate(texts)),
    )
    leaks_df = find_leaks(
        documents_df,
        _make_benchmark_df(
            spark, [(7, "Who wrote Moby Dick?"), (8, "白鲸记是谁写的？")]
        ),
    )
    assert values(leaks_df, "doc_id item_id containment") == [(0, 7, 1.0), (1, 8, 1.0)]
