import math
import random
from collections.abc import Sequence
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from loadbay.llm import jaccard_join
from loadbay.llm.jaccard_join import drop_near_duplicates, similarity_classes
from loadbay.llm.overlaps import summed_links
from tests.helpers import values
from tests.llm.corpora import (
    make_documents_df,
    generate_text,
    apply_word_edits,
    make_shingles,
    tokenize_words,
)

RESULT_COLUMNS = "doc_id n_shingles component_id n_links"


def _brute_force(texts: list[str], width: int, threshold: Fraction) -> list[tuple]:
    shingle_sets = [make_shingles(tokenize_words(text), width) for text in texts]
    bit_positions = {}
    masks = [
        sum(
            1 << bit_positions.setdefault(shingle, len(bit_positions))
            for shingle in shingles
        )
        for shingles in shingle_sets
    ]

    def is_similar(i: int, j: int) -> bool:
        overlap = (masks[i] & masks[j]).bit_count()
        return overlap * threshold.denominator >= threshold.numerator * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        )

    adjacency = [
        [
            j
            for j in range(len(shingle_sets))
            if i != j and shingles and is_similar(i, j)
        ]
        for i, shingles in enumerate(shingle_sets)
    ]
    component_ids, previous_ids = list(range(len(texts))), None
    while component_ids != previous_ids:
        previous_ids, component_ids = component_ids, [
            min(component_ids[j] for j in [i, *neighbours])
            for i, neighbours in enumerate(adjacency)
        ]
    return [
        (i, len(shingle_sets[i]), component_ids[i], len(adjacency[i]))
        for i in range(len(texts))
    ]


@pytest.mark.parametrize(
    "width, threshold, n_fragments, block_sets",
    [(3, "0.9", 8, 7), (5, "0.8", 3, 512), (1, "0.5", 1, 20)],
)
def test_similarity_classes_match_brute_force(
    spark, width, threshold, n_fragments, block_sets
):
    rng = random.Random(width)
    passage = generate_text(rng, 60)
    originals = [generate_text(rng, rng.randint(0, 260)) for _ in range(40)]
    texts = [
        apply_word_edits(rng, rng.choice(originals), rng.randint(0, 6))
        for _ in range(200)
    ]
    texts += [apply_word_edits(rng, passage, rng.randint(0, 2)) for _ in range(100)]
    texts += [f"{passage} {generate_text(rng, rng.randint(0, 40))}" for _ in range(50)]
    rng.shuffle(texts)
    result_df = similarity_classes(
        make_documents_df(spark, enumerate(texts)),
        width,
        float(threshold),
        n_fragments,
        block_sets,
    )
    assert values(result_df, RESULT_COLUMNS) == _brute_force(
        texts, width, Fraction(threshold)
    )


def test_dedup_keeps_lowest_id_per_component_when_clusters_overlap(spark):
    rng = random.Random(7)
    passage = generate_text(rng, 150)
    centres = [
        passage,
        apply_word_edits(rng, passage, 3),
        apply_word_edits(rng, passage, 9),
    ]
    texts = [
        apply_word_edits(rng, rng.choice(centres), rng.choice([1, 1, 1, 2, 3, 5]))
        for _ in range(240)
    ]
    texts += [apply_word_edits(rng, text, 2) for text in texts[:60]]
    rng.shuffle(texts)
    expected_ids = sorted(
        {
            component_id
            for _, _, component_id, _ in _brute_force(texts, 5, Fraction("0.8"))
        }
    )
    assert 10 < len(expected_ids) < 100
    assert (
        values(
            drop_near_duplicates(
                make_documents_df(spark, enumerate(texts)), block_sets=8
            ),
            "doc_id",
        )
        == expected_ids
    )


@pytest.fixture
def tile_entries(monkeypatch) -> list[int]:
    """Record the number of set-to-tile assignments in each comparison round."""
    counts = []

    def spy_summed_links(partials, tile_members_df, shingling):
        counts.append(tile_members_df.count())
        return summed_links(partials, tile_members_df, shingling)

    monkeypatch.setattr(jaccard_join, "summed_links", spy_summed_links)
    return counts


def test_counts_links_in_near_duplicate_cluster_without_all_pairs_comparison(
    spark, tile_entries
):
    passage = generate_text(random.Random(3), 300)
    texts = [f"{passage} visitor {i % 500}" for i in range(600)]
    result_df = similarity_classes(
        make_documents_df(spark, enumerate(texts)), 3, 0.9, block_sets=10
    )
    assert values(result_df, "component_id n_links") == [(0, 599)] * 600
    assert 500 <= sum(tile_entries) < 600


def test_dedup_avoids_all_pairs_comparison_for_cluster_at_threshold(
    strained, tile_entries
):
    passage = generate_text(random.Random(4), 12)
    texts = [f"{passage} {i}" for i in range(500)]
    assert values(
        drop_near_duplicates(
            make_documents_df(strained, enumerate(texts)), block_sets=10
        ),
        "doc_id",
    ) == [0]
    assert 500 <= sum(tile_entries) < 600


def test_dedup_connects_sparse_cluster_through_original_document(spark, tile_entries):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(100)]
    edits = [set(rng.sample(words, 2)) for _ in range(499)]
    texts = [
        " ".join(f"x{doc_id}" if word in edited_words else word for word in words)
        for doc_id, edited_words in enumerate([*edits, set()])
    ]
    assert values(
        drop_near_duplicates(make_documents_df(spark, enumerate(texts)), block_sets=10),
        "doc_id",
    ) == [0]
    assert sum(tile_entries) < 4 * len(texts)


def _generate_pages(
    n_pages: int, n_words: int, edit_counts: Sequence[int], n_fillers: int = 10**9
) -> list[str]:
    """Generate pages from one template, sampling each page's number of word substitutions from ``edit_counts``."""
    rng, pages = random.Random(n_pages), []
    for _ in range(n_pages):
        replacements = {
            position: f"x{rng.randrange(n_fillers)}"
            for position in rng.sample(range(n_words), rng.choice(edit_counts))
        }
        pages.append(
            " ".join(
                replacements.get(position, f"w{position}")
                for position in range(n_words)
            )
        )
    return pages


@pytest.fixture
def comparisons(monkeypatch) -> list[int]:
    """Record the number of candidate pairs across all tiles in each comparison round."""
    counts = []

    def spy_summed_links(partials, tile_members_df, shingling):
        side_counts = (
            tile_members_df.groupBy("tile")
            .agg(count_if(col("side") == 0), F.sum("side"))
            .collect()
        )
        counts.append(
            sum(
                n_left * n_right if n_right else math.comb(n_left, 2)
                for _, n_left, n_right in side_counts
            )
        )
        return summed_links(partials, tile_members_df, shingling)

    monkeypatch.setattr(jaccard_join, "summed_links", spy_summed_links)
    return counts


def test_comparisons_scale_subquadratically_for_templated_pages(spark, comparisons):
    totals = []
    for n_pages in (600, 1200):
        texts = _generate_pages(n_pages, 300, [4])
        result_df = similarity_classes(
            make_documents_df(spark, enumerate(texts)),
            3,
            0.9,
            n_fragments=2,
            block_sets=16,
        )
        assert values(result_df, RESULT_COLUMNS) == _brute_force(
            texts, 3, Fraction("0.9")
        )
        totals.append(sum(comparisons) - sum(totals))
    assert totals[1] < min(3 * totals[0], math.comb(1200, 2) / 20)


def test_cluster_near_template_but_far_from_pivots_needs_few_comparisons(
    spark, comparisons
):
    texts = _generate_pages(400, 300, [2])
    result_df = similarity_classes(
        make_documents_df(spark, enumerate(texts)), 3, 0.9, block_sets=16
    )
    assert values(result_df, "component_id n_links") == [(0, 399)] * 400
    assert sum(comparisons) < 3 * len(texts)


@pytest.mark.parametrize(
    "width, threshold, changes",
    [(3, "0.9", [1, 2, 2, 3, 3, 4]), (1, "0.9", [3, 5, 6, 7, 8])],
)
def test_counts_each_link_once_in_mixed_similarity_cluster(
    strained, width, threshold, changes
):
    texts = _generate_pages(500, 190, changes, n_fillers=40)
    texts += texts[:50]
    result_df = similarity_classes(
        make_documents_df(strained, enumerate(texts)),
        width,
        float(threshold),
        2,
        block_sets=24,
    )
    assert values(result_df, RESULT_COLUMNS) == _brute_force(
        texts, width, Fraction(threshold)
    )


def test_threshold_is_inclusive_at_every_set_size(spark):
    texts = []
    for size in range(10, 400, 10):
        for group, n_shared in enumerate([size * 9 // 10, size * 9 // 10 - 1]):
            words = [f"w{size}-{group}-{i}" for i in range(size)]
            texts += [" ".join(words), " ".join(words[:n_shared])]
    result_df = similarity_classes(
        make_documents_df(spark, enumerate(texts)), shingle_words=1, threshold=0.9
    )
    assert values(result_df, "n_links", "doc_id") == [1, 1, 0, 0] * 39


def test_texts_with_duplicate_ids_are_matched_independently(spark):
    text_a, text_b = (generate_text(random.Random(seed), 200) for seed in (1, 2))
    rows = [
        (1, text_a),
        (1, text_b),
        (2, f"{text_a} end"),
        (None, f"{text_b} end"),
        (None, text_b[::-1]),
    ]
    assert values(
        similarity_classes(make_documents_df(spark, rows)), "doc_id n_links"
    ) == [
        (None, 0),
        (None, 1),
        (1, 1),
        (1, 1),
        (2, 1),
    ]


def test_handles_edge_case_rows(strained):
    long_text = " ".join(f"w{i}" for i in range(100_004))
    rows = [
        (1, None),
        (2, " \n"),
        (2, " \n"),
        (3, "A b"),
        (4, "a\tB "),
        (None, "a b"),
        (5, "É"),
        (6, "é"),
        (6, "é"),
    ]
    documents_df = make_documents_df(
        strained, [*rows, (7, long_text), (8, f"{long_text} more")]
    )
    assert values(similarity_classes(documents_df), RESULT_COLUMNS) == [
        (None, 1, 3, 2),
        (1, 0, 1, 0),
        (2, 0, 2, 0),
        (2, 0, 2, 0),
        (3, 1, 3, 2),
        (4, 1, 3, 2),
        (5, 1, 5, 0),
        (6, 1, 6, 1),
        (6, 1, 6, 1),
        (7, 100_000, 7, 1),
        (8, 100_001, 7, 1),
    ]
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert values(deduplicated_df, "doc_id") == [1, 2, 2, 3, 5, 6, 7]
