"""Test licence scans against reference phrase search and edit distance. Text surrounding the notices is synthetic."""

import random
import re

import pyarrow.parquet as pq
import pytest

from loadbay.llm import queries
from loadbay.llm.license_scan import drop_licensed, license_passages, scan_licenses
from loadbay.llm.license_templates import COMMON_NAMES, NOTICES, Template
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def _tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def _find_phrase_matches(text, templates):
    words = _tokenize(text)
    phrases = [(_tokenize(template.text), template.label) for template in templates]
    return [
        (position, label)
        for position in range(len(words))
        for phrase, label in phrases
        if words[position : position + len(phrase)] == phrase
    ]


def _edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_word in enumerate(source, 1):
        previous_row, row = row, [i]
        for j, target_word in enumerate(target):
            row.append(
                min(
                    previous_row[j] + (source_word != target_word),
                    previous_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def test_exact_matches_agree_with_brute_force_search(either):
    rng = random.Random(0)
    templates = [*COMMON_NAMES, Template("one", "by"), Template("echo", "cc cc cc cc")]
    fragments = [
        "GNU",
        "general public",
        "License",
        "gnu general",
        "CC",
        "cc cc",
        "by",
        "MİT",
        "mit",
        "apache",
        "é",
        "x",
    ]
    texts = [
        "".join(rng.choice(fragments) + rng.choice(" \n-_\xa0") for _ in range(200))
        for _ in range(25)
    ]
    texts += [
        None,
        "",
        "...",
        "cc by",
        "mit",
        "cc by " * 3000 + generate_text(rng, 20_000) + " GNU General Public License",
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(either, enumerate(texts)),
        ["spans", "hash", "template", "n_words"],
    )

    results = collect_by_id(scan_licenses(documents_df, templates))

    for doc_id, text in enumerate(texts):
        matches = _find_phrase_matches(text, templates)
        assert sorted(
            (span.first_word, span.label) for span in results[doc_id].spans
        ) == sorted(matches)
        assert results[doc_id][1:] == (
            len(_tokenize(text)),
            results[doc_id].spans,
            sorted({label for _, label in matches}),
            float(bool(matches)),
        )


def test_edited_notices_match_across_diagonals_and_are_scored_by_edit_distance(spark):
    rng, cases = random.Random(1), []
    for notice in NOTICES[3:] * 5:
        words = _tokenize(notice.text)
        for position in sorted(
            rng.sample(range(4, len(words) - 4, 5), rng.randint(0, 4)), reverse=True
        ):
            words[position : position + 1] = rng.choice(
                [[], ["changed"], ["added", words[position]]]
            )
        cases.append((notice, _tokenize(generate_text(rng, rng.randint(0, 50))), words))
    texts = [
        " ".join([*prefix, *words, generate_text(rng, 9)]) for _, prefix, words in cases
    ]

    results = collect_by_id(
        scan_licenses(make_documents_df(spark, enumerate(texts)), NOTICES)
    )

    for doc_id, (notice, prefix, words) in enumerate(cases):
        score = 1 - _edit_distance(words, _tokenize(notice.text)) / len(
            _tokenize(notice.text)
        )
        assert results[doc_id].spans == [
            (len(prefix), len(words), NOTICES.index(notice), notice.label, score)
        ]


def test_distinguishes_similar_notices_and_keeps_adjacent_copies_separate(spark):
    repeated_notices = " ".join(notice.text for notice in NOTICES for _ in "ab")
    result_df = scan_licenses(
        make_documents_df(spark, [(1, repeated_notices)]), NOTICES
    )
    assert [(span.label, span.score) for span in result_df.first().spans] == [
        (notice.label, 1) for notice in NOTICES for _ in "ab"
    ]


def test_rejects_candidates_exceeding_edit_tolerance(spark):
    words = [f"w{n}" for n in range(60)]
    swapped = [
        word
        for start in range(0, 60, 12)
        for word in words[start + 6 : start + 12] + words[start : start + 6]
    ]
    texts = [
        " ".join(tokens) for tokens in (swapped, words[:40], words[:50], words[10:])
    ]
    results = collect_by_id(
        scan_licenses(
            make_documents_df(spark, enumerate(texts)),
            [Template("own", " ".join(words), 0.2)],
        )
    )
    assert [[span[:2] for span in results[doc_id].spans] for doc_id in range(4)] == [
        [],
        [],
        [(0, 50)],
        [(0, 50)],
    ]


def test_returns_one_result_per_row_with_duplicates_and_null_ids(spark):
    rows = [
        (1, "MIT License"),
        (1, "MIT License"),
        (1, "a CC BY-NC work"),
        (None, "All rights reserved."),
    ]
    results = (
        scan_licenses(make_documents_df(spark, rows))
        .orderBy("doc_id", "n_words")
        .collect()
    )
    assert [(row.doc_id, len(row.spans), row.labels) for row in results] == [
        (None, 1, ["all-rights-reserved"]),
        (1, 1, ["mit"]),
        (1, 1, ["mit"]),
        (1, 2, ["cc-by", "cc-by-nc"]),
    ]


def test_plan_has_no_python_udfs_or_text_shuffles(spark, data_root, capsys):
    queries.license_labels(spark, f"{data_root}/sf0.001").explain("formatted")
    assert not re.search(
        r"Python|Arrow|Pandas|\) Exchange\nInput .*\b(text|words)#",
        capsys.readouterr().out,
    )


@pytest.mark.parametrize("templates", [[], [Template("none", "...")]])
def test_rejects_templates_without_words(spark, templates):
    with pytest.raises(ValueError, match="each with a word"):
        scan_licenses(make_documents_df(spark, []), templates)


def test_license_labels_counts_common_names_in_stored_documents(spark, data_root):
    results = collect_by_id(queries.license_labels(spark, f"{data_root}/sf0.01"))
    documents = pq.read_table(data_root / "sf0.01" / "documents.parquet").to_pylist()
    assert len(results) == len(documents) and any(
        row.labels != row.base_labels for row in results.values()
    )
    for document in documents:
        row, matches = results[document["doc_id"]], _find_phrase_matches(
            document["text"], COMMON_NAMES
        )
        starts = [position for position, _ in matches] or [None]
        labels = sorted({label for _, label in matches})
        assert row[1:6] == (
            len(_tokenize(document["text"])),
            len(matches),
            starts[0],
            starts[-1],
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(","))


def test_passages_preserve_original_text(either):
    notice = NOTICES[-1].text.replace("free and", "FREE,\r\n and truly").rstrip(".")
    text = f"\0 😀 (Cc--bY!) {generate_text(random.Random(2), 20_000)}\n// {notice}.\n"
    rows = [
        (1, text),
        (1, text),
        (1, "mit_LICENSE"),
        (None, "x Apache\tLicense."),
        (2, None),
        (3, ""),
        (4, "mit"),
    ]
    passages_df = license_passages(
        with_conflicting_columns(
            make_documents_df(either, rows), ["spans", "pieces", "passage"]
        )
    )
    assert [
        (row.doc_id, row.label, row.passage)
        for row in passages_df.orderBy("label").collect()
    ] == [
        (None, "apache", "Apache\tLicense"),
        (1, "cc-by", "Cc--bY"),
        (1, "mit", "mit_LICENSE"),
        (1, "unlicense", notice),
    ]
    assert license_passages(make_documents_df(either, [])).isEmpty()


def test_drops_only_rows_with_blocked_labels(either):
    allowed_rows = [
        (1, "MIT License"),
        (1, "MIT License"),
        (2, NOTICES[1].text),
        (3, None),
        (4, ""),
        (None, "CC BY"),
    ]
    blocked_rows = [
        (1, "MIT License, or CC BY-NC"),
        (5, NOTICES[0].text),
        (None, "a " * 20_000 + "cc by nc"),
    ]
    documents_df = make_documents_df(either, allowed_rows + blocked_rows)
    filtered_df = drop_licensed(documents_df, {"gpl", "cc-by-nc"})
    assert filtered_df.columns == documents_df.columns
    assert sorted((row[:2] for row in filtered_df.collect()), key=repr) == sorted(
        allowed_rows, key=repr
    )
    assert drop_licensed(documents_df.limit(0), []).isEmpty()
    with pytest.raises(ValueError, match="GPL"):
        drop_licensed(documents_df, ["GPL"])
