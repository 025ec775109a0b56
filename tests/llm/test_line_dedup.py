import random

import pytest

from loadbay.llm.line_dedup import dedup_lines, drop_repeated_lines
from tests.helpers import values
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

LINE = "the parcel left the depot on monday"


def _edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, 1):
        previous_row, row = row, [i]
        for j, b in enumerate(target, 1):
            row.append(
                min(previous_row[j] + 1, row[-1] + 1, previous_row[j - 1] + (a != b))
            )
    return row[-1]


def _brute_force(texts: list[str], max_edits: int) -> list[str]:
    seen, cleaned_texts = set(), []
    for text in texts:
        retained_lines = []
        for line in text.split("\n"):
            if not line.strip() or all(
                _edit_distance(line.strip(), seen_line) > max_edits
                for seen_line in seen
            ):
                retained_lines.append(line)
            seen |= {line.strip()} - {""}
        cleaned_texts.append("\n".join(retained_lines))
    return cleaned_texts


@pytest.mark.parametrize("max_edits, longest", [(0, 40), (1, 40), (1, 5), (2, 40)])
def test_dedup_lines_matches_brute_force(strained, max_edits, longest):
    rng = random.Random(max_edits)
    base_lines = [
        "".join(rng.choices("abé😀 ", k=rng.randint(0, longest))) for _ in range(40)
    ]

    def generate_edited_line() -> str:
        chars = list(rng.choice(base_lines))
        for _ in range(rng.randint(0, max_edits + 1)):
            start = rng.randrange(len(chars) + 1)
            chars[start : start + rng.randint(0, 1)] = rng.choices(
                "abé😀", k=rng.randint(0, 1)
            )
        return "".join(chars)

    texts = ["\n".join(generate_edited_line() for _ in range(4)) for _ in range(40)]
    result_df = dedup_lines(make_documents_df(strained, enumerate(texts)), max_edits)
    assert values(result_df, "text", "doc_id") == _brute_force(texts, max_edits)


def test_detects_near_duplicate_with_edit_at_any_position(spark):
    rng, texts = random.Random(0), []
    for position in range(31):
        for n_deleted, insertion in [(1, ""), (0, "#"), (1, "#")]:
            line = "".join(rng.choices("abcdefgh", k=30))
            texts.append(
                f"{line}\n{line[:position]}{insertion}{line[position + n_deleted :]}"
            )
    assert values(
        dedup_lines(make_documents_df(spark, enumerate(texts))), "n_removed"
    ) == [1] * len(texts)


def test_reassembles_document_with_many_lines(spark):
    text = "\n".join(f"{n} {n}" for n in range(50_000))
    assert values(
        drop_repeated_lines(make_documents_df(spark, [(1, f"{text}\n{text}")])), "text"
    ) == [text]


def test_handles_edge_case_rows(spark):
    long_line = generate_text(random.Random(0), 60_000)
    rows = [
        (None, f"{LINE}\r\n\n{LINE}"),
        (1, None),
        (2, ""),
        (3, " \n\n"),
        (4, f"page 1\n{LINE}!"),
        (4, f"page 1\n{LINE}!"),
        (5, "Accept all cookies\npage 2\nAccept all cookies.\npage 1"),
        (6, long_line),
        (7, f"{long_line[:200_000]}#{long_line[200_000:]}"),
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, rows), ["lines", "removed", "n_removed"]
    )
    result_df = dedup_lines(documents_df)
    assert values(result_df, "doc_id text n_lines n_removed") == [
        (None, f"{LINE}\r\n", 3, 1),
        (1, None, 0, 0),
        (2, "", 1, 0),
        (3, " \n\n", 3, 0),
        (4, "page 1", 2, 1),
        (4, "page 1", 2, 1),
        (5, "Accept all cookies", 4, 3),
        (6, long_line, 1, 0),
        (7, "", 1, 1),
    ]
    assert collect_by_id(result_df)[5]["removed"] == "extra"
    deduplicated_df = drop_repeated_lines(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert values(deduplicated_df, "doc_id") == [None, 1, 2, 3, 4, 4, 5, 6]
