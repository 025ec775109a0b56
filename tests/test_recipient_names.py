"""Test publishing pick lists to files named after their recipients. All company names are fictional."""

import pytest

from loadbay.jobs.publish import BY_RECIPIENT, publish_by_recipient
from loadbay.plans.pick_lists import pick_lists
from loadbay.sinks.documents import DocumentWriter
from tests.helpers import read_csv_documents, make_lines_df, records, values


def _build_pick_lists(spark, *lines):
    return pick_lists(make_lines_df(spark, records("order_id sku recipient", *lines)))


def test_recipient_filenames_are_sanitized_and_unique(either, tmp_path):
    recipients = [
        "Țăranul Vesel S.R.L.",
        "Țăranul Vesel S.R.L.",
        "../../etc:*?",
        None,
        "😀",
        "x" * 5000,
    ]
    lines = [
        (f"nr. {number}", "B", recipient) for number, recipient in enumerate(recipients)
    ]
    lines += [("nr. 6", sku, f"Firm {sku}") for sku in "GFEDCBA"]
    index = publish_by_recipient(_build_pick_lists(either, *lines), str(tmp_path))

    prefixes = [
        "Taranul Vesel S R L_",
        "Taranul Vesel S R L_",
        "etc_",
        "",
        "",
        "x" * 80 + "_",
        "Firm A_",
    ]
    expected_paths = [
        f"{BY_RECIPIENT}/a/{prefix}nr. {number}.csv"
        for number, prefix in enumerate(prefixes)
    ]
    documents = read_csv_documents(tmp_path)
    assert values(index, "path", "order_id") == expected_paths and set(
        documents
    ) == set(expected_paths)
    assert [row[1] for row in documents[expected_paths[-1]][1:]] == list("ABCDEFG")


@pytest.mark.parametrize("through_spark", [False, True])
def test_rerun_removes_stale_recipient_files(spark, tmp_path, through_spark):
    writer = DocumentWriter(through_spark=through_spark)
    initial_pick_lists = _build_pick_lists(
        spark, ("1", "A", "Alfa"), ("2", "A", "Beta"), ("3", "A", "Gama")
    )
    publish_by_recipient(initial_pick_lists, str(tmp_path), writer)
    index = publish_by_recipient(
        _build_pick_lists(spark, ("1", "A", "Alfa"), ("2", "A", "Delta")),
        str(tmp_path),
        writer,
    )

    assert values(index, "order_id title") == [("1", "Alfa"), ("2", "Delta")]
    documents = read_csv_documents(tmp_path / BY_RECIPIENT)
    for path, file in zip(values(index, "path"), documents, strict=True):
        assert f"{BY_RECIPIENT}/{file}".startswith(path)
