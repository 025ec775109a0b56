"""Property-based tests of pick lists, notes and manifests against row-by-row reference implementations."""

from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from loadbay.plans.manifests import manifests_with_notes
from loadbay.plans.notes import NoteStyle, note_lines
from loadbay.plans.pick_lists import pick_lists
from tests.helpers import make_lines_df, values

TEXTS = st.none() | st.sampled_from(["", "a", "A", "a "]) | st.text(max_size=3)
LINES = st.lists(
    st.fixed_dictionaries(
        {
            "source_file": st.sampled_from(["a.csv", "b.csv"]),
            "order_id": st.sampled_from([None, "nr. 9", "nr. 10"]),
            "sku": TEXTS | st.from_regex(r"ZTBAX000[12]KG[0-9]{3}", fullmatch=True),
            "product_name": TEXTS,
            "address": TEXTS,
            "qty": st.none() | st.integers(-3, 10**15),
        }
    ),
    min_size=30,
    max_size=60,
)
few_examples = settings(max_examples=5, deadline=None, derandomize=True)


def _group_by_order(rows):
    orders = defaultdict(list)
    for row in rows:
        if row["order_id"] is not None:
            orders[row["source_file"], row["order_id"]].append(row)
    return sorted(orders.items())


def _sum_or_none(rows):
    quantities = [row["qty"] for row in rows if row["qty"] is not None]
    return sum(quantities) if quantities else None


@few_examples
@given(rows=LINES, n_partitions=st.integers(1, 9))
def test_pick_lists_match_reference_regardless_of_partitioning(
    spark, rows, n_partitions
):
    expected = []
    for key, order_rows in _group_by_order(rows):
        sku_rows = [
            {**row, "sku": row["sku"][:9]}
            for row in order_rows
            if row["sku"] is not None
        ]
        for product in sorted({row["sku"] for row in sku_rows}):
            group, preceding = [r for r in sku_rows if r["sku"] == product], [
                r for r in sku_rows if r["sku"] < product
            ]
            cells = (
                None if group[0][c] in [r[c] for r in preceding] else group[0][c]
                for c in ("product_name", "address")
            )
            expected.append((*key, product, _sum_or_none(group), *cells))
    lines = make_lines_df(spark, rows).repartition(n_partitions)
    assert (
        values(pick_lists(lines), "source_file order_id sku qty product_name address")
        == expected
    )
    assert values(note_lines(lines), "source_file order_id sku qty") == [
        row[:4] for row in expected
    ]


@few_examples
@given(rows=LINES, limit=st.integers(1, 80))
def test_shipments_have_order_parcel_count_and_note_within_max_length(
    spark, rows, limit
):
    expected = [
        (*key, address, _sum_or_none(order_rows))
        for key, order_rows in _group_by_order(rows)
        for address in dict.fromkeys(row["address"] for row in order_rows)
    ]
    manifests = manifests_with_notes(
        make_lines_df(spark, rows), NoteStyle(max_length=limit)
    )
    actual = values(
        manifests, "source_file order_id address parcels notes", "source_file row_no"
    )
    assert [row[:4] for row in actual] == expected
    assert all(len(row[4] or "") <= limit for row in actual)
