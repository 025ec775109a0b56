"""Pick lists, manifests, packing notes and their underlying totals, built from lines bucketed by order.

Per-order computations run within each bucket, without a shuffle. Numbering an export's rows shuffles only one
small summary per order, not the wide rows. The few long orders fall back to the standard plans, which
distribute them across the cluster. Results are identical to those of the standard plans.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from loadbay.layouts import (
    CONSOLIDATED_PICK_LIST,
    MANIFEST,
    ORDER_KEY,
    PICK_LIST,
    Layout,
)
from loadbay.operators.sliced_window import SlicedWindow
from loadbay.plans import manifests, notes, orders, pick_lists
from loadbay.plans.notes import DEFAULT_STYLE, NoteStyle


@dataclass(frozen=True)
class StoredLines:
    """Stored lines, split into bucketed ``short`` orders, optional ``long`` orders and the remainder (``loose``)."""

    short: DataFrame
    long: DataFrame | None
    loose: DataFrame

    def lines(self) -> DataFrame:
        """Return all stored lines."""
        return (
            self._of_all(lambda lines, in_place: lines)
            .unionByName(self.loose)
            .select(*self.loose.columns)
        )

    def product_totals(self) -> DataFrame:
        return self._of_all(lambda lines, in_place: orders.product_totals(lines))

    def lines_with_totals(self) -> DataFrame:
        return self._of_all(orders.lines_with_totals)

    def pick_lists(self, layout: Layout = PICK_LIST) -> DataFrame:
        return self._of_all(partial(pick_lists.pick_lists, layout=layout))

    def note_lines(self, style: NoteStyle = DEFAULT_STYLE) -> DataFrame:
        return self._of_all(lambda lines, in_place: notes.note_lines(lines, style))

    def packing_notes(self, style: NoteStyle = DEFAULT_STYLE) -> DataFrame:
        return self._of_all(partial(notes.packing_notes, style=style))

    def consolidated_pick_lists(self) -> DataFrame:
        sizes = self._of_all(lambda lines, in_place: orders.compute_order_sizes(lines))
        plan = partial(pick_lists.pick_lists, layout=CONSOLIDATED_PICK_LIST)
        numbered = self._numbered(plan, sizes, "line_seq", "n_products")
        return numbered.select(
            "source_file", "position", "order_id", *CONSOLIDATED_PICK_LIST.columns
        )

    def courier_manifests(self, style: NoteStyle | None = None) -> DataFrame:
        """Build the courier manifests. If ``style`` is given, populate ``notes`` with the packing notes."""
        sizes = self._of_all(
            lambda lines, in_place: manifests.shipments(lines)
            .groupBy(*ORDER_KEY)
            .count()
        )
        numbered = self._numbered(
            partial(manifests.order_shipments, style=style), sizes, "order_id", "count"
        )
        return numbered.selectExpr(
            "source_file", "position AS row_no", "order_id", *MANIFEST.columns
        )

    def _of_all(self, plan: Callable[..., DataFrame]) -> DataFrame:
        short_result = plan(self.short, in_place=True)
        return (
            short_result
            if self.long is None
            else short_result.unionByName(plan(self.long, in_place=False))
        )

    def _numbered(
        self,
        plan: Callable[..., DataFrame],
        sizes: DataFrame,
        sort_col: str,
        size_col: str,
    ) -> DataFrame:
        window = SlicedWindow.over_stored(sizes, ["source_file"], [sort_col])
        return self._of_all(
            lambda lines, in_place: orders.with_position(
                plan(lines, in_place=in_place), window, size_col
            )
        )
