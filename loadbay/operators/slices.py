"""Split the large groups of a DataFrame into slices of consecutive rows.

Cut points are sampled, as in range partitioning, and embedded in the plan as a literal. A row is
therefore assigned to the same slice in every query branch and on every task retry. The sample only
affects load balancing: results are the same for any cut points.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    expr,
    from_json,
    get,
    inline,
    lit,
    octet_length,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from loadbay.operators.sizing import get_max_slice_rows

MAX_CUTS = 32_768
MAX_CUT_BYTES = 8 * 1024 * 1024
_SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class Cuts:
    """Up to ``MAX_CUTS`` range boundaries on a sort key, each inside a large group.

    Their total size is capped at ``MAX_CUT_BYTES``, so very long keys result in fewer cuts and larger slices.
    """

    schema: StructType
    group: tuple[str, ...]
    points: tuple[str, ...] = ()
    group_hashes: frozenset[int] = frozenset()

    @classmethod
    def measure(
        cls,
        rows: DataFrame,
        group_cols: Sequence[str],
        order_cols: Sequence[str],
        n_rows: int | None = None,
    ) -> "Cuts":
        """Sample cut points that split each large group evenly. Runs a count unless ``n_rows`` is given."""
        keys_df = rows.select(*group_cols, *order_cols)
        empty_cuts = cls(keys_df.schema, tuple(group_cols))
        n_rows = keys_df.count() if n_rows is None else n_rows
        rows_per_slice = max(
            get_max_slice_rows(rows.sparkSession), 2 * n_rows // MAX_CUTS
        )
        if n_rows <= rows_per_slice:
            return empty_cuts
        samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
        cumulative_window = Window.orderBy(xxhash64("_point")).rowsBetween(
            Window.unboundedPreceding, 0
        )
        cut_rows = (
            keys_df.sample(fraction=samples_per_slice / rows_per_slice, seed=0)
            .withColumn(
                "_nth",
                row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols)),
            )
            .filter(f"_nth % {samples_per_slice} = 0")
            .select(to_json(struct(*keys_df.columns)).alias("_point"))
            .limit(MAX_CUTS)
            .withColumn("_bytes", F.sum(octet_length("_point")).over(cumulative_window))
            .filter(f"_bytes <= {MAX_CUT_BYTES}")
            .select("_point", inline(array(from_json("_point", keys_df.schema))))
            .select("_point", expr(empty_cuts._hash_sql))
            .collect()
        )
        return replace(
            empty_cuts,
            points=tuple(row[0] for row in cut_rows),
            group_hashes=frozenset(row[1] for row in cut_rows),
        )

    def __bool__(self) -> bool:
        return bool(self.points)

    def in_cut_group(self) -> Column:
        """Return a cheap predicate on the group key hash that is true for every row of a split group."""
        if not self:
            return lit(False)
        return expr(
            f"{self._hash_sql} IN ({', '.join(f'{value}L' for value in sorted(self.group_hashes))})"
        )

    def slice_number(self) -> Column:
        """Find the row's slice number by binary search. Within a group, it increases only at cut points."""
        points = self._sorted(self.schema.names)
        row = struct(*self.schema.names)
        steps = [2**power for power in range(len(self.points).bit_length(), -1, -1)]
        cuts_up_to_row = aggregate(
            lit(steps),
            lit(0),
            lambda acc, step: when(
                get(points, acc + step - 1) <= row, acc + step
            ).otherwise(acc),
        )
        return (
            when(self.in_cut_group(), cuts_up_to_row).otherwise(0)
            if self.group
            else cuts_up_to_row
        )

    def divides(self, keys: Sequence[str], slice_number: Column) -> Column:
        """Check whether a cut falls among the rows sharing this row's ``keys``, a prefix of the sort key."""
        keys = keys[: len(self.schema)]
        if len(keys) == len(self.group):
            return self.in_cut_group()
        lower_bound, upper_bound = (
            get(self._sorted(keys), index) for index in (slice_number - 1, slice_number)
        )
        return self.in_cut_group() & (
            (lower_bound == struct(*keys)) | (upper_bound == struct(*keys))
        )

    @property
    def _hash_sql(self) -> str:
        return f"xxhash64({', '.join(self.group) or 0})"

    def _sorted(self, keys: Sequence[str]) -> Column:
        point_schema = StructType([self.schema[key] for key in keys])
        return sort_array(
            from_json(lit(f"[{','.join(self.points)}]"), ArrayType(point_schema))
        )
