"""Load a folder of CSV files into one typed table using schema inference, and compute control totals."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loadbay.operators.columns import compute_column_totals
from loadbay.plans.inferred_schema import (
    LINEAGE_COLUMNS,
    InferredColumn,
    infer_columns,
    align_records,
    rejected_values,
    parse_csv_entries,
    cast_records,
)
from loadbay.sinks.tables import save_table
from loadbay.sources.drop_folder import DropFolder
from loadbay.workspace import meanwhile, stage, staging

_COLUMNS = pa.schema(
    {
        "header": pa.string(),
        "name": pa.string(),
        "column_type": pa.string(),
        "n_files": pa.int64(),
    }
)


@dataclass(frozen=True)
class InferredLoad:
    """The output tables of a load, each saved under its field name.

    ``columns`` lists each ``header`` with its ``name`` in ``records``, its ``column_type``, ``n_files``, and the
    ``n_values``, ``n_rejected`` and exact ``total`` of the saved data. ``skipped`` lists files without a
    valid header and records with the wrong number of fields.
    """

    records: DataFrame
    rejected_values: DataFrame
    skipped: DataFrame
    columns: DataFrame


def load_inferred(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    min_numeric_ratio: float = 0.95,
) -> InferredLoad:
    """Infer a single schema from all CSV files in the folder and load their records. A rerun overwrites the tables.

    A column is numeric if at least ``min_numeric_ratio`` of its values are numbers and none is an identifier code.
    """
    folder = DropFolder(spark, input_dir)
    folder.require_apart_from(output_dir)
    with staging(spark):
        entries = stage(parse_csv_entries(folder.read()), "entries")
        skipped_entries = entries.filter("reason IS NOT NULL").drop("fields")
        with meanwhile(
            spark, lambda: save_table(skipped_entries, output_dir, "skipped")
        ) as skipped_future:
            columns = infer_columns(entries, min_numeric_ratio)
        aligned = align_records(entries, columns)
        invalid_values = rejected_values(aligned, columns)
        with meanwhile(
            spark, lambda: save_table(invalid_values, output_dir, "rejected_values")
        ) as rejected_future:
            records = save_table(cast_records(aligned, columns), output_dir, "records")
    report = save_table(
        _build_column_report(columns, records, rejected_future.result()),
        output_dir,
        "columns",
    )
    return InferredLoad(
        records, rejected_future.result(), skipped_future.result(), report
    )


def _build_column_report(
    columns: Sequence[InferredColumn], records: DataFrame, rejected: DataFrame
) -> DataFrame:
    column_metadata = records.sparkSession.createDataFrame(
        pa.Table.from_pylist(list(map(vars, columns)), _COLUMNS)
    )
    return (
        column_metadata.join(
            compute_column_totals(records.drop(*LINEAGE_COLUMNS)), "name"
        )
        .join(rejected.groupBy("header").count(), "header", "left")
        .selectExpr(
            *_COLUMNS.names, "n_values", "coalesce(count, 0) AS n_rejected", "total"
        )
    )
