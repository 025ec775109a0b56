"""Read output documents back, as the downstream courier or warehouse system would."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loadbay.filesystem import Location, literal
from loadbay.layouts import Layout

_CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "multiLine": "true",
    "lineSep": "\n",
    "escape": '"',
    # The default nullValue (an empty string) would also turn quoted empty strings into nulls.
    "nullValue": "\0",
    "mode": "FAILFAST",
}


def read_documents(
    spark: SparkSession,
    folder: str,
    layout: Layout,
    partition_columns: Sequence[str] = (),
) -> DataFrame:
    """Read all CSV documents under ``folder`` as string columns, failing if a header does not match the layout.

    For documents in committed folders, pass ``partition_columns`` to include the values from the folder names.
    """
    schema = ", ".join(
        f"`{header}` string"
        for header in (*layout.headers.values(), *partition_columns)
    )
    paths = [literal(folder)] if Location(spark, folder).exists() else []
    df = spark.read.options(
        recursiveFileLookup=not partition_columns, **_CSV_OPTIONS
    ).csv(paths, schema)
    return df.toDF(*layout.columns, *partition_columns)
