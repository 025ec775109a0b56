"""Tables hash-bucketed by key. The bucket count scales with the table to keep bucket sizes bounded.

For point lookups, each bucket is a folder, so unrelated buckets are never listed. For aggregations and joins on
the key, the table is registered as bucketed in Spark's catalog, which avoids the shuffle.
"""

import hashlib
import math
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from loadbay.filesystem import Location, literal
from loadbay.sinks.tables import BUCKET, N_BUCKETS

BUCKET_ROWS_SETTING = "spark.loadbay.bucketRows"


def write_bucket_folders(
    df: DataFrame, path: str, key_columns: Sequence[str], n_rows: int
) -> DataFrame:
    """Write about ``n_rows`` rows to one folder per bucket, sorted by ``key_columns``, and read them back.

    This adds no shuffle. If ``df`` was last shuffled by the key, the buckets align with its partitions, so the
    file count is at most the larger of the bucket count and the partition count.
    """
    spark = df.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_buckets = _compute_num_buckets(spark, n_rows)
    divisors = (n for n in range(min_buckets, n_partitions) if n_partitions % n == 0)
    n_buckets = next(divisors, n_partitions * math.ceil(min_buckets / n_partitions))
    folder = f"{path}/{N_BUCKETS}={n_buckets}"
    bucketed_df = df.withColumn(BUCKET, _bucket_id(key_columns, n_buckets))
    bucketed_df.sortWithinPartitions(BUCKET, *key_columns).write.partitionBy(
        BUCKET
    ).parquet(folder)
    if not any(name.startswith(BUCKET) for name in Location(spark, folder).names()):
        # Write an empty file to preserve the schema of an empty table.
        spark.createDataFrame([], df.schema).coalesce(1).write.parquet(
            f"{folder}/{BUCKET}=0"
        )
    return spark.read.schema(df.schema).parquet(literal(folder)).drop(BUCKET)


def read_bucket_folders(path: str, keys_df: DataFrame) -> DataFrame:
    """Read only the buckets that the keys in ``keys_df`` hash to."""
    spark = keys_df.sparkSession
    folder, n_buckets = _read_bucket_layout(spark, path)
    buckets = (
        keys_df.select(_bucket_id(keys_df.columns, n_buckets)).distinct().collect()
    )
    bucket_dirs = [
        subdir
        for (bucket,) in buckets
        if Location(spark, subdir := f"{folder}/{BUCKET}={bucket}").exists()
    ]
    if not bucket_dirs:
        return spark.read.parquet(literal(folder)).drop(BUCKET).limit(0)
    return spark.read.parquet(*map(literal, bucket_dirs))


def write_bucketed_table(
    df: DataFrame, path: str, key: Sequence[str], n_rows: int
) -> None:
    """Write about ``n_rows`` rows as a bucketed table, with one file per bucket and at least one bucket per core."""
    spark = df.sparkSession
    n_buckets = max(
        _compute_num_buckets(spark, n_rows), spark.sparkContext.defaultParallelism
    )
    n_buckets = min(
        n_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    writer = (
        df.repartition(n_buckets, *key)
        .write.bucketBy(n_buckets, *key)
        .sortBy(*key)
        .format("parquet")
    )
    # Bucketed writes must go through Spark's catalog. The table is external, so dropping it keeps the files.
    temp_table = f"loadbay_{uuid.uuid4().hex}"
    writer.saveAsTable(
        temp_table, path=f"{path}/{N_BUCKETS}={n_buckets}", __globPaths__="false"
    )
    spark.sql(f"DROP TABLE {temp_table}")


def read_bucketed_table(
    spark: SparkSession, path: str, key: Sequence[str], schema: StructType
) -> DataFrame:
    """Read ``write_bucketed_table`` output, registering it from its folder so no persistent metastore is needed."""
    folder, n_buckets = _read_bucket_layout(spark, path)
    table = f"loadbay_{hashlib.sha256(folder.encode()).hexdigest()[:32]}"
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {table} ({schema.toDDL()})
            USING parquet OPTIONS (__globPaths__ 'false')
            CLUSTERED BY ({", ".join(key)}) INTO {n_buckets} BUCKETS LOCATION :folder""",
        args={"folder": folder},
    )
    return spark.table(table)


def _compute_num_buckets(spark: SparkSession, n_rows: int) -> int:
    return max(
        math.ceil(n_rows / int(spark.conf.get(BUCKET_ROWS_SETTING, "1000000"))), 1
    )


def _bucket_id(key_columns: Sequence[str], n_buckets: int) -> Column:
    """Compute the bucket id with the same function Spark uses for hash partitioning."""
    return pmod(F.hash(*key_columns), lit(n_buckets))


def _read_bucket_layout(spark: SparkSession, path: str) -> tuple[str, int]:
    name = next(
        name for name in Location(spark, path).names() if name.startswith(N_BUCKETS)
    )
    return f"{path}/{name}", int(name.partition("=")[2])
