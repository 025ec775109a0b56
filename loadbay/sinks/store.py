"""Incrementally loaded Parquet tables with atomic commits.

A load writes only its new and changed rows to ``<table>/load=<n>``, followed by one commit marker for all its
tables. Readers see only committed loads, so a job that fails midway leaves every table unchanged. Each attempt
gets a unique number, so files are never modified or deleted. A store supports one writer at a time.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, max_by, struct
from pyspark.sql.types import StructType

from loadbay.filesystem import Location, literal
from loadbay.operators.sizing import byte_size, fits_broadcast, prepare_lookup_table
from loadbay.workspace import staging

# In a keyed table, every 16th load compacts the previous 15, every 256th the previous 255, and so on.
# This keeps both the number of folders to read and write amplification low as the table's history grows.
MERGE_FACTOR = 16


@dataclass(frozen=True)
class Table:
    """A table in a store. With a ``key``, the latest version of each row is used; without one, it is append-only."""

    name: str
    schema: str
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()

    @cached_property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    @property
    def values(self) -> list[str]:
        return [name for name in self.columns if name not in self.key]


class KeyFilter:
    """A filter on the keys affected by a load. Their size and range are computed once and reused across lookups."""

    def __init__(self, rows: DataFrame, *columns: str) -> None:
        self.columns = columns
        self._keys = rows.select(*columns)

    def select(self, rows: DataFrame) -> DataFrame:
        """Return the rows matching these keys. A range predicate lets the Parquet scan skip row groups."""
        keys, in_range = self._measured
        return rows.filter(in_range).join(keys, list(self.columns), "left_semi")

    @cached_property
    def _measured(self) -> tuple[DataFrame, Column]:
        leading_key = col(self.columns[0])
        n_bytes, min_key, max_key = self._keys.select(
            byte_size(), F.min(leading_key), F.max(leading_key)
        ).first()
        keys = (
            broadcast(self._keys)
            if fits_broadcast(self._keys, n_bytes)
            else prepare_lookup_table(self._keys.distinct())
        )
        return keys, leading_key.between(lit(min_key), lit(max_key))


class Store:
    """A snapshot of the tables in one folder, covering loads committed before it was opened or through this object."""

    def __init__(
        self, spark: SparkSession, path: str, loads: Sequence[int] | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.loads = sorted(self._commits().values()) if loads is None else list(loads)

    def has_load(self, name: str) -> bool:
        return name in self._commits()

    @contextmanager
    def load(self, name: str | None = None) -> Iterator["Load"]:
        """Start the next load, which must write every table. It is committed only if the block succeeds."""
        number = len(self._location("_attempts").names())
        if not self._location(f"_attempts/{number}").touch():
            raise RuntimeError(f"Another job is writing to {self.path}.")
        with staging(self.spark):
            yield Load(self, number)
        if len(self._commits()) != len(self.loads):
            raise RuntimeError(f"Another job has written to {self.path}.")
        self._location(f"_commits/{number}.{name or number}").touch()
        self.loads.append(number)

    def appended(self, table: Table) -> DataFrame:
        """Return all rows of an append-only table, each with its ``load`` number."""
        return self.scan(table, self.loads).drop("_removed")

    def current(self, table: Table, key_filter: KeyFilter | None = None) -> DataFrame:
        """Return the current rows of a keyed table, optionally restricted by ``key_filter``."""
        if key_filter and not set(key_filter.columns) <= set(table.key):
            raise ValueError(
                f"Rows of {table.name} can be looked up only by {list(table.key)}."
            )
        loads = _select_covering_loads(self.loads)
        rows = self.scan(table, loads)
        if key_filter and loads:
            rows = key_filter.select(rows)
        if len(loads) > 1:
            rows = _latest(rows, table)
        return rows.filter("NOT _removed").select(*table.columns)

    def scan(self, table: Table, loads: Sequence[int]) -> DataFrame:
        """Read the rows that ``loads`` wrote to a table, including tombstones (``_removed``)."""
        reader = self.spark.read.schema(f"{table.schema}, _removed boolean, load int")
        if not loads:
            return reader.parquet().limit(0)
        folders = (literal(self.folder(table, load)) for load in loads)
        return reader.option("basePath", f"{self.path}/{table.name}").parquet(*folders)

    def folder(self, table: Table, load: int) -> str:
        return f"{self.path}/{table.name}/load={load}"

    def _commits(self) -> dict[str, int]:
        markers = (
            marker.split(".", 1) for marker in self._location("_commits").names()
        )
        return {name: int(number) for number, name in markers}

    def _location(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")


@dataclass(frozen=True)
class Load:
    """An in-progress load. Each write returns the rows it stored, including any compacted from earlier loads."""

    before: Store
    number: int

    @property
    def after(self) -> Store:
        """The store as it will be once this load is committed. Valid only for the tables written so far."""
        return Store(
            self.before.spark, self.before.path, [*self.before.loads, self.number]
        )

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Add rows to an append-only table."""
        return self._write(table, rows.select(*table.columns))

    def upsert(self, table: Table, rows: DataFrame) -> DataFrame:
        """Insert rows into a keyed table, replacing those with the same key."""
        return self._apply(table, _with_removed_flag(rows, table, removed=False))

    def replace(self, table: Table, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Replace the stored rows ``old_df`` with ``new_df``, writing only the differences."""
        if not self.before.loads:
            return self.upsert(table, new_df)
        value_struct = f"struct({', '.join(table.values)})"
        changes_df = (
            _with_removed_flag(old_df, table, removed=True)
            .union(_with_removed_flag(new_df, table, removed=False))
            .groupBy(*table.key)
            .agg(
                expr(f"max(if(_removed, {value_struct}, NULL)) AS _old"),
                expr(f"max(if(_removed, NULL, {value_struct})) AS _new"),
            )
            .filter("NOT _old <=> _new")
        )
        return self._apply(
            table,
            changes_df.selectExpr(*table.key, "_new.*", "_new IS NULL AS _removed"),
        )

    def _apply(self, table: Table, changes_df: DataFrame) -> DataFrame:
        load_ordinal = len(self.before.loads) + 1
        if to_compact := _select_covering_loads(
            self.before.loads[load_ordinal - _compaction_span(load_ordinal) :]
        ):
            existing_df = self.before.scan(table, to_compact)
            changes_df = _latest(
                existing_df.unionByName(
                    changes_df.withColumn("load", lit(self.number))
                ),
                table,
            )
        return self._write(table, changes_df.sortWithinPartitions(*table.key))

    def _write(self, table: Table, rows: DataFrame) -> DataFrame:
        rows.write.partitionBy(*table.partition_by).parquet(
            self.before.folder(table, self.number)
        )
        return self.before.scan(table, [self.number]).select(*table.columns)


def _with_removed_flag(rows: DataFrame, table: Table, removed: bool) -> DataFrame:
    return rows.select(*table.columns, lit(removed).alias("_removed"))


def _latest(versions_df: DataFrame, table: Table) -> DataFrame:
    latest = max_by(struct(*table.values, "_removed"), "load").alias("_latest")
    return versions_df.groupBy(*table.key).agg(latest).select(*table.key, "_latest.*")


def _compaction_span(load_ordinal: int) -> int:
    """Return how many loads of a keyed table are compacted into load ``load_ordinal`` (1-based), including itself."""
    return (
        1
        if load_ordinal % MERGE_FACTOR
        else MERGE_FACTOR * _compaction_span(load_ordinal // MERGE_FACTOR)
    )


def _select_covering_loads(loads: Sequence[int]) -> list[int]:
    """Return the minimal subset of ``loads`` that covers all of them after compaction."""
    return (
        [*_select_covering_loads(loads[: -_compaction_span(len(loads))]), loads[-1]]
        if loads
        else []
    )
