"""Materialize intermediate results in shared storage so that they survive executor loss."""

import re
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from loadbay.filesystem import Location, literal

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_staging_folder: ContextVar[str | None] = ContextVar("staging_folder", default=None)

_SMALL_TASK_BYTES = 16 * 1024 * 1024
_TASK_BYTES_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_settings_lock = threading.Lock()
_small_task_ref_counts: Counter[SparkSession] = Counter()
_original_task_bytes: dict[SparkSession, dict[str, str | None]] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder configured by ``spark.checkpoint.dir``, which may only be left unset in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="loadbay-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def new_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared folder and truncate their lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` like ``checkpoint``, but as Parquet so that readers of wide rows can prune columns."""
    folder = f"{_staging_folder.get() or get_shared_folder(rows.sparkSession)}/{purpose}-{uuid.uuid4().hex}"
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(literal(folder))


def write_with_metrics[Result](
    write: Callable[[DataFrame], Result], rows: DataFrame, **aggregates: Column
) -> tuple[Result, dict[str, int]]:
    """Call ``write`` and observe ``aggregates`` in the same job. ``write`` must consume all ``rows`` exactly once."""
    observation = Observation()
    result = write(
        rows.observe(
            observation, *(value.alias(name) for name, value in aggregates.items())
        )
    )
    return result, observation.get


@contextmanager
def staging(spark: SparkSession) -> Iterator[None]:
    """Use a new temporary folder for data staged within the block, and delete it on exit.

    Jobs must write their results before the block exits. Data staged outside a block is retained for lazy reads.
    """
    folder = new_folder_path(spark, "staging")
    with Location(spark, folder).temporary_folder():
        token = _staging_folder.set(folder)
        try:
            yield
        finally:
            _staging_folder.reset(token)


@contextmanager
def meanwhile[Result](
    spark: SparkSession, step: Callable[[], Result]
) -> Iterator[Future[Result]]:
    """Run an independent ``step`` concurrently with the block, so that each can use cores the other leaves idle.

    The step shares the block's staging folder. The context waits for both to finish and raises if either fails.
    """
    get_shared_folder(spark)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
        yield future
    future.result()


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Cap the partition size for jobs run within the block, so that their tasks can sort without spilling.

    Exports compress about 20x, so a default-sized partition decompresses to gigabytes. Lower limits are preserved,
    and the session's original settings are restored when the last active block in any thread exits.
    """
    with _settings_lock:
        if not _small_task_ref_counts[spark]:
            keys_to_cap = [
                name
                for name in _TASK_BYTES_SETTINGS
                if _parse_byte_size(spark.conf.get(name)) > _SMALL_TASK_BYTES
            ]
            _original_task_bytes[spark] = {
                name: spark.conf.get(name, None) for name in keys_to_cap
            }
            for name in keys_to_cap:
                spark.conf.set(name, _SMALL_TASK_BYTES)
        _small_task_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _settings_lock:
            _small_task_ref_counts[spark] -= 1
            if not _small_task_ref_counts[spark]:
                del _small_task_ref_counts[spark]
                for name, value in _original_task_bytes.pop(spark).items():
                    if value is None:
                        spark.conf.unset(name)
                    else:
                        spark.conf.set(name, value)


def _parse_byte_size(size: str) -> int:
    """Convert a Spark size string, such as ``128MB``, to a number of bytes."""
    number, unit = re.match(r"(\d+)([kmgtp]?)", size.strip().lower()).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Partitions lost to executor failure are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
