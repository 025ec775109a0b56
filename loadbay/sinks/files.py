"""Write many named files directly from the executors.

Spark's built-in writers choose their own file names and commit every output folder on the driver, which does not
scale to one document per order. Here each task writes its own files. A file is written under a hidden temporary
name and renamed when complete, so retried or speculative tasks are idempotent and readers never see a partial
file.
"""

import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, count, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from loadbay.filesystem import Location
from loadbay.functions.aggregates import total
from loadbay.operators.expansion import expand_rows
from loadbay.workspace import write_with_metrics

Encoder = Callable[[pa.NativeFile, Iterable[bytes]], None]

_BUFFER_BYTES = 64 * 1024
# Spark may copy the full text once per output chunk, so split long text in steps with a fan-out of at most 128.
_CHUNK_BYTES = (16 * 1024 * 1024, 128 * 1024, 1024)


def concatenate(stream: pa.NativeFile, pieces: Iterable[bytes]) -> None:
    stream.writelines(pieces)


def split_into_chunks(files_df: DataFrame) -> DataFrame:
    """Split whole files, given as ``path`` and ``text``, into small chunks for ``write_files``.

    Spark sends Python batches of thousands of rows, so row size determines how much memory a worker needs.
    """
    chunks_df = files_df.selectExpr("path", "binary(text) AS text")
    for n_bytes in _CHUNK_BYTES:
        offsets_expr = (
            f"explode(sequence(0, greatest(length(text) - 1, 0), {n_bytes})) AS start"
        )
        chunks_df = chunks_df.selectExpr("*", offsets_expr).selectExpr(
            "if(start = 0, path, NULL) AS path",
            f"substring(text, start + 1, {n_bytes}) AS text",
        )
    return chunks_df


def write_files(
    pieces: DataFrame,
    folder: str,
    encode: Encoder = concatenate,
    locate: Callable[[str], str] = str,
    sequels: str | None = None,
) -> int:
    """Write chunks of ``text`` to files under ``folder``, and return the file count.

    A chunk with a ``path`` starts that file, and subsequent chunks in the partition with a null ``path`` are
    appended to it. Chunks are streamed through ``encode``, so a file never has to fit in memory. ``locate`` maps
    a path to its storage location. ``sequels`` names a subfolder of part files (``<path>/1``, ``<path>/2`` and so
    on), already written by other tasks, to append in order.
    """
    uri = Location(pieces.sparkSession, folder).arrow_uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystem.from_uri(uri)
        n_files, last_created_dir = 0, None
        for path, chunks in groupby(_chunks(batches), key=itemgetter(0)):
            target = posixpath.join(root, locate(path))
            parent = posixpath.dirname(target)
            if parent != last_created_dir:
                filesystem.create_dir(parent)
                last_created_dir = parent
            temp_path = f"{parent}/.{uuid.uuid4().hex}"
            with filesystem.open_output_stream(
                temp_path, buffer_size=_BUFFER_BYTES
            ) as stream:
                extra_parts = (
                    _read_numbered_files(
                        filesystem, posixpath.join(root, sequels, path)
                    )
                    if sequels
                    else ()
                )
                encode(stream, chain(map(itemgetter(1), chunks), extra_parts))
            filesystem.move(temp_path, target)
            n_files += 1
        yield pa.record_batch({"n_files": [n_files]})

    return _run_file_job(
        pieces.selectExpr("path", "binary(text) AS text").mapInArrow(
            write_partition, "n_files bigint"
        )
    )


def archive_files(paths_df: DataFrame, folder: str, archive_dir: str) -> int:
    """Move the file at each ``path`` under ``folder`` to the new subfolder ``archive_dir``, and return the count.

    Archived files get a ``.withdrawn`` suffix, so searches for the original extension do not match them. Missing
    files are skipped, which also makes task retries safe.
    """
    filesystem, root = FileSystem.from_uri(
        Location(paths_df.sparkSession, folder).arrow_uri
    )

    def move_file(row: dict) -> Iterator[tuple[int]]:
        if filesystem.get_file_info(
            source := posixpath.join(root, row["path"])
        ).is_file:
            target = posixpath.join(root, archive_dir, f"{row['path']}.withdrawn")
            filesystem.create_dir(posixpath.dirname(target))
            filesystem.move(source, target)
            yield (1,)

    return _run_file_job(expand_rows(paths_df, move_file, "n_files bigint"))


def _run_file_job(counts_df: DataFrame) -> int:
    """Run a job for its file system side effects, and return the sum of ``n_files``."""
    _, metrics = write_with_metrics(
        lambda df: df.write.format("noop").mode("append").save(),
        counts_df,
        n=total("n_files"),
    )
    return metrics["n"]


def _read_numbered_files(filesystem: FileSystem, folder: str) -> Iterator[bytes]:
    for number in count(1):
        if not filesystem.get_file_info(f"{folder}/{number}").is_file:
            return
        with filesystem.open_input_file(f"{folder}/{number}") as file:
            yield file.read()


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Yield ``(path, bytes)`` for each file's slice of each batch, copying only one slice at a time."""
    path = None
    for batch in filter(len, batches):
        paths = batch["path"]
        texts = batch["text"].cast(pa.large_binary())
        if texts.null_count:
            raise ValueError("A piece of a file has no text.")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset :]
        file_starts = np.flatnonzero(paths.is_valid().to_numpy(zero_copy_only=False))
        for start, stop in pairwise(np.union1d(file_starts, [0, len(batch)])):
            path = paths[start].as_py() if paths[start].is_valid else path
            yield path, data[offsets[start] : offsets[stop]].to_pybytes()
