"""Read and write Arrow IPC files on shared storage directly from Spark tasks.

File names are unique per task attempt, and only rows from the committed attempt reference them.
Executor loss or speculative execution can leave orphaned files, but never exposes partial writes.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext

IDS_PER_ATTEMPT = 2**24


def make_unique_id(ordinal: int) -> int:
    """Return an ID for the current task attempt's ``ordinal``-th output, unique across attempts."""
    return TaskContext.get().taskAttemptId() * IDS_PER_ATTEMPT + ordinal


@contextmanager
def new_file(
    uri: str, schema: pa.Schema, compression: str | None = None
) -> Iterator[pa.ipc.RecordBatchFileWriter]:
    """Yield a record batch writer for a new IPC file, writing the random-access footer on exit."""
    file_system, path = _resolve_filesystem(uri)
    file_system.create_dir(path.rpartition("/")[0])
    options = pa.ipc.IpcWriteOptions(compression=compression, use_threads=False)
    with file_system.open_output_stream(path) as sink, pa.ipc.new_file(
        sink, schema, options=options
    ) as writer:
        yield writer


def open_file(uri: str) -> pa.ipc.RecordBatchFileReader:
    """Open an IPC file for random access. Local files are memory-mapped for zero-copy reads."""
    file_system, path = _resolve_filesystem(uri)
    return pa.ipc.open_file(
        file_system.open_input_file(path),
        options=pa.ipc.IpcReadOptions(use_threads=False),
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:") or "://" not in uri:
        return fs.LocalFileSystem(use_mmap=True), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
