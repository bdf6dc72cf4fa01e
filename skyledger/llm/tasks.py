"""Utilities for Python tasks: code distribution, size-bounded batches and shared storage I/O."""

import io
import os
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import cache
from itertools import pairwise
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import SparkSession

from skyledger.session import create_scratch_folder
from skyledger.sources.files import FileStore

# Bytes of a column to process at a time. Temporary arrays use about 20 times as much memory.
SLICE_BYTES = 2 * 2**20


@cache
def ship_package(spark: SparkSession) -> None:
    """Ship this package to executors when running from a source tree they may not have."""
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    zip_path = f"{create_scratch_folder(spark, 'code')}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    store = FileStore(spark, zip_path)
    store.write(zip_path, buffer.getvalue())
    spark.sparkContext.addPyFile(store.qualified(zip_path))


def chunk_spans_by_size(
    sizes: np.ndarray, target_size: int
) -> Iterator[tuple[int, int]]:
    """Split items into consecutive spans that exceed ``target_size`` by at most their last item."""
    chunk_ids = (np.cumsum(sizes) - sizes) // target_size
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about ``size`` bytes of ``column`` each. The column must have no nulls."""
    size = size or SLICE_BYTES
    for batch in batches:
        for start, end in chunk_spans_by_size(
            pc.binary_length(batch[column]).to_numpy(), size
        ):
            yield batch.slice(start, end - start)


def flatten(values: pa.Array, dtype: str = "u1") -> tuple[np.ndarray, np.ndarray]:
    """Return string or binary values as one flat ``dtype`` array, plus the value offsets."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    items = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return items, (offsets - offsets[0]) // items.itemsize


def unflatten(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Invert ``flatten``, building one binary value per pair of consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * items.itemsize),
        pa.py_buffer(items),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme, separator, rest = path.partition(":/")
    if separator and scheme != "file":
        return fs.FileSystem.from_uri(
            f"{scheme.replace('s3a', 's3')}:/{quote(rest, safe='/:@')}"
        )
    return fs.LocalFileSystem(), (
        "/" + rest.lstrip("/") if separator else os.path.abspath(path)
    )


def open_file(path: str) -> pa.NativeFile:
    """Open a seekable file on any Arrow filesystem: a shared mount, HDFS, S3, GCS or Azure."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file and rename it, so a failed task leaves no partial output."""
    filesystem, fs_path = _resolve_filesystem(path)
    folder = fs_path.rpartition("/")[0]
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.tmp"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as file:
        yield file
    filesystem.move(temp_path, fs_path)
