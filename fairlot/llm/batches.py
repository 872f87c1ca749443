"""Helpers for processing Arrow batches of variable-length rows, such as texts and lists, in size-bounded chunks."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batch size to ``BATCH_BYTES``, unless a limit is already configured.

    Spark's default allows thousands of full texts per batch, and the JVM and the Python worker each hold several times
    the batch size off-heap. The setting must stay in place because plans are evaluated lazily. Rows are never split.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list, or 0 for null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Split ``values`` at ``offsets`` into an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Split ``values`` at ``offsets`` into one binary value per segment, without copying the data."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def from_binary_array(
    array: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets; the inverse of ``to_binary_array``. Strings are read as UTF-8 bytes."""
    array = array.cast(pa.binary())
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        array.offset : array.offset + len(array) + 1
    ]
    values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert numeric lists to a matrix, truncating or zero-padding each row to ``width`` columns."""
    vectors = pc.list_slice(vectors, 0, width)
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < list_lengths(vectors)[:, None]] = values
    return matrix


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive rows whose ``sizes`` total at most ``max_size``. Oversized rows get their own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch],
    get_row_sizes: Callable[[pa.RecordBatch], np.ndarray],
    target_size: int,
) -> Iterator[pa.Table]:
    """Regroup ``batches`` into tables, preserving row order. Each table ends once its size reaches ``target_size``."""
    buffered, remaining = [], target_size
    for batch in batches:
        sizes = get_row_sizes(batch)
        while (last := int(np.searchsorted(np.cumsum(sizes), remaining))) < len(sizes):
            yield pa.Table.from_batches([*buffered, batch[: last + 1]])
            buffered = []
            remaining = target_size
            batch = batch[last + 1 :]
            sizes = sizes[last + 1 :]
        if len(sizes):
            buffered.append(batch)
            remaining -= int(sizes.sum())
    if buffered:
        yield pa.Table.from_batches(buffered)
