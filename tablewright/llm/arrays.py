"""Vectorized operations on ragged arrays, represented as one flat array plus the length of each row."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, lit, make_valid_utf8

# A task processes this many bytes or list items at a time, so its memory usage is independent of the batch size.
SLICE_SIZE = 1 << 20
_ROW_OVERHEAD = 256
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each row's start offset in the flat array, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each pair of start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys. All ``keys`` arrays must have the same length."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_run_start)


def iter_bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices whose total size, excluding the last row, is at most ``limit``."""
    boundaries = [
        *find_run_starts(lengths_to_offsets(sizes)[:-1] // limit).tolist(),
        len(sizes),
    ]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finalizer, a well-mixed bijection."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def to_flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the offsets of a string or binary array without nulls."""
    large_binary = values.cast(pa.large_binary())
    _, offsets, data = large_binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of ``to_flat_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(items: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths).astype(np.int32), items)


def to_code_points(utf8: np.ndarray) -> np.ndarray:
    return np.frombuffer(str(utf8.data, "utf-8").encode("utf-32-le"), np.uint32)


def map_text_batches(
    batch_fn: Callable[[pa.Array], pa.Array], column: Column | str, result_type: str
) -> Column:
    """Apply ``batch_fn`` to a string column in size-bounded batches, without splitting individual strings.

    Nulls are passed as empty strings, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    return _make_sliced_udf(batch_fn, pc.binary_length, result_type)(
        make_valid_utf8(coalesce(column, lit("")))
    )


def map_list_batches(
    batch_fn: Callable[[pa.Array], pa.Array], column: Column | str, result_type: str
) -> Column:
    """Like ``map_text_batches``, but for an array column. Nulls are passed as empty arrays."""
    return _make_sliced_udf(batch_fn, pc.list_value_length, result_type)(
        coalesce(column, array())
    )


def map_binary_batches(
    batch_fn: Callable[[pa.Array], pa.Array], column: Column | str, result_type: str
) -> Column:
    """Like ``map_text_batches``, but for a binary column without nulls."""
    return _make_sliced_udf(batch_fn, pc.binary_length, result_type)(column)


def _make_sliced_udf(
    batch_fn: Callable, size_fn: Callable, result_type: str
) -> Callable[[Column | str], Column]:
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_bounded_slices(
                size_fn(batch).to_numpy() + _ROW_OVERHEAD, SLICE_SIZE
            ):
                yield batch_fn(batch[row_slice])

    _set_default_arrow_batch_size(SparkSession.active())
    # The UDF is deterministic, but without this flag Spark evaluates it once for a filter and again for the output.
    return arrow_udf(process_batches, result_type).asNondeterministic()


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Use a small Arrow batch size unless the session already configures one.

    An executor holds several off-heap copies of each batch, which adds up to hundreds of megabytes at Spark's
    default size.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4 * SLICE_SIZE)
