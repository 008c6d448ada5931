"""Helpers for processing Arrow batches inside Spark tasks."""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

MAX_BROADCAST_BYTES = 512 << 20

# A task processes about this much text at a time, which bounds the size of its arrays.
SLICE_BYTES = 1 << 20
BATCH_BYTES = 4 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


class _PickledValue:
    """Unpickles to the wrapped value. A plain broadcast would not ship its class definitions."""

    def __init__(self, value: object):
        self.payload = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self.payload,)


def broadcast_model(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a model after checking its size. Each Python worker loads it once."""
    pickled = _PickledValue(value)
    if len(pickled.payload) > MAX_BROADCAST_BYTES:
        raise ValueError(
            f"a {type(value).__name__} of {len(pickled.payload)} bytes is too large"
        )
    return spark.sparkContext.broadcast(pickled)


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Lower the session's Arrow batch size to ``BATCH_BYTES``, unless it is already configured.

    By default a batch of texts grows to 64 MiB, and allocating new buffers of that size for every
    batch can cost an executor more than processing the texts.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONF, None) is None:
        conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)
    return df


def iter_slice_bounds(
    values: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Yield row ranges of about ``target_bytes`` of non-null ``values``, never splitting a value."""
    row_bytes = pc.binary_length(values).to_numpy().astype(np.int64) + 1
    return pairwise(
        [
            *find_run_starts(
                (np.cumsum(row_bytes) - row_bytes) // target_bytes
            ).tolist(),
            len(values),
        ]
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    target_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices with about ``target_bytes`` of data in ``column``."""
    for batch in batches:
        for start, stop in iter_slice_bounds(batch[column], target_bytes):
            yield batch.slice(start, stop - start)


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and the offsets that delimit them."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` at ``offsets``, given in elements."""
    byte_offsets = (offsets * data.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal ``values``."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)
