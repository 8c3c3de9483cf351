"""Arrow and NumPy helpers for operator code that runs on executors.

Variable-length rows are stored as a flat array of values plus an array of offsets, where row
``i`` spans ``offsets[i]`` to ``offsets[i + 1]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Keep slices small: an operator's intermediate arrays are tens of times larger than its input.
_SLICE_SIZE = 1 << 20
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

ArrayFunction = Callable[[pa.Array], pa.Array]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the offsets into ``lists.flatten()``. Null lists are treated as empty."""
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten strings into UTF-8 bytes and offsets. The input must not contain nulls."""
    strings = strings.cast(pa.binary())
    joined = pc.binary_join(to_list_array([0, len(strings)], strings), b"")[
        0
    ].as_buffer()
    return np.frombuffer(joined, np.uint8), lengths_to_offsets(
        pc.binary_length(strings).to_numpy()
    )


def flatten_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten strings into code points and offsets. The input must not contain nulls."""
    joined = str(flatten_bytes(strings)[0], "utf-8").encode("utf-32-le")
    return np.frombuffer(joined, np.uint32), lengths_to_offsets(
        pc.utf8_length(strings).to_numpy()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


@dataclass(frozen=True)
class DictionaryEncodedWords:
    """Words stored as indices into ``distinct``, so each unique word is processed only once."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def coded(cls, words: pa.Array, offsets: np.ndarray) -> DictionaryEncodedWords:
        encoded = pc.dictionary_encode(words)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def split(cls, texts: pa.Array) -> DictionaryEncodedWords:
        """Split texts on runs of ASCII whitespace (space, tab, LF, VT, FF and CR)."""
        pieces = pc.ascii_split_whitespace(texts)
        non_empty = pc.binary_length(pieces.flatten()).to_numpy() > 0
        return cls.coded(
            pieces.flatten().filter(non_empty),
            lengths_to_offsets(non_empty)[list_offsets(pieces)],
        )


def _iter_slices(batch: pa.Array) -> Iterator[pa.Array]:
    length_fn = (
        pc.list_value_length if pa.types.is_list(batch.type) else pc.binary_length
    )
    starts = lengths_to_offsets(length_fn(batch).fill_null(0).to_numpy())[:-1]
    _, boundaries = np.unique(starts // _SLICE_SIZE, return_index=True)
    return (batch[start:end] for start, end in pairwise([*boundaries, len(batch)]))


def in_slices(
    fn_factory: Callable[[], ArrayFunction], column: Column, return_type: str
) -> Column:
    """Apply an array function to a string or array column, a few MB of whole rows at a time.

    ``fn_factory`` builds the function once per non-empty task. If the session has no explicit
    Arrow batch size, a lower one is set and never restored, because the plan is evaluated lazily.
    Without it, a task would hold several copies of a 64 MB batch off-heap.
    """
    conf = SparkSession.active().conf
    if conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        conf.set(_ARROW_BATCH_BYTES_KEY, 4 * _SLICE_SIZE)

    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_factory = cache(fn_factory)
        for batch in batches:
            yield from map(cached_factory(), _iter_slices(batch))
        # Release unused memory so the worker doesn't hold its peak allocation between tasks.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return arrow_udf(apply_in_slices, return_type)(column)
