"""Convert Arrow batches to flat NumPy arrays for vectorized document processing."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTES_PER_ROW = 256


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: Iterable[int]) -> Self:
        """Split ``values`` into consecutive rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> Self:
        """Build from an Arrow list column. Nulls become empty rows."""
        lengths = np.asarray(pc.list_value_length(lists).fill_null(0))
        return cls.of_lengths(np.asarray(pc.list_flatten(lists)), lengths)

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> Self:
        """Build from the UTF-8 bytes of a string column. Nulls become empty rows."""
        binary = texts.fill_null("").cast(pa.large_binary())
        _, offsets, data = binary.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def reduce(self, values: np.ndarray, ufunc: np.ufunc = np.add) -> np.ndarray:
        """Reduce ``values`` per row using this array's offsets. Empty rows reduce to 0."""
        is_nonempty = self.lengths > 0
        reduced = ufunc.reduceat(values, self.offsets[:-1][is_nonempty])
        result = np.zeros((len(self), *values.shape[1:]), reduced.dtype)
        result[is_nonempty] = reduced
        return result

    def take(self, indices: np.ndarray) -> Self:
        """Return the rows at the given indices."""
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        return self.of_lengths(
            self.values[concat_ranges(self.offsets[indices], lengths)], lengths
        )

    def where(self, mask: np.ndarray) -> Self:
        """Filter the values within each row by a boolean ``mask``."""
        return self.of_lengths(self.values[mask], self.reduce(mask))

    def distinct(self) -> tuple[Self, np.ndarray]:
        """Return each row's distinct values in ascending order and their counts in that row."""
        sorted_rows = type(self)(self.values.copy(), self.offsets)
        for row in sorted_rows:
            row.sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.offsets] = True
        return sorted_rows.where(is_first[:-1]), np.diff(np.flatnonzero(is_first))

    def to_lists(self) -> pa.ListArray:
        """Convert the rows to an Arrow list column."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.LargeBinaryArray:
        """Return the raw bytes of each row as an Arrow binary column."""
        buffers = [
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), [None, *buffers])


class SparseRows(NamedTuple):
    """Sparse rows stored as per-row feature indices (``features``) and matching ``values``."""

    features: RaggedArray
    values: np.ndarray

    def take(self, indices: np.ndarray) -> "SparseRows":
        """Return the rows at the given indices."""
        values = RaggedArray(self.values, self.features.offsets)
        return SparseRows(self.features.take(indices), values.take(indices).values)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def slice_batches_by_text_size(
    batches: Iterable[pa.RecordBatch], megabytes: int = 1
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with roughly ``megabytes`` of ``text`` each to bound task memory usage.

    Documents are never split, so a slice may exceed that size by one document.
    """
    for batch in batches:
        sizes = (
            np.asarray(pc.binary_length(batch["text"]).fill_null(0), np.int64)
            + _BYTES_PER_ROW
        )
        slice_ids = (np.cumsum(sizes) - sizes) // (megabytes * 2**20)
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def apply_text_udf(
    batch_fn: Callable[[pa.RecordBatch], pa.Array],
    return_type: str,
    **extra_cols: Column
) -> Column:
    """Apply ``batch_fn`` as an Arrow UDF to size-bounded slices of ``text`` and ``extra_cols``."""
    column_names = ["text", *extra_cols]

    def apply_to_slices(*columns: pa.Array) -> pa.Array:
        slices = slice_batches_by_text_size(
            [pa.record_batch(list(columns), column_names)]
        )
        return pa.concat_arrays([*map(batch_fn, slices)])

    return F.arrow_udf(apply_to_slices, return_type)("text", *extra_cols.values())
