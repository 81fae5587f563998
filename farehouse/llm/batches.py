"""Conversions between Arrow batches and flat NumPy arrays within a Spark task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farehouse.sources.scratch import distribute_package

# Intermediate arrays use up to 100 bytes per character, so process text in slices of this size to limit memory.
SLICE_BYTES = 800_000


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``start, ..., start + length - 1`` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


@dataclass(frozen=True)
class Ragged:
    """A ragged array of variable-length rows, where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: Sequence[int]) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_rows(
        cls, values: np.ndarray, row_indices: np.ndarray, n_rows: int
    ) -> "Ragged":
        """Build a ragged array from values sorted by row and the row index of each value."""
        return cls.of_lengths(values, np.bincount(row_indices, minlength=n_rows))

    @classmethod
    def from_binary(cls, column: pa.ChunkedArray, dtype: type) -> "Ragged":
        """Deserialize a binary column produced by :meth:`to_binary`."""
        buffers = column.to_pylist()
        itemsize = np.dtype(dtype).itemsize
        return cls.of_lengths(
            np.frombuffer(b"".join(buffers), dtype),
            [len(buffer) // itemsize for buffer in buffers],
        )

    def to_binary(self) -> pa.Array:
        """Serialize each row to raw bytes, which are much cheaper to shuffle than one Spark row per value."""
        offsets = (self.bounds * self.values.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(
        self, row_indices: np.ndarray, lengths: np.ndarray | None = None
    ) -> "Ragged":
        """Select rows by index, optionally truncating them to ``lengths``."""
        lengths = self.lengths[row_indices] if lengths is None else lengths
        return Ragged.of_lengths(
            self.values[concat_ranges(self.bounds[row_indices], lengths)], lengths
        )

    def sums(self) -> np.ndarray:
        """Return the sum of each row. Empty rows sum to zero."""
        totals = np.zeros((len(self), *self.values.shape[1:]), self.values.dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(self.values, self.bounds[:-1][non_empty])
        return totals


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split a column into slices of roughly ``max_bytes``, without splitting individual texts."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    split_indices = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // max_bytes)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *split_indices.tolist(), len(texts)])
    ]


def make_text_udf(
    spark: SparkSession, func: Callable[..., list], schema: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that takes a text column plus any others and returns a struct matching ``schema``.

    ``func`` receives the columns as Arrow arrays, one slice at a time, and returns one column per field.
    """
    distribute_package(spark)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[row_slice] for column in columns))
            for row_slice in slice_by_bytes(columns[0])
        )
        return pa.concat_arrays(
            [
                pa.record_batch(result, schema=arrow_schema).to_struct_array()
                for result in results
            ]
        )

    return F.arrow_udf(process_batch, return_type)
