"""Conversions between Arrow columns and the flat NumPy arrays used in executor tasks."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import repeat
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# MLlib vector storage format: the struct fields and the codes used in the `type` field.
_VECTOR_FIELDS = ["type", "size", "indices", "values"]
_SPARSE, _DENSE = 0, 1

# Keep slices small: intermediate arrays use many times the memory of the input text.
_SLICE_BYTES = 1 << 18

# Up to this many terms per lookup token, rehashing all terms is faster than a cached dict lookup.
_TERMS_PER_TOKEN = 2

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)


def pieces(rows: Rows, size: int = _SLICE_BYTES) -> Iterator[Rows]:
    """Split a batch into slices of about `size` bytes to limit memory usage on long texts."""
    step = max(1, math.ceil(len(rows) * size / max(rows.nbytes, 1)))
    return (rows.slice(start, step) for start in range(0, max(len(rows), 1), step))


def map_slices(func: Callable[[pa.Array], pa.Array], values: pa.Array) -> pa.Array:
    """Apply a row-wise function to each slice of a batch and concatenate the results."""
    result = pa.concat_arrays([func(chunk) for chunk in pieces(values)])
    release_memory()
    return result


def release_memory() -> None:
    """Release unused Arrow memory, which a reused worker would otherwise hold even while idle."""
    pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each (start, length) pair."""
    indices = (starts + lengths - lengths.cumsum()).repeat(lengths)
    indices += np.arange(len(indices))
    return indices


def positions_in(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in `value_set`, or -1 if not found."""
    return pc.index_in(values, value_set=value_set).fill_null(-1).to_numpy()


class TermIndex:
    """Cached version of `positions_in` that avoids rehashing all terms on every lookup."""

    def __init__(self, terms: pa.Array):
        self._terms = terms

    @cached_property
    def _by_term(self) -> dict[str, int]:
        terms = self._terms.to_numpy(zero_copy_only=False)
        return dict(zip(terms[::-1], reversed(range(len(terms)))))

    def of(self, tokens: pa.Array) -> np.ndarray:
        """Return the index of each token's first occurrence in the terms, or -1 if not found."""
        if len(self._terms) <= _TERMS_PER_TOKEN * len(tokens):
            return positions_in(tokens, self._terms)
        encoded = tokens.dictionary_encode(null_encoding="encode")
        term_ids = map(
            self._by_term.get,
            encoded.dictionary.to_numpy(zero_copy_only=False),
            repeat(-1),
        )
        return np.fromiter(term_ids, np.int32)[encoded.indices.to_numpy()]


def positions_in_sorted(values: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    """Return the index of each non-negative value in ascending `sorted_keys`, or -1 if absent."""
    upper_bound = sorted_keys[-1] + 1 if len(sorted_keys) else 0
    lookup_table = np.full(upper_bound + 1, -1, np.int32)
    lookup_table[sorted_keys] = np.arange(len(sorted_keys))
    return lookup_table[np.minimum(values, upper_bound)]


def unpack_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Split a list column into offsets and elements. Null lists are treated as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return (
        lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
        lists.flatten(),
    )


def pack_lists(offsets: np.ndarray, elements: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list column from offsets and elements. Inverse of `unpack_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), elements)


def filter_lists(
    offsets: np.ndarray, elements: pa.Array, mask: np.ndarray
) -> pa.ListArray:
    """Build a list column containing only the elements where `mask` is true."""
    return pack_lists(lengths_to_offsets(mask)[offsets], elements.filter(mask))


def pack_structs(offsets: np.ndarray, **fields: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list-of-structs column from one flat array per field."""
    return pack_lists(
        offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )


def pack_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row, flattening any extra axes."""
    width = int(np.prod(matrix.shape[1:]))
    return pack_lists(np.arange(len(matrix) + 1) * width, matrix.ravel())


def unpack_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a list column to a matrix with one row per list. Requires at least one list."""
    return unpack_lists(lists)[1].to_numpy().reshape(len(lists), -1)


def pack_binary(offsets: np.ndarray, elements: np.ndarray) -> pa.Array:
    """Pack each segment into one binary value.

    Spark copies binary values in bulk, whereas it converts lists element by element.
    """
    byte_offsets = (offsets * elements.itemsize).astype(np.int64)
    data = np.ascontiguousarray(elements).view(np.uint8)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_binary(
    values: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> np.ndarray:
    """Decode the segments written by `pack_binary` into one flat array."""
    return np.frombuffer(b"".join(value.as_buffer() for value in values), dtype)


def unpack_binary_with_offsets(
    values: pa.Array, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Split a binary column into offsets and zero-copy elements. Inverse of `pack_binary`."""
    _, byte_offsets, data = values.buffers()
    offset_dtype = np.int64 if pa.types.is_large_binary(values.type) else np.int32
    byte_offsets = np.frombuffer(
        byte_offsets, offset_dtype, values.offset + len(values) + 1
    )[values.offset :]
    elements = np.frombuffer(data, np.uint8)[byte_offsets[0] : byte_offsets[-1]].view(
        dtype
    )
    return (byte_offsets - byte_offsets[0]).astype(
        np.int64
    ) // elements.itemsize, elements


class SparseRows(NamedTuple):
    """A matrix in compressed sparse row (CSR) format."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @property
    def height(self) -> int:
        return len(self.offsets) - 1

    def entries_in(
        self, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (row, index in `columns`, value) arrays for entries in the sorted `columns`."""
        positions = positions_in_sorted(self.columns, columns)
        matches = np.flatnonzero(positions >= 0)
        return owners(self.offsets)[matches], positions[matches], self.values[matches]

    def dense(self, columns: np.ndarray, absent: float = 0.0) -> np.ndarray:
        """Return the sorted `columns` as a dense matrix, filling missing entries with `absent`."""
        rows, positions, values = self.entries_in(columns)
        matrix = np.full((self.height, len(columns)), absent)
        matrix[rows, positions] = values
        return matrix


class DictionaryEncodedRows(NamedTuple):
    """Sparse rows with low-cardinality entries: code c maps to `values[c]` in `columns[c]`."""

    offsets: np.ndarray
    codes: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def unpack_vectors(vectors: pa.StructArray) -> SparseRows:
    """Convert a column of MLlib vectors, which may mix sparse and dense, to CSR format."""
    vector_types, _, indices, values = vectors.flatten()
    offsets, elements = unpack_lists(values)
    lengths = np.diff(offsets)
    is_sparse = vector_types.fill_null(_SPARSE).to_numpy() == _SPARSE
    columns = indices.flatten().to_numpy()
    if not is_sparse.all():
        sparse_columns = columns
        columns = concat_ranges(np.zeros_like(lengths), lengths)
        columns[is_sparse.repeat(lengths)] = sparse_columns
    return SparseRows(offsets, columns, elements.to_numpy())


def pack_sparse_vectors(rows: SparseRows, width: int) -> pa.StructArray:
    """Convert CSR rows to a column of sparse MLlib vectors."""
    fields = [
        np.full(rows.height, _SPARSE, np.int8),
        np.full(rows.height, width, np.int32),
        pack_lists(rows.offsets, rows.columns.astype(np.int32)),
        pack_lists(rows.offsets, rows.values.astype(np.float64)),
    ]
    return pa.StructArray.from_arrays(fields, _VECTOR_FIELDS)


def pack_dense_vectors(matrix: np.ndarray) -> pa.StructArray:
    """Convert a matrix to a column of dense MLlib vectors."""
    fields = [
        np.full(len(matrix), _DENSE, np.int8),
        pa.nulls(len(matrix), pa.int32()),
        pa.nulls(len(matrix), pa.list_(pa.int32())),
        pack_matrix(matrix),
    ]
    return pa.StructArray.from_arrays(fields, _VECTOR_FIELDS)
