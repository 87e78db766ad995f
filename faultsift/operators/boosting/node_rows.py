"""In-memory representation of a tree node's binned rows within a single task."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from faultsift.operators import arrays
from faultsift.operators.boosting.training_set import Cuts

# Rows are processed in blocks of about this many values, so temporary arrays fit in the CPU cache.
_VALUES_PER_BLOCK = 1 << 15

# A split feature present in at least this fraction of the rows is cached as a dense column.
_DENSITY_THRESHOLD = 1 / 8

_ROW_MASK = 0xFFFFFFFF


class NodeRows:
    """Binned rows and their derivatives. Temporary arrays scale with block size, not node size.

    Args:
        cuts: The cuts that the rows are binned by.
        offsets: The start offset of each row in `listed`, followed by the end of the last row.
        listed: The cut IDs of all rows, concatenated in row order.
        derivatives: Each row's gradient and hessian, as g + ih.
    """

    def __init__(
        self,
        cuts: Cuts,
        offsets: np.ndarray,
        listed: np.ndarray,
        derivatives: np.ndarray,
    ):
        self.cuts = cuts
        self.offsets = offsets
        self.lengths = offsets[1:] - offsets[:-1]
        self.listed = listed
        self.derivatives = derivatives
        self._columns: dict[int, np.ndarray] = {}

    def __len__(self) -> int:
        return len(self.derivatives)

    @property
    def size(self) -> int:
        """The number of values plus the number of rows."""
        return len(self.listed) + len(self)

    def size_within(self, usable: np.ndarray) -> int:
        """Return the size of `only(usable)` without building it."""
        counts = (
            np.count_nonzero(usable.take(cut_ids)) for _, cut_ids in self._stretches()
        )
        return int(sum(counts)) + len(self)

    def take(self, row_ids: np.ndarray) -> NodeRows:
        """Return the rows at the given indices."""
        csr_arrays = arrays.unpack_binary_with_offsets(
            self._packed.take(row_ids), self.listed.dtype
        )
        return NodeRows(self.cuts, *csr_arrays, self.derivatives[row_ids])

    def histogram(self) -> np.ndarray:
        """Return, for each cut, the sum of the derivatives of the rows that contain it."""
        sums = np.zeros(len(self.cuts), complex)
        for block, cut_ids in self._stretches():
            np.add.at(
                sums, cut_ids, self.derivatives[block].repeat(self.lengths[block])
            )
        return sums

    def histogram_of(self, row_ids: np.ndarray) -> np.ndarray:
        """Return the histogram of the given rows. Small selections are summed without `take`."""
        lengths = self.lengths[row_ids]
        if lengths.sum() > _VALUES_PER_BLOCK:
            return self.take(row_ids).histogram()
        sums = np.zeros(len(self.cuts), complex)
        cut_ids = self.listed.take(
            arrays.concat_ranges(self.offsets[row_ids], lengths)
        ).astype(np.intp)
        np.add.at(sums, cut_ids, self.derivatives[row_ids].repeat(lengths))
        return sums

    def lowest(self, value_by_cut: np.ndarray, default: int) -> np.ndarray:
        """Return the minimum of `value_by_cut` over each row's cuts, or `default` if empty."""
        row_mins = np.full(len(self), default, value_by_cut.dtype)
        for block, cut_ids in self._stretches():
            non_empty = block.start + np.flatnonzero(self.lengths[block])
            starts = self.offsets[non_empty] - self.offsets[block.start]
            row_mins[non_empty] = np.minimum.reduceat(value_by_cut[cut_ids], starts)
        return row_mins

    def narrowed(self, selected_cuts: np.ndarray) -> NodeRows:
        """Rebin the rows using only `selected_cuts`, which must be in ascending order."""
        stops = self.cuts.stops[selected_cuts]
        spans = (
            np.minimum(np.append(selected_cuts[1:], stops[-1:]), stops) - selected_cuts
        )
        cut_mapping = np.full(
            len(self.cuts), len(selected_cuts), np.min_scalar_type(len(selected_cuts))
        )
        cut_mapping[arrays.concat_ranges(selected_cuts, spans)] = np.arange(
            len(selected_cuts)
        ).repeat(spans)
        return self._rebinned(self.cuts.subset(selected_cuts), cut_mapping)

    def only(self, usable: np.ndarray) -> NodeRows:
        """Filter each row's entries to the cuts in the `usable` mask, preserving cut IDs."""
        cut_mapping = np.where(usable, np.arange(len(usable)), len(usable))
        return self._rebinned(self.cuts, cut_mapping.astype(self.cuts.number_type))

    def _rebinned(self, cuts: Cuts, cut_mapping: np.ndarray) -> NodeRows:
        """Remap cut IDs with `cut_mapping`, dropping any that are out of range for `cuts`."""
        lengths, chunks = np.empty_like(self.lengths), []
        for block, cut_ids in self._stretches():
            cut_ids = cut_mapping.take(cut_ids)
            valid_idx = np.flatnonzero(cut_ids < len(cuts))
            block_offsets = self.offsets[block.start : block.stop + 1]
            lengths[block] = np.diff(
                valid_idx.searchsorted(block_offsets - block_offsets[0])
            )
            chunks.append(cut_ids.take(valid_idx))
        csr_arrays = arrays.lengths_to_offsets(lengths), np.concatenate(chunks)
        return NodeRows(cuts, *csr_arrays, self.derivatives)

    def holders(self, cut: int) -> np.ndarray:
        """Return the indices of the rows that lie above a cut."""
        return self._entries_above(cut) & _ROW_MASK

    def lie_above(self, cut: int, row_ids: np.ndarray) -> np.ndarray:
        """Return a boolean mask of which of the given rows lie above a cut."""
        first_cut = int(self.cuts.stops.searchsorted(cut, "right"))
        if first_cut not in self._columns:
            entries = self._entries_above(first_cut)
            if len(entries) < _DENSITY_THRESHOLD * len(self):
                is_above = np.zeros(len(self), bool)
                is_above[self.holders(cut)] = True
                return is_above[row_ids]
            bins = np.zeros(
                len(self), np.min_scalar_type(self.cuts.stops[cut] - first_cut)
            )
            bins[entries & _ROW_MASK] = (entries >> 32) - first_cut + 1
            self._columns[first_cut] = bins
        return self._columns[first_cut][row_ids] > int(cut - first_cut)

    def _entries_above(self, cut: int) -> np.ndarray:
        start, stop = self._by_cut.searchsorted([cut << 32, self.cuts.stops[cut] << 32])
        return self._by_cut[start:stop]

    @cached_property
    def _by_cut(self) -> np.ndarray:
        """An inverted index of sorted (cut, row) pairs, each packed into one int64."""
        entries = np.empty(len(self.listed), np.int64)
        for block, cut_ids in self._stretches():
            row_ids = np.arange(block.start, block.stop).repeat(self.lengths[block])
            entries[self.offsets[block.start] : self.offsets[block.stop]] = (
                cut_ids << 32 | row_ids
            )
        entries.sort()
        return entries

    @cached_property
    def _packed(self) -> pa.Array:
        return arrays.pack_binary(self.offsets, self.listed)

    def _stretches(self) -> Iterator[tuple[slice, np.ndarray]]:
        boundaries = np.arange(_VALUES_PER_BLOCK, len(self.listed), _VALUES_PER_BLOCK)
        for start, stop in pairwise(
            [0, *self.offsets.searchsorted(boundaries).tolist(), len(self)]
        ):
            cut_ids = self.listed[self.offsets[start] : self.offsets[stop]]
            yield slice(start, stop), cut_ids.astype(np.int64)
