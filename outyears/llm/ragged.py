"""Ragged arrays: variable-length rows in one flat NumPy array, for vectorised batch processing."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_arrow(cls, array: pa.Array | pa.ChunkedArray, dtype=np.uint8) -> "Ragged":
        """Read each string or binary value as a row of ``dtype``. Nulls become empty rows."""
        array = array.cast(pa.large_binary()).fill_null(b"")
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, array.offset * 8)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow binary array with one value per row."""
        offsets = pa.array(self.offsets * self.values.itemsize).cast(pa.int32())
        buffers = [
            None,
            offsets.buffers()[1],
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def per_value(self, per_row: np.ndarray) -> np.ndarray:
        """Repeat each element of ``per_row`` once for every value in the corresponding row."""
        return np.repeat(per_row, self.lengths())

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return self.per_value(np.arange(len(self)))

    def places(self) -> np.ndarray:
        """Return the zero-based position of each value within its row."""
        return np.arange(len(self.values)) - self.per_value(self.offsets[:-1])

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values selected by ``mask`` in each row."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def take(self, rows: np.ndarray) -> "Ragged":
        return spans(self.values, self.offsets[rows], self.offsets[rows + 1])

    def joined(self, bounds: np.ndarray) -> "Ragged":
        """Concatenate the rows between each pair of consecutive ``bounds`` into a single row."""
        return Ragged(self.values, self.offsets[bounds])


def spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Ragged:
    """Gather the slices ``values[start:end]`` into a ragged array."""
    layout = Ragged.of_lengths(values, ends - starts)
    indices = layout.per_value(starts - layout.offsets[:-1])
    indices += np.arange(len(indices))
    return Ragged(values[indices], layout.offsets)


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values of an unsigned array and the inverse indices.

    Packing each value's index into its low bits lets a plain sort do nearly all the work of a much
    slower ``argsort``. Values that differ only in those bits are ordered in a second pass.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = hashes.astype(np.uint64)
    order <<= np.uint64(64 - 8 * hashes.itemsize)
    order &= ~index_mask
    order |= np.arange(len(hashes), dtype=np.uint64)
    order.sort()
    order &= index_mask
    order = order.view(np.int64)
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        exact_order = sorted_hashes.argsort(kind="stable")
        order = order.take(exact_order)
        sorted_hashes = sorted_hashes.take(exact_order)
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    inverse = np.empty(len(hashes), np.intp)
    inverse[order] = is_first.cumsum() - 1
    return sorted_hashes.compress(is_first), inverse


def find(keys: np.ndarray, lookup_table: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``lookup_table``, or -1 if it is missing."""
    return pc.index_in(pa.array(keys), pa.array(lookup_table)).fill_null(-1).to_numpy()
