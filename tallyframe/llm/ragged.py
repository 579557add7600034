"""Ragged array utilities. Variable-length rows are stored as a flat value array plus row offsets (`bounds`)."""

import numpy as np
import pyarrow as pa


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + length)`."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def find_runs(keys: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal keys."""
    bounds = (
        [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        if len(keys)
        else []
    )
    return list(map(slice, bounds, bounds[1:]))


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each row's values along the first axis. Empty rows sum to 0."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    is_nonempty = bounds[1:] > bounds[:-1]
    sums[is_nonempty] = np.add.reduceat(values, bounds[:-1][is_nonempty])
    return sums


def coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking the positions covered by at least one interval."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, 1)
    np.add.at(deltas, stops, -1)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def unpack(
    values: pa.Array, dtype: np.typing.DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy NumPy view of a string or binary array's data, and its row offsets. Nulls are not supported."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    content = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return content, (bounds - bounds[0]) // content.itemsize


def pack(content: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per row. Inverse of `unpack`."""
    buffers = [
        None,
        pa.py_buffer(bounds * content.itemsize),
        pa.py_buffer(np.ascontiguousarray(content)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values: pa.Array, rows: np.ndarray, n_rows: int) -> pa.ListArray:
    """Group values into one list per row. The values must already be sorted by row index."""
    return pa.ListArray.from_arrays(
        lengths_to_bounds(np.bincount(rows, minlength=n_rows)), values
    )
