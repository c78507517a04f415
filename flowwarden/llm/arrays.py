"""NumPy building blocks that tasks use on a batch of texts."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike

# The constants of the SplitMix64 generator: its increment and its two multipliers.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, one to one."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths) -> np.ndarray:
    """The bounds of consecutive stretches with these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """Which values begin a run of equal ones."""
    return np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, and where the last one ends."""
    return np.append(np.flatnonzero(changes(values)), len(values))


def distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[changes(values)]


def groups(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each label with its indexes, both in ascending order."""
    order = np.argsort(
        labels.astype(np.min_scalar_type(labels.max(initial=0))), kind="stable"
    )
    for start, end in pairwise(run_bounds(labels[order])):
        yield int(labels[order[start]]), order[start:end]


def slice_by_size(sizes, budget: int) -> list[slice]:
    """Cut a sequence into parts that pass the budget by at most their last item."""
    bounds = run_bounds(lengths_to_offsets(sizes)[:-1] // budget).tolist()
    return [slice(start, end) for start, end in pairwise(bounds)]


def text_slices(texts: pa.Array, budget: int) -> list[slice]:
    """Cut a batch into parts of about ``budget`` bytes."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy() + 1, budget)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs that some half-open spans cover, in order."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = starts[1:] > ends[:-1]
    return np.append(starts[:1], starts[1:][gaps]), np.append(
        ends[:-1][gaps], ends[-1:]
    )


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and each text's bounds in them. Null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, bounds, data = texts.buffers()
    offsets = np.frombuffer(bounds, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one integer, with zeros past the end."""
    return np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the number of words in each text.

    Words lie between ASCII white space, and A to Z count as lower case.
    """
    data, offsets = flatten(texts)
    data = np.insert(data, offsets, ord(" "))
    data |= (data - ord("A") < 26).view(np.uint8) << 5
    blank = (data == ord(" ")) | (data - ord("\t") < 5)
    starts, ends = (np.flatnonzero(blank[1:] != blank[:-1]) + 1).reshape(-1, 2).T
    lengths = ends - starts
    lanes = sliding_uint64(data)
    hashes = (
        lanes[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    ) + lengths.view("u8") * GOLDEN_GAMMA

    longer = np.flatnonzero(lengths > 8)
    more_lanes = (lengths[longer] - 1) // 8
    word = np.repeat(longer, more_lanes)
    skipped = 8 * concat_ranges(1, more_lanes)
    rest = lanes[starts[word] + skipped] & _LOW_BYTE_MASKS.take(
        lengths[word] - skipped, mode="clip"
    )
    np.add.at(hashes, word, mix64(rest + skipped.view("u8") * GOLDEN_GAMMA))
    return mix64(hashes), np.diff(
        np.searchsorted(starts, offsets + np.arange(len(offsets)))
    )


def pack(values: np.ndarray) -> bytes:
    """Compress a one-dimensional array. Bytes of equal rank are stored together, as they agree."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return len(values).to_bytes(4) + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(packed: bytes, dtype: DTypeLike) -> np.ndarray:
    count = int.from_bytes(packed[:4])
    width = np.dtype(dtype).itemsize
    planes = np.frombuffer(pa.decompress(packed[4:], count * width, "zstd"), np.uint8)
    return planes.reshape(width, count).T.flatten().view(dtype)


def unpack_all(parts: list[bytes], dtype: DTypeLike) -> np.ndarray:
    return np.concatenate(
        [np.empty(0, dtype), *(unpack(part, dtype) for part in parts)]
    )
