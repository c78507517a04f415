"""Distributed suffix sorting with the difference cover {1, 2} modulo 3 (DC3).

Implements the algorithm of Kärkkäinen, Sanders and Burkhardt (2006), limited to a given depth:

1. Sort the triples starting at the sampled positions (those not divisible by 3) and assign them
   lexicographic names, which are order-preserving integer ids.
2. Rank the sampled suffixes by recursively suffix-sorting the string of names to a third of the
   depth.
3. Merge in the remaining suffixes. Any two positions are both sampled after a shift of at most 2,
   so a few symbols and one rank determine their order.

The text is a DataFrame of blocks, and compared prefixes never cross a block boundary. Each block
therefore builds its keys locally, and each sort is a single sample sort over the keys of all blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise, permutations, product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwarden.llm.arrays import (
    changes,
    groups,
    lengths_to_offsets,
    pack,
    unpack,
    unpack_all,
)
from flowwarden.llm.exchange import flat_map, scatter_gather, checkpoint_and_cleanup

# Up to this depth, prefixes are no longer than the keys that recursion would produce.
_MAX_DIRECT_SORT_DEPTH = 10
_SAMPLES_PER_RANGE = 16
# A name is a range id followed by a rank within the range, with headroom for 32x the expected size.
_RANK_BYTES = 3
KEYS_PER_RANGE = 256**_RANK_BYTES // 32


class BlockedText(NamedTuple):
    """Rows of ``block``, big-endian ``symbols`` and the packed 32-bit ``starts`` to sort."""

    blocks: DataFrame
    symbol_bytes: int


def find_repeated_prefixes(
    text: BlockedText,
    depth: int,
    range_keys: int = KEYS_PER_RANGE,
    onto: DataFrame | None = None,
) -> DataFrame:
    """Find suffixes that share their first ``depth`` symbols with their predecessor in sorted order.

    Ties are broken by block and start, so every occurrence except the first is reported. Returns
    ``block`` and ``replies``, a list of packed 32-bit starts, joined to the block's row in ``onto``.
    """
    blocks, order = _build_suffix_order(text, depth, range_keys)

    def select_repeated_starts(
        _: int, starts: np.ndarray, ranks: np.ndarray, offsets: np.ndarray
    ):
        suffix_array = np.argsort(ranks, kind="stable")
        is_repeated = np.empty(len(ranks), bool)
        is_repeated[suffix_array] = ~changes(ranks[suffix_array])
        return (
            starts[low:high][is_repeated[low:high]] for low, high in pairwise(offsets)
        )

    return _sample_sort(
        blocks,
        order,
        _sample_splitters(blocks, order, range_keys),
        select_repeated_starts,
        onto,
    )


@dataclass(frozen=True)
class _PrefixOrder:
    """Suffix ordering that uses the full prefix as the sort key."""

    depth: int
    symbol_bytes: int
    classes = (0,)

    @property
    def key_bytes(self) -> int:
        return self.depth * self.symbol_bytes

    def keys(self, block: dict, starts: np.ndarray) -> np.ndarray:
        return _substrings(
            _decode_symbols(block, self.symbol_bytes), starts, self.depth
        )

    def class_of(self, keys: np.ndarray) -> np.ndarray:
        return np.zeros(len(keys), np.uint8)

    def comparable(
        self, keys: np.ndarray, key_class: int, other_class: int
    ) -> np.ndarray:
        return _as_byte_strings(keys)


@dataclass(frozen=True)
class _DifferenceCoverOrder:
    """Suffix ordering keyed on two symbols, the ranks of the next two sampled suffixes, and trailing
    symbols that the ranks may not cover. The last byte stores the residue class (start modulo 3).
    """

    depth: int
    symbol_bytes: int
    name_bytes: int
    classes = (0, 1, 2)

    @property
    def tail(self) -> int:
        return self.depth - 3 * _reduced_depth(self.depth)

    @property
    def key_bytes(self) -> int:
        return (2 + self.tail) * self.symbol_bytes + 2 * self.name_bytes + 1

    def keys(self, block: dict, starts: np.ndarray) -> np.ndarray:
        symbols = _decode_symbols(block, self.symbol_bytes)
        ranks = _prefix_ranks_by_start(block, self.name_bytes)
        parts = [
            _substrings(symbols, starts, 2),
            *(
                ranks.take(indices, axis=0)
                for indices in _next_sample_indices(starts, len(symbols))
            ),
            _substrings(symbols, starts + self.depth - self.tail, self.tail),
            (starts % 3).astype(np.uint8)[:, None],
        ]
        return np.hstack(parts)

    def class_of(self, keys: np.ndarray) -> np.ndarray:
        return keys[:, -1]

    def comparable(
        self, keys: np.ndarray, key_class: int, other_class: int
    ) -> np.ndarray:
        """Encode keys of ``key_class`` as byte strings comparable with those of ``other_class``."""
        first_shift = 1 if key_class == 0 else 0
        unused_slot = 1 if (other_class + first_shift) % 3 else 0
        unused_offset = 2 * self.symbol_bytes + unused_slot * self.name_bytes
        return _as_byte_strings(
            np.hstack(
                [keys[:, :unused_offset], keys[:, unused_offset + self.name_bytes : -1]]
            )
        )


_SuffixOrder = _PrefixOrder | _DifferenceCoverOrder


def _build_suffix_order(
    text: BlockedText, depth: int, range_keys: int
) -> tuple[DataFrame, _SuffixOrder]:
    """Return the blocks, with any ranks needed to build their sort keys, and the suffix ordering."""
    if depth <= _MAX_DIRECT_SORT_DEPTH:
        return text.blocks, _PrefixOrder(depth, text.symbol_bytes)
    reduced = _build_reduced_text(text, range_keys)
    ranked_blocks, name_bytes = _rank_prefixes(
        reduced, _reduced_depth(depth), range_keys, onto=text.blocks
    )
    return ranked_blocks, _DifferenceCoverOrder(depth, text.symbol_bytes, name_bytes)


def _build_reduced_text(text: BlockedText, range_keys: int) -> BlockedText:
    """Build the string of sampled triple names, with the starts of the suffixes that need ranks."""
    schema = "block long, symbols binary, starts binary"
    symbol_bytes, name_bytes = text.symbol_bytes, 3 * text.symbol_bytes
    # Triples narrower than a generated name are used directly as names. Wider ones must be sorted.
    use_raw_triples = name_bytes <= _RANK_BYTES

    def sample_triples(block: dict) -> Iterator[tuple]:
        starts = np.sort(_sample_positions(len(block["symbols"]) // symbol_bytes))
        yield block["block"], block["symbols"], pack(starts.astype(np.int32))

    def reduce_block(block: dict) -> Iterator[tuple]:
        length = block["n_bytes"] // symbol_bytes
        positions = _sample_positions(length)
        if use_raw_triples:
            names = _substrings(_decode_symbols(block, symbol_bytes), positions, 3)
        else:
            names = _prefix_ranks_by_start(block, name_bytes).take(positions, axis=0)
        needs_rank = np.zeros(len(positions), bool)
        for sample_indices in _next_sample_indices(
            unpack(block["starts"], np.int32), length
        ):
            needs_rank[sample_indices] = True
        yield block["block"], names.tobytes(), pack(
            np.flatnonzero(needs_rank).astype(np.int32)
        )

    blocks = text.blocks.withColumn("n_bytes", F.length("symbols"))
    if not use_raw_triples:
        triples = BlockedText(
            checkpoint_and_cleanup(flat_map(text.blocks, sample_triples, schema)),
            symbol_bytes,
        )
        blocks, name_bytes = _rank_prefixes(
            triples, 3, range_keys, onto=blocks.drop("symbols")
        )
    return BlockedText(
        checkpoint_and_cleanup(flat_map(blocks, reduce_block, schema)), name_bytes
    )


def _rank_prefixes(
    text: BlockedText, depth: int, range_keys: int, onto: DataFrame
) -> tuple[DataFrame, int]:
    """Assign an order-preserving integer name to each suffix's prefix.

    Returns the names as ``replies`` joined to each block's row in ``onto``, and their width in bytes.
    """
    blocks, order = _build_suffix_order(text, depth, range_keys)
    splitters = _sample_splitters(blocks, order, range_keys)
    name_bytes = ((2 * len(splitters)).bit_length() + 7) // 8 + _RANK_BYTES

    def assign_names(
        range_id: int, starts: np.ndarray, ranks: np.ndarray, offsets: np.ndarray
    ):
        if ranks.max() >= 256**_RANK_BYTES:
            raise OverflowError(
                "A range holds too many keys to name them; lower range_keys"
            )
        names = (
            (range_id * 256**_RANK_BYTES + ranks)
            .astype(">i8")
            .view(np.uint8)
            .reshape(-1, 8)
        )
        return np.split(_build_records(starts, names[:, -name_bytes:]), offsets[1:-1])

    return _sample_sort(blocks, order, splitters, assign_names, onto), name_bytes


def _sample_splitters(
    blocks: DataFrame, order: _SuffixOrder, range_keys: int
) -> np.ndarray:
    """Sample sorted splitters that partition the keys into ranges of about ``range_keys`` keys."""

    def sample_keys(block: dict) -> Iterator[tuple]:
        starts = unpack(block["starts"], np.int32)
        draws = np.random.default_rng(block["block"]).random(len(starts))
        yield (
            order.keys(
                block, starts[draws < _SAMPLES_PER_RANGE / range_keys]
            ).tobytes(),
        )

    samples = flat_map(blocks, sample_keys, "keys binary").toArrow()["keys"].to_pylist()
    keys = np.frombuffer(b"".join(samples), np.uint8).reshape(-1, order.key_bytes)
    return keys[np.argsort(_rank_keys(order, keys))][
        _SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE
    ]


def _sample_sort(
    blocks: DataFrame,
    order: _SuffixOrder,
    splitters: np.ndarray,
    build_responses: Callable,
    onto: DataFrame | None,
) -> DataFrame:
    """Rank each key within its range and send the output of ``build_responses`` back to the blocks.

    Hot keys are almost certain to be sampled as splitters. To limit skew, keys equal to a splitter
    get a dedicated range, to which each block sends only its first occurrence. The block's other
    occurrences are ranked separately.
    """

    def build_requests(block: dict) -> Iterator[tuple]:
        starts = unpack(block["starts"], np.int32)
        keys = order.keys(block, starts)
        records = _build_records(starts, keys)
        for range_id, indices in groups(_assign_ranges(order, keys, splitters)):
            is_hot_key = range_id % 2 == 1 and len(indices) > 1
            yield range_id, is_hot_key, pack(records.take(indices))
            if is_hot_key:
                yield range_id, False, pack(records.take(indices[:1]))

    def handle_requests(range_id: int, payloads: list[bytes]) -> Iterator[bytes]:
        requests = [
            unpack(payload, _record_dtype(order.key_bytes)) for payload in payloads
        ]
        records = np.concatenate(requests)
        offsets = lengths_to_offsets([len(request) for request in requests])
        return map(
            pack,
            build_responses(
                range_id, records["start"], _rank_keys(order, records["key"]), offsets
            ),
        )

    return scatter_gather(blocks, build_requests, handle_requests, onto)


def _assign_ranges(
    order: _SuffixOrder, keys: np.ndarray, splitters: np.ndarray
) -> np.ndarray:
    """Return each key's range id: twice the count of smaller splitters, plus 1 if it equals a splitter."""
    num_smaller = np.zeros(len(keys), np.int64)
    is_splitter = np.zeros(len(keys), bool)
    keys_by_class = {
        key_class: (indices, keys.take(indices, axis=0))
        for key_class, indices in groups(order.class_of(keys))
    }
    for key_class, (other_class, splitter_indices) in product(
        keys_by_class, groups(order.class_of(splitters))
    ):
        indices, class_keys = keys_by_class[key_class]
        search_keys = order.comparable(class_keys, key_class, other_class)
        boundaries = order.comparable(
            splitters[splitter_indices], other_class, key_class
        )
        insertion_points = np.searchsorted(boundaries, search_keys)
        num_smaller[indices] += insertion_points
        is_splitter[indices] |= (
            boundaries.take(insertion_points, mode="clip") == search_keys
        )
    return 2 * num_smaller + is_splitter


def _rank_keys(order: _SuffixOrder, keys: np.ndarray) -> np.ndarray:
    """Rank each key by the number of smaller keys, sorting each class and then merging the runs."""
    ranks, runs = np.zeros(len(keys), np.int64), {}
    for key_class, indices in groups(order.class_of(keys)):
        encoded_keys = order.comparable(
            keys.take(indices, axis=0), key_class, key_class
        )
        sort_order = np.argsort(encoded_keys)
        indices = indices[sort_order]
        ranks[indices] = np.maximum.accumulate(
            np.arange(len(indices)) * changes(encoded_keys[sort_order])
        )
        runs[key_class] = indices, keys.take(indices, axis=0)
    for key_class, other_class in permutations(runs, 2):
        (indices, class_keys), (_, other_keys) = runs[key_class], runs[other_class]
        run_pair = [
            order.comparable(class_keys, key_class, other_class),
            order.comparable(other_keys, other_class, key_class),
        ]
        # On two sorted runs, the stable sort is a single merge.
        merge_order = np.argsort(np.concatenate(run_pair), kind="stable")
        ranks[indices] += np.flatnonzero(merge_order < len(indices)) - np.arange(
            len(indices)
        )
    return ranks


def _reduced_depth(depth: int) -> int:
    """Return the number of complete triples that fit in a prefix after a shift of up to 2."""
    return (depth - 2) // 3


def _sample_positions(length: int) -> np.ndarray:
    """Return the start positions of the sampled triples, in reduced text order."""
    return np.concatenate([np.arange(1, length - 2, 3), np.arange(2, length - 2, 3)])


def _next_sample_indices(starts: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """Yield the reduced text indices of the first two sampled positions at or after each start."""
    residues = starts % 3
    for positions in (starts + (residues == 0), starts + 2 - (residues == 1)):
        yield positions // 3 + (positions % 3 == 2) * ((length - 1) // 3)


def _record_dtype(key_bytes: int) -> np.dtype:
    return np.dtype([("start", "i4"), ("key", "u1", (key_bytes,))])


def _build_records(starts: np.ndarray, keys: np.ndarray) -> np.ndarray:
    records = np.empty(len(starts), _record_dtype(keys.shape[1]))
    records["start"], records["key"] = starts, keys
    return records


def _decode_symbols(block: dict, width: int) -> np.ndarray:
    return np.frombuffer(block["symbols"], np.uint8).reshape(-1, width)


def _prefix_ranks_by_start(block: dict, width: int) -> np.ndarray:
    records = unpack_all(block["replies"], _record_dtype(width))
    ranks = np.zeros(records["start"].max() + 1, f"S{width}")
    ranks[records["start"]] = _as_byte_strings(records["key"])
    return ranks.view(np.uint8).reshape(-1, width)


def _substrings(symbols: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    num_symbols, width = symbols.shape
    windows = np.ndarray(
        num_symbols - length + 1, f"S{length * width}", symbols, strides=(width,)
    )
    return windows[starts].view(np.uint8).reshape(-1, length * width)


def _as_byte_strings(keys: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(keys).view(f"S{keys.shape[1]}").ravel()
