"""Fuzzy substring search by edit distance, using CGK embeddings, bit-sampling LSH and verification.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a string. Each
step emits the current character, and a hash of the step and character decides whether to advance.
Walks over similar strings resynchronise after each edit, so a small edit distance maps to a small
Hamming distance, which bit sampling can detect.
"""

from __future__ import annotations

import random
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from flowwarden.llm.arrays import (
    GOLDEN_GAMMA,
    changes,
    distinct,
    sliding_uint64,
    groups,
    merge_spans,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    slice_by_size,
)

# Embedding distortion grows with length, so longer items are indexed in parts. If an item is
# within the allowed edit rate, at least one of its parts is too.
_PART_LENGTH = 512
# Parts are bucketed by length in powers of this ratio. Each size class shares walks and bit samples.
_SIZE_CLASS_RATIO = 1.3
_MAX_BITS = 32
_TRIALS = 400
_FILTER_BITS = 22
_SCAN_BATCH_SIZE = 1 << 15
_MAX_BATCH_CELLS = 1 << 22


@dataclass(frozen=True)
class EditSearch:
    """Search configuration allowing up to ``edit_percent`` edits per 100 characters of an item.

    The index uses ``walks`` embeddings with ``tables`` LSH tables each. Tables sample the largest
    number of bits that still achieves ``target_recall`` for items with the maximum allowed edits.
    Exact matches are always found.
    """

    edit_percent: int = 10
    target_recall: float = 0.99
    walks: int = 48
    tables: int = 8
    seed: int = 42

    def __post_init__(self) -> None:
        if not (0 <= self.edit_percent < 50 and 0 < self.target_recall <= 1):
            raise ValueError(
                "edit_percent must be from 0 to 49, and target_recall in (0, 1]"
            )

    def allowed_edits(self, length):
        return length * self.edit_percent // 100


class ItemIndex:
    """Reusable index for fuzzy matching of non-empty items against texts."""

    def __init__(self, items: Sequence[str], config: EditSearch) -> None:
        self._items, self._search = items, config
        part_spans = [
            (item_id, start, end)
            for item_id, item in enumerate(items)
            for start, end in pairwise(_even_split_bounds(len(item)))
        ]
        self._item_of, self._part_starts, ends = np.array(part_spans).T
        parts = [items[item_id][start:end] for item_id, start, end in part_spans]
        self._screen = _SeedFilter(parts, config)
        self._class_of = (
            np.log(ends - self._part_starts) / np.log(_SIZE_CLASS_RATIO)
        ).astype(int)
        self._tables = {
            size_class: _LshTables([parts[i] for i in part_ids], part_ids, config)
            for size_class, part_ids in groups(self._class_of)
        }

    def matches(self, texts: Sequence[str]) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, infix edit distance) for matches within the edit limit."""
        # Deduplicate windows before embedding; repetitive texts produce many identical ones.
        windows_by_class = defaultdict(lambda: defaultdict(set))
        for part_id, text_id, start, window in self._screen.windows(texts):
            windows_by_class[self._class_of[part_id]][window].add((text_id, start))

        candidates = defaultdict(list)
        for size_class, windows in windows_by_class.items():
            occurrences = list(windows.values())
            for window_id, part_id in self._tables[size_class].collisions(
                list(windows)
            ):
                for text_id, start in occurrences[window_id]:
                    candidates[text_id, int(self._item_of[part_id])].append(
                        start - self._part_starts[part_id]
                    )
        for (text_id, item_id), starts in sorted(candidates.items()):
            distance = self._verified(
                self._items[item_id], texts[text_id], np.array(starts)
            )
            if distance is not None:
                yield text_id, item_id, distance

    def _verified(self, item: str, text: str, starts: np.ndarray) -> int | None:
        max_edits = self._search.allowed_edits(len(item))
        spans = np.transpose(
            merge_spans(starts - 2 * max_edits, starts + len(item) + 2 * max_edits)
        )
        regions = (text[start:end] for start, end in spans.clip(0))
        # Pigeonhole filter: a match keeps one of max_edits + 1 seeds intact. False positives rarely do.
        seed_len = len(item) // (max_edits + 1)
        seeds = [
            item[i : i + seed_len]
            for i in range(0, seed_len * (max_edits + 1), seed_len)
        ]
        candidates = (
            region for region in regions if any(seed in region for seed in seeds)
        )
        min_distance = min(
            (infix_distance(item, region) for region in candidates),
            default=max_edits + 1,
        )
        return min_distance if min_distance <= max_edits else None


def infix_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``.

    Uses the bit-parallel algorithm of Myers (1999). ``vp``/``vn`` and ``hp``/``hn`` mark positive
    and negative vertical and horizontal deltas, and ``d0`` marks zero diagonal deltas.
    """
    if pattern in text:
        return 0
    char_masks: dict[str, int] = {}
    for i, character in enumerate(pattern):
        char_masks[character] = char_masks.get(character, 0) | 1 << i
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vp, vn = full_mask, 0
    min_distance = distance = len(pattern)
    for character in text:
        eq = char_masks.get(character, 0) | vn
        d0 = (((eq & vp) + vp) ^ vp | eq) & full_mask
        hp, hn = vn | full_mask ^ (d0 | vp), vp & d0
        distance += (hp >> last_bit) - (hn >> last_bit)
        min_distance = min(min_distance, distance)
        hp <<= 1
        vp = (hn << 1 | ~(d0 | hp)) & full_mask
        vn = hp & d0
    return min_distance


class _SeedFilter:
    """Lossless prefilter that avoids embedding windows that cannot match any part.

    Each part is split into seeds, and an edit changes at most one seed. A match must therefore
    contain all remaining seeds, on diagonals that differ by at most the number of edits.
    """

    def __init__(self, parts: Sequence[str], config: EditSearch) -> None:
        packed_chars, offsets = _pack_char_windows(parts)
        lengths = self._lengths = np.diff(offsets)
        self._edits = config.allowed_edits(lengths)
        # Use the longest seeds for which at least three are guaranteed to remain intact.
        seed_lengths = (lengths // (self._edits + 3)).clip(1, 8)
        self._needed = lengths // seed_lengths - self._edits
        self._seeds = {}
        self._filter = np.zeros(1 << _FILTER_BITS, bool)
        for seed_len, members in groups(seed_lengths):
            counts = lengths[members] // seed_len
            part_ids = np.repeat(members, counts)
            seed_offsets = seed_len * concat_ranges(0, counts)
            keys = _seed_keys(packed_chars[offsets[part_ids] + seed_offsets], seed_len)
            order = np.argsort(keys)
            self._seeds[seed_len] = keys[order], part_ids[order], seed_offsets[order]
            self._filter[keys >> (64 - _FILTER_BITS)] = True

    def windows(self, texts: Sequence[str]) -> Iterator[tuple[int, int, int, str]]:
        """Yield candidates as (part index, text index, start, window).

        A window may extend beyond the bounds of its text.
        """
        packed_chars, offsets = _pack_char_windows(texts)
        for batch_start in range(0, len(packed_chars), _SCAN_BATCH_SIZE):
            batch = packed_chars[
                batch_start : batch_start + _SCAN_BATCH_SIZE + 2 * _PART_LENGTH
            ].copy()
            starts, seed_positions, part_ids = self._clustered(self._hits(batch))
            text_ids = (
                np.searchsorted(offsets, batch_start + seed_positions, "right") - 1
            )
            hits = np.array(
                [part_ids, text_ids, batch_start + starts - offsets[text_ids]]
            )
            for part_id, text_id, start in hits.T[
                np.any(list(map(changes, hits)), axis=0)
            ].tolist():
                window = texts[text_id][max(start, 0) : start + self._lengths[part_id]]
                yield part_id, text_id, start, " " * -start + window

    def _clustered(self, hits: np.ndarray) -> np.ndarray:
        """Return hits with enough nearby hits for the same part, sorted by part and diagonal."""
        diagonals = hits[2] * 4 * _SCAN_BATCH_SIZE + hits[0]
        order = np.argsort(diagonals)
        diagonals = diagonals[order]
        part_ids = hits[2][order]
        last_idx = np.arange(len(order)) + self._needed[part_ids] - 1
        in_band = (
            diagonals.take(last_idx, mode="clip") - diagonals <= self._edits[part_ids]
        )
        first_idx = np.flatnonzero(in_band & (last_idx < len(order)))
        starts, ends = merge_spans(first_idx, last_idx[first_idx] + 1)
        return hits[:, order[concat_ranges(starts, ends - starts)]]

    def _hits(self, packed_chars: np.ndarray) -> np.ndarray:
        """Return the implied part start, seed position and part index of each seed hit."""
        hits = []
        for seed_len, (sorted_keys, part_ids, seed_offsets) in self._seeds.items():
            keys = _seed_keys(packed_chars, seed_len)
            candidates = np.flatnonzero(
                self._filter.take((keys >> (64 - _FILTER_BITS)).view(np.int64))
            )
            idx, seed_idx = _match_sorted_keys(keys[candidates], sorted_keys)
            hits.append(
                [
                    candidates[idx] - seed_offsets[seed_idx],
                    candidates[idx],
                    part_ids[seed_idx],
                ]
            )
        return np.hstack(hits)


class _LshTables:
    """LSH tables for the parts in one size class."""

    def __init__(
        self, parts: Sequence[str], part_ids: np.ndarray, config: EditSearch
    ) -> None:
        rng = np.random.default_rng(config.seed)
        # A walk averages two steps per character and emits padding once the input is exhausted.
        steps = 2 * sum(map(len, parts)) // len(parts)
        sample_shape = (config.walks, config.tables, _MAX_BITS)
        self._coins = rng.integers(2**32, size=(steps, config.walks, 1), dtype="u4") | 1
        self._sampled_steps = rng.integers(steps, size=sample_shape)
        self._sampled_bits = rng.integers(32, size=sample_shape, dtype="u4")

        signatures = self._sample(parts)
        self.bits = self._most_bits(parts, signatures, config)
        keys = self._keys(signatures)
        order = np.argsort(keys, axis=None)
        self._known = keys.ravel()[order]
        self._parts = part_ids[order // keys.shape[1]]

    def collisions(self, windows: Sequence[str]) -> Iterator[tuple[int, int]]:
        """Yield (window index, part index) pairs whose sampled bits match in at least one table."""
        for batch in self._lots(len(windows)):
            keys = self._keys(self._sample(windows[batch]))
            key_idx, entry_idx = _match_sorted_keys(keys.ravel(), self._known)
            pairs = distinct(
                (batch.start + key_idx // keys.shape[1]) << 32 | self._parts[entry_idx]
            )
            yield from zip(*np.divmod(pairs, 1 << 32), strict=True)

    def _lots(self, num_windows: int) -> list[slice]:
        cells_per_window = max(self._coins.size, self._sampled_steps.size)
        return slice_by_size(np.full(num_windows, cells_per_window), _MAX_BATCH_CELLS)

    def _sample(self, windows: Sequence[str]) -> np.ndarray:
        """Pack the sampled embedding bits into one integer signature per window and table."""
        walks, tables, _ = self._sampled_steps.shape
        signatures = np.zeros((walks, tables, len(windows)), np.uint32)
        for batch in self._lots(len(windows)):
            embeddings = self._embed(windows[batch])
            for bit in range(_MAX_BITS):
                symbols = embeddings[
                    self._sampled_steps[..., bit], np.arange(walks)[:, None]
                ]
                signatures[..., batch] |= (
                    symbols >> self._sampled_bits[..., bit, None] & 1
                ) << bit
        return signatures.reshape(walks * tables, -1).T

    def _embed(self, windows: Sequence[str]) -> np.ndarray:
        """Return CGK embeddings of hashed characters, with shape (steps, walks, windows)."""
        steps, walks, _ = self._coins.shape
        characters, offsets = _code_points(
            [window.ljust(steps, "\0") for window in windows]
        )
        char_hashes = mix64(characters + GOLDEN_GAMMA).astype(np.uint32)
        cursors = np.tile(offsets[:-1], (walks, 1))
        embeddings = np.empty((steps, *cursors.shape), np.uint32)
        for symbols, multipliers in zip(embeddings, self._coins, strict=True):
            char_hashes.take(cursors, out=symbols, mode="clip")
            cursors += symbols * multipliers >> 31
        return embeddings

    def _keys(self, signatures: np.ndarray) -> np.ndarray:
        return (
            np.arange(signatures.shape[1]) << _MAX_BITS
            | signatures & (1 << self.bits) - 1
        )

    def _most_bits(
        self, parts: Sequence[str], signatures: np.ndarray, config: EditSearch
    ) -> int:
        """Return the largest bit count with at most half the allowed miss rate on random edits."""
        rng = random.Random(config.seed)
        sampled_ids = rng.choices(range(len(parts)), k=_TRIALS)
        edited = [_apply_random_edits(parts[i], config, rng) for i in sampled_ids]
        unique_ids = sorted(set(sampled_ids))
        candidates = _SeedFilter([parts[i] for i in unique_ids], config).windows(edited)
        matches = [
            (i, window)
            for part, i, _, window in candidates
            if unique_ids[part] == sampled_ids[i]
        ]
        trials, windows = map(list, zip(*matches, strict=True))

        diff = self._sample(windows) ^ signatures[np.take(sampled_ids, trials)]
        matching_bits = np.zeros(_TRIALS, int)
        np.maximum.at(
            matching_bits, trials, np.bitwise_count(~diff & (diff - 1)).max(axis=1)
        )
        return int(
            np.quantile(matching_bits, (1 - config.target_recall) / 2, method="lower")
        )


def _apply_random_edits(part: str, config: EditSearch, rng: random.Random) -> str:
    """Apply the maximum allowed number of random insertions, deletions and substitutions."""
    characters = list(part)
    for i in rng.sample(range(len(part)), config.allowed_edits(len(part))):
        random_char = rng.choice(part)
        characters[i] = rng.choice([random_char + part[i], "", random_char])
    return "".join(characters)


def _even_split_bounds(length: int) -> list[int]:
    num_parts = -(-length // _PART_LENGTH)
    return [length * i // num_parts for i in range(num_parts + 1)]


def _code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    characters = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    return characters, lengths_to_offsets([len(text) for text in texts])


def _pack_char_windows(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the low bytes of each sliding 8-character window as a uint64, plus text offsets."""
    low_bytes = np.frombuffer(
        b"".join(text.encode("utf-32-le")[::4] for text in texts), np.uint8
    )
    return sliding_uint64(low_bytes), lengths_to_offsets([len(text) for text in texts])


def _seed_keys(packed_chars: np.ndarray, seed_len: int) -> np.ndarray:
    """Hash the first ``seed_len`` bytes of each uint64; overflow discards the remaining bytes."""
    return packed_chars * (GOLDEN_GAMMA << np.uint64(64 - 8 * seed_len))


def _match_sorted_keys(
    keys: np.ndarray, sorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return index arrays (i, j) for all pairs where ``keys[i] == sorted_keys[j]``."""
    starts = np.searchsorted(sorted_keys, keys)
    matched_idx = np.flatnonzero(sorted_keys.take(starts, mode="clip") == keys)
    counts = (
        np.searchsorted(sorted_keys, keys[matched_idx], "right") - starts[matched_idx]
    )
    return np.repeat(matched_idx, counts), concat_ranges(starts[matched_idx], counts)
