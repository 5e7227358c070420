"""Word-level multi-pattern matching based on Wu and Manber (1994).

Patterns of the same length share two tables. The shift table maps the block of words ending at the
cursor to how far the cursor can advance without skipping a match. When the shift is 0, the block's
hash bucket lists the patterns ending in that block, sorted by the hash of their first block. The
candidates whose prefix hash also matches are then verified against the text.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from cratehouse.llm.arrays import sizes_to_offsets, expand_group_indices
from cratehouse.llm.texts import TextSlices, TextBlock, ngram_hashes, split_words

BLOCK_WORDS = 2
# The scan is vectorized across many cursors, each covering a lane of this many words.
LANE_WORDS = 64


class WindowMatcher:
    """Matches every ``window``-word n-gram of the items. Shorter items are matched in full."""

    def __init__(self, items: Sequence[bytes], window: int):
        words = split_words(TextBlock(items))
        hashes = words.hashes()
        lengths = np.minimum(words.counts, window)
        self._tables = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            rows, offsets = expand_group_indices(
                np.where(lengths == length, words.counts - length + 1, 0)
            )
            self._tables.append(
                _Patterns(words, hashes, words.bounds[rows] + offsets, length)
            )

    def search(self, words: TextSlices) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the words covered by a match, and the matching (text, item) pairs."""
        hashes = words.hashes()
        is_matched = np.zeros(len(words), bool)
        pairs = [np.zeros((0, 2), np.int64)]
        for table in self._tables:
            starts, pattern_ids = table.occurrences(words, hashes)
            is_matched[starts[:, None] + np.arange(table.length)] = True
            pairs.append(table.holders(words.rows[starts], pattern_ids))
        return is_matched, np.concatenate(pairs)


class _Patterns:
    """Index of the distinct patterns of one length and the items that contain each of them."""

    def __init__(
        self, words: TextSlices, hashes: np.ndarray, starts: np.ndarray, length: int
    ):
        self.length = length
        self._block = min(BLOCK_WORDS, length)
        self._last_block = length - self._block
        self._words = words

        id_by_text: dict[bytes, int] = {}
        pattern_ids = [
            id_by_text.setdefault(text, len(id_by_text))
            for text in self._spelled(words, starts)
        ]
        pattern_starts = starts[np.unique(pattern_ids, return_index=True)[1]]
        pairs = np.unique(np.column_stack([pattern_ids, words.rows[starts]]), axis=0)
        self._items = pairs[:, 1]
        self._item_bounds = sizes_to_offsets(np.bincount(pairs[:, 0]))

        block_hashes = ngram_hashes(hashes, self._block)
        num_slots = 1 << max(16, (32 * len(pattern_starts)).bit_length())
        self._shifts = np.full(num_slots, min(self._last_block + 1, 255), np.uint8)
        for offset in range(self._last_block + 1):
            shift = min(self._last_block - offset, 255)
            self._shifts[self._slots(block_hashes[pattern_starts + offset])] = shift
        keys = self._bucket_keys(block_hashes, pattern_starts)
        self._firsts = pattern_starts
        self._by_key = np.argsort(keys)
        self._keys = np.sort(keys)

    def occurrences(
        self, words: TextSlices, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and pattern id of every match within a single text."""
        block_hashes = ngram_hashes(hashes, self._block)
        candidates = self._stops(block_hashes)
        candidates = candidates[
            words.rows[candidates] == words.rows[candidates + self.length - 1]
        ]
        keys = self._bucket_keys(block_hashes, candidates)
        low, high = (
            np.searchsorted(self._keys, keys, side) for side in ("left", "right")
        )
        indices, offsets = expand_group_indices(high - low)
        starts = candidates[indices]
        pattern_ids = self._by_key[low[indices] + offsets]
        pattern_texts = self._spelled(self._words, self._firsts[pattern_ids])
        pairs = zip(self._spelled(words, starts), pattern_texts)
        is_equal = np.fromiter(
            (text == pattern for text, pattern in pairs), bool, len(starts)
        )
        return starts[is_equal], pattern_ids[is_equal]

    def holders(self, rows: np.ndarray, pattern_ids: np.ndarray) -> np.ndarray:
        """Pair each row with every item that contains a pattern matched in that row."""
        rows, pattern_ids = np.unique(np.stack([rows, pattern_ids]), axis=1)
        item_starts = self._item_bounds[pattern_ids]
        indices, offsets = expand_group_indices(
            self._item_bounds[pattern_ids + 1] - item_starts
        )
        return np.column_stack(
            [rows[indices], self._items[item_starts[indices] + offsets]]
        )

    def _stops(self, block_hashes: np.ndarray) -> np.ndarray:
        """Return the start word indices of the candidate windows the shift table cannot skip."""
        cursors = np.arange(self._last_block, len(block_hashes), LANE_WORDS)
        lane_ends = np.minimum(cursors + LANE_WORDS, len(block_hashes))
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._slots(block_hashes[cursors])]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            in_bounds = cursors < lane_ends
            cursors = cursors[in_bounds]
            lane_ends = lane_ends[in_bounds]
        return np.concatenate(candidates) - self._last_block

    def _slots(self, block_hashes: np.ndarray) -> np.ndarray:
        return block_hashes & np.uint64(len(self._shifts) - 1)

    def _bucket_keys(self, block_hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return (
            self._slots(block_hashes[starts + self._last_block]) << 32
            | block_hashes[starts] >> 32
        )

    def _spelled(self, words: TextSlices, starts: np.ndarray) -> Iterator[bytes]:
        """Yield the window at each start word index, with its words joined by single spaces."""
        last_indices = starts + self.length - 1
        byte_ends = words.starts[last_indices] + words.lengths[last_indices]
        for start, end in zip(words.starts[starts].tolist(), byte_ends.tolist()):
            yield b" ".join(filter(None, words.data[start:end].split(b"\0")))
