"""Split texts into fragments so that equal byte windows are grouped in one small suffix array.

A window's anchor is its minimizer (Roberts et al., 2004): the substring of about half its length
with the lowest hash. Equal windows have equal anchors, and adjacent windows usually share an
anchor. A fragment is the text covered by a run of windows with the same anchor.

Records are NumPy structured arrays. ``doc`` and ``variant`` identify a record's source row.
"""

from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cratehouse.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    mix64,
    run_bounds,
    expand_group_indices,
    true_runs,
)
from cratehouse.llm.previous_factors import longest_previous_factors
from cratehouse.llm.texts import TextBlock, sliding_uint64

_ROW_KEY_FIELDS = [("doc", "<i8"), ("variant", "<i8")]
# The source row contains the anchor ``key``; the record represents ``count`` occurrences of it.
ANCHOR_OCCURRENCE_DTYPE = np.dtype([*_ROW_KEY_FIELDS, ("key", "<u8"), ("count", "<i8")])
# The anchor whose low 32 bits are ``tag`` also occurs in another document.
SHARED_ANCHOR_DTYPE = np.dtype([*_ROW_KEY_FIELDS, ("tag", "<u4")])
# The windows starting at ``start`` are removed if ``like`` is REMOVED. Otherwise they inherit the
# removal status of the windows starting at ``like``.
MARK_DTYPE = np.dtype(
    [*_ROW_KEY_FIELDS, ("start", "<i4"), ("windows", "<i4"), ("like", "<i4")]
)
REMOVED = -1

_WINDOW_BATCH_SIZE = 1 << 15


def make_records(
    kind: np.dtype, rows: np.ndarray, **fields: np.ndarray | int
) -> np.ndarray:
    """Build records of dtype ``kind`` from ``fields``, copying any other fields from ``rows``."""
    records = np.empty(len(rows), kind)
    for name in kind.names:
        records[name] = fields[name] if name in fields else rows[name]
    return records


def distinct(answers: np.ndarray) -> np.ndarray:
    """Return the distinct records, sorted by all fields."""
    names = answers.dtype.names
    ordered = answers.take(np.lexsort([answers[name] for name in reversed(names)]))
    return ordered.take(run_bounds(*(ordered[name] for name in names))[:-1])


def join_marks(marks: np.ndarray) -> np.ndarray:
    """Deduplicate marks and merge adjacent removals within each text."""
    ordered = distinct(marks)
    window_offsets = sizes_to_offsets(ordered["windows"])
    # Adjacent removals are preceded by the same number of unmarked windows.
    skipped = ordered["start"] - window_offsets[:-1]
    merge_keys = np.where(ordered["like"] == REMOVED, REMOVED, np.arange(len(ordered)))
    bounds = run_bounds(ordered["doc"], ordered["variant"], skipped, merge_keys)
    return make_records(
        MARK_DTYPE, ordered.take(bounds[:-1]), windows=np.diff(window_offsets[bounds])
    )


def shared_anchors(sightings: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort anchor occurrences by key and document, and flag keys found in multiple documents.

    Returns the sorted occurrences, the bounds of each key's run, and one flag per key.
    """
    order = np.argsort(sightings["key"])
    bounds = run_bounds(sightings["key"][order])
    tied = np.flatnonzero(np.repeat(np.diff(bounds) > 1, np.diff(bounds)))
    sort_keys = [sightings[name][order[tied]] for name in ("variant", "doc", "key")]
    order[tied] = order[tied[np.lexsort(sort_keys)]]
    ordered = sightings.take(order)
    return (
        ordered,
        bounds,
        ordered["doc"][bounds[:-1]] != ordered["doc"][bounds[1:] - 1],
    )


def condense_sightings(sightings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return pre-aggregated anchor occurrences, and shared-anchor records for the omitted rows.

    For an anchor already shared within this batch, only two source rows are retained, and the first
    absorbs the counts of the omitted rows.
    """
    ordered, bounds, is_shared = shared_anchors(sightings)
    has_shared_key = np.repeat(is_shared, np.diff(bounds))
    is_new_row = np.zeros(len(ordered), bool)
    is_new_row[run_bounds(ordered["key"], ordered["doc"], ordered["variant"])[:-1]] = (
        True
    )
    is_retained = is_new_row & ~has_shared_key
    is_retained[bounds[:-1]] = is_retained[bounds[1:][is_shared] - 1] = True
    aggregated = ordered.compress(is_retained)
    aggregated["count"] = np.add.reduceat(ordered["count"], np.flatnonzero(is_retained))
    known_shared = ordered.compress(is_new_row & ~is_retained)
    return aggregated, make_records(
        SHARED_ANCHOR_DTYPE, known_shared, tag=known_shared["key"]
    )


class RepeatedWindowFinder:
    """Implements the steps for finding repeated windows of ``length`` bytes."""

    def __init__(self, length: int):
        self.length = length
        self._anchor_length = max(1, min(24, length // 2))
        self._choices = length - self._anchor_length + 1
        self._width = -(-(length + self._choices - 1) // 8) * 8
        header = [("key", "<u8"), ("start", "<i4"), ("windows", "<i4")]
        self.fragment = np.dtype(
            [*_ROW_KEY_FIELDS, *header, ("text", np.uint8, self._width)]
        )

    def runs(
        self, block: TextBlock
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each run's text index, start offset in the block, window count and anchor hash."""
        uint64_view = sliding_uint64(block.data)
        window_counts = np.maximum(block.lengths - self.length + 1, 0)
        spans = np.column_stack(
            [window_counts, block.lengths + 1 - window_counts]
        ).ravel()
        is_window = np.repeat(np.tile([True, False], len(block)), spans)
        total = len(block.data) - self.length
        run_batches = [np.zeros((3, 0), np.int64)]
        for offset in range(0, total, _WINDOW_BATCH_SIZE):
            count = min(_WINDOW_BATCH_SIZE, total - offset)
            hashes = self._substring_hashes(
                uint64_view[offset:], count + self._choices - 1
            )
            min_idx = self._lowest_in_windows(hashes)
            is_valid = is_window[offset : offset + count]
            bounds = run_bounds(min_idx, is_valid)
            starts = bounds[:-1]
            anchors = mix64(hashes[min_idx[bounds[:-1]]]).view(np.int64)
            runs = np.stack([offset + starts, np.diff(bounds), anchors])
            run_batches.append(runs.compress(is_valid[starts], axis=1))
        starts, windows, anchors = np.concatenate(run_batches, axis=1)
        rows = np.repeat(
            np.arange(len(block)), np.diff(np.searchsorted(starts, block.bounds))
        )
        return rows, starts, windows, anchors.view(np.uint64)

    def texts_at(
        self, data: bytes, starts: np.ndarray, windows: np.ndarray
    ) -> np.ndarray:
        """Return the bytes covered by each run as zero-padded rows."""
        padded = np.frombuffer(data + bytes(self._width), np.uint8)
        masks = (
            np.arange(self._width)
            < np.arange(self._choices + 1)[:, None] + self.length - 1
        )
        return sliding_window_view(padded, self._width)[starts] * masks.take(
            windows, axis=0
        )

    def single_windows(self, fragments: np.ndarray) -> np.ndarray:
        """Split into one fragment per window, keyed by the window's hash instead of its anchor."""
        rows, offsets = expand_group_indices(fragments["windows"])
        ones = np.ones(len(rows), np.int64)
        texts = self.texts_at(
            fragments["text"].tobytes(), rows * self._width + offsets, ones
        )
        exploded = fragments.take(rows)
        keys = _row_hashes(texts)
        starts = exploded["start"] + offsets
        return make_records(
            self.fragment, exploded, key=keys, start=starts, windows=1, text=texts
        )

    def condense(self, fragments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate fragments, returning the first occurrences and marks for the duplicates."""
        hashes = _row_hashes(fragments["text"]) + fragments["windows"].astype(np.uint64)
        order = np.lexsort(
            (fragments["start"], fragments["variant"], fragments["doc"], hashes)
        )
        ordered = fragments.take(order)
        hashes = hashes[order]
        text_bounds = run_bounds(hashes)
        row_bounds = run_bounds(hashes, ordered["doc"], ordered["variant"])
        first, first_in_row = (
            np.repeat(b[:-1], np.diff(b)) for b in (text_bounds, row_bounds)
        )
        is_later_doc = ordered["doc"] > ordered["doc"][first]
        ref_idx = np.where(is_later_doc, first, first_in_row)
        refs = ordered.take(ref_idx)
        is_duplicate = (ordered["text"] == refs["text"]).all(axis=1)
        is_duplicate &= (ordered["windows"] == refs["windows"]) & (
            ref_idx != np.arange(len(ordered))
        )
        marks = make_records(
            MARK_DTYPE, ordered, like=np.where(is_later_doc, REMOVED, refs["start"])
        )
        is_not_self_ref = marks["like"] != marks["start"]
        return ordered.compress(~is_duplicate), marks.compress(
            is_duplicate & is_not_self_ref
        )

    def repeats(self, fragments: np.ndarray) -> np.ndarray:
        """Return removal marks for windows whose longest previous factor spans the whole window."""
        ordered = fragments.take(np.argsort(fragments["key"]))
        doc_ranks = np.unique(ordered["doc"], return_inverse=True)[1].astype(np.int32)
        key_bounds = run_bounds(ordered["key"])
        batch_ids = (
            sizes_to_offsets(ordered["windows"])[key_bounds[:-1]] // _WINDOW_BATCH_SIZE
        )
        marks = [np.empty(0, MARK_DTYPE)]
        for first, end in pairwise(key_bounds[run_bounds(batch_ids)].tolist()):
            batch = ordered[first:end]
            rows, offsets = expand_group_indices(batch["windows"])
            suffixes = sliding_window_view(batch["text"], self.length, axis=1)[
                rows, offsets
            ]
            is_repeat = (
                longest_previous_factors(suffixes, doc_ranks[first + rows])
                == self.length
            )
            bounds = run_bounds(rows, is_repeat)
            is_removed = is_repeat[bounds[:-1]]
            starts = bounds[:-1][is_removed]
            windows = np.diff(bounds)[is_removed]
            matched = batch.take(rows[starts])
            start = matched["start"] + offsets[starts]
            marks.append(
                make_records(
                    MARK_DTYPE, matched, start=start, windows=windows, like=REMOVED
                )
            )
        return np.concatenate(marks)

    def removed_spans(
        self, size: int, marks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a text's maximal removed byte spans, given ``(start, windows, like)`` rows."""
        rows, offsets = expand_group_indices(marks[:, 1])
        windows = marks[rows, 0] + offsets
        ref_starts = marks[rows, 2]
        is_removed = np.zeros(size, bool)
        is_reference = ref_starts != REMOVED
        is_removed[windows[~is_reference]] = True
        if is_reference.any():
            parents = np.arange(size, dtype=np.int32)
            children = windows[is_reference]
            parents[children] = (ref_starts + offsets)[is_reference]
            while not np.array_equal(
                grandparents := parents[parents[children]], parents[children]
            ):
                parents[children] = grandparents
            is_removed = is_removed[parents]
        starts, ends = true_runs(is_removed)
        ends = ends + self.length - 1
        merge_idx = np.flatnonzero(starts[1:] <= ends[:-1])
        return np.delete(starts, merge_idx + 1), np.delete(ends, merge_idx)

    def _substring_hashes(self, uint64_view: np.ndarray, count: int) -> np.ndarray:
        aligned = uint64_view[: count + self._anchor_length].copy()
        hashes = np.zeros(count, np.uint64)
        for offset in range(0, self._anchor_length, 8):
            excess_bits = 8 * max(offset + 8 - self._anchor_length, 0)
            chunk = aligned[offset : offset + count]
            hashes += chunk << excess_bits >> excess_bits if excess_bits else chunk
            hashes ^= hashes >> 29
            hashes *= GOLDEN_GAMMA
        return hashes

    def _lowest_in_windows(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of each window's minimum hash by its high 32 bits, leftmost on ties."""
        minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        span = 1
        while span < self._choices:
            step = min(span, self._choices - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        return minima.astype(np.uint32)


def _row_hashes(texts: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(texts), np.uint64)
    for column in np.ascontiguousarray(texts).view(np.uint64).T:
        hashes = (hashes ^ hashes >> 29 ^ column) * GOLDEN_GAMMA
    return mix64(hashes)
