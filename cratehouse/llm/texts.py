"""Pack texts into a single buffer so that splitting and hashing can be vectorized per block."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from cratehouse.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    mix64,
    expand_group_indices,
    true_runs,
)

BLOCK_BYTES = 1 << 18

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Translation table that lowercases A-Z and maps non-alphanumeric ASCII characters to 0.
_WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()


class TextBlock:
    """UTF-8 texts concatenated in ``data``, each terminated by a newline."""

    def __init__(self, texts: Sequence[bytes]):
        self.texts = texts
        self.data = b"\n".join([*texts, b""])
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.bounds = sizes_to_offsets(self.lengths + 1)

    def __len__(self) -> int:
        return len(self.texts)


def iter_text_blocks(texts: Sequence[bytes]) -> Iterator[TextBlock]:
    """Yield blocks of whole texts in input order, ending each once it reaches ``BLOCK_BYTES``."""
    start = size = 0
    for end, text in enumerate(texts, 1):
        size += len(text) + 1
        if size >= BLOCK_BYTES or end == len(texts):
            yield TextBlock(texts[start:end])
            start, size = end, 0


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 at every byte offset, zero-padding past the end."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)


@dataclass(frozen=True)
class TextSlices:
    """Non-empty slices of a block, such as its words. ``bounds`` holds the per-text offsets."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of slices in each text."""
        return np.diff(self.bounds)

    @cached_property
    def rows(self) -> np.ndarray:
        """The index of the text that each slice belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def spelled(self, indices: np.ndarray | slice) -> list[bytes]:
        spans = zip(self.starts[indices].tolist(), self.lengths[indices].tolist())
        return [self.data[start : start + length] for start, length in spans]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each slice's full contents."""
        chunks = sliding_uint64(self.data)
        hashes = mix64(
            chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        )
        hashes += self.lengths.astype(np.uint64) * GOLDEN_GAMMA
        long_indices = np.flatnonzero(self.lengths > 8)
        slice_indices, chunk_indices = expand_group_indices(
            (self.lengths[long_indices] - 1) // 8
        )
        slice_indices = long_indices[slice_indices]
        offsets = 8 * (chunk_indices + 1)
        masks = _LOW_BYTE_MASKS[np.minimum(self.lengths[slice_indices] - offsets, 8)]
        tail_chunks = chunks[self.starts[slice_indices] + offsets] & masks
        np.add.at(hashes, slice_indices, mix64(tail_chunks ^ mix64(offsets)))
        return hashes


def split_words(block: TextBlock) -> TextSlices:
    """Split a block into runs of alphanumeric and non-ASCII characters, lowercasing A-Z."""
    data = block.data.translate(_WORD_BYTES)
    starts, ends = true_runs(np.frombuffer(data, np.uint8) != 0)
    return TextSlices(
        data, starts, ends - starts, np.searchsorted(starts, block.bounds)
    )


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every n-gram of ``hashes``, indexed by start position. Ignores text boundaries."""
    num_ngrams = max(len(hashes) - ngram_size + 1, 0)
    combined = hashes[:num_ngrams].copy()
    for offset in range(1, ngram_size):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + num_ngrams]
    return mix64(combined)
