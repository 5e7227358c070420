"""Word n-gram shingling and MinHash signatures."""

import numpy as np
from xxhash import xxh3_64_intdigest

from cratehouse.llm.arrays import sizes_to_offsets, mix64
from cratehouse.llm.texts import TextBlock, ngram_hashes, split_words

SIGNATURE_TOKENS = 128


def shingle_sets(block: TextBlock, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes as a flat array with per-text offsets.

    A text with fewer than ``ngram_size`` words gets a single shingle made of all its words, or of
    its raw bytes if it has no words, so no set is empty.
    """
    words = split_words(block)
    ngrams = ngram_hashes(words.hashes(), ngram_size)
    per_text = []
    for text, start, end in zip(
        block.texts, words.bounds.tolist(), words.bounds[1:].tolist()
    ):
        if end - start >= ngram_size:
            per_text.append(np.sort(ngrams[start : end - ngram_size + 1]))
        else:
            shingle = b" ".join(words.spelled(slice(start, end))) or text
            per_text.append(np.array([xxh3_64_intdigest(shingle)], np.uint64))
    shingles = np.concatenate(per_text)
    offsets = sizes_to_offsets([len(arr) for arr in per_text])
    is_first = np.append(True, shingles[1:] != shingles[:-1])
    is_first[offsets[:-1]] = True
    return shingles[is_first], sizes_to_offsets(is_first)[offsets]


def set_digests(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a 128-bit digest of each shingle set as two 64-bit integers."""
    sums = [
        np.add.reduceat(hashes, offsets[:-1]) for hashes in (shingles, mix64(shingles))
    ]
    return np.column_stack(sums)


def signatures(shingles: np.ndarray, offsets: np.ndarray, seed: int) -> np.ndarray:
    """Compute a MinHash signature of ``SIGNATURE_TOKENS`` 16-bit values for each shingle set.

    Two signatures match at a position with probability at least the sets' Jaccard similarity.
    """
    multipliers = mix64(
        mix64(np.array([seed])) + np.arange(SIGNATURE_TOKENS, dtype=np.uint64)
    )
    high_bits = (shingles >> 32).astype(np.uint32)
    permuted = np.empty(len(shingles), np.uint32)
    minhashes = np.empty((len(offsets) - 1, SIGNATURE_TOKENS), np.uint16)
    for position, multiplier in enumerate(multipliers.astype(np.uint32) | 1):
        np.multiply(high_bits, multiplier, out=permuted)
        minhashes[:, position] = np.minimum.reduceat(permuted, offsets[:-1])
    return minhashes
