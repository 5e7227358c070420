"""Exact token counting, with caching to avoid re-encoding repeated words.

Each task splits its texts into pre-tokens and looks up their token counts in two tiers: a broadcast
table of the corpus's frequent pre-tokens, then a worker-local cache. Only pre-tokens that miss both
are encoded. Pre-tokens are never shuffled, so frequent words cannot cause skew.
"""

import os
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8, octet_length

from cratehouse.llm.arrays import sizes_to_offsets
from cratehouse.llm.pretokens import ByteLevelSplitter
from cratehouse.llm.runtime import (
    Batches,
    corpus_job,
    map_batches,
    read_table,
    text_bytes,
    apply_text_kernel,
    text_or_empty,
)
from cratehouse.llm.texts import TextSlices, TextBlock, iter_text_blocks
from cratehouse.sources.filesystem import FileSystem

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
TABLE_ENTRIES = 1 << 17
WARM_UP_DOCS = 10_000
CACHE_SLOTS = 1 << 22

_WARM_UP_TASKS = 6


class TokenCountCache:
    """Cache of token counts keyed by 64-bit pre-token hash, using 12 bytes per slot.

    Each hash has two candidate slots. If both are occupied, the new entry evicts an existing one,
    so the table never grows.
    """

    def __init__(self, capacity: int):
        self._hashes = np.zeros(capacity, np.uint64)
        self._lengths = np.zeros(capacity, np.int32)

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the cached token count for each hash, or 0 on a cache miss."""
        primary = self._slots(hashes)
        lengths = self._lengths[primary]
        misses = np.flatnonzero(self._hashes[primary] != hashes)
        secondary = self._slots(hashes[misses] >> 32)
        lengths[misses] = self._lengths[secondary] * (
            self._hashes[secondary] == hashes[misses]
        )
        return lengths

    def put(self, hashes: np.ndarray, lengths: np.ndarray) -> None:
        """Cache token counts for distinct hashes. If several collide, the first takes the slot."""
        for shift, evict in ((0, False), (32, True)):
            slots, first_indices = np.unique(
                self._slots(hashes >> shift), return_index=True
            )
            is_writable = evict | (self._lengths[slots] == 0)
            slots = slots[is_writable]
            inserted = first_indices[is_writable]
            self._hashes[slots], self._lengths[slots] = (
                hashes[inserted],
                lengths[inserted],
            )
            hashes = np.delete(hashes, inserted)
            lengths = np.delete(lengths, inserted)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes & 0xFFFFFFFF) * len(self._hashes) >> 32).view(np.int64)


def count_tokens(
    docs: DataFrame,
    tokenizer: str | None = None,
    table_entries: int = TABLE_ENTRIES,
    warm_up_docs: int = WARM_UP_DOCS,
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text without any extra special tokens.

    ``tokenizer`` is the path or URI of a byte-level BPE tokenizer's JSON file. It defaults to
    ``TOKENIZER_FILE`` under ``$TOKENIZER_DIR``. A special token in the text counts as one token,
    null text has zero tokens, and invalid UTF-8 bytes count as replacement characters.

    The broadcast table holds up to ``table_entries`` of the most frequent pre-tokens in a sample of
    about ``warm_up_docs`` documents. Both settings affect performance only.
    """
    sc = docs.sparkSession.sparkContext
    definition = sc.broadcast(_read_tokenizer_json(docs.sparkSession, tokenizer))
    warm_cache = sc.broadcast(
        _build_warm_cache(docs, definition, table_entries, warm_up_docs)
    )

    def count_block_tokens(block: TextBlock) -> pa.Array:
        encoder = _get_worker_encoder(definition.value)
        pretokens = encoder.splitter.split(block)
        hashes = pretokens.hashes()
        lengths = warm_cache.value.get(hashes)
        misses = np.flatnonzero(lengths == 0)
        lengths[misses] = encoder.lengths(pretokens, misses, hashes[misses])
        return pa.array(np.diff(sizes_to_offsets(lengths)[pretokens.bounds]))

    return docs.withColumn(
        "n_tokens", apply_text_kernel(count_block_tokens, "bigint", _valid_text())
    )


class _CachingEncoder:
    def __init__(self, definition: str):
        self.splitter = ByteLevelSplitter(definition)
        self._cache = TokenCountCache(CACHE_SLOTS)

    def lengths(
        self, pretokens: TextSlices, indices: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        """Return the token counts of the pre-tokens at ``indices``, given their ``hashes``."""
        lengths = self._cache.get(hashes)
        misses = np.flatnonzero(lengths == 0)
        new_hashes, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        new_pretokens = pretokens.spelled(indices[misses[first_indices]])
        new_lengths = np.fromiter(
            map(self.splitter.token_count, new_pretokens), np.int32, len(new_hashes)
        )
        self._cache.put(new_hashes, new_lengths)
        lengths[misses] = new_lengths[inverse]
        return lengths


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> _CachingEncoder:
    """Return the per-process encoder. Spark reuses Python workers, so its cache outlives a task."""
    return _CachingEncoder(definition)


def _valid_text() -> Column:
    return make_valid_utf8(text_or_empty())


def _read_tokenizer_json(spark: SparkSession, tokenizer: str | None) -> str:
    path = str(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    uri = path if urlparse(path).scheme else f"file://{os.path.abspath(path)}"
    definition = FileSystem(spark, uri).read_text(uri)
    # Fail fast on an unsupported tokenizer type, before any task starts.
    ByteLevelSplitter(definition)
    return definition


def _build_warm_cache(
    docs: DataFrame, definition: Broadcast, top_k: int, warm_up_docs: int
) -> TokenCountCache:
    """Build a cache of frequent pre-tokens. A fixed number of tasks each report their ``top_k``."""

    def count_top_pretokens(batches: Batches) -> Batches:
        encoder = _get_worker_encoder(definition.value)
        top_pretokens = _most_frequent([], top_k)
        for batch in batches:
            freq_tables = [top_pretokens]
            for block in iter_text_blocks(batch["text"].to_pylist()):
                pretokens = encoder.splitter.split(block)
                hashes, first_indices, counts = np.unique(
                    pretokens.hashes(), return_index=True, return_counts=True
                )
                lengths = encoder.lengths(pretokens, first_indices, hashes)
                freq_tables.append(np.stack([hashes.view(np.int64), lengths, counts]))
            top_pretokens = _most_frequent(freq_tables, top_k)
        yield pa.record_batch({"tally": [top_pretokens.tobytes()]})

    texts_df = docs.select(text_bytes(_valid_text()).alias("text"))
    sample_df = texts_df.sample(min(1.0, warm_up_docs / max(docs.count(), 1)), seed=0)
    freq_df = map_batches(
        sample_df.repartition(_WARM_UP_TASKS), count_top_pretokens, "tally binary"
    )
    freq_tables = [
        np.frombuffer(row.tally, np.int64).reshape(3, -1) for row in freq_df.collect()
    ]
    hashes, lengths, _ = _most_frequent(freq_tables, top_k)
    cache = TokenCountCache(2 * top_k + 1)
    cache.put(hashes.astype(np.uint64), lengths)
    return cache


def _most_frequent(freq_tables: list[np.ndarray], top_k: int) -> np.ndarray:
    """Merge frequency tables (rows: hash, length, count) and keep the ``top_k``, highest first."""
    merged = np.concatenate([np.zeros((3, 0), np.int64), *freq_tables], axis=1)
    _, first_indices, inverse = np.unique(
        merged[0], return_index=True, return_inverse=True
    )
    totals = merged[:, first_indices]
    totals[2] = np.bincount(inverse, merged[2])
    return totals[:, np.argsort(-totals[2])[:top_k]]


@corpus_job
def document_token_counts(
    spark: SparkSession,
    source: str,
    tokenizer: str | None = None,
    limit: int = TOKEN_LIMIT,
) -> DataFrame:
    """Return each document's byte count, token count and whether it exceeds ``limit`` tokens."""
    return count_tokens(read_table(spark, source, "documents"), tokenizer).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
    )
