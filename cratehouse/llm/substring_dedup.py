"""Exact, byte-level substring deduplication: remove passages found in an earlier document.

A corpus-wide suffix array does not fit in one task, and is not needed: suffixes that match for a
full window always share an anchor (see ``fragments``). The search therefore runs in three steps:

1. Shuffle the anchor hashes to find those that occur in at least two documents.
2. Shuffle the fragments around those anchors into buckets. Each bucket sorts their suffixes and
   computes the longest previous factors (LPF), using document ids as positions.
3. Join the windows with a full-length factor back to their documents and remove them.

To avoid skew, the windows of a hot (very frequent) anchor are partitioned individually instead.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    octet_length,
    sha2,
    size,
    xxhash64,
)

from cratehouse.llm.arrays import sizes_to_offsets, struct_array
from cratehouse.llm.fragments import (
    MARK_DTYPE,
    SHARED_ANCHOR_DTYPE,
    ANCHOR_OCCURRENCE_DTYPE,
    RepeatedWindowFinder,
    condense_sightings,
    distinct,
    join_marks,
    make_records,
    shared_anchors,
)
from cratehouse.llm.packed_shuffle import FAN_OUT, Exchange
from cratehouse.llm.runtime import (
    Batches,
    make_arrow_udf,
    corpus_job,
    read_table,
    scratch_table,
    text_bytes,
)
from cratehouse.llm.texts import TextBlock, iter_text_blocks

MIN_LENGTH = 50

# Hot anchors are tracked in a fixed number of hash slots to bound the broadcast size. An anchor
# that collides with a hot one is treated as hot too, which does not change the result.
_HOT_ANCHOR_SLOTS = 1 << 22
_FRAGMENT_BATCH_SIZE = 1 << 17
# Number of key bits used within a bucket to identify an anchor and to select its suffix array.
_TAG_BITS, _SORT_BITS = 32, 16
_ROW_KEY = ["doc_id", "variant"]


@dataclass(frozen=True)
class ShuffleConfig:
    """Shuffle tuning options. They do not affect the result.

    One bucket is created per ``bytes_per_bucket`` of text, and a task writes to at most ``fan_out``
    buckets at once. An anchor with at least ``crowded_from`` occurrences is considered hot.
    """

    bytes_per_bucket: int = 8 << 20
    fan_out: int = FAN_OUT
    crowded_from: int = 10_000

    def __post_init__(self):
        if self.bytes_per_bucket < 1 or self.fan_out < 2:
            raise ValueError("buckets need room, and a task must address two or more")


def remove_repeated_passages(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    layout: ShuffleConfig = ShuffleConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``removed`` spans and the ``kept`` bytes per document.

    A byte is removed if it falls in a window of ``min_length`` UTF-8 bytes that also occurs in a
    document with a lower id. Matching runs against the original input, so the first occurrence is
    always kept, as are repeats within one document. Spans are maximal, with a ``start`` and an
    exclusive ``end``. They may split a multi-byte character, which is why ``kept`` is binary.

    Rows with the same id are not deduplicated against each other. Rows with a null id are left
    intact and cause no removals from other rows.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    texts_df, num_buckets = _keyed_texts(docs, layout.bytes_per_bucket)
    finder = RepeatedWindowFinder(min_length)
    anchors_df = scratch_table(
        _find_shared_anchors(texts_df, finder, num_buckets, layout), "anchors"
    )
    marks_df = _find_repeats(texts_df, anchors_df, finder, num_buckets, layout)

    def remove_spans(texts: pa.Array, responses: pa.Array) -> pa.Array:
        deduped_texts, spans = [], []
        for text, packed_marks in zip(texts.to_pylist(), responses.to_pylist()):
            starts = ends = np.zeros(0, np.int64)
            if packed_marks:
                marks = np.frombuffer(packed_marks, "<i4").reshape(-1, 3)
                starts, ends = finder.removed_spans(len(text), marks)
            retained_spans = zip([0, *ends.tolist()], [*starts.tolist(), len(text)])
            deduped_texts.append(
                b"".join(text[start:end] for start, end in retained_spans)
            )
            spans.append((starts, ends))
        starts, ends = map(np.concatenate, zip(*spans))
        offsets = sizes_to_offsets([len(row_starts) for row_starts, _ in spans]).astype(
            np.int32
        )
        removed = pa.ListArray.from_arrays(
            offsets, struct_array(start=starts, end=ends)
        )
        return struct_array(removed=removed, kept=pa.array(deduped_texts, pa.binary()))

    return_type = "removed array<struct<start: bigint, end: bigint>>, kept binary"
    result = make_arrow_udf(remove_spans, return_type)("text", "answers").alias(
        "result"
    )
    n_bytes = octet_length("text").cast("long").alias("n_bytes")
    deduped_df = _join_responses(texts_df, marks_df).select("doc_id", n_bytes, result)
    return deduped_df.select("doc_id", "n_bytes", "result.*")


def _keyed_texts(docs: DataFrame, bytes_per_bucket: int) -> tuple[DataFrame, int]:
    """Return the texts, with ``variant`` to disambiguate duplicate ids, and the bucket count."""
    texts_df = docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    total_bytes, num_duplicate_ids = texts_df.agg(
        F.sum(octet_length("text")), count("*") - count_distinct("doc_id")
    ).first()
    # When ids are unique, a constant works as well as a hash and takes no space in the shuffles.
    variant = xxhash64("text") if num_duplicate_ids else lit(0).cast("long")
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = num_partitions * math.ceil(
        (total_bytes or 1) / (num_partitions * bytes_per_bucket)
    )
    return texts_df.withColumn("variant", variant), num_buckets


def _join_responses(texts_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Left-join the texts to their responses. Both call sites reuse one shuffle of the texts."""
    return texts_df.join(responses_df.drop("remark"), _ROW_KEY, "left")


def _blocks(
    batch: pa.RecordBatch,
) -> Iterator[tuple[TextBlock, np.ndarray, pa.RecordBatch]]:
    """Yield each text block of a batch with its row keys and the matching slice of the batch."""
    offset = 0
    for block in iter_text_blocks(batch["text"].to_pylist()):
        rows = batch.slice(offset, len(block))
        keys = np.rec.fromarrays(
            [rows[name].to_numpy() for name in _ROW_KEY], names="doc,variant"
        )
        yield block, np.asarray(keys), rows
        offset += len(block)


def _find_shared_anchors(
    texts_df: DataFrame,
    finder: RepeatedWindowFinder,
    num_buckets: int,
    layout: ShuffleConfig,
) -> DataFrame:
    """Return each row's shared anchor tags, plus the hot anchor slots in the ``remark`` column."""
    exchange = Exchange(
        ANCHOR_OCCURRENCE_DTYPE,
        SHARED_ANCHOR_DTYPE,
        condense_sightings,
        distinct,
        num_buckets,
        _TAG_BITS,
        layout.fan_out,
    )

    def emit_anchors(batches: Batches) -> Batches:
        for batch in batches:
            occurrences = []
            for block, row_keys, _ in _blocks(batch):
                row_indices, _, _, anchors = finder.runs(block)
                occurrences.append(
                    make_records(
                        ANCHOR_OCCURRENCE_DTYPE,
                        row_keys.take(row_indices),
                        key=anchors,
                        count=1,
                    )
                )
            yield from exchange.send(np.concatenate(occurrences))

    def reduce_anchors(occurrences: np.ndarray) -> Batches:
        grouped, offsets, is_shared = shared_anchors(occurrences)
        shared = grouped.compress(np.repeat(is_shared, np.diff(offsets)))
        yield exchange.reply(
            make_records(SHARED_ANCHOR_DTYPE, shared, tag=shared["key"])
        )
        anchor_counts = np.diff(sizes_to_offsets(grouped["count"])[offsets])
        is_hot = is_shared & (anchor_counts >= layout.crowded_from)
        yield exchange.remark(grouped["key"][offsets[:-1][is_hot]] % _HOT_ANCHOR_SLOTS)

    return exchange.run(
        texts_df.filter(isnotnull("doc_id")), emit_anchors, reduce_anchors
    )


def _find_repeats(
    texts_df: DataFrame,
    anchors_df: DataFrame,
    finder: RepeatedWindowFinder,
    num_buckets: int,
    layout: ShuffleConfig,
) -> DataFrame:
    """Return each row's duplicate marks for the windows around its shared anchors."""
    exchange = Exchange(
        finder.fragment,
        MARK_DTYPE,
        finder.condense,
        join_marks,
        num_buckets,
        _SORT_BITS,
        layout.fan_out,
    )
    hot_slots = anchors_df.select("remark").dropna().distinct().toArrow()["remark"]
    hot_mask = np.zeros(_HOT_ANCHOR_SLOTS, bool)
    hot_mask[hot_slots.to_numpy()] = True
    hot_mask_broadcast = texts_df.sparkSession.sparkContext.broadcast(hot_mask)

    def send_fragments(fragments: np.ndarray) -> Batches:
        is_hot = hot_mask_broadcast.value[fragments["key"] % _HOT_ANCHOR_SLOTS]
        yield from exchange.send(fragments.compress(~is_hot))
        hot_fragments, marks = finder.condense(fragments.compress(is_hot))
        yield exchange.reply(marks)
        for chunk in np.array_split(
            hot_fragments, 1 + hot_fragments["windows"].sum() // _FRAGMENT_BATCH_SIZE
        ):
            yield from exchange.send(finder.single_windows(chunk))

    def emit_fragments(batches: Batches) -> Batches:
        buffer = [np.empty(0, finder.fragment)]
        for batch in batches:
            for fragments in _shared_fragments(batch.drop_null(), finder):
                buffer.append(fragments)
                if sum(map(len, buffer)) >= _FRAGMENT_BATCH_SIZE:
                    yield from send_fragments(np.concatenate(buffer))
                    del buffer[1:]
        yield from send_fragments(np.concatenate(buffer))

    def reduce_fragments(fragments: np.ndarray) -> Batches:
        yield exchange.reply(finder.repeats(fragments))

    return exchange.run(
        _join_responses(texts_df, anchors_df), emit_fragments, reduce_fragments
    )


def _shared_fragments(
    batch: pa.RecordBatch, finder: RepeatedWindowFinder
) -> Iterator[np.ndarray]:
    """Yield the text fragments whose anchor tag appears in their row's ``answers`` column."""
    for block, row_keys, rows in _blocks(batch):
        tags = [
            np.frombuffer(payload, "<u4") for payload in rows["answers"].to_pylist()
        ]
        tag_row_indices = np.repeat(np.arange(len(block)), list(map(len, tags)))
        shared_keys = np.sort(tag_row_indices << 32 | np.concatenate(tags))
        row_indices, starts, counts, anchors = finder.runs(block)
        probe_keys = row_indices << 32 | anchors.astype(np.uint32)
        matches = np.flatnonzero(
            shared_keys.take(np.searchsorted(shared_keys, probe_keys), mode="clip")
            == probe_keys
        )
        for run_indices in np.array_split(
            matches, 1 + len(matches) // _FRAGMENT_BATCH_SIZE
        ):
            yield make_records(
                finder.fragment,
                row_keys.take(row_indices[run_indices]),
                key=anchors[run_indices],
                start=starts[run_indices] - block.bounds[row_indices[run_indices]],
                windows=counts[run_indices],
                text=finder.texts_at(
                    block.data, starts[run_indices], counts[run_indices]
                ),
            )


@corpus_job
def deduplicated_passages(
    spark: SparkSession, source: str, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Return each document's removed byte and span counts and a SHA-256 of the remaining text."""
    return remove_repeated_passages(
        read_table(spark, source, "documents"), min_length
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
