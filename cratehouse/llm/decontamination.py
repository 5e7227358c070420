"""Benchmark decontamination: detect evaluation passages that have leaked into a training corpus."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    array_union,
    coalesce,
    col,
    collect_list,
    flatten,
    inline,
    lit,
    octet_length,
    sha2,
    size,
    struct,
)

from cratehouse.llm.arrays import list_array, struct_array
from cratehouse.llm.runtime import (
    content_hash,
    corpus_job,
    read_table,
    scratch_table,
    unique_column_name,
    text_bytes,
    apply_text_kernel,
)
from cratehouse.llm.texts import TextBlock, split_words
from cratehouse.llm.wu_manber import WindowMatcher
from cratehouse.operators.joins import prepare_skew_join
from cratehouse.operators.ranking import Scan
from cratehouse.operators.sets import union_all

WINDOW_WORDS = 10
# The matcher's lookup tables are about 15 times the size of the benchmark text they index.
BENCHMARK_BYTES_PER_PASS = 8 << 20


def find_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    bytes_per_pass: int = BENCHMARK_BYTES_PER_PASS,
) -> DataFrame:
    """Annotate each document with the word positions and item ids that match the benchmark.

    Words are runs of digits, letters and non-ASCII characters; only ASCII is case-folded. A word is
    a hit if it is part of a match of ``window`` consecutive words from an item, or of an entire
    shorter item. Adds the columns ``n_words``, ``hit_words`` (zero-based positions, ascending) and
    ``item_ids`` (distinct, sorted strings).

    Null texts have no words, and items without words match nothing. An item with a null
    ``item_id`` produces hits but is omitted from ``item_ids``. The benchmark is broadcast in chunks
    of ``bytes_per_pass``; if it fits in one pass, no shuffle is needed.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    first_pass, *extra_passes = (
        _match_benchmark_items(chunk, window)
        for chunk in _split_benchmark(benchmark, bytes_per_pass)
    )
    match_cols = {
        name: first_pass[name] for name in ("n_words", "hit_words", "item_ids")
    }
    if not extra_passes:
        return docs.withColumns(match_cols)

    extra_col = unique_column_name(docs, "more")
    extra_hits = _hits_by_text(docs, extra_passes).select(struct("*").alias(extra_col))
    for name in ("hit_words", "item_ids"):
        merged = array_sort(array_union(match_cols[name], col(extra_col)[name]))
        match_cols[name] = coalesce(merged, match_cols[name])
    joined = docs.join(
        prepare_skew_join(extra_hits),
        content_hash() == col(extra_col)["address"],
        "left",
    )
    return joined.withColumns(match_cols).drop(extra_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop documents with any ``find_benchmark_text`` hit, returning the rest unchanged."""
    wrapped = docs.select(struct("*").alias("doc"), "text")
    annotated = find_benchmark_text(wrapped, benchmark, **options)
    return annotated.filter(size("hit_words") == 0).select("doc.*")


def _split_benchmark(benchmark: DataFrame, bytes_per_pass: int) -> Iterator[DataFrame]:
    """Split the benchmark into chunks that exceed ``bytes_per_pass`` by less than one item."""
    items = benchmark.select(col("item_id").cast("string"), text_bytes().alias("text"))
    item_bytes = octet_length("text") + coalesce(octet_length("item_id"), lit(0)) + 1
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= bytes_per_pass:
        yield items
        return
    with_offsets = (
        Scan.over(items.distinct(), ["item_id", "text"]).sums(end=item_bytes).result()
    )
    with_offsets = scratch_table(with_offsets, "benchmark")
    for start in range(0, total_bytes, bytes_per_pass):
        yield with_offsets.filter(col("end").between(start + 1, start + bytes_per_pass))


def _match_benchmark_items(items: DataFrame, window: int) -> Column:
    """Build a column matching documents against ``items``, which must be small enough to broadcast."""
    rows = items.collect()
    ids = sorted({row.item_id for row in rows} - {None})
    rank_by_id = {item_id: rank for rank, item_id in enumerate(ids)}
    broadcast_index = items.sparkSession.sparkContext.broadcast(
        (
            WindowMatcher([bytes(row.text) for row in rows], window),
            np.array([rank_by_id.get(row.item_id, -1) for row in rows], np.int64),
            pa.array(ids, pa.string()),
        )
    )

    def match_block(block: TextBlock) -> pa.Array:
        matcher, ranks, item_ids = broadcast_index.value
        words = split_words(block)
        is_hit, pairs = matcher.search(words)
        hit_rows = words.rows[is_hit]
        positions = (np.flatnonzero(is_hit) - words.bounds[hit_rows]).astype(np.int32)
        pairs[:, 1] = ranks[pairs[:, 1]]
        unique_pairs = np.unique(pairs[pairs[:, 1] >= 0], axis=0)
        return struct_array(
            n_words=words.counts,
            hit_words=list_array(hit_rows, positions, len(block)),
            item_ids=list_array(
                unique_pairs[:, 0], item_ids.take(unique_pairs[:, 1]), len(block)
            ),
        )

    return apply_text_kernel(
        match_block, "n_words bigint, hit_words array<int>, item_ids array<string>"
    )


def _hits_by_text(docs: DataFrame, match_exprs: list[Column]) -> DataFrame:
    """Run the match passes sequentially and merge hits by content hash, omitting texts with none."""
    pass_results = []
    for match_expr in match_exprs:
        hits = F.filter(array(match_expr), lambda result: size(result["hit_words"]) > 0)
        matches = docs.select(content_hash().alias("address"), inline(hits))
        pass_results.append(scratch_table(matches.distinct(), "benchmark-hits"))
    aggs = (
        flatten(collect_list(name)).alias(name) for name in ("hit_words", "item_ids")
    )
    return union_all(pass_results).groupBy("address").agg(*aggs)


@corpus_job
def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Count the contaminated words and matching benchmark items for each document.

    ``items_sha256`` is the digest of the matching item ids, sorted as strings and joined by commas.
    """
    annotated = find_benchmark_text(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )
    return annotated.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )
