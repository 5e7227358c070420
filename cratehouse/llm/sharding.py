"""Write a corpus as randomly ordered shards using a two-pass external shuffle.

The first pass uses seeded hashes to partition the documents into buckets that fit in memory. The
second applies a Fisher-Yates shuffle to each bucket and writes it. Concatenating a shard's buckets
then gives a uniformly random permutation of its documents (Sanders, 1998).
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    broadcast,
    col,
    count,
    crc32,
    floor,
    isnotnull,
    lit,
    octet_length,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from cratehouse.functions.draws import random_int, random_fraction
from cratehouse.llm.arrays import mix64
from cratehouse.llm.runtime import (
    corpus_job,
    read_table,
    scratch_table,
    ship_library,
    text_bytes,
)
from cratehouse.session import scratch_location

SHARDS = 24
BUCKET_BYTES = 32 << 20
RECORD_HEADER_BYTES = 8

# Lookup tables (a few rows per bucket) are broadcast up to this row count and shuffled above it.
_MAX_BROADCAST_ROWS = 4_000_000
# Per-row memory overhead excluding the text, so that buckets of empty texts are bounded too.
_ROW_BYTES = 128
_MAX_JUMPS = 96


def record_size() -> Column:
    """Return the record size in bytes: the UTF-8 text plus a header."""
    return octet_length(text_bytes()).cast("long") + RECORD_HEADER_BYTES


def shard_of(doc_id: Column | str, shards: int, seed: int = 0) -> Column:
    """Assign an id to a shard using jump consistent hashing (Lamping and Veach, 2014).

    Every shard is equally likely, and adding a shard only moves documents to the new shard.
    """

    def jump(shard: Column, _: Column) -> Column:
        target = (shard + 1) / (1 - random_fraction(seed, lit("shard"), doc_id, shard))
        return when(target < shards, floor(target).cast("int")).otherwise(shard)

    return aggregate(array_repeat(lit(0), min(shards - 1, _MAX_JUMPS)), lit(0), jump)


def write_shards(
    docs: DataFrame,
    path: str,
    shards: int = SHARDS,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write documents to a new directory as Parquet partitioned by ``shard`` and read them back.

    Adds ``shard``, ``bucket`` and ``place`` to the input columns. Read each shard ordered by
    ``bucket`` and ``place``. Rows with the same id (including null) go to the same shard and are
    not deduplicated. The order depends only on the rows and the arguments, except that skewed ids
    are salted with their input partition id.
    """
    if shards < 1 or bucket_bytes < 1:
        raise ValueError("shards and bucket_bytes must be positive")

    def shuffle_bucket(bucket: pa.Table) -> pa.Table:
        order = np.argsort(bucket["place"].to_numpy()).tolist()
        _fisher_yates(
            order, (seed, bucket["shard"][0].as_py(), bucket["bucket"][0].as_py())
        )
        shuffled = bucket.drop_columns("place").take(order)
        return shuffled.append_column("place", pa.array(np.arange(len(order))))

    ship_library(docs.sparkSession)
    bucketed_df = _assign_buckets(docs, shards, seed, bucket_bytes)
    shuffled_df = bucketed_df.groupBy("number").applyInArrow(
        shuffle_bucket, bucketed_df.schema
    )
    output_df = shuffled_df.select("doc.*", "bucket", "place", "shard")
    sorted_df = output_df.sortWithinPartitions("shard", "bucket", "place")
    sorted_df.write.partitionBy("shard").parquet(path, compression="zstd")
    return docs.sparkSession.read.schema(output_df.schema).parquet(path)


def with_slots(df: DataFrame) -> DataFrame:
    """Add ``slot`` to written shards: each row's contiguous, zero-based index within its shard."""
    counts = df.groupBy("shard", "bucket").count()
    running_total = F.sum("count").over(Window.partitionBy("shard").orderBy("bucket"))
    offsets = counts.select(
        "shard", "bucket", (running_total - col("count")).alias("slot")
    )
    joined_df = df.drop("slot").join(
        _materialize_lookup(offsets, "bucket-starts"), ["shard", "bucket"]
    )
    return joined_df.withColumn("slot", col("slot") + col("place"))


def _assign_buckets(
    docs: DataFrame, shards: int, seed: int, bucket_bytes: int
) -> DataFrame:
    """Wrap each row in a ``doc`` struct and assign its bucket, with a hash as initial ``place``."""
    shard = shard_of("doc_id", shards, seed).alias("shard")
    total_bytes = F.sum(record_size() + _ROW_BYTES).alias("bytes")
    id_sizes = scratch_table(
        docs.groupBy("doc_id").agg(total_bytes, count("*").alias("rows")), "id-sizes"
    )
    max_shard_bytes = (
        id_sizes.groupBy(shard)
        .agg(F.sum("bytes").alias("bytes"))
        .agg(F.max("bytes"))
        .first()[0]
    )
    num_buckets = math.ceil((max_shard_bytes or 1) / bucket_bytes)

    skewed_ids = id_sizes.filter((col("rows") > 1) & (col("bytes") > bucket_bytes / 4))
    skewed_ids = _materialize_lookup(
        skewed_ids.select(col("doc_id").alias("crowding"), "rows"), "crowding-ids"
    )
    df = docs.drop("shard", "bucket", "place").select(
        struct("*").alias("doc"), "doc_id", xxhash64("doc_id", "text").alias("place")
    )
    df = df.join(skewed_ids, col("doc_id").eqNullSafe(col("crowding")), "left")
    salt = when(isnotnull("rows"), spark_partition_id())
    bucket = random_int(lit(num_buckets), seed, lit("bucket"), "place", salt).cast(
        "int"
    )
    bucketed_df = df.select("doc", shard, bucket.alias("bucket"), "place")
    # Assign buckets round-robin; hash partitioning would give some tasks several and others none.
    global_bucket_id = (col("shard") * num_buckets + col("bucket")).alias("number")
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return bucketed_df.select(global_bucket_id, "*").repartitionById(
        num_partitions, "number"
    )


def _materialize_lookup(df: DataFrame, label: str) -> DataFrame:
    lookup_df = scratch_table(df, label)
    return (
        broadcast(lookup_df) if lookup_df.count() <= _MAX_BROADCAST_ROWS else lookup_df
    )


def _fisher_yates(items: list, seeds: Sequence[int]) -> None:
    """Shuffle in place. Hash-based randomness keeps the order stable across NumPy versions."""
    state = np.zeros(1, np.uint64)
    for seed in seeds:
        state = mix64(state ^ mix64(np.array([seed])))
    positions = np.arange(len(items), dtype=np.uint64)
    swap_indices = (mix64(state + positions) % (positions + 1)).tolist()
    for i in range(len(items) - 1, 0, -1):
        j = swap_indices[i]
        items[i], items[j] = items[j], items[i]


@corpus_job
def shuffled_shards(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    shards: int = SHARDS,
    seed: int = 0,
) -> DataFrame:
    """Write the documents as shuffled shards and return a manifest of their locations.

    The manifest is built from the written files. ``law`` is always ``key`` because shard assignment
    depends only on the id and the shard count. ``grown_shard`` is the shard the document would be
    assigned to if one more shard were added.
    """
    path = output or scratch_location(spark, "shards")
    sharded_df = write_shards(
        read_table(spark, source, "documents"), path, shards, seed
    )
    return with_slots(sharded_df).select(
        "doc_id",
        record_size().alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
        shard_of("doc_id", shards + 1, seed).alias("grown_shard"),
    )
