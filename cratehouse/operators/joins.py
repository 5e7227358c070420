"""Join helpers for skewed keys and inputs of very different sizes.

The library relies on Spark's size estimates to choose between broadcast and shuffle joins, and on
adaptive query execution (AQE) to split skewed partitions. These helpers cover the cases that those
two mechanisms miss.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, isnotnull, lit

# Spark's size estimate for a row with a single bigint column.
_KEY_ROW_BYTES = 16
# Maximum stored bytes per task on the build side of a hash join, since hash tables cannot spill.
_HASHED_BYTES = 32 << 20


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate, which is close for stored tables but inflated after a join."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(df) <= _broadcast_threshold(df)


def fits_hash_join(df: DataFrame) -> bool:
    """Check whether a shuffle partition of a table with unique keys fits in a task's memory."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return estimated_bytes(df) <= num_partitions * _HASHED_BYTES


def hashed(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join with ``df``, which has one row per join key, as the build side.

    This avoids sorting the other side. Falls back to a sort-merge join if the partitions of ``df``
    are too large to fit in memory.
    """
    return df.hint("shuffle_hash" if fits_hash_join(df) else "merge")


def prepare_skew_join(df: DataFrame) -> DataFrame:
    """Rebalance a DataFrame just grouped or joined by a key before a skewed join on that key.

    AQE splits a skewed partition only if both join inputs come directly from a shuffle. An input
    that is already partitioned by the join key is not shuffled again, which would force all of the
    other side's rows for a hot key into one task.
    """
    return df.hint("rebalance")


def with_size_hint(joined: DataFrame, size_reference: DataFrame) -> DataFrame:
    """Broadcast or rebalance a join result known to be about the size of ``size_reference``.

    Spark estimates a join's size as the product of its inputs, so it would never broadcast it.
    """
    return (
        broadcast(joined)
        if fits_broadcast(size_reference)
        else prepare_skew_join(joined)
    )


def prune_to_batch_keys(
    stored: DataFrame, batch: DataFrame, key: str, *columns: str
) -> DataFrame:
    """Select ``key`` and ``columns`` from a stored table, keeping at least the batch's keys.

    An outer or anti join from a small batch would shuffle the entire large table, because Spark
    cannot broadcast the preserved side. The table is therefore prefiltered with a broadcast semi
    join on the batch's keys, or only by their range if there are too many to broadcast. The keys
    are counted because Spark greatly overestimates the size of a batch produced by joins.
    """
    stored = stored.select(key, *columns)
    batch_keys = batch.select(key)
    if fits_broadcast(stored):
        return stored
    key_count, min_key, max_key = batch_keys.agg(
        count(key), F.min(key), F.max(key)
    ).first()
    # Ids increase over time, so the range filter alone lets the scan skip most files.
    in_range = stored.filter(col(key).between(min_key, max_key))
    if key_count * _KEY_ROW_BYTES > _broadcast_threshold(batch):
        return in_range
    return in_range.join(broadcast(batch_keys.distinct()), key, "left_semi")


def flag_key_exists(
    df: DataFrame, parents: DataFrame, key: str | list[str], flag_col: str
) -> DataFrame:
    """Flag whether each row's ``key`` exists in ``parents``, which must be unique by ``key``."""
    parent_keys = parents.select(key).withColumn(flag_col, lit(True))
    return df.join(parent_keys, key, "left").withColumn(flag_col, isnotnull(flag_col))
