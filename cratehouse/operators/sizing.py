"""Scale the shuffle partition count with table size to keep partition sizes bounded."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from cratehouse.operators.joins import estimated_bytes
from cratehouse.session import changed_settings

PARTITIONS = "spark.sql.shuffle.partitions"
PARTITION_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

# Narrow numeric rows take over twenty times their shuffle size once sorted and grouped.
TASK_BYTES = 8 << 20
# Shuffled rows are about twice as large as stored ones.
_SHUFFLE_GROWTH = 2


@contextmanager
def small_tasks(stored: DataFrame) -> Iterator[None]:
    """Temporarily target shuffle partitions of about ``TASK_BYTES`` for a stored table.

    Intended for high-cardinality aggregations with nearly one group per row. Applies only to work
    executed inside the ``with`` block. Unlike a repartition, it still lets adaptive query execution
    split a skewed join key.
    """
    spark = stored.sparkSession
    min_partitions = _SHUFFLE_GROWTH * estimated_bytes(stored) // TASK_BYTES
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    settings = {
        PARTITIONS: str(max(int(spark.conf.get(PARTITIONS)), min_partitions)),
        PARTITION_BYTES: str(
            min(parse_bytes(spark.conf.get(PARTITION_BYTES)), TASK_BYTES)
        ),
    }
    with changed_settings(spark, settings):
        yield
