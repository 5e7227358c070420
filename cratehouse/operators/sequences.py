"""Sequence numbers within a parent, such as the lines of an order or the products of a campaign.

Existing ``seq`` values are preserved. A null is filled with the parent's running maximum plus 1, or
with 1 in the first row. For example, ``null, 5, null, 2, null`` becomes ``1, 5, 6, 2, 7``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, coalesce, col, isnotnull, lit, when

from cratehouse.operators.ranking import Scan
from cratehouse.operators.sets import union_all


def fill_sequence(scan: Scan) -> DataFrame:
    """Fill null ``seq`` values in scan order. Values that would overflow bigint stay null.

    No iteration is needed: the k-th null after a row numbered ``s`` must be at least ``s + k``, and
    it takes the largest such bound. With ``null_count`` as the running count of nulls, that equals
    ``null_count`` plus the running maximum of ``seq - null_count``.
    """
    seq, null_count = col("seq"), col("_blanks")
    running_counts = scan.sums(
        _blanks=seq.isNull().cast("int"), _given=seq.isNotNull().cast("int")
    )
    offset = when(col("_given") == 0, 0).otherwise(
        seq.cast("decimal(20,0)") - null_count
    )
    df = running_counts.maxima(_offset=offset).result()
    filled_seq = coalesce(seq, (col("_offset") + null_count).try_cast("bigint"))
    return df.withColumn("seq", filled_seq).drop("_blanks", "_given", "_offset")


def continue_sequence(
    batch: DataFrame, stored: DataFrame, parent_key: str, order_col: str
) -> DataFrame:
    """Number ``batch`` by its unique ``order_col``, continuing from the ``stored`` rows."""
    # Seed the scan with each parent's stored maximum, as a row that sorts before all others.
    max_seqs = stored.groupBy(parent_key).agg(F.max("seq").alias("seq"))
    max_seqs = max_seqs.join(
        batch.select(parent_key).distinct(), parent_key, "left_semi"
    )
    scan = Scan.over(
        union_all([batch, max_seqs]), [asc_nulls_first(order_col)], by=[parent_key]
    )
    if "seq" in batch.columns:
        numbered = fill_sequence(scan)
    else:
        numbered = scan.sums(seq=coalesce("seq", lit(1))).result()
    return numbered.filter(isnotnull(order_col))
