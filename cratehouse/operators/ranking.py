"""Ranking and running aggregates that avoid moving a whole table or group into one task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from cratehouse.session import materialize

Ordering = Sequence[Column | str]

_SLICE = "_slice"
_WHOLE_TABLE = "_whole_table"
# monotonically_increasing_id stores the row index in these low bits and the partition id above.
_ROW_INDEX_BITS = 33


def number_rows(
    df: DataFrame, output_col: str, order_by: Ordering, after: int = 0
) -> DataFrame:
    """Assign consecutive row numbers in the given order, starting at ``after + 1``.

    Rows are numbered within each partition of a distributed sort. Only the partition sizes are
    collected to the driver, to compute each partition's offset.
    """
    indexed = materialize(
        df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_INDEX_BITS).cast("int")
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    ordered_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0)))
    offsets = ", ".join(
        f"{offset}L" for offset in accumulate(ordered_sizes, initial=after + 1)
    )
    row_index = col(output_col) % (1 << _ROW_INDEX_BITS)
    return indexed.withColumn(
        output_col, F.expr(f"array({offsets})")[partition_id] + row_index
    )


def top_n_rows(df: DataFrame, rank_col: str, sort_key: str, n: int) -> DataFrame:
    """Return the ``n`` rows with the lowest ``sort_key``, ranked from 1. Meant for small ``n``."""
    other_cols = [column for column in df.columns if column != sort_key]
    sorted_rows = sort_array(collect_list(struct(sort_key, *other_cols))).alias(
        "shortlist"
    )
    indexed = (
        df.orderBy(sort_key).limit(n).agg(sorted_rows).select(posexplode("shortlist"))
    )
    return indexed.select((col("pos") + 1).alias(rank_col), "col.*")


def top_per_group(
    df: DataFrame, rank_col: str, by: Sequence[str], order_by: Ordering, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, ranked from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``n`` rows of a
    skewed group.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= n)


def first_per_group(df: DataFrame, by: Sequence[str], order_by: Ordering) -> DataFrame:
    """Return the first row of each group in the given order."""
    return top_per_group(df, "_rank", by, order_by, 1).drop("_rank")


@dataclass(frozen=True)
class Scan:
    """Prefix scan for running sums and maxima within groups. Group keys must not be null."""

    _rows: DataFrame
    _by: Sequence[str]
    _order: Ordering
    # The last group of each range partition; only these can continue into the next partition.
    # None if the rows are not range-partitioned.
    _cut_groups: DataFrame | None = None

    @classmethod
    def over(cls, df: DataFrame, order_by: Ordering, by: Sequence[str] = ()) -> "Scan":
        """Create a scan over groups of any size, or over the whole table.

        Rows are range-partitioned evenly by group and sort order, so a skewed group spans many
        partitions. Each is scanned independently, then combined with the preceding ones' totals.
        """
        partitioned = df.repartitionByRange(*by, *order_by).withColumn(
            _SLICE, spark_partition_id()
        )
        if not by:
            partitioned = partitioned.withColumn(_WHOLE_TABLE, lit(True))
            by = [_WHOLE_TABLE]
        partitioned = materialize(partitioned)
        last_groups = partitioned.groupBy(_SLICE).agg(F.max(struct(*by)).alias("last"))
        return cls(partitioned, by, order_by, broadcast(last_groups.select("last.*")))

    @classmethod
    def over_small_groups(
        cls, df: DataFrame, order_by: Ordering, by: Sequence[str]
    ) -> "Scan":
        """Create a scan over groups known to fit in one task, such as an array's elements."""
        return cls(df, by, order_by)

    def sums(self, **exprs: Column) -> "Scan":
        """Add an inclusive running sum column per keyword. Values must not be null."""
        return self._add(
            exprs, F.sum, lambda local, carry: local + coalesce(carry, lit(0))
        )

    def maxima(self, **exprs: Column) -> "Scan":
        """Add an inclusive running maximum column per keyword."""
        return self._add(exprs, F.max, greatest)

    def result(self) -> DataFrame:
        return self._rows.drop(_SLICE, _WHOLE_TABLE)

    def _add(
        self,
        exprs: dict[str, Column],
        aggregate: Callable[[Column | str], Column],
        combine: Callable[[Column, Column], Column],
    ) -> "Scan":
        partition_cols = (
            list(self._by) if self._cut_groups is None else [*self._by, _SLICE]
        )
        row_window = Window.partitionBy(*partition_cols).orderBy(*self._order)
        running_window = row_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        local_scan = self._rows.withColumns(
            {name: aggregate(expr).over(running_window) for name, expr in exprs.items()}
        )
        if self._cut_groups is None:
            return replace(self, _rows=local_scan)

        boundary_group_rows = self._rows.join(
            self._cut_groups, list(self._by), "left_semi"
        )
        totals = boundary_group_rows.groupBy(*partition_cols).agg(
            *(aggregate(expr).alias(name) for name, expr in exprs.items())
        )
        totals_window = Window.partitionBy(*self._by).orderBy(_SLICE)
        prior_window = totals_window.rowsBetween(Window.unboundedPreceding, -1)
        prior_totals = struct(
            *(aggregate(name).over(prior_window).alias(name) for name in exprs)
        )
        has_prior = row_number().over(totals_window) > 1
        carry = totals.select(
            *partition_cols, when(has_prior, prior_totals).alias("_earlier")
        )
        # At most one group crosses each boundary, so this has fewer rows than there are partitions.
        carry = broadcast(carry.filter(isnotnull("_earlier")))
        global_scan = local_scan.join(carry, partition_cols, "left").withColumns(
            {name: combine(col(name), col(f"_earlier.{name}")) for name in exprs}
        )
        return replace(self, _rows=global_scan.drop("_earlier"))
