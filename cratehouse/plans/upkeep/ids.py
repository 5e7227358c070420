"""Look up rows by id and compute the next available ids."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cratehouse.functions.cleaning import or_zero
from cratehouse.operators.sets import union_with_label
from cratehouse.session import job
from cratehouse.sources.schemas import SOURCE_TABLES
from cratehouse.sources.store import open_tables

TABLES_WITH_OWN_ID = ("app_user", "shop", "product", "ord_hdr", "campaign")
SEQUENCE_PARENT_TABLES = {"ord_dtl": "ord_hdr", "cmp_prd": "campaign"}


@dataclass(frozen=True)
class IdRange:
    """An inclusive id range from ``low`` to ``high``. Either end may be None (unbounded)."""

    low: int | None = None
    high: int | None = None

    def holds(self, column: str) -> Column:
        """Return a range filter on ``column`` that supports predicate pushdown."""
        low_filter = lit(True) if self.low is None else col(column) >= self.low
        return (
            low_filter if self.high is None else low_filter & (col(column) <= self.high)
        )


SPOT_CHECKS = {
    "equal": IdRange(123, 123),
    "between": IdRange(1, 200),
    "at_least": IdRange(3),
}


def next_id(column: str) -> Column:
    """Return an aggregate for ``max(column) + 1``, or 1 for empty input. Gaps are never reused."""
    return (or_zero(F.max(column)) + 1).alias("next_id")


@job
def next_ids(spark: SparkSession, source: str) -> DataFrame:
    """Return the next id for each table, and the next line number for each order and campaign.

    ``parent_id`` is the order or campaign id, and is null for table-level rows.
    """
    tables = open_tables(spark, source)
    dfs = {
        name: tables[name].agg(next_id(*SOURCE_TABLES[name].key))
        for name in TABLES_WITH_OWN_ID
    }
    for name, parent in SEQUENCE_PARENT_TABLES.items():
        (key,) = SOURCE_TABLES[parent].key
        per_parent = tables[parent].join(
            tables[name].groupBy(key).agg(next_id("seq")), key, "left"
        )
        dfs[name] = per_parent.selectExpr(
            f"{key} AS parent_id", "coalesce(next_id, 1) AS next_id"
        )
    return union_with_label("table_name", dfs).select(
        "table_name", "parent_id", "next_id"
    )


@job
def orders_by_key(
    spark: SparkSession, source: str, selections: Mapping[str, IdRange] = SPOT_CHECKS
) -> DataFrame:
    """Fetch orders by named id ranges. An order appears once per matching range."""
    orders = open_tables(spark, source)["ord_hdr"].select(
        "ord_id", "order_date", "pay_stat_id"
    )
    matches = {
        name: orders.filter(ids.holds("ord_id")) for name, ids in selections.items()
    }
    return union_with_label("selection", matches)
