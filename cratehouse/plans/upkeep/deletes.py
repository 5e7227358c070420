"""Delete source rows while preserving referential integrity."""

from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from cratehouse.functions.cleaning import or_zero
from cratehouse.functions.dates import timestamp_literal
from cratehouse.operators.sets import union_all
from cratehouse.plans.upkeep.ids import IdRange
from cratehouse.session import job
from cratehouse.sources.rules import FOREIGN_KEYS, Parent, filter_referencing_rows
from cratehouse.sources.schemas import SOURCE_TABLES
from cratehouse.sources.store import TableStore, open_working_copy


@dataclass(frozen=True)
class DeleteOutcome:
    target: str
    matched_rows: int
    blocked_rows: int
    status: str
    rows_left: int


def _open_materialized_copy(
    spark: SparkSession, source: str, output: str | None, table_names: Collection[str]
) -> TableStore:
    """Open a working copy that stores the named tables instead of referencing the source's."""
    store = open_working_copy(spark, source, output)
    if store.version == 0:
        with store.update() as draft:
            draft.replace_all(**{name: draft[name] for name in table_names})
    return store


def _exclude_matching(df: DataFrame, condition: Column) -> DataFrame:
    return df.filter(~condition.eqNullSafe(True))


def delete_where(store: TableStore, target: str, condition: Column) -> DeleteOutcome:
    """Delete matching rows from a table or code list, unless a foreign key references any."""
    parent = Parent.named(target)
    is_match = parent.is_member() & condition
    parent_df = store[parent.table].filter(parent.is_member())
    id_dfs = [
        parent_df.select(
            col(parent.key).alias("id"),
            is_match.eqNullSafe(True).alias("hit"),
            lit(False).alias("in_use"),
        )
    ]
    id_dfs += [
        filter_referencing_rows(store[child], child).selectExpr(
            f"{column} AS id", "true AS in_use"
        )
        for child, foreign_keys in FOREIGN_KEYS.items()
        for column, referenced in foreign_keys.items()
        if referenced == target
    ]
    id_stats = (
        union_all(id_dfs)
        .groupBy("id")
        .agg(
            count("hit").alias("rows"),
            count_if("hit").alias("hits"),
            F.max("in_use").alias("in_use"),
        )
    )
    counts = F.sum("rows"), F.sum("hits"), F.sum(when(col("in_use"), col("hits")))
    total, matched, blocked = id_stats.agg(*map(or_zero, counts)).first()
    if blocked:
        return DeleteOutcome(target, matched, blocked, "refused", total)
    if matched:
        with store.update() as draft:
            draft.replace(
                parent.table, _exclude_matching(draft[parent.table], is_match)
            )
    return DeleteOutcome(target, matched, blocked, "done", total - matched)


@job
def guarded_deletes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    deletes: Mapping[str, IdRange],
) -> DataFrame:
    """Delete id ranges sequentially from a copy of the source tables at ``output``.

    Deletes do not cascade: if a foreign key references any row in a range, that entire delete is
    ``refused``. Returns the matched, blocked and remaining row counts for each delete.
    """
    store = _open_materialized_copy(spark, source, output, SOURCE_TABLES)
    outcomes = [
        delete_where(store, target, id_range.holds(Parent.named(target).key))
        for target, id_range in deletes.items()
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist([asdict(outcome) for outcome in outcomes])
    )


def purge(store: TableStore, cutoff: date | None) -> None:
    """Delete orders dated before ``cutoff`` and their lines, or all rows if ``cutoff`` is None.

    Lines are deleted first, so a failure between the two commits cannot create orphaned lines. It
    only leaves headers without lines, which the next run removes.
    """
    headers = store["ord_hdr"]
    lines = store["ord_dtl"]
    if cutoff is None:
        headers, lines = headers.limit(0), lines.limit(0)
    else:
        is_expired = col("order_date") < timestamp_literal(cutoff)
        lines = lines.join(headers.filter(is_expired), "ord_id", "left_anti")
        headers = _exclude_matching(headers, is_expired)
    with store.update() as draft:
        draft.replace("ord_dtl", lines)
    with store.update() as draft:
        draft.replace("ord_hdr", headers)


@job
def purge_orders(
    spark: SparkSession, source: str, output: str | None = None, *, cutoff: date | None
) -> DataFrame:
    """Purge old orders from a copy of the order tables at ``output``.

    Orders with a null date and orphaned lines are retained, unless ``cutoff`` is None, which
    truncates both tables. Returns each remaining order id, whether it has a header, and its
    line count.
    """
    store = _open_materialized_copy(spark, source, output, ("ord_hdr", "ord_dtl"))
    purge(store, cutoff)
    remaining = union_all(
        [
            store["ord_hdr"].selectExpr("ord_id", "true AS is_header"),
            store["ord_dtl"].selectExpr("ord_id", "false AS is_header"),
        ]
    )
    return remaining.groupBy("ord_id").agg(
        F.max("is_header").alias("has_header"),
        count_if(~col("is_header")).alias("line_count"),
    )
