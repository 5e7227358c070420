"""Integrity checks for the star schema, which declares no constraints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from cratehouse.functions.cleaning import or_zero
from cratehouse.operators.joins import flag_key_exists
from cratehouse.operators.sets import union_all
from cratehouse.plans.warehouse.loading import (
    DATE_DIMENSION,
    LINE_FACT,
    VirtualStar,
    open_star,
)
from cratehouse.plans.warehouse.model import DIMENSIONS
from cratehouse.session import job, materialize
from cratehouse.sources.schemas import STAR_TABLES

# Joins used by reports: table -> foreign key column -> (parent table, parent key).
STAR_JOINS = {
    "dw_fact_order_line": {
        "ord_id": ("dw_fact_order", "ord_id"),
        "order_date_key": ("dw_dim_date", "date_key"),
        "shop_key": ("dw_dim_shop", "shop_key"),
        "prd_key": ("dw_dim_product", "prd_key"),
        "shp_stat_id": ("dw_dim_shp_stat", "shp_stat_id"),
    },
    "dw_fact_order": {
        "order_date_key": ("dw_dim_date", "date_key"),
        "pay_stat_id": ("dw_dim_pay_stat", "pay_stat_id"),
    },
    "dw_bridge_campaign_product": {
        "cmp_id": ("dw_dim_campaign", "cmp_id"),
        "prd_id": ("dw_dim_product", "prd_id"),
    },
    "dw_dim_product": {
        "cat_id": ("dw_dim_category", "cat_id"),
        "prd_type_id": ("dw_dim_prd_type", "prd_type_id"),
    },
}


def _count_rows_per_key(df: DataFrame, key: list[str]) -> DataFrame:
    return df.select(key).dropna().groupBy(key).count()


def _summarize_check(
    table: str, rule: str, key: list[str], key_counts: DataFrame, violation_expr: str
) -> DataFrame:
    return key_counts.select(
        lit(table).alias("table_name"),
        lit(rule).alias("rule_name"),
        lit(",".join(key)).alias("column_names"),
        or_zero(F.sum("count")).alias("checked_rows"),
        or_zero(F.sum(when(expr(violation_expr), col("count")))).alias("failed_rows"),
    )


@job
def check_star_integrity(spark: SparkSession, source: str) -> DataFrame:
    """Check the star schema's key uniqueness (``unique``) and referential integrity (``resolves``).

    Duplicate keys double-count sales, and orphaned foreign keys cause blank labels or missing rows.
    Both rules ignore nulls. The ``yes_or_no`` rule validates the date dimension's weekend flag.
    Returns one row per rule with checked and failed row counts. ``source`` is a warehouse, or
    source tables from which the star schema is derived.
    """
    star = open_star(spark, source, STAR_TABLES)
    if isinstance(star, VirtualStar):
        # Six rules read the line fact, so materialize it to avoid recomputing its joins.
        star.replace(
            LINE_FACT,
            materialize(star[LINE_FACT].select("seq", *STAR_JOINS[LINE_FACT])),
        )
    keys = [(name, table.key) for name, table in STAR_TABLES.items()]
    keys += [(dimension.table, [dimension.surrogate_key]) for dimension in DIMENSIONS]
    results = [
        _summarize_check(
            name, "unique", key, _count_rows_per_key(star[name], key), "count > 1"
        )
        for name, key in keys
    ]
    for name, joins in STAR_JOINS.items():
        for column, (parent, parent_key) in joins.items():
            parent_ids = star[parent].select(col(parent_key).alias(column)).distinct()
            key_counts = flag_key_exists(
                _count_rows_per_key(star[name], [column]),
                parent_ids,
                column,
                "is_known",
            )
            results.append(
                _summarize_check(name, "resolves", [column], key_counts, "NOT is_known")
            )
    flag_counts = star[DATE_DIMENSION].groupBy("is_weekend").count()
    is_invalid_flag = "is_weekend IS NULL OR is_weekend NOT IN ('Y', 'N')"
    return union_all(
        [
            *results,
            _summarize_check(
                DATE_DIMENSION,
                "yes_or_no",
                ["is_weekend"],
                flag_counts,
                is_invalid_flag,
            ),
        ]
    )
