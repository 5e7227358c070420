"""Approximate metrics from mergeable sketches, whose size is bounded regardless of row count."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    date_sub,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    struct,
    unix_date,
    when,
    year,
)

from cratehouse.functions.cleaning import or_zero
from cratehouse.functions.dates import order_day, order_month_start
from cratehouse.functions.money import MONEY, order_net
from cratehouse.operators.sets import union_all
from cratehouse.operators.spans import date_spine
from cratehouse.plans.sales import sale_lines
from cratehouse.session import job, materialize
from cratehouse.sources.store import open_tables

# HyperLogLog with 2^14 registers: a standard error of 0.8% in at most 16 kB.
SKETCH_BITS = 14
# The maximum rank error of a quantile is the row count divided by this value.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


@job
def approx_buyers_per_shop(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each shop's distinct buyers per year and overall (the row with a null year).

    The overall estimate merges the yearly sketches, so a returning buyer is counted once.
    """
    dated_lines = sale_lines(open_tables(spark, source)).filter(isnotnull("order_date"))
    yearly = dated_lines.groupBy("shop_id", year("order_date").alias("year")).agg(
        F.count("*").alias("lines"),
        hll_sketch_agg("usr_id", SKETCH_BITS).alias("sketch"),
    )
    with_overall = yearly.withColumn("year_num", explode(array("year", lit(None))))
    return with_overall.groupBy("shop_id", "year_num").agg(
        F.sum("lines").alias("line_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
    )


@job
def approx_active_buyers(spark: SparkSession, source: str, days: int = 90) -> DataFrame:
    """Estimate distinct buyers over a rolling window of each day and the preceding ``days`` days.

    Orders are scanned once to build daily sketches. The calendar is split into blocks of the
    window's length, so every window is a suffix of one block plus a prefix of the next. Two
    cumulative sketch unions per block then cover all windows.
    """
    orders = open_tables(spark, source)["ord_hdr"].filter(isnotnull("order_date"))
    sketch = hll_sketch_agg("usr_id", SKETCH_BITS).alias("sketch")
    daily = materialize(
        orders.groupBy(order_day()).agg(F.count("*").alias("orders"), sketch)
    )

    day = col("order_day")
    block_start = date_sub(day, pmod(unix_date(day), days + 1))
    with_block_starts = daily.select(
        explode(array(block_start, day)).alias("order_day")
    )
    calendar = date_spine(with_block_starts, "order_day").join(
        daily, "order_day", "left"
    )

    def accumulate_block(sort_order: Column) -> Column:
        block_window = Window.partitionBy("block_start").orderBy(sort_order)
        count = F.sum("orders").over(block_window)
        merged_sketch = when(count > 0, hll_union_agg("sketch").over(block_window))
        return struct(count.alias("orders"), merged_sketch.alias("sketch"))

    partial_aggs = calendar.withColumn("block_start", block_start).withColumns(
        {
            "block_so_far": accumulate_block(day.asc()),
            "rest_of_block": accumulate_block(day.desc()),
        }
    )
    prefixes = partial_aggs.select(day, "block_so_far.*")
    shifted_suffixes = partial_aggs.filter(day > col("block_start")).select(
        date_add(day, days).alias("order_day"), "rest_of_block.*"
    )
    rolling_counts = (
        union_all([prefixes, shifted_suffixes])
        .groupBy(day)
        .agg(
            or_zero(F.sum("orders")).alias("order_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("active_buyers"),
        )
    )
    return rolling_counts.join(date_spine(daily, "order_day"), "order_day", "left_semi")


@job
def approx_order_value_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of each month's net order values.

    Each estimate is an actual order value, with no interpolation.
    """
    orders = open_tables(spark, source)["ord_hdr"].filter(isnotnull("order_date"))
    cents = (order_net() * 100).cast("bigint")
    monthly = orders.groupBy(order_month_start()).agg(
        F.count("*").alias("order_count"),
        percentile_approx(cents, list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
            "cents"
        ),
    )
    quantile_cols = (
        (col("cents")[index].cast("decimal(14,0)") / 100).cast(MONEY).alias(name)
        for index, name in enumerate(QUANTILES)
    )
    return monthly.select("month_start", "order_count", *quantile_cols)


@job
def approx_heavy_products(
    spark: SparkSession, source: str, share: float = 0.001
) -> DataFrame:
    """Find the heavy hitters: products that appear on at least ``share`` of all order lines.

    Counts are exact because a sketch would be no cheaper: partial aggregation reduces even a best
    seller to one row per task before the shuffle.
    """
    lines = open_tables(spark, source)["ord_dtl"]
    line_counts = lines.groupBy("prd_id").agg(F.count("*").alias("line_count"))
    line_counts = line_counts.withColumn(
        "total_lines", lines.agg(F.count("*")).scalar()
    )
    return line_counts.filter(col("line_count") / col("total_lines") >= share)
