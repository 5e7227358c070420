"""Campaign sales attribution and overlap detection.

A campaign is active on the calendar days from its start date to its end date, inclusive. It is
never active if either date is null or the range is inverted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from cratehouse.functions.cleaning import non_negative, or_zero
from cratehouse.functions.dates import order_day
from cratehouse.functions.money import MONEY, money_sum
from cratehouse.operators.components import group_by_shared_tags
from cratehouse.operators.joins import prepare_skew_join
from cratehouse.operators.sets import union_all
from cratehouse.operators.spans import join_days, merge_overlapping_spans
from cratehouse.plans.sales import ordered_lines, sellable_products
from cratehouse.session import job, materialize
from cratehouse.sources.store import Tables, open_tables

PRODUCT_DAY = ["prd_id", "order_day"]
OFFERS_PER_SALT = 256


def campaign_offers(tables: Tables) -> DataFrame:
    """Return the products of each campaign with a valid date range, plus its dates and discount."""
    campaigns = tables["campaign"].select(
        "cmp_id",
        col("start_date").cast("date").alias("first_day"),
        col("end_date").cast("date").alias("last_day"),
        non_negative("discount").cast(MONEY).alias("cmp_discount"),
    )
    listings = tables["cmp_prd"].select("cmp_id", "prd_id")
    return listings.join(campaigns.filter("first_day <= last_day"), "cmp_id")


def _dated_lines(tables: Tables) -> DataFrame:
    lines = ordered_lines(tables).filter(isnotnull("order_date"))
    return lines.select("ord_id", "seq", "prd_id", order_day(), "amount")


def _join_active_campaigns(daily: DataFrame, tables: Tables) -> DataFrame:
    """Join daily product metrics to the campaigns active for that product and day."""
    sellable_offers = campaign_offers(tables).join(
        sellable_products(tables), "prd_id", "left_semi"
    )
    return join_days(sellable_offers, daily, *PRODUCT_DAY)


def _orders_per_campaign(
    lines: DataFrame, daily_offers: DataFrame, listings: DataFrame
) -> DataFrame:
    """Return partial counts that sum to each campaign's distinct order count.

    Joining every line to every campaign for its product would fan out heavily for best sellers.
    Instead, same-day orders with the same promoted products are deduplicated into one weighted
    basket. Each basket's anchor is its product with the most campaigns. Campaigns that include the
    anchor use counts pre-aggregated by product and day; only the basket's remaining products are
    joined individually, to the campaigns that do not include the anchor.
    """
    campaign_counts = daily_offers.groupBy(PRODUCT_DAY).agg(
        count("*").alias("campaigns")
    )
    promoted = lines.join(prepare_skew_join(campaign_counts), PRODUCT_DAY)
    promoted = materialize(
        promoted.select("ord_id", *PRODUCT_DAY, "campaigns").distinct()
    )
    # Identify the product set by a 128-bit hash to avoid collecting a large order into an array.
    digest = array(*(bit_xor(xxhash64("prd_id", lit(seed))) for seed in range(2)))
    per_order = promoted.groupBy("ord_id", "order_day").agg(
        F.max(struct("campaigns", "prd_id")).prd_id.alias("anchor"),
        digest.alias("products"),
    )
    baskets = per_order.groupBy("order_day", "anchor", "products").agg(
        F.min("ord_id").alias("ord_id"), count("*").alias("order_count")
    )
    baskets = materialize(baskets.drop("products"))
    per_anchor = baskets.groupBy(col("anchor").alias("prd_id"), "order_day").agg(
        F.sum("order_count").alias("order_count")
    )
    anchor_counts = daily_offers.join(prepare_skew_join(per_anchor), PRODUCT_DAY)

    non_anchor_products = promoted.join(baskets, ["ord_id", "order_day"]).filter(
        "prd_id != anchor"
    )
    listed_anchors = listings.selectExpr("cmp_id", "prd_id AS anchor")
    non_anchor_counts = (
        non_anchor_products.join(daily_offers, PRODUCT_DAY)
        .join(listed_anchors, ["cmp_id", "anchor"], "left_anti")
        .select("cmp_id", "ord_id", "order_count")
        .distinct()
    )
    return union_all(
        df.select("cmp_id", "order_count") for df in (anchor_counts, non_anchor_counts)
    )


@job
def campaign_sales(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate the sales of each campaign's products over its active days.

    A line is attributed to every campaign that offered its product, so results are not additive
    across campaigns. The campaign discount is display-only and is not applied to any amount.
    """
    tables = open_tables(spark, source)
    lines = _dated_lines(tables)
    agg_exprs = count("*").alias("line_count"), money_sum("amount").alias("amount")
    daily_offers = _join_active_campaigns(
        lines.groupBy(PRODUCT_DAY).agg(*agg_exprs), tables
    )
    daily_offers = materialize(
        daily_offers.select("cmp_id", *PRODUCT_DAY, "line_count", "amount")
    )
    per_product = daily_offers.groupBy("cmp_id", "prd_id").agg(
        F.sum("line_count").alias("line_count"), money_sum("amount").alias("amount")
    )
    partial_totals = union_all(
        [
            tables["cmp_prd"].selectExpr("cmp_id", "1 AS product_count"),
            per_product.selectExpr(
                "cmp_id", "1 AS products_sold", "line_count", "amount"
            ),
            _orders_per_campaign(lines, daily_offers, tables["cmp_prd"]),
        ]
    )
    count_cols = ("product_count", "products_sold", "order_count", "line_count")
    sales = partial_totals.groupBy("cmp_id").agg(
        *(F.sum(name).alias(name) for name in count_cols),
        money_sum("amount").alias("amount")
    )
    all_campaigns = tables["campaign"].join(sales, "cmp_id", "left")
    return all_campaigns.select(
        "cmp_id", *(or_zero(c).alias(c) for c in (*count_cols, "amount"))
    )


@job
def line_best_campaign(spark: SparkSession, source: str) -> DataFrame:
    """Select the active campaign with the highest discount for each line sold during a campaign.

    Ties are broken by the lower campaign id. The campaign is selected once per product and day, so
    the join to order lines does not fan out.
    """
    tables = open_tables(spark, source)
    lines = _dated_lines(tables)
    sort_key = struct((-col("cmp_discount")).alias("cost"), "cmp_id", "cmp_discount")
    best_campaigns = (
        _join_active_campaigns(lines.select(PRODUCT_DAY).distinct(), tables)
        .groupBy(PRODUCT_DAY)
        .agg(count("*").alias("campaign_count"), F.min(sort_key).alias("best"))
    )
    return lines.join(prepare_skew_join(best_campaigns), PRODUCT_DAY).select(
        "ord_id", "seq", "prd_id", "campaign_count", "best.cmp_id", "best.cmp_discount"
    )


@job
def campaign_overlaps(spark: SparkSession, source: str) -> DataFrame:
    """List the pairs of campaigns that promote the same product on the same day.

    Two campaigns overlap if and only if one starts while the other is active. Each offer is joined
    first to the start dates in its range, then to the offers starting on those dates, so no
    non-overlapping pairs are generated. Start dates with many offers are salted to reduce skew.
    """
    offers = campaign_offers(open_tables(spark, source))
    later_offers = offers.selectExpr(
        "prd_id",
        "first_day AS start_day",
        "cmp_id AS later_id",
        "last_day AS later_last_day",
    )
    join_keys = ["prd_id", "start_day"]
    salt_counts = later_offers.groupBy(join_keys).agg(
        ceil(count("*") / OFFERS_PER_SALT).alias("salts")
    )
    all_salts = explode(sequence(lit(0), col("salts") - 1))
    active_offers = join_days(offers, salt_counts, *join_keys).withColumn(
        "salt", all_salts
    )
    salt = pmod(xxhash64("later_id"), "salts")
    salted = later_offers.join(prepare_skew_join(salt_counts), join_keys).withColumn(
        "salt", salt
    )
    dedup_condition = "first_day < start_day OR cmp_id < later_id"
    overlaps = active_offers.join(salted, [*join_keys, "salt"]).filter(dedup_condition)
    per_pair = overlaps.groupBy(
        least("cmp_id", "later_id").alias("cmp_id_a"),
        greatest("cmp_id", "later_id").alias("cmp_id_b"),
        col("start_day").alias("first_day"),
        least("last_day", "later_last_day").alias("last_day"),
    ).agg(count("*").alias("shared_products"))
    return per_pair.select(
        "cmp_id_a", "cmp_id_b", "shared_products", "first_day", "last_day"
    )


@job
def campaign_clash_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group campaigns that overlap on a product, directly or transitively, for joint replanning.

    To avoid a pairwise join, each product's offers are merged into continuous date intervals, and
    campaigns that share an interval are assigned to the same connected component.
    """
    tables = open_tables(spark, source)
    offers = campaign_offers(tables)
    intervals = merge_overlapping_spans(offers, "prd_id").select(
        "prd_id", "first_day", "stretch_start"
    )
    tagged_offers = offers.join(prepare_skew_join(intervals), ["prd_id", "first_day"])
    tags = tagged_offers.select("cmp_id", "prd_id", "stretch_start")
    return group_by_shared_tags(tables["campaign"], tags, "cmp_id")
