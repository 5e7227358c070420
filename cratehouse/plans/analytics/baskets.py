"""Market basket analysis. A basket is the set of distinct products in one order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, count_distinct, size

from cratehouse.operators.itemsets import Baskets
from cratehouse.session import job
from cratehouse.sources.store import open_tables


@job
def bought_together(
    spark: SparkSession, source: str, count: int = 5, min_baskets: int = 3
) -> DataFrame:
    """Return the ``count`` products most often bought together with each product.

    A pair must occur in at least ``min_baskets`` baskets; ties are broken by the lower id.
    ``confidence`` is the fraction of the product's baskets that contain the other product, and
    ``lift`` is that confidence divided by the fraction of all baskets that contain it.
    """
    lines = open_tables(spark, source)["ord_dtl"]
    baskets = Baskets.of(lines, "ord_id", "prd_id", min_baskets)
    top_pairs = baskets.top_partners(count).withColumnsRenamed(
        {"item": "prd_id", "partner": "other_prd_id", "rank": "pair_rank"}
    )

    product_support = baskets.frequent_items().toDF("prd_id", "own_baskets")
    other_support = product_support.toDF("other_prd_id", "other_baskets")
    total_baskets = lines.agg(count_distinct("ord_id")).scalar()
    confidence = col("baskets") / col("own_baskets")
    return (
        top_pairs.join(product_support, "prd_id")
        .join(other_support, "other_prd_id")
        .select(
            "prd_id",
            "pair_rank",
            "other_prd_id",
            "baskets",
            confidence.alias("confidence"),
            (confidence / (col("other_baskets") / total_baskets)).alias("lift"),
        )
    )


@job
def frequent_bundles(
    spark: SparkSession, source: str, max_size: int = 4, min_baskets: int = 5
) -> DataFrame:
    """Find all itemsets of 2 to ``max_size`` products in at least ``min_baskets`` baskets.

    These are candidates for bundle campaigns. Counts are exact and include orders of any size.
    """
    baskets = Baskets.of(
        open_tables(spark, source)["ord_dtl"], "ord_id", "prd_id", min_baskets
    )
    return baskets.frequent_sets(max_size).select(
        array_join(col("items").cast("array<string>"), ",").alias("prd_ids"),
        size("items").alias("set_size"),
        "baskets",
    )
