"""Seeded random assignments, for trial assortments and control groups.

Results are deterministic for a given seed, regardless of row order or partitioning.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    get,
    isnotnull,
    least,
    lit,
    posexplode,
    sort_array,
)

from cratehouse.functions.cleaning import or_zero
from cratehouse.functions.draws import random_int, random_distinct_ints
from cratehouse.operators.joins import prepare_skew_join
from cratehouse.operators.ranking import Scan, number_rows
from cratehouse.session import job, materialize
from cratehouse.sources.codes import get_codes
from cratehouse.sources.store import open_tables

SEED = 42


@job
def pick_type_per_product(
    spark: SparkSession, source: str, seed: int = SEED
) -> DataFrame:
    """Assign each product a type sampled uniformly from the types in its category.

    A product whose category has no types gets null.
    """
    tables = open_tables(spark, source)
    types = get_codes(tables["lookup_code"], "prd_type")
    choices = types.groupBy("cat_id").agg(
        sort_array(collect_list("code_id")).alias("choices")
    )
    index = random_int(array_size("choices"), seed, "prd_id").cast("int")
    products = tables["product"].join(choices, "cat_id", "left")
    return products.select(
        "prd_id", "cat_id", get("choices", index).alias("picked_type_id")
    )


@job
def draw_campaign_products(
    spark: SparkSession, source: str, seed: int = SEED, fewest: int = 5, most: int = 15
) -> DataFrame:
    """Sample ``fewest`` to ``most`` extra products per campaign, uniformly without replacement.

    Any product not yet listed in the campaign is eligible, and ``seq`` continues the campaign's
    numbering. To avoid a cross join with the catalogue, each campaign samples ranks among its
    eligible products. A rank is then mapped to a catalogue position by offsetting it by the number
    of listed products that precede it.
    """
    tables = open_tables(spark, source)
    catalogue = number_rows(tables["product"].select("prd_id"), "place", ["prd_id"])
    listings = tables["cmp_prd"].join(catalogue, "prd_id", "left")
    campaign_stats = listings.groupBy("cmp_id").agg(
        F.count("place").alias("listed"), F.max("seq").alias("last_seq")
    )

    eligible_count = lit(tables["product"].count()) - or_zero("listed")
    count = least(
        fewest + random_int(lit(most - fewest + 1), seed, "cmp_id"), eligible_count
    )
    ranks = random_distinct_ints(eligible_count, count, seed, "cmp_id")
    samples = materialize(
        tables["campaign"]
        .join(campaign_stats, "cmp_id", "left")
        .filter(count > 0)
        .select("cmp_id", "last_seq", posexplode(ranks).alias("turn", "rank"))
        .select("cmp_id", (or_zero("last_seq") + col("turn") + 1).alias("seq"), "rank")
    )

    listed = listings.filter(isnotnull("place")).select("cmp_id", "place")
    listed = (
        Scan.over(listed, ["place"], by=["cmp_id"]).sums(listed_so_far=lit(1)).result()
    )
    offsets = (
        listed.join(prepare_skew_join(samples), "cmp_id")
        .filter("place - listed_so_far <= rank")
        .groupBy("cmp_id", "rank")
        .agg(F.count("*").alias("steps"))
    )
    positions = samples.join(offsets, ["cmp_id", "rank"], "left").withColumn(
        "place", col("rank") + or_zero("steps") + 1
    )
    return positions.join(catalogue, "place").select("cmp_id", "prd_id", "seq")
