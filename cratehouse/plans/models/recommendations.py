"""Recommend products for each buyer's next purchase.

Repeat purchases are common for produce, so a buyer's own history is the strongest signal. The model
is a Dirichlet-multinomial: the probability that a buyer purchases a product next is

    (buyer's purchases of the product + prior * product's share of all purchases)
    / (buyer's total purchases + prior)

where ``prior`` is estimated from the repeat purchase rate.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    concat,
    expr,
    posexplode,
    sort_array,
    struct,
)

from cratehouse import periods
from cratehouse.functions.dates import timestamp_literal
from cratehouse.operators.ranking import top_per_group
from cratehouse.operators.sizing import small_tasks
from cratehouse.plans.sales import ordered_lines
from cratehouse.session import run_in_parallel, job, materialize, materialize_all
from cratehouse.sources.store import Tables, open_tables

# Bounds on the fitted prior: buyer history dominates at the lower one, popularity at the upper.
WEAKEST_PRIOR, STRONGEST_PRIOR = 0.01, 1e6


def fit_prior(repeat_rate: float | None, baseline_rate: float) -> float:
    """Estimate the prior weight using the method of moments.

    ``repeat_rate`` is the probability that two purchases by one buyer are of the same product, and
    ``baseline_rate`` is that probability for any two purchases.
    """
    if repeat_rate is None or repeat_rate <= baseline_rate:
        return STRONGEST_PRIOR
    # Round so that floating-point summation order across tasks does not affect the scores.
    weight = round((1 - repeat_rate) / (repeat_rate - baseline_rate), 2)
    return min(max(weight, WEAKEST_PRIOR), STRONGEST_PRIOR)


@job
def product_recommendations(
    spark: SparkSession, source: str, before: date | None = None, count: int = 10
) -> DataFrame:
    """Rank the top ``count`` products for each buyer, based on orders dated before ``before``.

    Products a buyer has never purchased rank by popularity alone, so limiting the candidates to
    their past purchases and the ``count`` most popular products still gives an exact ranking.

    ``before`` defaults to today.
    """
    before = before or periods.today()
    tables = open_tables(spark, source)
    with small_tasks(tables["ord_dtl"]):
        return _top_recommendations(spark, tables, before, count)


def _top_recommendations(
    spark: SparkSession, tables: Tables, before: date, count: int
) -> DataFrame:
    """Materialize each buyer's top candidates, then lazily merge in the most popular products."""
    lines = ordered_lines(tables).filter(col("order_date") < timestamp_literal(before))
    purchases = lines.select("ord_id", "usr_id", "prd_id").distinct()
    purchase_count = F.count("*").cast("double").alias("bought")
    history = materialize(purchases.groupBy("usr_id", "prd_id").agg(purchase_count))
    per_buyer = history.groupBy("usr_id").agg(
        F.sum("bought").alias("made"), expr("sum(bought * (bought - 1)) AS repeats")
    )
    per_product = history.groupBy("prd_id").agg(F.sum("bought").alias("sold"))
    buyers, products = materialize_all(per_buyer, per_product)

    repeat_stats = buyers.filter("made > 1").selectExpr(
        "avg(repeats / (made * (made - 1)))"
    )
    market_stats = products.selectExpr(
        "coalesce(sum(sold), 1)", "coalesce(sum(sold * sold), 0)"
    )
    (repeat_rate,), (total_sold, sum_of_squares) = run_in_parallel(
        spark, [repeat_stats.first, market_stats.first]
    )
    prior = fit_prior(repeat_rate, sum_of_squares / total_sold**2)

    # Negate the weight so an ascending sort ranks the best first, breaking ties by lowest id.
    global_candidates = products.select(
        (-col("sold") * (prior / total_sold)).alias("cost"), "prd_id"
    )
    buyer_candidates = history.join(global_candidates, "prd_id", "left").withColumn(
        "cost", expr("cost - bought")
    )
    candidate_list = collect_list(struct("cost", "prd_id"))
    popular = (
        global_candidates.orderBy("cost", "prd_id")
        .limit(count)
        .agg(candidate_list)
        .scalar()
    )
    top_candidates = materialize(
        top_per_group(
            buyer_candidates, "own_rank", ["usr_id"], ["cost", "prd_id"], count
        )
        .groupBy("usr_id")
        .agg(candidate_list.alias("own"))
        .join(buyers, "usr_id")
    ).withColumn("popular", popular)
    extra_popular = F.filter(
        "popular", lambda candidate: ~array_contains("own.prd_id", candidate.prd_id)
    )
    ranked = posexplode(F.slice(sort_array(concat("own", extra_popular)), 1, count))
    return top_candidates.select(
        "usr_id", "made", ranked.alias("place", "offer")
    ).select(
        "usr_id",
        (col("place") + 1).alias("offer_rank"),
        "offer.prd_id",
        (-col("offer.cost") / (col("made") + prior)).alias("score"),
    )
