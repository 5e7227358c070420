"""Buyer identity and behavior analytics. Orders are included regardless of payment status."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    datediff,
    explode,
    isnotnull,
    lit,
    lower,
    months_between,
    regexp_replace,
    when,
)

from cratehouse import periods
from cratehouse.functions.cleaning import non_negative, tidy
from cratehouse.functions.dates import order_month_start
from cratehouse.functions.money import money_sum, order_net, safe_ratio
from cratehouse.operators.components import group_by_shared_tags
from cratehouse.operators.ranking import Scan
from cratehouse.session import job, materialize
from cratehouse.sources.store import open_tables

SCORE_STEPS = 5


def buyer_activity(orders: DataFrame, as_of: date) -> DataFrame:
    """Compute each buyer's days since last order, order count and order value up to ``as_of``."""
    order_date = col("order_date").cast("date")
    return (
        orders.filter(order_date <= as_of)
        .groupBy("usr_id")
        .agg(
            datediff(lit(as_of), F.max(order_date)).alias("recency_days"),
            count("*").alias("order_count"),
            money_sum(non_negative("total_amount")).alias("gross_amount"),
            money_sum(order_net()).alias("net_amount"),
        )
    )


@job
def buyer_rfm_scores(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM).

    A score is 1 plus the number of full quintiles of buyers with a strictly worse value, so ties
    get the same score. Instead of ranking individual buyers, the twelve exact quintile thresholds
    are computed from the cumulative distributions and each buyer is compared against them.

    ``as_of`` defaults to today.
    """
    as_of = as_of or periods.today()
    activity = buyer_activity(open_tables(spark, source)["ord_hdr"], as_of)
    buyers = materialize(activity.drop("gross_amount"))
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("order_count"),
        "money_score": col("net_amount"),
    }
    unpivoted = buyers.withColumns(metrics).unpivot([], list(metrics), "score", "merit")
    scan = Scan.over(
        unpivoted.groupBy("score", "merit").count(), ["merit"], by=["score"]
    )
    cumulative = scan.sums(no_better=col("count")).result()

    total = buyers.count()
    conditions = (
        col("no_better") * SCORE_STEPS >= step * total for step in range(1, SCORE_STEPS)
    )
    quintile_bounds = array(*(F.min(when(cond, col("merit"))) for cond in conditions))
    thresholds = dict(cumulative.groupBy("score").agg(quintile_bounds).collect())
    return buyers.withColumns(
        {
            score: sum(
                ((metric > bound).cast("int") for bound in thresholds.get(score, ())),
                lit(1),
            )
            for score, metric in metrics.items()
        }
    )


@job
def buyer_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly retention for buyer cohorts defined by first-order month."""
    orders = open_tables(spark, source)["ord_hdr"].filter(isnotnull("order_date"))
    monthly = orders.groupBy("usr_id", order_month_start()).agg(
        F.sum(order_net()).alias("net")
    )
    first_month = F.min("month_start").over(Window.partitionBy("usr_id"))
    months_since = months_between("month_start", "cohort_month").cast("int")
    cohort_activity = (
        monthly.withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_buyers"), money_sum("net").alias("net_amount"))
    )
    # Every buyer is active in the cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_buyers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.withColumn("cohort_size", cohort_size).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_buyers",
        safe_ratio(col("active_buyers"), col("cohort_size")).alias("retention"),
        "net_amount",
    )


@job
def linked_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Resolve accounts that share an email or phone, directly or transitively, to one identity.

    Emails are trimmed and lowercased, and phone numbers are normalized to digits. All-zero phone
    numbers are placeholders and are ignored.
    """
    users = open_tables(spark, source)["app_user"]
    email = concat(lit("mailto:"), lower(tidy("email")))
    phones = (
        when(
            col(tel).rlike("[1-9]"), concat(lit("tel:"), regexp_replace(tel, r"\D", ""))
        )
        for tel in ("tel1", "tel2")
    )
    contacts = users.select("usr_id", explode(array(email, *phones)).alias("contact"))
    return group_by_shared_tags(users, contacts.dropna(), "usr_id")
