"""Seller queries and shop provisioning."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, lit

from cratehouse.functions.dates import timestamp_literal
from cratehouse.operators.ranking import top_n_rows
from cratehouse.plans.upkeep.ids import next_id
from cratehouse.session import job
from cratehouse.sources.codes import SELLER_TYPE_ID
from cratehouse.sources.schemas import with_audit_times
from cratehouse.sources.store import Tables, open_tables, open_working_copy

PLACEHOLDER_NAMES = tuple(f"New shop {number}" for number in range(1, 21))


def _sellers(tables: Tables) -> DataFrame:
    return tables["app_user"].filter(col("usr_type_id") == SELLER_TYPE_ID)


def _sellers_without_shops(tables: Tables) -> DataFrame:
    owners = tables["shop"].select("usr_id").distinct()
    return _sellers(tables).join(owners, "usr_id", "left_anti")


@job
def sellers_without_shop(spark: SparkSession, source: str) -> DataFrame:
    """Return sellers who do not own a shop and therefore cannot sell yet."""
    return _sellers_without_shops(open_tables(spark, source)).select(
        "usr_id", "username", "name"
    )


@job
def first_sellers(spark: SparkSession, source: str, count: int = 20) -> DataFrame:
    """Rank the ``count`` sellers with the lowest ids, whether or not they have a shop."""
    sellers = _sellers(open_tables(spark, source)).select("usr_id", "username")
    return top_n_rows(sellers, "seller_no", "usr_id", count)


@job
def provision_shops(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    names: Sequence[str] = PLACEHOLDER_NAMES,
) -> DataFrame:
    """Create one shop per name for sellers without a shop, in ascending user id order.

    The shops get the next available ids and a null rating, and are appended to the tables at
    ``output``. Existing owners are skipped, so a rerun provisions the next batch of sellers.
    Returns the new shops.
    """
    store = open_working_copy(spark, source, output)
    with store.update() as draft:
        sellers = top_n_rows(
            _sellers_without_shops(draft).select("usr_id"), "turn", "usr_id", len(names)
        )
        next_shop_id = draft["shop"].agg(next_id("shop_id")).scalar()
        shops = sellers.select(
            (next_shop_id + col("turn") - 1).alias("shop_id"),
            element_at(lit(list(names)), col("turn")).alias("shop_name"),
            "usr_id",
        )
        now = timestamp_literal(datetime.now(UTC).replace(tzinfo=None))
        inserted = draft.append("shop", with_audit_times(shops, now))
    return inserted.select("shop_id", "shop_name", "rating_avg", "usr_id")
