"""Define reporting views over the star schema and register them in a catalog."""

from collections.abc import Callable
from dataclasses import dataclass
from string import Formatter

from pyspark.sql import DataFrame, SparkSession

from cratehouse.operators.joins import fits_broadcast, fits_hash_join
from cratehouse.plans.warehouse.loading import DATE_DIMENSION, LOOKUP_KINDS
from cratehouse.sources.filesystem import FileSystem
from cratehouse.sources.schemas import AUDIT_TIMES, STAR_TABLES
from cratehouse.sources.store import SchemaMismatchError, Snapshot, open_store

DATABASE = "reporting"


@dataclass(frozen=True)
class View:
    """A named SQL query that references star schema tables through ``{table}`` placeholders.

    ``hashed`` takes a warehouse snapshot and returns the table aliases to hint for a shuffle hash
    join.
    """

    name: str
    query: str
    hashed: Callable[[Snapshot], list[str]] | None = None

    @property
    def tables(self) -> list[str]:
        return [field for _, field, _, _ in Formatter().parse(self.query) if field]

    def query_for(self, star: Snapshot) -> str:
        """Return the query with join hints based on the snapshot's table sizes."""
        if aliases := self.hashed and self.hashed(star):
            hint = f"/*+ SHUFFLE_HASH({', '.join(aliases)}) */"
            return self.query.replace("SELECT", f"SELECT {hint}", 1)
        return self.query

    def offer(self, star: Snapshot) -> DataFrame:
        """Register and return a temporary view over the given warehouse snapshot."""
        df = star.spark.sql(
            self.query_for(star), **{name: star[name] for name in self.tables}
        )
        df.createOrReplaceTempView(self.name)
        return star.spark.table(self.name)


def _select_hash_join_tables(star: Snapshot) -> list[str]:
    """Return the aliases to use as shuffle hash join build sides, to avoid sorting order lines.

    Dimensions are excluded if the columns used by the view are small enough to broadcast.
    """
    dimensions = {
        "shop": star["dw_dim_shop"].drop("usr_id", *AUDIT_TIMES),
        "product": star["dw_dim_product"].drop(
            "price", "stock", "shop_id", *AUDIT_TIMES
        ),
    }
    candidates = {
        alias: df for alias, df in dimensions.items() if not fits_broadcast(df)
    }
    candidates["header"] = star["dw_fact_order"]
    return [alias for alias, df in candidates.items() if fits_hash_join(df)]


# Derive year and month from the order line fact's partition column to enable partition pruning.
# Join the product dimension after the other large tables, as its description is the widest column.
ORDER_LINE_FLAT = View(
    "order_line_flat",
    """
    SELECT line.order_date_key, day.date_value, line.order_month % 100 AS month_num,
           day.month_name, day.quarter_num, int(line.order_month div 100) AS year_num,
           day.is_weekend, category.cat_id, category.name AS cat_name, line.comment_text,
           product.description, line.line_amount, line.discount AS line_discount,
           line.qty * line.unit_price AS list_price, line.ord_id, line.order_date,
           header.pay_stat_id, payment.name AS pay_stat_name, product.discount AS prd_discount,
           product.prd_id, line.prd_key, product.prd_name, product.prd_type_id,
           kind.name AS prd_type_name, line.qty, line.rating, shop.rating_avg, line.seq,
           shop.shop_id, line.shop_key, shop.shop_name, line.shp_stat_id,
           shipping.name AS shp_stat_name, header.total_amount, header.total_discount,
           line.unit_price, line.usr_id
    FROM {dw_fact_order_line} line
    JOIN {dw_fact_order} header ON header.ord_id = line.ord_id
    JOIN {dw_dim_shop} shop ON shop.shop_key = line.shop_key
    JOIN {dw_dim_product} product ON product.prd_key = line.prd_key
    LEFT JOIN {dw_dim_date} day ON day.date_key = line.order_date_key
    LEFT JOIN {dw_dim_category} category ON category.cat_id = product.cat_id
    LEFT JOIN {dw_dim_prd_type} kind ON kind.prd_type_id = product.prd_type_id
    LEFT JOIN {dw_dim_pay_stat} payment ON payment.pay_stat_id = header.pay_stat_id
    LEFT JOIN {dw_dim_shp_stat} shipping ON shipping.shp_stat_id = line.shp_stat_id
    """,
    hashed=_select_hash_join_tables,
)

CAMPAIGN_PRODUCT = View(
    "campaign_product",
    """
    SELECT cmp_id, cmp_name, campaign.discount AS cmp_discount, start_date, end_date, period_id,
           prd_key, prd_id, prd_name, cat_id, prd_type_id
    FROM {dw_bridge_campaign_product}
    JOIN {dw_dim_campaign} campaign USING (cmp_id)
    JOIN {dw_dim_product} product USING (prd_id)
    """,
)


def register_views(warehouse: Snapshot, database: str) -> None:
    """Create or replace permanent views in ``database`` over the given warehouse snapshot.

    Each star schema table gets a view. The two reporting views read the files directly, so they
    never join tables from different versions while the per-table views are being replaced.
    """
    spark = warehouse.spark
    quoted_db = _quote_identifier(database)
    queries = {name: _table_scan_sql(warehouse, name) for name in STAR_TABLES}
    unique_key_queries = {
        name: _unique_by_key_sql(name, queries[name])
        for name in (DATE_DIMENSION, *LOOKUP_KINDS)
    }
    for view in (ORDER_LINE_FLAT, CAMPAIGN_PRODUCT):
        subqueries = {
            name: f"({unique_key_queries.get(name, queries[name])})"
            for name in view.tables
        }
        queries[view.name] = view.query_for(warehouse).format(**subqueries)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted_db}")
    for name, query in queries.items():
        spark.sql(f"CREATE OR REPLACE VIEW {quoted_db}.{name} AS {query}")


def open_warehouse(
    spark: SparkSession, warehouse: str, database: str = DATABASE
) -> None:
    """Register views over the latest warehouse refresh, for sessions without a metastore."""
    store = open_store(spark, warehouse)
    if not all(name in store for name in STAR_TABLES):
        raise SchemaMismatchError(f"{warehouse} holds no finished refresh")
    register_views(store, database)


def find_view(spark: SparkSession, database: str, name: str) -> DataFrame:
    return spark.table(f"{_quote_identifier(database)}.{name}")


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _unique_by_key_sql(name: str, query: str) -> str:
    """Build SQL that groups a small table by its key, so the optimizer knows the key is unique.

    Spark can then eliminate an outer join to the table when none of its columns are used, which
    also prunes the join key from the other side's shuffles.
    """
    table = STAR_TABLES[name]
    exprs = (
        col if col in table.key else f"max({col}) AS {col}" for col in table.columns
    )
    return f"SELECT {', '.join(exprs)} FROM ({query}) GROUP BY {', '.join(table.key)}"


def _table_scan_sql(warehouse: Snapshot, name: str) -> str:
    """Build SQL that scans a table's directories.

    An empty table may have no files to infer a schema from, so fall back to a typed empty result.
    """
    table = STAR_TABLES[name]
    pattern = "*/*.parquet" if table.is_monthly else "*.parquet"
    column_casts, null_casts = (
        ", ".join(table.casts(columns)) for columns in (table.columns, ())
    )
    scans = [
        f"SELECT {column_casts} FROM parquet.{_quote_identifier(path)}"
        for path in warehouse.folders[name]
        if FileSystem(warehouse.spark, path).last_match(pattern)
    ]
    return " UNION ALL ".join(scans) or f"SELECT {null_casts} LIMIT 0"
