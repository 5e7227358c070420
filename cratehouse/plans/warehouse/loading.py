"""Build the star schema tables from their inputs and load them in dependency order."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cratehouse.operators.sets import has_duplicate_key, repeated_keys
from cratehouse.plans.warehouse import model
from cratehouse.session import BackgroundSteps, run_in_parallel
from cratehouse.sources.codes import get_codes
from cratehouse.sources.schemas import STAR_TABLES
from cratehouse.sources.store import Draft, Snapshot, Tables, open_store, open_tables

ORDER_FACT = "dw_fact_order"
LINE_FACT = "dw_fact_order_line"
BRIDGE = "dw_bridge_campaign_product"
DATE_DIMENSION = "dw_dim_date"
LOOKUP_KINDS = {
    "dw_dim_category": "category",
    "dw_dim_prd_type": "prd_type",
    "dw_dim_pay_stat": "pay_stat",
    "dw_dim_shp_stat": "shp_stat",
}
# The line fact and the two dimensions that supply its surrogate keys.
LINE_FACT_WITH_DIMENSIONS = (model.SHOP.table, model.PRODUCT.table, LINE_FACT)

_DIMENSIONS = {dimension.table: dimension for dimension in model.DIMENSIONS}


class DuplicateKeyError(ValueError):
    """Raised when a warehouse table would contain duplicate keys."""


class VirtualStar:
    """Star tables held as lazy query plans, for reporting directly from the source tables."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        return (
            self._tables[name]
            if name in self._tables
            else STAR_TABLES[name].empty(self.spark)
        )

    def replace(self, name: str, df: DataFrame) -> None:
        self._tables[name] = STAR_TABLES[name].conform(df)


def build_table(
    name: str, source: Tables, star: Tables, to_store: bool = False
) -> DataFrame:
    """Build a star table's new contents from the source tables and the current star tables."""
    if name in LOOKUP_KINDS:
        return get_codes(source["lookup_code"], LOOKUP_KINDS[name])
    if dimension := _DIMENSIONS.get(name):
        return dimension.merged(star[name], source[dimension.entity])
    if name == DATE_DIMENSION:
        return model.build_date_dimension(source["ord_hdr"], source["campaign"])
    if name == BRIDGE:
        return source["cmp_prd"]
    if name == ORDER_FACT:
        return model.build_order_facts(source["ord_hdr"])
    if name == LINE_FACT:
        keys = current_keys(source, star)
        return model.build_line_facts(
            source["ord_dtl"], source["ord_hdr"], keys, by_order=to_store
        )
    raise KeyError(f"{name} is not a table of the star schema")


def current_keys(source: Tables, star: Tables) -> DataFrame:
    """Look up the current product and shop surrogate keys for the source products."""
    return model.product_keys(
        source["product"], star[model.PRODUCT.table], star[model.SHOP.table]
    )


def require_unique_key(df: DataFrame, name: str) -> None:
    """Raise ``DuplicateKeyError`` if ``df`` has duplicates on the named star table's key."""
    key = STAR_TABLES[name].key
    if has_duplicate_key(df, key):
        dup = repeated_keys(df, key).orderBy("key_text").first()
        raise DuplicateKeyError(
            f"{name} would hold the key {dup.key_text} {dup.copies} times"
        )


def load_tables(
    star: Draft | VirtualStar,
    source: Tables,
    names: Collection[str],
    check_keys: bool = False,
) -> None:
    """Load star tables in parallel. To load the line fact, include the dimensions it depends on."""

    def load_table(name: str) -> DataFrame:
        upstream = loaded if name == LINE_FACT else star
        star.replace(
            name, build_table(name, source, upstream, to_store=isinstance(star, Draft))
        )
        return star[name]

    def validate_key(name: str) -> None:
        require_unique_key(loaded[name], name)

    load_order = sorted(names, key=lambda name: name == LINE_FACT)
    loaded = BackgroundSteps(
        star.spark, {name: partial(load_table, name) for name in load_order}
    )
    with loaded:
        if check_keys:
            run_in_parallel(star.spark, (partial(validate_key, name) for name in names))


def _has_star_tables(tables: Snapshot, location: str, names: Collection[str]) -> bool:
    """Return whether all named star tables exist. Raise if both they and the source are missing."""
    missing = ", ".join(name for name in names if name not in tables)
    if missing and "ord_hdr" not in tables:
        raise LookupError(
            f"the warehouse at {location} lacks {missing}; refresh it first"
        )
    return not missing


def open_star(spark: SparkSession, location: str, names: Collection[str]) -> Tables:
    """Open the named star tables from a warehouse, or derive them from source tables."""
    tables = open_tables(spark, location)
    if _has_star_tables(tables, location, names):
        return tables
    star = VirtualStar(spark)
    load_tables(star, tables, names)
    return star


def open_materialized_star(
    spark: SparkSession, location: str, names: Collection[str]
) -> Snapshot:
    """Open the named star tables, or load them from source tables into a temporary warehouse."""
    tables = open_tables(spark, location)
    if _has_star_tables(tables, location, names):
        return tables
    store = open_store(spark, None)
    with store.update() as draft:
        load_tables(draft, tables, names)
    return store


def with_natural_keys(line_fact: DataFrame, star: Tables) -> DataFrame:
    """Add ``shop_id`` and ``prd_id`` from the product dimension to freshly loaded line facts."""
    natural_keys = star[model.PRODUCT.table].select("prd_key", "shop_id", "prd_id")
    return line_fact.join(natural_keys, "prd_key").select(
        *line_fact.columns, "shop_id", "prd_id"
    )
