"""Validate exported tables and pending feeds against the order database's constraints."""

from collections.abc import Iterable, Mapping
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    lit,
    octet_length,
    struct,
    when,
)

from cratehouse.functions.logic import any_of
from cratehouse.operators.sets import (
    aggregate_into_rows,
    repeated_keys,
    union_all,
    union_with_label,
)
from cratehouse.plans.intake import campaign_products, order_lines
from cratehouse.session import job
from cratehouse.sources import rules
from cratehouse.sources.codes import get_codes
from cratehouse.sources.schemas import INPUT_TABLES, SOURCE_TABLES, TABLES
from cratehouse.sources.store import Tables, open_tables

# Required columns that can arrive without a value. The database treats empty strings as null.
REQUIRED = {
    **rules.REQUIRED_TEXT_COLUMNS,
    "ord_dtl_entry": order_lines.REQUIRED_COLUMNS,
    "cmp_prd_entry": campaign_products.CAMPAIGN_PRODUCT_KEY,
}

# (column name, rule name, violation condition)
RowRule = tuple[str, str, Column]


def _find_violations(
    tables: Tables, row_rules: Mapping[str, Iterable[RowRule]]
) -> DataFrame:
    """Return one row per distinct rule violation, scanning each table once."""

    def validate_table(name: str, checks: list[RowRule]) -> DataFrame:
        labels = (
            when(
                is_violated,
                expr(f"struct('{column}' AS column_name, '{rule}' AS rule_name)"),
            )
            for column, rule, is_violated in checks
        )
        invalid_df = tables[name].filter(
            any_of(is_violated for _, _, is_violated in checks)
        )
        row_id = col(TABLES[name].key[0]).alias("row_id")
        return invalid_df.select(row_id, inline(array_compact(array(*labels))))

    violations = {
        name: validate_table(name, list(checks)) for name, checks in row_rules.items()
    }
    return union_with_label("table_name", violations).distinct()


def _required_edit_field_rules() -> Iterable[RowRule]:
    for entity, columns in rules.REQUIRED_EDIT_COLUMNS.items():
        is_entity = col("entity") == entity
        (key_column,) = SOURCE_TABLES[entity].key
        yield key_column, "required", is_entity & rules.is_missing(
            "catalog_edit", key_column
        )
        is_upsert = is_entity & ~col("is_deleted")
        for column in columns:
            yield column, "required", is_upsert & rules.is_missing(
                "catalog_edit", column
            )


@job
def check_required_values(spark: SparkSession, source: str) -> DataFrame:
    """Report required values that are null or empty. Whitespace-only strings are valid."""
    row_rules = {
        table: [
            (column, "required", rules.is_missing(table, column)) for column in columns
        ]
        for table, columns in REQUIRED.items()
    }
    row_rules["catalog_edit"] = list(_required_edit_field_rules())
    return _find_violations(open_tables(spark, source), row_rules).drop("rule_name")


@job
def check_value_limits(spark: SparkSession, source: str) -> DataFrame:
    """Report feed values that exceed the target column's length or numeric range.

    ``length`` counts UTF-8 bytes, not characters. ``range`` applies after rounding to the column's
    scale, so a discount of 999.995 overflows.
    """
    row_rules = {
        "ord_dtl_entry": [
            ("comment_text", "length", rules.is_too_long("ord_dtl", "comment_text")),
            *(
                (c, "range", rules.is_out_of_range("ord_dtl", c))
                for c in order_lines.DOWNCAST_COLUMNS
            ),
        ],
        # Shop and campaign names have the same length limit as product names.
        "catalog_edit": [
            (column, "length", rules.is_too_long("product", column))
            for column in rules.TEXT_LIMITS["product"]
        ],
    }
    return _find_violations(open_tables(spark, source), row_rules)


@job
def check_stored_text_lengths(spark: SparkSession, source: str) -> DataFrame:
    """Profile each text column in the source tables against its length limit in UTF-8 bytes.

    Values over the limit cannot be written back to the order database. Many values exactly at the
    limit suggest client-side truncation.
    """
    tables = open_tables(spark, source)

    def build_length_stats(column: str, limit: int) -> Column:
        byte_length = octet_length(column)
        return struct(
            lit(column).alias("column_name"),
            lit(limit).alias("byte_limit"),
            F.max(byte_length).alias("longest"),
            count_if(byte_length == limit).alias("rows_at_limit"),
            count_if(byte_length > limit).alias("rows_over_limit"),
        )

    stats_by_table = {
        name: aggregate_into_rows(
            tables[name], starmap(build_length_stats, limits.items())
        )
        for name, limits in rules.TEXT_LIMITS.items()
    }
    return union_with_label("table_name", stats_by_table)


@job
def check_primary_keys(spark: SparkSession, source: str) -> DataFrame:
    """Report duplicate primary keys in the source tables and feeds.

    Duplicates in a feed indicate redelivery. The ``ord_dtl`` check includes pending lines with an
    explicit ``seq``, to detect key conflicts before they are loaded.
    """
    tables = open_tables(spark, source)
    keys = {name: tables[name].select(TABLES[name].key) for name in INPUT_TABLES}
    pending_keys = (
        tables["ord_dtl_entry"].select("entry_id", "ord_id", "seq").dropna().distinct()
    )
    keys["ord_dtl"] = union_all([keys["ord_dtl"], pending_keys.drop("entry_id")])
    duplicates = {
        name: repeated_keys(df, TABLES[name].key) for name, df in keys.items()
    }
    return union_with_label("table_name", duplicates)


@job
def check_unique_values(spark: SparkSession, source: str) -> DataFrame:
    """Report unique constraint violations, including those caused by pending feed rows.

    The rules are one user per username, one type per name within a category, one shop per owner
    and one listing per campaign and product. Comparisons are case- and whitespace-sensitive.
    """
    tables = open_tables(spark, source)
    shop_edits = tables["catalog_edit"].filter("entity = 'shop' AND NOT is_deleted")
    shop_owners = union_all(
        df.select("usr_id", "shop_id") for df in (tables["shop"], shop_edits)
    )
    listing_key = campaign_products.CAMPAIGN_PRODUCT_KEY
    pending_listings = (
        tables["cmp_prd_entry"].select("entry_id", *listing_key).distinct()
    )
    listings = union_all(
        df.select(listing_key) for df in (tables["cmp_prd"], pending_listings)
    )
    types = get_codes(tables["lookup_code"], "prd_type").filter(
        "cat_id IS NOT NULL AND name != ''"
    )
    duplicates = {
        "username": repeated_keys(
            tables["app_user"].filter("username != ''"), ["username"]
        ),
        "type_name": repeated_keys(types, ["cat_id", "name"]),
        "shop_owner": repeated_keys(shop_owners.dropna().distinct(), ["usr_id"]),
        "campaign_product": repeated_keys(listings.dropna(), listing_key),
    }
    return union_with_label("rule_name", duplicates).withColumnRenamed(
        "copies", "holders"
    )


@job
def check_foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    """Report orphaned ids and their row counts for all fourteen foreign keys.

    Each column is aggregated to its distinct ids before the anti join with the parent table.
    """
    tables = open_tables(spark, source)

    def find_orphaned_ids(child: str, column: str, parent: str) -> DataFrame:
        child_df = rules.filter_referencing_rows(tables[child], child).filter(
            isnotnull(column)
        )
        id_counts = child_df.groupBy(col(column).alias("missing_id")).agg(
            count("*").alias("row_count")
        )
        parent_ids = rules.Parent.named(parent).ids(tables, "missing_id")
        return id_counts.join(parent_ids, "missing_id", "left_anti").select(
            lit(child).alias("table_name"), lit(column).alias("column_name"), "*"
        )

    return union_all(
        find_orphaned_ids(child, column, parent)
        for child, columns in rules.FOREIGN_KEYS.items()
        for column, parent in columns.items()
    )
