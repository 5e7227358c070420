"""Integrity constraints from the order database, which Parquet does not enforce."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, octet_length

from cratehouse.sources.codes import CODE_COLUMNS
from cratehouse.sources.schemas import SOURCE_TABLES, TABLES, TEXT
from cratehouse.sources.store import Tables

# Child table -> foreign key column -> referenced table or code kind.
FOREIGN_KEYS = {
    "app_user": {"usr_type_id": "usr_type"},
    "lookup_code": {"cat_id": "category"},
    "shop": {"usr_id": "app_user"},
    "product": {"cat_id": "category", "prd_type_id": "prd_type", "shop_id": "shop"},
    "ord_hdr": {"usr_id": "app_user", "pay_stat_id": "pay_stat"},
    "ord_dtl": {"ord_id": "ord_hdr", "prd_id": "product", "shp_stat_id": "shp_stat"},
    "campaign": {"period_id": "period"},
    "cmp_prd": {"cmp_id": "campaign", "prd_id": "product"},
}

# Table -> text column -> maximum length in UTF-8 bytes.
TEXT_LIMITS = {
    "lookup_code": {"name": 100},
    "app_user": {
        "username": 50,
        "password": 100,
        "name": 100,
        "email": 100,
        "address1": 200,
        "address2": 200,
        "tel1": 20,
        "tel2": 20,
    },
    "shop": {"shop_name": 100},
    "product": {"name": 100, "description": 255},
    "ord_dtl": {"comment_text": 255},
    "campaign": {"name": 100},
}

# Code kinds with a stricter name length limit than the default.
CODE_NAME_LIMITS = {"pay_stat": 50, "shp_stat": 50}

# Text columns that must not be null or empty.
REQUIRED_TEXT_COLUMNS = {
    "app_user": ("username", "password"),
    "shop": ("shop_name",),
    "product": ("name",),
}

# Columns required in a catalog edit in addition to the entity ID. Deletes are exempt.
REQUIRED_EDIT_COLUMNS = {
    "shop": ("name", "usr_id"),
    "product": ("name", "cat_id", "prd_type_id", "shop_id"),
    "campaign": ("period_id",),
}


@dataclass(frozen=True)
class Parent:
    """The table, key column and optional code kind that a foreign key references."""

    table: str
    key: str
    kind: str | None = None

    @classmethod
    def named(cls, name: str) -> "Parent":
        """Resolve a table name or code kind from ``FOREIGN_KEYS`` to a ``Parent``."""
        if name in CODE_COLUMNS:
            return cls("lookup_code", "code_id", kind=name)
        return cls(name, SOURCE_TABLES[name].key[0])

    def is_member(self) -> Column:
        """Return a predicate matching the rows of ``table`` that belong to this parent."""
        return col("kind") == self.kind if self.kind else lit(True)

    def ids(self, tables: Tables, alias: str) -> DataFrame:
        """Return the parent's key values in a column named ``alias``."""
        return (
            tables[self.table]
            .filter(self.is_member())
            .select(col(self.key).alias(alias))
        )


def filter_referencing_rows(df: DataFrame, table: str) -> DataFrame:
    """Return the rows subject to foreign key checks. In ``lookup_code``, only product types are."""
    return df.filter("kind = 'prd_type'") if table == "lookup_code" else df


def is_missing(table: str, column: str) -> Column:
    """Check whether ``column`` is null or empty. The database treats empty strings as null."""
    if TABLES[table].columns[column] == TEXT:
        return isnull(column) | (col(column) == "")
    return isnull(column)


def is_too_long(table: str, column: str) -> Column:
    """Check whether ``column`` exceeds its byte length limit in ``table``."""
    return octet_length(column) > TEXT_LIMITS[table][column]


def is_out_of_range(table: str, column: str) -> Column:
    """Check whether ``column`` overflows its numeric type in ``table`` after rounding."""
    cast_value = col(column).try_cast(SOURCE_TABLES[table].columns[column])
    return isnotnull(column) & cast_value.isNull()
