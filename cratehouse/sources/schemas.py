"""Schema definitions for every table that the library reads or writes."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from cratehouse.functions.money import MONEY, MONEY_TOTAL

ID = COUNT = "bigint"
INT = "int"
TEXT = "string"
TIME = "timestamp_ntz"
QUANTITY = UNCHECKED_NUMBER = "decimal(18,4)"
PRICE = "decimal(10,2)"
DISCOUNT = "decimal(5,2)"
LINE_RATING = "decimal(2,1)"
SHOP_RATING = "decimal(3,2)"

AUDIT_TIMES = {"created_at": TIME, "updated_at": TIME}
AUDIT = {**AUDIT_TIMES, "created_by": ID, "updated_by": ID}

MONTH_PARTITION = "order_month"


@dataclass(frozen=True)
class Table:
    """A table schema: key columns and an ordered mapping of column names to SQL types."""

    key: list[str]
    columns: dict[str, str]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )

    @property
    def is_monthly(self) -> bool:
        """Whether the table is partitioned by order month."""
        return MONTH_PARTITION in self.columns

    def casts(self, input_columns: Collection[str]) -> list[str]:
        """Return a SQL cast for each column, using NULL for those not in ``input_columns``."""
        return [
            f"CAST({name if name in input_columns else 'NULL'} AS {sql_type}) AS {name}"
            for name, sql_type in self.columns.items()
        ]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast columns by name to match this schema. Missing columns become null."""
        return df.selectExpr(*self.casts(df.columns))

    def empty(self, spark: SparkSession) -> DataFrame:
        return self.conform(spark.range(0)).limit(0)


def with_audit_times(df: DataFrame, timestamp: Column) -> DataFrame:
    """Add any audit timestamp columns missing from ``df``, set to ``timestamp``."""
    return df.withColumns(
        {name: timestamp for name in AUDIT_TIMES if name not in df.columns}
    )


def _table(*key: str, **columns: str) -> Table:
    return Table(list(key), columns)


# Order database tables. The six code lists share lookup_code, with kind as the discriminator.
SOURCE_TABLES = {
    "lookup_code": _table(
        "kind",
        "code_id",
        kind=TEXT,
        code_id=ID,
        name=TEXT,
        cat_id=ID,
        start_date=TIME,
        end_date=TIME,
        **AUDIT,
    ),
    "app_user": _table(
        "usr_id",
        usr_id=ID,
        username=TEXT,
        password=TEXT,
        name=TEXT,
        email=TEXT,
        address1=TEXT,
        address2=TEXT,
        tel1=TEXT,
        tel2=TEXT,
        usr_type_id=ID,
        **AUDIT,
    ),
    "shop": _table(
        "shop_id",
        shop_id=ID,
        shop_name=TEXT,
        rating_avg=SHOP_RATING,
        usr_id=ID,
        **AUDIT,
    ),
    "product": _table(
        "prd_id",
        prd_id=ID,
        name=TEXT,
        description=TEXT,
        price=PRICE,
        stock=QUANTITY,
        discount=DISCOUNT,
        cat_id=ID,
        prd_type_id=ID,
        shop_id=ID,
        **AUDIT,
    ),
    "ord_hdr": _table(
        "ord_id",
        ord_id=ID,
        order_date=TIME,
        total_amount=PRICE,
        total_discount=PRICE,
        usr_id=ID,
        pay_stat_id=ID,
        **AUDIT,
    ),
    "ord_dtl": _table(
        "ord_id",
        "seq",
        ord_id=ID,
        seq=ID,
        qty=QUANTITY,
        unit_price=PRICE,
        discount=DISCOUNT,
        comment_text=TEXT,
        rating=LINE_RATING,
        prd_id=ID,
        shp_stat_id=ID,
        **AUDIT,
    ),
    "campaign": _table(
        "cmp_id",
        cmp_id=ID,
        name=TEXT,
        discount=DISCOUNT,
        start_date=TIME,
        end_date=TIME,
        period_id=ID,
        **AUDIT,
    ),
    "cmp_prd": _table(
        "cmp_id",
        "seq",
        cmp_id=ID,
        seq=ID,
        prd_id=ID,
        **AUDIT,
    ),
}

# The code lists as separate tables, matching their layout in the order database.
CODE_TABLES = {
    "usr_type": _table("usr_type_id", usr_type_id=ID, name=TEXT, **AUDIT),
    "category": _table("cat_id", cat_id=ID, name=TEXT, **AUDIT),
    "prd_type": _table("prd_type_id", prd_type_id=ID, name=TEXT, cat_id=ID, **AUDIT),
    "pay_stat": _table("pay_stat_id", pay_stat_id=ID, name=TEXT, **AUDIT),
    "shp_stat": _table("shp_stat_id", shp_stat_id=ID, name=TEXT, **AUDIT),
    "period": _table(
        "period_id", period_id=ID, name=TEXT, start_date=TIME, end_date=TIME, **AUDIT
    ),
}

# Unvalidated input feeds with at-least-once delivery. The key is a sequence number that defines
# processing order; rows with the same key are duplicates.
FEEDS = {
    "order_inbox": _table(
        "doc_id",
        doc_id=ID,
        received_at=TIME,
        body=TEXT,
    ),
    "ord_dtl_entry": _table(
        "entry_id",
        entry_id=ID,
        received_at=TIME,
        ord_id=ID,
        seq=ID,
        qty=QUANTITY,
        unit_price=UNCHECKED_NUMBER,
        discount=UNCHECKED_NUMBER,
        comment_text=TEXT,
        rating=UNCHECKED_NUMBER,
        prd_id=ID,
        shp_stat_id=ID,
    ),
    "cmp_prd_entry": _table(
        "entry_id",
        entry_id=ID,
        received_at=TIME,
        cmp_id=ID,
        prd_id=ID,
    ),
    "catalog_edit": _table(
        "edit_id",
        edit_id=ID,
        received_at=TIME,
        entity=TEXT,
        is_deleted="boolean",
        shop_id=ID,
        prd_id=ID,
        cmp_id=ID,
        name=TEXT,
        rating_avg=SHOP_RATING,
        usr_id=ID,
        description=TEXT,
        price=PRICE,
        stock=QUANTITY,
        discount=DISCOUNT,
        cat_id=ID,
        prd_type_id=ID,
        start_date=TIME,
        end_date=TIME,
        period_id=ID,
        **AUDIT_TIMES,
    ),
}

INPUT_TABLES = {**SOURCE_TABLES, **FEEDS}

# Ingestion logs stored with the source tables: one outcome per feed record, plus quarantined rows.
INTAKE_LOGS = {
    "order_inbox_outcome": _table(
        "doc_id",
        doc_id=ID,
        status=TEXT,
        ord_id=ID,
        total_amount=PRICE,
        total_discount=PRICE,
    ),
    "order_inbox_quarantine": _table(
        "doc_id",
        **FEEDS["order_inbox"].columns,
        status=TEXT,
        reason=TEXT,
        ord_id=ID,
        line_index=INT,
    ),
    "ord_dtl_entry_outcome": _table(
        "entry_id",
        entry_id=ID,
        status=TEXT,
        ord_id=ID,
        seq=ID,
    ),
    "ord_dtl_entry_quarantine": _table(
        "entry_id",
        **FEEDS["ord_dtl_entry"].columns,
        status=TEXT,
    ),
    "cmp_prd_entry_outcome": _table(
        "entry_id",
        entry_id=ID,
        status=TEXT,
        cmp_id=ID,
        prd_id=ID,
        seq=ID,
    ),
    "catalog_edit_outcome": _table(
        "edit_id",
        edit_id=ID,
        entity=TEXT,
        own_id=ID,
        status=TEXT,
    ),
    "catalog_edit_quarantine": _table(
        "edit_id",
        **FEEDS["catalog_edit"].columns,
        status=TEXT,
        reason=TEXT,
    ),
    "ord_dtl_quarantine": SOURCE_TABLES["ord_dtl"],
}

# Source table -> quarantine table for rows rejected by the initial load.
REJECT_TABLE_NAMES = {name: f"{name}_refused" for name in SOURCE_TABLES}

# Source table -> staging table, for the tables that change daily.
STAGING_TABLE_NAMES = {
    "shop": "stg_shop",
    "product": "stg_product",
    "ord_hdr": "stg_orders",
    "ord_dtl": "stg_ord_dtl",
    "campaign": "stg_campaign",
    "cmp_prd": "stg_cmp_prd",
}

STAR_TABLES = {
    "dw_dim_category": _table("cat_id", cat_id=ID, name=TEXT, **AUDIT),
    "dw_dim_prd_type": _table(
        "prd_type_id", prd_type_id=ID, cat_id=ID, name=TEXT, **AUDIT
    ),
    "dw_dim_pay_stat": _table("pay_stat_id", pay_stat_id=ID, name=TEXT, **AUDIT),
    "dw_dim_shp_stat": _table("shp_stat_id", shp_stat_id=ID, name=TEXT, **AUDIT),
    "dw_dim_date": _table(
        "date_key",
        date_key=INT,
        date_value="date",
        day_of_month=INT,
        day_of_week_num=INT,
        day_name=TEXT,
        week_of_year=INT,
        month_num=INT,
        month_name=TEXT,
        quarter_num=INT,
        year_num=INT,
        is_weekend=TEXT,
    ),
    "dw_dim_shop": _table(
        "shop_id",
        shop_key=ID,
        shop_id=ID,
        shop_name=TEXT,
        rating_avg="decimal(5,2)",
        usr_id=ID,
        **AUDIT_TIMES,
    ),
    "dw_dim_product": _table(
        "prd_id",
        prd_key=ID,
        prd_id=ID,
        prd_name=TEXT,
        description=TEXT,
        price=MONEY,
        stock=QUANTITY,
        discount=MONEY,
        cat_id=ID,
        prd_type_id=ID,
        shop_id=ID,
        **AUDIT_TIMES,
    ),
    "dw_dim_campaign": _table(
        "cmp_id",
        cmp_key=ID,
        cmp_id=ID,
        cmp_name=TEXT,
        discount=MONEY,
        start_date=TIME,
        end_date=TIME,
        period_id=ID,
        **AUDIT_TIMES,
    ),
    "dw_bridge_campaign_product": _table("cmp_id", "prd_id", cmp_id=ID, prd_id=ID),
    "dw_fact_order": _table(
        "ord_id",
        ord_id=ID,
        order_date=TIME,
        order_date_key=INT,
        usr_id=ID,
        pay_stat_id=ID,
        total_amount=MONEY,
        total_discount=MONEY,
        order_month=INT,
    ),
    "dw_fact_order_line": _table(
        "ord_id",
        "seq",
        ord_id=ID,
        seq=ID,
        order_date=TIME,
        order_date_key=INT,
        usr_id=ID,
        shop_key=ID,
        prd_key=ID,
        shp_stat_id=ID,
        qty=QUANTITY,
        unit_price=MONEY,
        discount=MONEY,
        line_amount=MONEY,
        rating=LINE_RATING,
        comment_text=TEXT,
        order_month=INT,
    ),
}

_EDITED_PRODUCT = _table(
    "prd_id", **STAR_TABLES["dw_dim_product"].columns, last_edit_id=ID
)

# Output tables of the streaming jobs, and the state they persist between micro-batches.
LIVE_TABLES = {
    "live_dim_product": _EDITED_PRODUCT,
    "live_dim_product_recent": _EDITED_PRODUCT,
    "live_fact_order_line": _table(
        "ord_id",
        "seq",
        ord_id=ID,
        seq=ID,
        order_date_key=INT,
        usr_id=ID,
        shop_id=ID,
        prd_id=ID,
        line_amount=MONEY,
        order_month=INT,
    ),
    "live_seen_order": _table("ord_id", ord_id=ID, order_date_key=INT, usr_id=ID),
    "live_waiting_line": _table(
        "ord_id",
        "seq",
        ord_id=ID,
        seq=ID,
        shop_id=ID,
        prd_id=ID,
        qty=QUANTITY,
        unit_price=PRICE,
        discount=DISCOUNT,
    ),
    "live_released_line": _table("ord_id", "seq", ord_id=ID, seq=ID),
    "live_sales_daily": _table(
        "order_day",
        order_day="date",
        gross_amount=MONEY_TOTAL,
        total_discount=MONEY_TOTAL,
        net_amount=MONEY_TOTAL,
        order_count=COUNT,
    ),
    "live_inbox_hourly": _table(
        "hour_start",
        hour_start=TIME,
        deliveries=COUNT,
        requests=COUNT,
        malformed=COUNT,
        lines_posted=COUNT,
    ),
    "live_seen_request": _table("doc_id", doc_id=ID),
}

TABLES = {
    **INPUT_TABLES,
    **CODE_TABLES,
    **INTAKE_LOGS,
    **{
        REJECT_TABLE_NAMES[name]: _table(*table.key, **table.columns, reason=TEXT)
        for name, table in SOURCE_TABLES.items()
    },
    **{
        staging_name: SOURCE_TABLES[name]
        for name, staging_name in STAGING_TABLE_NAMES.items()
    },
    **STAR_TABLES,
    **LIVE_TABLES,
}
