"""Build and refresh the star schema."""

from cratehouse.plans.warehouse.catalog import (
    merge_dim_campaign,
    merge_dim_product,
    merge_dim_shop,
    product_dimension_changes,
)
from cratehouse.plans.warehouse.catch_up import fact_order_line_catch_up
from cratehouse.plans.warehouse.refresh import (
    append_orders_and_refresh,
    warehouse_full_refresh,
    warehouse_refresh_after_edits,
)
from cratehouse.plans.warehouse.single_loads import (
    bridge_campaign_product,
    dim_date,
    fact_order,
    fact_order_line,
    lookup_dims,
)
from cratehouse.plans.warehouse.staging import stage_snapshot

__all__ = [
    "append_orders_and_refresh",
    "bridge_campaign_product",
    "dim_date",
    "fact_order",
    "fact_order_line",
    "fact_order_line_catch_up",
    "lookup_dims",
    "merge_dim_campaign",
    "merge_dim_product",
    "merge_dim_shop",
    "product_dimension_changes",
    "stage_snapshot",
    "warehouse_full_refresh",
    "warehouse_refresh_after_edits",
]
