"""Maintenance jobs for the source tables: shops, ids, assortments and deletes."""

from cratehouse.plans.upkeep.assortment import (
    draw_campaign_products,
    pick_type_per_product,
)
from cratehouse.plans.upkeep.deletes import guarded_deletes, purge_orders
from cratehouse.plans.upkeep.ids import next_ids, orders_by_key
from cratehouse.plans.upkeep.sellers import (
    first_sellers,
    provision_shops,
    sellers_without_shop,
)

__all__ = [
    "draw_campaign_products",
    "first_sellers",
    "guarded_deletes",
    "next_ids",
    "orders_by_key",
    "pick_type_per_product",
    "provision_shops",
    "purge_orders",
    "sellers_without_shop",
]
