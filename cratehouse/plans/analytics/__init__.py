"""Sales analytics by period, shop, product, campaign and buyer."""

from cratehouse.plans.analytics.baskets import bought_together, frequent_bundles
from cratehouse.plans.analytics.buyers import (
    buyer_cohort_retention,
    buyer_rfm_scores,
    linked_accounts,
)
from cratehouse.plans.analytics.campaigns import (
    campaign_clash_groups,
    campaign_overlaps,
    campaign_sales,
    line_best_campaign,
)
from cratehouse.plans.analytics.estimates import (
    approx_active_buyers,
    approx_buyers_per_shop,
    approx_heavy_products,
    approx_order_value_quantiles,
)
from cratehouse.plans.analytics.products import (
    price_against_catalog,
    product_abc_classes,
    product_reviews,
    stock_cover,
    top_products_per_category,
)
from cratehouse.plans.analytics.shops import shop_monthly_growth, shop_scorecard
from cratehouse.plans.analytics.trends import (
    category_sales_by_period,
    payment_shipping_matrix,
    sales_daily_trend,
)

__all__ = [
    "approx_active_buyers",
    "approx_buyers_per_shop",
    "approx_heavy_products",
    "approx_order_value_quantiles",
    "bought_together",
    "buyer_cohort_retention",
    "buyer_rfm_scores",
    "campaign_clash_groups",
    "campaign_overlaps",
    "campaign_sales",
    "category_sales_by_period",
    "frequent_bundles",
    "line_best_campaign",
    "linked_accounts",
    "payment_shipping_matrix",
    "price_against_catalog",
    "product_abc_classes",
    "product_reviews",
    "sales_daily_trend",
    "shop_monthly_growth",
    "shop_scorecard",
    "stock_cover",
    "top_products_per_category",
]
