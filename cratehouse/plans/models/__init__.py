"""Models trained on historical orders and listings. None is trained on the rows it predicts."""

from cratehouse.plans.models.cancellation import order_cancellation_risk
from cratehouse.plans.models.demand import category_demand_forecast
from cratehouse.plans.models.recommendations import product_recommendations
from cratehouse.plans.models.segments import buyer_segments
from cratehouse.plans.models.text import rating_from_comment, suggest_product_category
from cratehouse.plans.models.uplift import campaign_uplift

__all__ = [
    "buyer_segments",
    "campaign_uplift",
    "category_demand_forecast",
    "order_cancellation_risk",
    "product_recommendations",
    "rating_from_comment",
    "suggest_product_category",
]
