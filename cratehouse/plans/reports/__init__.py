"""Views, exports and listings for dashboards and back-office staff."""

from cratehouse.plans.reports.exports import order_line_extract, sales_daily
from cratehouse.plans.reports.listings import campaign_periods, receipts
from cratehouse.plans.reports.schedule import reporting_run
from cratehouse.plans.reports.views import campaign_product, order_line_flat

__all__ = [
    "campaign_periods",
    "campaign_product",
    "order_line_extract",
    "order_line_flat",
    "receipts",
    "reporting_run",
    "sales_daily",
]
