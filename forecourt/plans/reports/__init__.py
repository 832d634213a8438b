"""Reports on stock, prices, sales, clients and the workshop.

Reports read the raw tables. Duplicate rows are counted once; no other cleaning is applied.
"""

from forecourt.plans.reports.clients import (
    approx_dealer_buyers,
    client_purchase_summary,
    sales_link_reconciliation,
)
from forecourt.plans.reports.equipment import (
    feature_price_premium,
    frequent_feature_bundles,
)
from forecourt.plans.reports.listings import car_catalog, dealer_media_coverage
from forecourt.plans.reports.price_position import (
    approx_model_price_quantiles,
    approx_top_decile_cars,
    model_price_analytics,
    top_decile_cars,
)
from forecourt.plans.reports.prices import (
    cars_above_average,
    comparable_sales,
    model_prices_above_average,
    price_by_bodywork,
)
from forecourt.plans.reports.runs import run_price_reports, run_standard_reports
from forecourt.plans.reports.sales import (
    dealer_discounts,
    dealer_monthly_trend,
    dealer_revenue_rank,
    dealer_sales,
    model_days_to_sell,
    monthly_sales,
    sales_rollup,
)
from forecourt.plans.reports.stock import (
    cars_by_dealer,
    cars_by_model,
    dealer_inventory,
    dealer_shared_stock,
    dealer_stock_turnover,
    unsold_stock_aging,
)
from forecourt.plans.reports.workshop import popular_services, workshop_visits

__all__ = [
    "approx_dealer_buyers",
    "approx_model_price_quantiles",
    "approx_top_decile_cars",
    "car_catalog",
    "cars_above_average",
    "cars_by_dealer",
    "cars_by_model",
    "client_purchase_summary",
    "comparable_sales",
    "dealer_discounts",
    "dealer_inventory",
    "dealer_media_coverage",
    "dealer_monthly_trend",
    "dealer_revenue_rank",
    "dealer_sales",
    "dealer_shared_stock",
    "dealer_stock_turnover",
    "feature_price_premium",
    "frequent_feature_bundles",
    "model_days_to_sell",
    "model_price_analytics",
    "model_prices_above_average",
    "monthly_sales",
    "popular_services",
    "price_by_bodywork",
    "run_price_reports",
    "run_standard_reports",
    "sales_link_reconciliation",
    "sales_rollup",
    "top_decile_cars",
    "unsold_stock_aging",
    "workshop_visits",
]
