"""Model training and scoring jobs. Models are saved so that scoring can run without retraining."""

from forecourt.plans.models.bodywork import impute_bodywork, score_bodywork
from forecourt.plans.models.forecast import forecast_model_sales
from forecourt.plans.models.quick_sale import predict_quick_sale, score_quick_sale
from forecourt.plans.models.sale_price import predict_sale_price, score_sale_price
from forecourt.plans.models.segments import client_segments, score_segments
from forecourt.plans.models.services import recommend_services, score_services

__all__ = [
    "client_segments",
    "forecast_model_sales",
    "impute_bodywork",
    "predict_quick_sale",
    "predict_sale_price",
    "recommend_services",
    "score_bodywork",
    "score_quick_sale",
    "score_sale_price",
    "score_segments",
    "score_services",
]
