"""Structured Streaming jobs over the landing folder.

Each job processes the available data and returns its result, or keeps running if given an
``interval``. Rerunning with the same output folder resumes from the checkpoint. Rows can arrive
years late and must not be dropped, so there are no watermarks; state is kept on disk in RocksDB.
"""

from forecourt.streaming.after_sale import stream_after_sale_services
from forecourt.streaming.inventory import stream_dealer_inventory, stream_dealer_stock
from forecourt.streaming.requests import stream_profile_prices
from forecourt.streaming.sales import (
    stream_dealer_ranking,
    stream_monthly_sales,
    stream_sales_intake,
)

__all__ = [
    "stream_after_sale_services",
    "stream_dealer_inventory",
    "stream_dealer_ranking",
    "stream_dealer_stock",
    "stream_monthly_sales",
    "stream_profile_prices",
    "stream_sales_intake",
]
