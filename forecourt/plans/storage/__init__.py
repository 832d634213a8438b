"""Table publishing and storage layouts optimized for specific access patterns."""

from forecourt.plans.storage.access_paths import write_access_paths
from forecourt.plans.storage.by_car import vehicle_service_records, write_tables_by_car
from forecourt.plans.storage.by_curve import write_clustered_sales
from forecourt.plans.storage.by_month import (
    refresh_monthly_sales,
    sales_between,
    write_sales_by_month,
)
from forecourt.plans.storage.database import rebuild_database
from forecourt.plans.storage.dumps import export_import_profiles
from forecourt.plans.storage.extracts import export_dealer_databases
from forecourt.plans.storage.identifiers import lookup_by_identifier

__all__ = [
    "export_dealer_databases",
    "export_import_profiles",
    "lookup_by_identifier",
    "rebuild_database",
    "refresh_monthly_sales",
    "sales_between",
    "vehicle_service_records",
    "write_access_paths",
    "write_clustered_sales",
    "write_sales_by_month",
    "write_tables_by_car",
]
