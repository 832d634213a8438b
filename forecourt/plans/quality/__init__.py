"""Data quality jobs for the declared integrity rules: checks, audits and validated loads."""

from forecourt.plans.quality.audit import audit_database
from forecourt.plans.quality.deliveries import load_deliveries
from forecourt.plans.quality.key_checks import (
    check_album_same_car,
    check_foreign_keys,
    check_primary_keys,
    check_unique_keys,
)
from forecourt.plans.quality.load import load_validated_database
from forecourt.plans.quality.price_slips import find_price_slips
from forecourt.plans.quality.value_checks import (
    check_blank_text,
    check_car_identifiers,
    check_contact_formats,
    check_enum_labels,
    check_number_signs,
    check_required_columns,
    check_text_lengths,
)

__all__ = [
    "audit_database",
    "check_album_same_car",
    "check_blank_text",
    "check_car_identifiers",
    "check_contact_formats",
    "check_enum_labels",
    "check_foreign_keys",
    "check_number_signs",
    "check_primary_keys",
    "check_required_columns",
    "check_text_lengths",
    "check_unique_keys",
    "find_price_slips",
    "load_deliveries",
    "load_validated_database",
]
