"""Entity resolution jobs that link records for the same contact, household, person or car."""

from forecourt.plans.matching.contacts import find_clients_by_contact
from forecourt.plans.matching.people import match_desk_clients, match_duplicate_clients

__all__ = [
    "find_clients_by_contact",
    "match_desk_clients",
    "match_duplicate_clients",
]
