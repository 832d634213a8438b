"""Batch jobs for inserts, updates and deletes, each handling one type of write request."""

from forecourt.plans.writes.deletes import (
    delete_cars_cascade,
    delete_clients_cascade,
    delete_dealers_cascade,
    delete_lookups_cascade,
    delete_media_and_albums,
)
from forecourt.plans.writes.history import profile_price_history
from forecourt.plans.writes.media import patch_media_tables
from forecourt.plans.writes.merges import merge_dealer_links, upsert_profiles
from forecourt.plans.writes.previews import (
    apply_timestamp_defaults,
    car_move_blockers,
    conform_profile_inserts,
    delete_blockers,
    released_storage_keys,
)

__all__ = [
    "apply_timestamp_defaults",
    "car_move_blockers",
    "conform_profile_inserts",
    "delete_blockers",
    "delete_cars_cascade",
    "delete_clients_cascade",
    "delete_dealers_cascade",
    "delete_lookups_cascade",
    "delete_media_and_albums",
    "merge_dealer_links",
    "patch_media_tables",
    "profile_price_history",
    "released_storage_keys",
    "upsert_profiles",
]
