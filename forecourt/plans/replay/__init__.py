"""Apply write requests of all types in bulk, with the same result as sequential execution."""

from forecourt.plans.replay.job import replay_write_requests

__all__ = [
    "replay_write_requests",
]
