"""Job registry and lookup of each job's reference SQL."""

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from forecourt import streaming
from forecourt.plans import matching, models, quality, replay, reports, storage, writes

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    name: getattr(module, name)
    for module in (
        reports,
        quality,
        writes,
        replay,
        storage,
        matching,
        models,
        streaming,
    )
    for name in module.__all__
}


def sql_definition(job: Job) -> str | None:
    """Return the DuckDB SQL equivalent of the job with default arguments, or None if it has none.

    These queries favor readability over scalability. The tests validate each job against its query.
    """
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.is_file() else None
