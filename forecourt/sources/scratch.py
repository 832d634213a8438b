"""Materialize intermediate tables in the cluster's shared checkpoint folder.

Materializing truncates lineage, protects against executor loss and gives the planner accurate size
statistics, so downstream joins broadcast a table only if it really is small.
"""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from forecourt.sources.files import SharedPath

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_paths: ContextVar[list[SharedPath] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="forecourt-"))
    return sc.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, otherwise a new path under the shared folder."""
    return (
        str(output_dir).rstrip("/")
        if output_dir
        else _new_scratch_path(spark, job_name)
    )


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch folder and read them back, using ``spark`` if given.

    The folder is deleted when the enclosing ``scratch_scope`` ends, or else on application exit.
    """
    spark = spark or rows.sparkSession
    path = _new_scratch_path(spark, "scratch")
    rows.write.parquet(path)
    folder = SharedPath(spark, path)
    folder.delete_on_exit()
    if (scratch_paths := _scoped_paths.get()) is not None:
        scratch_paths.append(folder)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_clean_up(
    compute: Callable[..., DataFrame], *args: object
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate tables."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(materialize, compute(*args))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track the intermediate tables written within the block and delete them on exit."""
    scratch_paths: list[SharedPath] = []
    token = _scoped_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for folder in scratch_paths:
            folder.delete()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action instead of waiting for garbage collection.

    Intended for steps that materialize their results and so never reuse shuffle output.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _new_scratch_path(spark: SparkSession, prefix: str) -> str:
    return f"{get_shared_folder(spark)}/forecourt/{prefix}-{uuid4().hex}"
