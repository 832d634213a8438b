"""Read landed tables as streams and write streams to a store with exactly-once semantics."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from threading import Lock
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter

from forecourt.operators.frames import empty_frame
from forecourt.schema.tables import LANDED_TABLES
from forecourt.sources.files import SharedPath
from forecourt.sources.scratch import materialize, scratch_scope
from forecourt.sources.store import Change, Store
from forecourt.sources.tables import get_landed_path

# A backlog is processed in micro-batches of this size, with a checkpoint after each.
BYTES_PER_BATCH = 32 * 2**30

# Defaults unless the session overrides them: state that outgrows memory must be kept on disk.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_query_start_lock = Lock()


def read_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream a landed table (a single file or a growing folder) with its declared schema."""
    path = get_landed_path(folder, name)
    if not SharedPath(spark, path).is_folder():
        # The file source accepts a folder or a glob pattern, but not a plain file path.
        path = get_landed_path(folder, f"{{{name}}}")
    reader = spark.readStream.schema(LANDED_TABLES[name].struct)
    return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH).parquet(path)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first arrives.

    ``dropDuplicates`` would send all copies of a row to one task; an aggregation combines them
    before the shuffle. A row is new if it has been seen at only one batch timestamp.
    """
    return (
        stream_df.withColumn("batch_time", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def deduplicate_for_join(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a join input, where the aggregation in ``deduplicate_stream`` is not allowed."""

    # Nested functions are pickled by value, so executors don't need this package installed.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.Table.from_batches([batch]).group_by(
                batch.column_names, use_threads=False
            )
            yield from grouped.aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates()


def stage_stream(
    stream_df: DataFrame,
    store: Store,
    name: str,
    transform: Callable[[DataFrame], DataFrame],
) -> tuple[DataStreamWriter, DataFrame]:
    """Return a writer that stages each batch after ``transform``, and a stream of the staged rows.

    This lets batch joins, whose skewed keys can be split, run upstream of stateful operators.
    Delivery is at least once: rows may be duplicated after a restart.
    """
    folder = f"{store.root}/_feeds/{name}"

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope():
            transform(materialize(batch_df, store.spark)).write.parquet(
                f"{folder}/rows-{uuid4().hex}"
            )

    reader = store.spark.readStream.schema(
        transform(empty_frame(store.spark, stream_df.schema)).schema
    )
    staged_df = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH).parquet(
        f"{folder}/rows-*"
    )
    return stream_df.writeStream.foreachBatch(write_batch), staged_df


def write_stream_to_store(
    stream_df: DataFrame,
    store: Store,
    name: str,
    build_changes: Callable[[DataFrame], Mapping[str, Change]],
    interval: str | None,
    output_mode: str = "update",
    feed: DataStreamWriter | None = None,
) -> None:
    """Commit the result of ``build_changes`` for each micro-batch, together with its batch ID.

    Spark may replay the last batch after a restart; the stored ID makes the commit idempotent.
    For a stream from ``stage_stream``, pass its writer as ``feed`` so that both queries run.
    """
    last_batch_key = f"{name}.batch"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            # Compute replayed batches too, since that is what commits the streaming state.
            # Read the result back in the store's session, as the stream's session disables AQE.
            materialized_df = materialize(batch_df, store.spark)
            if batch_id > store.properties.get(last_batch_key, -1):
                store.commit(build_changes(materialized_df), {last_batch_key: batch_id})

    writers = {f"{store.root}/_feeds/{name}/checkpoint": feed} if feed else {}
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    _run_queries(
        store.spark, {**writers, f"{store.root}/_checkpoints/{name}": writer}, interval
    )
    if last_batch_key not in store.properties:
        store.commit(
            build_changes(empty_frame(store.spark, stream_df.schema)),
            {last_batch_key: -1},
        )


def _run_queries(
    spark: SparkSession, writers: Mapping[str, DataStreamWriter], interval: str | None
) -> None:
    """Run the queries sequentially on all available data.

    With an ``interval``, run them concurrently instead, until one terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    queries = []
    try:
        for checkpoint, writer in writers.items():
            with _use_rocksdb_state_store(spark):
                queries.append(
                    writer.trigger(**trigger).start(checkpointLocation=checkpoint)
                )
            if not interval:
                queries[-1].awaitTermination()
        while not any(query.awaitTermination(1) for query in queries):
            pass
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Set the RocksDB defaults temporarily, since a query copies the session config at startup."""
    with _query_start_lock:
        unset_keys = [
            key for key in _STATE_STORE_CONFIG if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, _STATE_STORE_CONFIG[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
