"""Group Parquet files by schema, reading their footers on the executors."""

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import md5

from forecourt.sources.tables import uris_to_globs

# A Parquet file ends with the footer, its 4-byte little-endian length, and 4 magic bytes.
_FOOTER_LENGTH_EXPR = " || ".join(
    f"substr(content, {-offset}, 1)" for offset in range(5, 9)
)
_FOOTER_EXPR = f"substr(content, -least(length(content), bigint(conv(hex({_FOOTER_LENGTH_EXPR}), 16, 10)) + 8))"


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list file URIs in a ``file`` column, skipping hidden and empty files."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(folder).selectExpr("_metadata.file_path AS file")


def group_by_schema(files_df: DataFrame) -> dict[str | None, list[str]]:
    """Group files by schema hash, with non-Parquet files under the key None.

    Only the footer is fetched for files that PyArrow can open. Spark reads the rest in full.
    """
    groups = _collect_schema_groups(
        files_df.selectExpr("file", "binary(NULL) AS footer")
    )
    if unreadable_files := groups.pop(None, None):
        binary_df = files_df.sparkSession.read.format("binaryFile").load(
            uris_to_globs(unreadable_files)
        )
        footers_df = binary_df.selectExpr(
            "_metadata.file_path AS file", f"{_FOOTER_EXPR} AS footer"
        )
        for schema_hash, files in _collect_schema_groups(footers_df).items():
            groups[schema_hash] += files
    return dict(groups)


def _collect_schema_groups(files_df: DataFrame) -> defaultdict[str | None, list[str]]:
    # Nested functions are pickled by value, so executors don't need this package installed.
    def read_schema(file: str, footer: bytes | None) -> str | None:
        try:
            schema = pq.read_metadata(
                file if footer is None else pa.BufferReader(footer)
            ).schema
        except (OSError, pa.ArrowException):
            return None
        return str([schema.column(i) for i in range(len(schema))])

    def read_schemas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schemas = pa.array(
                [read_schema(**row) for row in batch.to_pylist()], pa.string()
            )
            yield pa.record_batch({"file": batch["file"], "schema": schemas})

    groups = defaultdict(list)
    schemas_df = files_df.mapInArrow(read_schemas, "file string, schema string")
    for file, schema_hash in schemas_df.select("file", md5("schema")).collect():
        groups[schema_hash].append(file)
    return groups
