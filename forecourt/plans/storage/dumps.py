"""Dump a table to text files and restore it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from forecourt.operators.frames import union_all
from forecourt.schema.tables import PROFILES
from forecourt.session import run_concurrently
from forecourt.sources.scratch import resolve_output_folder
from forecourt.sources.tables import Source, open_tables
from forecourt.sources.text_files import read_csv, read_json, write_csv, write_json

_FORMATS = {"csv": (write_csv, read_csv), "json": (write_json, read_json)}


def export_import_profiles(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Round-trip the profiles losslessly through CSV and JSON Lines, and return both results."""
    profiles = open_tables(spark, source)["car_profiles"]
    folder = resolve_output_folder(spark, output_dir, "profile_dumps")

    def dump_and_restore(file_format: str) -> DataFrame:
        write, read = _FORMATS[file_format]
        path = f"{folder}/car_profiles_{file_format}"
        write(profiles, path, mode="overwrite")
        restored_df = read(spark, path, PROFILES.struct)
        return restored_df.select(lit(file_format).alias("file_format"), "*")

    return union_all(run_concurrently(spark, dump_and_restore, _FORMATS).values())
