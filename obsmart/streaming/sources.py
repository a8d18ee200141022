"""Streaming reads of Parquet tables with a fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_glob(data_dir: str, name: str) -> str:
    """A glob matching exactly ``<data_dir>/<name>.parquet``.

    The file stream source watches a folder or a glob; a table stored as one
    file is watched through a glob that matches only that name.
    """
    return f"{data_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over the Parquet files arriving under ``path``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream a named table of a data folder, with the schema of its stored files."""
    schema = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet").schema
    return stream_parquet(spark, table_glob(data_dir, name), schema, max_files_per_trigger)
