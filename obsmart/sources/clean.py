"""Reading a stored clean dataset, with the load's guards, and profiling it."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class MissingSourceError(RuntimeError):
    """The source folder is missing, holds no Parquet files, or holds no rows."""


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because there is no such folder or no data file in it, and for nothing else."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_clean(spark: SparkSession, path: str) -> DataFrame:
    """Every Parquet file under ``path`` as one DataFrame.

    Raises :class:`MissingSourceError` when the folder is missing or holds no
    Parquet files; any other error is passed on, so that a store that can't be
    read never looks empty. Partition folders are read as plain subfolders.
    """
    try:
        df = (
            spark.read.option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet")
            .parquet(path)
        )
    except AnalysisException as err:
        if not is_missing(err):
            raise
        raise MissingSourceError(f"no Parquet data at {path}: {err}") from err
    if not df.columns:
        raise MissingSourceError(f"no Parquet data at {path}")
    return df


def require_rows(df: DataFrame, what: str = "source") -> DataFrame:
    """Fail with :class:`MissingSourceError` when ``df`` has no rows (one small job)."""
    if df.limit(1).count() == 0:
        raise MissingSourceError(f"{what} has no rows")
    return df


def profile_source(df: DataFrame) -> DataFrame:
    """One row per column, in order: position, name, Spark type and the table's row count.

    The count is one aggregation over the table; an empty table fails the job
    when the result is computed.
    """
    spark = df.sparkSession
    columns = spark.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
        "position int, column_name string, data_type string",
    )
    total = df.agg(F.count(F.lit(1)).alias("n")).select(
        F.when(F.col("n") == 0, F.raise_error(F.lit("profiled source has no rows"))).otherwise(F.col("n")).alias("n")
    )
    return columns.select(
        "position", "column_name", F.lower("data_type").alias("data_type"), total.scalar().cast("long").alias("row_count")
    )


def show_source(df: DataFrame, rows: int = 5) -> None:
    """Print what a load is about to read: row count, columns and a few rows. Fails on an empty source."""
    require_rows(df)
    print(f"source rows: {df.count()}")
    df.printSchema()
    df.show(rows, truncate=False)
