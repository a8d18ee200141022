"""Jobs over landed raw files (``landing_files``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsmart import presets
from obsmart.plans.batch import run_transform, validated_landing_files
from obsmart.session import new_run_dir
from obsmart.sources import raw as R
from obsmart.sources.clean import read_clean
from obsmart.sources.sinks import stored
from obsmart.sources.tables import read_table

LANDING = "landing_files"


def _landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LANDING)


def read_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed file bodies as raw payload rows, one per JSON document."""
    return R.read_raw_files(_landing(spark, data_dir))


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed file with its document yield, skipped and empty files included."""
    return R.file_inventory(_landing(spark, data_dir))


def unparsable_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text of every landed document that is not valid JSON."""
    return R.unparsable_documents(_landing(spark, data_dir))


def file_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five documents of every landed file, broken ones included."""
    samples = R.sample_documents(_landing(spark, data_dir))
    return samples.select("file_id", "doc_index", "landing_path", "parsable", "document_text")


def archive_landing(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Pack landed files into the archive under ``root``; per fetch date, what it holds.

    Only files not archived there yet are opened; ``root`` is a fresh folder by default.
    """
    root = root or new_run_dir(spark, "archive_landing")
    return R.archive_report(R.archive_landing(_landing(spark, data_dir), f"{root}/archive"))


def replayed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files whose content repeats an earlier file."""
    landing = _landing(spark, data_dir)
    return R.replayed_files(landing, stored(R.repeated_bodies(landing), new_run_dir(spark, "replayed_files")))


def ingest_landing_files(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Landed files to clean readings and quarantine; returns the clean rows written.

    They replace those under ``root``, a fresh folder by default; rejects are added to the ones there.
    """
    root = root or new_run_dir(spark, "ingest_landing_files")
    run = run_transform(
        validated_landing_files(_landing(spark, data_dir)),
        f"{root}/clean",
        f"{root}/quarantine",
        lineage=("file_id", "doc_index"),
    )
    return read_clean(spark, run.clean_path).select(*presets.CLEAN_COLUMNS)
