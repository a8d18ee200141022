"""The raw landing layer: file bodies split into JSON documents with a fixed schema.

Landed files hold one indented payload, a top-level array of payloads, or JSON
Lines; some are truncated or empty. Splitting a body into documents needs a
strict JSON check that Spark's lenient parser does not offer, so that one step
is a Python helper that streams documents out of Arrow batches; the typed parse of every document is
Spark's ``from_json`` with the fixed raw schema, never an inferred one.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsmart import presets
from obsmart.functions import document_count, document_splitter, is_hidden_file, parse_payload, text_fields, utc_date
from obsmart.sources.sinks import append_new


# A task hands documents on once it holds this many characters of text, or this many documents.
PIECE_CHARACTERS = 1 << 20
PIECE_DOCUMENTS = 2_000


def _split_files(typed: bool, first: int | None, outer: bool):
    """The rows of :func:`landed_documents` from Arrow batches whose last column is the file body."""
    split = document_splitter(text_fields(presets.RAW_SCHEMA) if typed else None)
    most_characters, most_documents = PIECE_CHARACTERS, PIECE_DOCUMENTS

    def found(bodies):
        for file, body in enumerate(bodies):
            documents = split(body.as_py())[:first]
            if outer and not documents:
                yield file, None, None, None
            for index, (text, valid) in enumerate(documents):
                yield file, index, text, valid

    def pieces(bodies):
        piece, characters = [], 0
        for row in found(bodies):
            piece.append(row)
            characters += len(row[2] or "")
            if characters >= most_characters or len(piece) >= most_documents:
                yield piece
                piece, characters = [], 0
        if piece:
            yield piece

    def run(batches):
        for batch in batches:
            *others, bodies = batch.columns
            names = [*batch.schema.names[:-1], "doc_index", "text", "valid"]
            for piece in pieces(bodies):
                files, indexes, texts, valid = zip(*piece)
                columns = [column.take(pa.array(files, pa.int32())) for column in others]
                columns += [pa.array(indexes, pa.int32()), pa.array(texts, pa.string()), pa.array(valid, pa.bool_())]
                yield pa.RecordBatch.from_arrays(columns, names)

    return run


def landed_documents(
    files: DataFrame, body: str = "body", typed: bool = True, first: int | None = None, outer: bool = False
) -> DataFrame:
    """One row per document of every file body, with the file's other columns.

    Adds ``doc_index`` (0-based), ``text`` and whether it is ``valid`` JSON, splitting as
    ``split_documents`` does; text that is not valid is kept without the whitespace around it.
    ``typed`` nulls values of another JSON type where the raw schema expects text, ``first``
    keeps only that many documents of a file, and ``outer`` gives a file without documents
    one row of NULLs. Each body is split once, and documents leave the task in small pieces.
    """
    others = [field for field in files.schema if field.name != body]
    added = [("doc_index", T.IntegerType()), ("text", T.StringType()), ("valid", T.BooleanType())]
    schema = T.StructType([*others, *(T.StructField(*field) for field in added)])
    return files.select(*[field.name for field in others], body).mapInArrow(_split_files(typed, first, outer), schema)


def documents(files: DataFrame, key: str = "file_id", body: str = "body") -> DataFrame:
    """One row per document: ``key``, ``doc_index`` (0-based) and the raw fields.

    An unparsable document gives one row with every raw field NULL; a value of
    the wrong JSON type (text for a number, a number for text) is NULL and the
    rest of its document is kept.
    """
    return _payloads(landed_documents(files.select(key, body), body), key)


def _payloads(docs: DataFrame, key: str) -> DataFrame:
    """The raw fields of documents given as ``text`` and ``valid``."""
    parsed = docs.select(key, "doc_index", parse_payload(F.when(F.col("valid"), F.col("text"))).alias("_p"))
    return parsed.select(key, "doc_index", *[F.col(f"_p.{n}").alias(n) for n in presets.RAW_FIELDS])


def read_raw_files(landing: DataFrame, path: str = "landing_path") -> DataFrame:
    """Documents of landed files, skipping names that start with ``_`` or ``.``."""
    visible = landing.where(~is_hidden_file(path))
    return documents(visible)


def read_landing_zone(spark: SparkSession, root: str) -> DataFrame:
    """Documents of every JSON file under ``root``, read from disk.

    Each file is read whole (files are single fetches, small by construction);
    the file reader skips names starting with ``_`` or ``.``. A missing folder
    raises; an empty one gives no rows. Rows carry ``file_path`` and
    ``doc_index``.
    """
    return documents(landing_bodies(spark, root), key="file_path")


def landing_bodies(spark: SparkSession, root: str) -> DataFrame:
    """``file_path`` and ``body`` of every file under ``root`` that is not hidden or empty."""
    return (
        spark.read.option("recursiveFileLookup", "true")
        .text(root, wholetext=True)
        .select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("body"))
    )


def file_inventory(landing: DataFrame, path: str = "landing_path") -> DataFrame:
    """Every landed file with its document yield, skipped and empty files included."""
    return landing.select(
        "file_id",
        path,
        utc_date("fetched_at").alias("fetch_date"),
        is_hidden_file(path).alias("skipped"),
        document_count("body").alias("document_count"),
    )


def unparsable_documents(landing: DataFrame, path: str = "landing_path") -> DataFrame:
    """The text of every landed document that is not valid JSON, and its position in the file.

    ``doc_index`` counts all documents of the file from 0; hidden files are skipped.
    """
    docs = landed_documents(landing.where(~is_hidden_file(path)).select("file_id", path, "body"))
    return docs.where(~F.col("valid")).select("file_id", "doc_index", path, F.col("text").alias("document_text"))


def sample_documents(files: DataFrame, keys: Sequence[str] = ("file_id", "landing_path"), body: str = "body", limit: int = 5) -> DataFrame:
    """The first ``limit`` documents of every file, as landed, hidden and broken files included.

    One row per document: the file's ``keys``, its 0-based ``doc_index``, whether it is
    ``parsable`` JSON, and its ``document_text``.
    """
    docs = landed_documents(files.select(*keys, body), body, typed=False, first=limit)
    return docs.select(*keys, "doc_index", F.col("valid").alias("parsable"), F.col("text").alias("document_text"))


def archive_landing(landing: DataFrame, archive: str, path: str = "landing_path") -> DataFrame:
    """Append the documents of files not archived yet to ``archive``; returns the whole archive.

    One row per document: ``file_id``, ``landing_path``, ``doc_index``, ``text``
    and whether it is ``valid`` JSON, stored by the file's UTC ``fetch_date``. A
    file without documents has one row with a NULL ``doc_index``. A file's rows
    are written by one task, so a run cut short leaves whole files behind and
    the next one adds the rest.
    """
    def pack(files: DataFrame) -> DataFrame:
        # few dates per task, so that the archive has few files; a busy date still spreads over tasks
        dated = files.withColumn("fetch_date", utc_date("fetched_at")).repartitionByRange("fetch_date", "file_id")
        docs = landed_documents(dated.select("file_id", path, "fetch_date", "body"), outer=True)
        return docs.select("file_id", path, "doc_index", "text", "valid", "fetch_date")

    return append_new(landing.where(~is_hidden_file(path)), archive, ["file_id"], pack, ["fetch_date"])


def archived_documents(archive: DataFrame) -> DataFrame:
    """The raw payload rows of an archive, as :func:`read_raw_files` gives for its files."""
    return _payloads(archive.where(F.col("doc_index").isNotNull()), "file_id")


def archive_report(archive: DataFrame) -> DataFrame:
    """Per fetch date of an archive: files, their documents, and those that are not valid JSON."""
    return archive.groupBy("fetch_date").agg(
        F.count_if(F.coalesce(F.col("doc_index"), F.lit(0)) == 0).alias("files"),
        F.count("doc_index").alias("documents"),
        F.count_if(~F.col("valid")).alias("unparsable"),
    )


def _digests(landing: DataFrame) -> DataFrame:
    """Files that are not empty, with digest and length in place of their body."""
    return landing.where(F.length("body") > 0).select(
        "file_id", "landing_path", F.sha2("body", 256).alias("digest"), F.length("body").alias("length")
    )


def repeated_bodies(landing: DataFrame) -> DataFrame:
    """For each body that several files share, its digest and length, and the first of the files."""
    repeated = _digests(landing).groupBy("digest", "length").agg(
        F.min(F.struct("file_id", "landing_path")).alias("_o"), F.count(F.lit(1)).alias("_n")
    )
    return repeated.where("_n > 1").select(
        "digest", "length", F.col("_o.file_id").alias("original_file_id"), F.col("_o.landing_path").alias("original_path")
    )


def replayed_files(landing: DataFrame, originals: DataFrame) -> DataFrame:
    """Files whose body repeats that of a file with a lower ``file_id``.

    ``originals`` is what :func:`repeated_bodies` gives. Store it first: then the join is
    split where very many files share one body. Empty bodies are left out.
    """
    joined = _digests(landing).join(originals, ["digest", "length"], "inner")
    return joined.where(F.col("file_id") > F.col("original_file_id")).select(
        "file_id", "landing_path", "original_file_id", "original_path"
    )


def _same_path(path: Column) -> Column:
    """A path with an empty URI authority (``file:///x``) written as ``file:/x``."""
    return F.regexp_replace(path, "^([A-Za-z][A-Za-z0-9+.-]*):///", "$1:/")


def inventory_landing_zone(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` with its size and document yield, empty files included.

    File scans skip zero-length files, so the file list comes from Spark's own
    file index (``inputFiles``, the listing every scan of the folder is planned
    from); sizes and document counts come from scans and are left-joined to it,
    so files that yield nothing still appear with 0. Hidden files (``_`` or
    ``.``) are not listed, as readers skip them.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    listing = spark.createDataFrame([(p,) for p in files.inputFiles()], "path string").select(
        _same_path(F.col("path")).alias("path")
    )
    sizes = files.select(_same_path(F.col("path")).alias("path"), "length", "modificationTime")
    counts = (
        spark.read.option("recursiveFileLookup", "true")
        .text(root, wholetext=True)
        .select(
            _same_path(F.col("_metadata.file_path")).alias("path"),
            document_count("value").alias("n"),
        )
    )
    joined = listing.join(sizes, "path", "left").join(counts, "path", "left")
    return joined.select(
        "path",
        F.coalesce(F.col("length"), F.lit(0)).cast("long").alias("bytes"),
        F.col("modificationTime").alias("modified_at"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("document_count"),
    )
