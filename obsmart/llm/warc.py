"""Web pages in WARC archives: written with repeated payloads stored once, read in parallel.

Archives are written and read by Spark's text source, so they may lie in any store that
Spark reaches, and large files are read in splits. A reader that starts in the middle of a
file can't tell a record's first line from the same line quoted inside a page. So every
such line is a candidate first; its header says where the next record must start. From the
start of the file these links are followed by pointer jumping: the reach of a link doubles
each round, and only candidates that are reached are records.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsmart.session import checkpoint_root

MAGIC = "WARC/1.1\r\n"
BREAK = "\r\n\r\n"
#: Shorter payloads are stored again rather than referred to.
REVISIT_BYTES = 1000
RECORDS_PER_FILE = 5000
#: Rows of ids and digests that may be sent to every task.
SENT_ROWS = 50_000
#: Links that one task follows; they are small, and many tasks would write many small files each round.
TASK_LINKS = 50_000

_URN = "<urn:page:"


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing if the value is null; line breaks can't leave the line."""
    clean = F.regexp_replace(value.cast("string"), r"[\x00-\x20\x7F]", "%20")
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit("\r\n")), F.lit(""))


def _sent_if_few(rows: DataFrame) -> DataFrame:
    """``rows``, marked for a broadcast if counted to be few; joins then leave the pages where they are."""
    rows = rows.checkpoint()
    return F.broadcast(rows) if rows.count() <= SENT_ROWS else rows


def write_warc(pages: DataFrame, path: str, revisit_bytes: int = REVISIT_BYTES) -> None:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new folder ``path``.

    Of rows with equal payloads of at least ``revisit_bytes`` the one with the largest
    ``page_id`` is a response; the others become revisits, which have its id and no payload.
    A null ``html`` is an empty payload and a null ``url`` leaves its line out. A row without
    id is never referred to. Further columns are ignored. An empty table gives no records.
    """
    checkpoint_root(pages.sparkSession)
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload")).withColumn("bytes", F.octet_length("payload").cast("long"))
    known = pages.where(F.col("bytes") >= revisit_bytes).groupBy("digest")
    known = known.agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    pages = pages.join(_sent_if_few(known), "digest", "left")
    again = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes"), F.lit(BREAK)
    )
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    record = F.concat(
        F.lit(MAGIC),
        _header("WARC-Type", F.when(again, "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.concat(F.lit(_URN), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        _header("WARC-Refers-To", F.when(again, F.concat(F.lit(_URN), F.col("first"), F.lit(">")))),
        _header("WARC-Date", F.lit(now)),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.lit("Content-Type: application/http;msgtype=response\r\nContent-Length: "),
        F.octet_length("block"),
        F.lit(BREAK),
        F.col("block"),
    )
    block = F.when(again, http).otherwise(F.concat(http, F.col("payload")))
    records = pages.withColumn("block", block).select(record.alias("value"))
    records.write.option("maxRecordsPerFile", RECORDS_PER_FILE).option("lineSep", BREAK).text(path)


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the bytes between the first piece that a split holds and each piece."""
    split, done = None, 0
    for batch in batches:
        sizes = pc.binary_length(batch.column("value")).to_numpy() + len(MAGIC)
        keys = list(zip(batch.column("file").to_pylist(), batch.column("split").to_pylist()))
        places = np.empty(len(keys), np.int64)
        for i, key in enumerate(keys):
            if key != split:
                split, done = key, 0
            places[i] = done
            done += sizes[i]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places)], names=[*batch.schema.names, "place"])


def reachable(links: DataFrame) -> DataFrame:
    """``file`` and ``start`` of the candidates on the chain from the start of each file.

    ``links`` has ``file``, ``start`` and ``next``, where the record after it must start. The
    number of rounds grows with the logarithm of the records in a file.
    """
    checkpoint_root(links.sparkSession)
    links = links.select("file", "start", "next").where("next > start").checkpoint()
    tasks = 1 + links.count() // TASK_LINKS
    links = links.coalesce(tasks)
    reached, count = links.where("start = 0").select("file", "start").checkpoint(), -1
    jumps = links
    while (now := reached.count()) != count:
        count = now
        to = jumps.select("file", F.col("start").alias("next"), F.col("next").alias("after"))
        ahead = reached.join(jumps, ["file", "start"]).select("file", F.col("next").alias("start"))
        reached = reached.union(ahead.join(links, ["file", "start"], "left_semi")).distinct().coalesce(tasks).checkpoint()
        jumps = jumps.join(to, ["file", "next"]).select("file", "start", F.col("after").alias("next")).coalesce(tasks).checkpoint()
    return reached


def _content_length(header: Column) -> Column:
    return F.regexp_extract(header, r"(?i)(?:^|\n)Content-Length: *(\d{1,15})", 1).try_cast("long")


def _split_record(text: Column) -> tuple[Column, Column, Column]:
    """Header and block of a record's text behind the magic line, and whether it is complete."""
    header = F.substring_index(text, BREAK, 1)
    begin = F.length(header) + 1 + len(BREAK)
    block = F.substring(text, begin, F.length(text) - begin + 1 - len(BREAK))
    whole = F.octet_length(text) == F.octet_length(header) + 2 * len(BREAK) + _content_length(header)
    return header, block, F.coalesce(whole & text.endswith(BREAK), F.lit(False))


def header_and_block(header: Column, block: Column) -> list[Column]:
    """The plain view of a record."""
    return [header.alias("header"), block.alias("block")]


def read_warc(
    spark: SparkSession, path: str, view: Callable[[Column, Column], list[Column]] = header_and_block
) -> DataFrame:
    """Records of all archives under ``path``: ``file``, ``start`` and what ``view`` takes of each.

    ``view`` makes columns of a record's header and block. They are computed where the record
    is read, so a view that leaves the block out moves little between tasks.

    Lines inside a block that look like the start of a record stay part of it. What lies
    behind a damaged record of a file can't be verified and is left out, as is a record cut
    off by the end of its file. A folder without records gives no rows.
    """
    checkpoint_root(spark)
    lines = spark.read.option("lineSep", MAGIC).text(path)
    pieces = lines.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"))
    pieces = pieces.mapInArrow(_places, "value string, file string, split long, place long")
    key = ["file", "split", "place"]
    header, block, whole = _split_record(F.col("value"))
    candidates = pieces.select(
        *key,
        F.octet_length("value").alias("size"),
        (F.octet_length(header) + 2 * len(BREAK) + _content_length(header)).alias("due"),
        whole.alias("whole"),
        F.when(whole, F.struct(*view(header, block))).alias("view"),
    ).checkpoint()

    # a split ends where the first piece of the next one starts
    sizes = candidates.groupBy("file", "split").agg(F.max(F.col("place") + F.col("size") + len(MAGIC)).alias("length"))
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("file", "split", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("base"))
    start = F.col("base") + F.col("place") - len(MAGIC)
    # the piece before the first magic line of a file is no candidate
    located = candidates.join(sizes, ["file", "split"]).withColumn("start", start).where("start >= 0")
    links = located.select("file", "start", (F.col("start") + len(MAGIC) + F.col("due")).alias("next"))
    located = located.join(reachable(links).withColumn("own", F.col("start")), ["file", "start"], "left")
    records = located.where("own IS NOT NULL AND whole").select("file", "start", "view.*")

    # a record that holds magic lines was read in pieces
    so_far = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, 0)
    owner = F.last(F.when(F.col("own").isNotNull(), F.struct("own", "whole")), ignorenulls=True).over(so_far)
    parts = located.select(*key, "start", "own", "whole").withColumn("owner", owner).where("NOT owner.whole")
    parts = _sent_if_few(parts.select(*key, "start", F.col("owner.own").alias("own")))
    joined = pieces.join(parts, key).groupBy("file", "own").agg(F.array_sort(F.collect_list(F.struct("start", "value"))).alias("parts"))
    joined = joined.select("file", F.col("own").alias("start"), F.array_join(F.col("parts.value"), MAGIC).alias("value"))
    return records.union(joined.where(whole).select("file", "start", *view(header, block)))


def page_facts(header: Column, block: Column) -> list[Column]:
    """View of a record of :func:`write_warc`: ``page_id``, ``payload_bytes``, ``payload_digest``,
    ``record_type``, ``refers_to`` and ``url``.

    The digest of a response is taken from the payload as read, that of a revisit from its header.
    """
    field = lambda name, value: F.regexp_extract(header, rf"(?:^|\n){name}: {value}\r?(?:\n|$)", 1)
    response = field("WARC-Type", r"(\w+)") == "response"
    payload = F.when(response, page_payload(header, block)[0])
    size = F.regexp_extract(F.substring_index(block, BREAK, 1), r"\nContent-Length: (\d+)", 1).try_cast("long")
    return [
        field("WARC-Record-ID", rf"{_URN}(-?\d*)>").try_cast("long").alias("page_id"),
        F.coalesce(F.octet_length(payload).cast("long"), size).alias("payload_bytes"),
        F.coalesce(F.sha1(payload), field("WARC-Payload-Digest", "sha1:([0-9a-f]+)")).alias("payload_digest"),
        field("WARC-Type", r"(\w+)").alias("record_type"),
        field("WARC-Refers-To", rf"{_URN}(-?\d*)>").try_cast("long").alias("refers_to"),
        F.nullif(field("WARC-Target-URI", r"([^\r\n]*)"), F.lit("")).alias("url"),
    ]


def page_payload(header: Column, block: Column) -> list[Column]:
    """View of what follows a record's HTTP header; nothing for revisits."""
    return [F.substring(block, F.length(F.substring_index(block, BREAK, 1)) + 1 + len(BREAK), F.length(block)).alias("payload")]
