"""Removal of long passages that already occur earlier in the corpus.

A passage counts as repeated when ``length`` consecutive words of a document also
start earlier: in a document with a smaller id, or further up in the same one.
Every word covered by such a window goes.

Comparing all windows of a corpus would shuffle one row per word. Instead only
*anchors* are compared first: short word runs that start at positions of a
difference cover. A cover modulo ``period`` has, for any two positions, a common
shift below ``period`` that moves both into the cover, so two equal windows always
share an anchor at the same shift inside them. Anchors found once rule their
surroundings out. Around the others the windows are extended to full length and
compared as a whole.

A passage may stand in every third document. Tasks therefore settle repeats among the
texts they hold together themselves; of each anchor or window only one row per batch of
texts is compared with those of other batches, however common it is.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsmart.llm import words as W
from obsmart.session import new_run_dir

WINDOW_WORDS = 20
#: Perfect difference covers: the differences of the positions reach every value modulo the period.
COVERS = {3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9)}


def _period(length: int) -> int:
    """The longest period whose anchors still hold a third of a window."""
    fitting = [p for p in COVERS if 3 * (length - p + 1) >= length]
    return max(fitting, default=0)


def _checksums(texts: pa.Array) -> np.ndarray:
    """CRC-32 of each text; it tells texts with the same id apart."""
    data, at = W.text_bytes(texts)
    return np.array([zlib.crc32(data[a:b]) for a, b in zip(at[:-1], at[1:])], np.int64)


def _scatter(keys: np.ndarray, settled: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """``keys``, but ``settled`` rows go by their document, so that common keys don't meet in one task."""
    return np.where(settled, W.mix(ids.view(np.uint64)), keys).view(np.int64)


def _anchors(length: int, period: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    size = length - period + 1
    cover = np.isin(np.arange(period), COVERS[period])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.text_chunks(batches, "text"):
            words = W.split_words(batch.column("text"))
            text, place = W.place_in_text(words)
            # a document shorter than a window has nothing to compare
            at = W.window_starts(words, size)
            at = at[cover[place[at] % period] & (words.counts[text[at]] >= length)]
            hashes = W.hash_windows(W.hash_words(words), size)[at]
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)[text[at]]
            _, first, which, n = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
            again = n[which] > 1
            settled = again.copy()
            settled[first] = False  # one row tells the other batches of the anchor
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(_scatter(hashes, settled, ids)),
                    pa.array(ids, pa.int64()),
                    pa.array(place[at].astype(np.int32)),
                    pa.array(again),
                ],
                names=["anchor", "doc_id", "place", "again"],
            )

    return run


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values of a list column one after another, and the row of each; null is an empty list."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    return values, np.repeat(np.arange(len(column)), sizes)


def _windows(length: int, period: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.text_chunks(batches, "text"):
            words = W.split_words(batch.column("text"))
            text, place = W.place_in_text(words)
            places, row = _lists(batch.column("places"))
            inside = places < words.counts[row]  # another text with the same id may be longer
            places, row = places[inside], row[inside]
            # a window holds the anchor if it starts at most period - 1 words before it
            near = np.zeros(len(words.start) + 1, np.int64)
            anchor = words.first[row] + places
            np.add.at(near, np.maximum(anchor - period + 1, words.first[row]), 1)
            np.add.at(near, anchor + 1, -1)
            at = W.window_starts(words, length)
            at = at[np.cumsum(near)[at] > 0]
            hashes = W.hash_words(words)
            window = W.hash_windows(hashes, length)[at]
            # 96 bits: at trillions of windows 64 would give false matches
            check = W.hash_windows(hashes, length, base=0xA0761D6478BD642F)[at] >> np.uint64(32)
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)[text[at]]
            spots = (_checksums(batch.column("text")) << 32)[text[at]] | place[at]
            order = np.lexsort((spots, ids, check, window))
            window, check, ids, spots = window[order], check[order], ids[order], spots[order]
            same = np.append(False, (window[1:] == window[:-1]) & (check[1:] == check[:-1]))[: len(order)]
            # rows of a document given twice count once
            new = ~(same & np.append(False, (ids[1:] == ids[:-1]) & (spots[1:] == spots[:-1]))[: len(order)])
            window, check, ids, spots, same = window[new], check[new], ids[new], spots[new], same[new]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(_scatter(window, same, ids)),
                    pa.array(np.where(same, 0, check).astype(np.uint32).view(np.int32)),
                    pa.array(ids, pa.int64()),
                    pa.array(spots, pa.int64()),
                    pa.array(same),
                ],
                names=["window", "check", "doc_id", "spot", "later"],
            )

    return run


def _without(data: bytes, start: int, end: int, words: W.Words, first: int, gone: np.ndarray) -> str:
    """A text without each run of ``gone`` words, cut from its first word to the end of its last one."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], gone.astype(np.int8), [0]]))).reshape(-1, 2) + first
    kept, at = [], start
    for a, b in zip(words.start[edges[:, 0]].tolist(), words.end[edges[:, 1] - 1].tolist()):
        kept.append(data[at:a])
        at = b
    return b"".join([*kept, data[at:end]]).decode("utf-8", "replace")


def _cut(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.text_chunks(batches, "text"):
            words = W.split_words(batch.column("text"))
            spots, row = _lists(batch.column("spots"))
            mine = (spots >> 32) & 0xFFFFFFFF == _checksums(batch.column("text"))[row]
            places, row = spots[mine] & 0xFFFFFFFF, row[mine]
            copies = batch.column("copy").to_numpy(zero_copy_only=False).astype(bool)
            cover = np.zeros(len(words.start) + 1, np.int64)
            np.add.at(cover, words.first[row] + places, 1)
            np.add.at(cover, words.first[row] + places + length, -1)
            gone = np.cumsum(cover)[:-1] > 0
            gone |= np.repeat(copies & (words.counts >= length), words.counts)
            data, texts, digests, removed = words.data.tobytes(), [], [], []
            offsets = W.text_bytes(batch.column("text"))[1]
            for i, whole in enumerate(batch.column("text")):
                a, b = words.first[i], words.first[i + 1]
                left = np.flatnonzero(~gone[a:b]) + a
                kept = b" ".join([data[s:e] for s, e in zip(words.start[left].tolist(), words.end[left].tolist())])
                removed.append(int(b - a - len(left)))
                digests.append(hashlib.sha256(kept).hexdigest())
                texts.append(_without(data, int(offsets[i]), int(offsets[i + 1]), words, a, gone[a:b]) if removed[-1] else whole.as_py())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(texts, pa.string()),
                    pa.array(words.counts, pa.int64()),
                    pa.array(removed, pa.int64()),
                    pa.array(digests, pa.string()),
                ],
                names=["doc_id", "text", "n_words", "n_removed", "kept_sha256"],
            )

    return run


def remove_repeated_passages(docs: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """Cut every word that lies in ``length`` words which already start earlier.

    ``docs`` has ``doc_id`` (unique, the order of the corpus) and ``text``; further
    columns are ignored. Returns ``doc_id``, ``text`` (with all white space outside the
    cuts), ``n_words``, ``n_removed`` and ``kept_sha256`` (of the kept words joined by one
    space).

    A null text has no words and stays null; texts shorter than a window stay as they
    are; a document without id is left out, as it has no place in the order. Rows that
    repeat a ``doc_id`` with the same text count as one document and are each returned;
    different texts with one ``doc_id`` are documents of their own, in a fixed order.
    """
    period = _period(length)
    if not period:
        raise ValueError(f"windows of {length} words are too short for anchors; the least is 4")
    docs = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    # Of equal texts only the first is searched; the others lose every word that a window covers.
    digests = docs.where("text IS NOT NULL").select("doc_id", F.crc32("text").alias("checksum"), F.md5("text").alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # Stored, so that Spark can split the join at a text with very many copies.
    path = new_run_dir(docs.sparkSession, "repeated_texts")
    firsts.write.parquet(path)
    copies = (
        digests.join(docs.sparkSession.read.parquet(path), "digest")
        .where(F.col("doc_id") != F.col("first_id"))
        .groupBy("doc_id")
        .agg(F.collect_set("checksum").alias("copied"))
    )
    # The texts are always joined by id alone, so they are shuffled once for all three joins.
    copy = F.coalesce(F.array_contains("copied", F.crc32("text")), F.lit(False))
    searched = docs.join(copies, "doc_id", "left").where(~copy).select("doc_id", "text")

    anchors = searched.mapInArrow(_anchors(length, period), "anchor long, doc_id long, place int, again boolean")
    again = (
        anchors.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("anchor")))
        .where("again OR n > 1")
        .groupBy("doc_id")
        .agg(F.collect_list("place").alias("places"))
    )
    windows = docs.join(again, "doc_id").mapInArrow(
        _windows(length, period), "window long, check int, doc_id long, spot long, later boolean"
    )
    order = Window.partitionBy("window", "check").orderBy("doc_id", "spot")
    later = (
        windows.withColumn("nth", F.rank().over(order))
        .where("later OR nth > 1")
        .groupBy("doc_id")
        .agg(F.collect_list("spot").alias("spots"))
    )
    marked = docs.join(later, "doc_id", "left").join(copies, "doc_id", "left")
    return marked.select("doc_id", "text", "spots", copy.alias("copy")).mapInArrow(
        _cut(length), "doc_id long, text string, n_words long, n_removed long, kept_sha256 string"
    )
