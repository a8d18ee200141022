"""Benchmark texts inside training documents, found with one FM-index per shard.

Each task indexes the documents it reads, a few megabytes at a time, and searches the
benchmark's phrases in the index, so documents are neither shuffled nor joined with
phrases. Only words that some benchmark text uses have a number; any other ends a run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsmart.llm import words as W
from obsmart.llm.fm_index import FMIndex

PHRASE_WORDS = 10
#: Text in one index.
SHARD_BYTES = 4 << 20
#: Benchmark text that is sent to the executors at once; more of it takes more passes.
BLOCK_BYTES = 16 << 20

_FOUND = "doc_id long, checksum long, n_words long, starts array<int>, ends array<int>, items array<string>"


class Phrases:
    """The runs of ``length`` words of benchmark items, as numbers into their own vocabulary."""

    def __init__(self, items: pd.DataFrame, length: int) -> None:
        found = W.split_words(pa.array(items["text"], pa.string()), W.ALPHANUMERIC, lower=True)
        hashes = W.hash_words(found, W.ALPHANUMERIC)
        self.vocabulary, numbers = np.unique(hashes, return_inverse=True)
        text, place = W.place_in_text(found)
        counts = found.counts
        at = np.flatnonzero((place + length <= counts[text]) | ((place == 0) & (counts[text] < length)))
        span = np.minimum(counts[text[at]], length)
        steps = np.arange(length)
        inside = steps < span[:, None]
        words = np.where(inside, numbers[np.minimum(at[:, None] + steps, max(0, len(numbers) - 1))] + 1, 0)
        self.words, which = np.unique(words.reshape(-1, length), axis=0, return_inverse=True)
        self.lengths = np.count_nonzero(self.words, axis=1)
        self.owners = pd.DataFrame({"phrase": which.reshape(-1), "item": items["item_id"].to_numpy()[text[at]]})
        self.owners = self.owners.dropna().drop_duplicates().set_index("phrase")["item"]

    def in_texts(self, words: W.Words, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence: the word it starts at, and the phrase."""
        hashes = W.hash_words(words, W.ALPHANUMERIC)
        near = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = np.where(self.vocabulary[near] == hashes, near + 1, 0)
        # one zero between texts, and of several unknown words in a row only the first
        sequence = np.zeros(len(known) + len(words.first), np.int64)
        sequence[np.arange(len(known)) + text] = known
        kept = np.flatnonzero((sequence > 0) | np.append(False, sequence[:-1] > 0))
        index = FMIndex(sequence[kept], len(self.vocabulary) + 1)
        low, high = index.search(self.words, self.lengths)
        sizes = high - low
        rows = np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        slot = kept[index.locate(rows)]
        opens = words.first[:-1] + np.arange(len(words.first) - 1)
        return slot - (np.searchsorted(opens, slot, side="right") - 1), np.repeat(np.arange(len(sizes)), sizes)


def _search(phrases) -> "callable":
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sought: Phrases = phrases.value
        for batch in W.text_chunks(batches, "text", SHARD_BYTES):
            words = W.split_words(batch.column("text"), W.ALPHANUMERIC, lower=True)
            text, place = W.place_in_text(words)
            out = pd.DataFrame({"n_words": words.counts})
            out["starts"] = out["ends"] = out["items"] = None
            if len(words.start) and len(sought.words):
                at, phrase = sought.in_texts(words, text)
                cover = np.zeros(len(text) + 1, np.int64)
                np.add.at(cover, at, 1)
                np.add.at(cover, at + sought.lengths[phrase], -1)
                hit = np.cumsum(cover)[:-1] > 0
                opens = np.flatnonzero(hit & ((place == 0) | ~np.append(False, hit[:-1])))
                last = place == words.counts[text] - 1
                closes = np.flatnonzero(hit & (last | ~np.append(hit[1:], False)))
                spans = pd.DataFrame({"starts": place[opens], "ends": place[closes] + 1}).groupby(text[opens])
                pairs = pd.DataFrame({"text": text[at], "phrase": phrase}).drop_duplicates()
                items = pairs.join(sought.owners, on="phrase", how="inner")[["text", "item"]].drop_duplicates()
                for name, lists in (("starts", spans["starts"]), ("ends", spans["ends"]), ("items", items.groupby("text")["item"])):
                    out[name] = lists.agg(list).reindex(out.index)
            out = out.astype({x: object for x in ("starts", "ends", "items")}).where(out.notna(), None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("checksum"),
                    pa.array(out["n_words"], pa.int64()),
                    pa.array(out["starts"], pa.list_(pa.int32())),
                    pa.array(out["ends"], pa.list_(pa.int32())),
                    pa.array(out["items"], pa.list_(pa.string())),
                ],
                names=["doc_id", "checksum", "n_words", "starts", "ends", "items"],
            )

    return run


def _checked(docs: DataFrame) -> DataFrame:
    """Documents with a checksum that tells different texts with one id apart; -1 stands for null."""
    checksum = F.coalesce(F.crc32(F.col("text").cast("string")), F.lit(-1).cast("long"))
    return docs.select(F.col("doc_id").cast("long"), checksum.alias("checksum"), F.col("text").cast("string"))


def benchmark_spans(docs: DataFrame, benchmark: DataFrame, length: int = PHRASE_WORDS) -> DataFrame:
    """Where documents repeat ``length`` consecutive words of a benchmark item.

    Words are runs of letters, digits and non-ASCII characters with A-Z folded. An item
    with fewer words is one phrase as a whole. ``docs`` has ``doc_id`` and ``text``,
    ``benchmark`` has ``item_id`` and ``text``; further columns are ignored.

    Returns one row per document: ``doc_id``, ``checksum`` (CRC-32 of the text), ``n_words``,
    ``spans`` (merged word ranges, ``start`` to before ``end``, in order) and ``items`` (ids
    found, as sorted texts).
    Null or wordless texts and items match nothing, an empty benchmark neither. Words of
    an item without id are found, but it is not listed. Rows that repeat a ``doc_id``
    with the same text count once, different texts with one ``doc_id`` are documents of
    their own, and documents without id are left out.
    """
    spark = docs.sparkSession
    docs = _checked(docs.where(F.col("doc_id").isNotNull()))
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).where("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    parts = []
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).toPandas()
        parts.append(docs.mapInArrow(_search(spark.sparkContext.broadcast(Phrases(block, length))), _FOUND))
    none = F.array().cast("array<struct<start:int,end:int>>")
    pairs = F.transform(F.arrays_zip("starts", "ends"), lambda x: F.struct(x["starts"].alias("start"), x["ends"].alias("end")))
    found = reduce(DataFrame.union, parts).groupBy("doc_id", "checksum").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list(pairs))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    # spans of several passes may overlap: one that starts inside the last is merged with it
    merged = F.aggregate(
        "spans",
        none,
        lambda done, x: F.when(
            (F.size(done) > 0) & (x["start"] <= F.element_at(done, -1)["end"]),
            F.concat(
                F.slice(done, F.lit(1), F.size(done) - 1),
                F.array(F.struct(F.element_at(done, -1)["start"].alias("start"), F.greatest(F.element_at(done, -1)["end"], x["end"]).alias("end"))),
            ),
        ).otherwise(F.concat(done, F.array(x))),
    )
    return found.withColumn("spans", merged)


def contamination_report(docs: DataFrame, benchmark: DataFrame, length: int = PHRASE_WORDS) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` of them inside benchmark phrases, ``n_items``,
    ``items_sha256`` (of the sorted item ids, joined by commas) and ``contaminated``."""
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return benchmark_spans(docs, benchmark, length).select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, length: int = PHRASE_WORDS) -> DataFrame:
    """``doc_id`` and ``text`` of every document with the words inside benchmark phrases cut out.

    A cut reaches from the first word of a span to the end of its last one; all other text,
    white space included, stays. The defined cases are those of :func:`benchmark_spans`.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.text_chunks(batches, "text"):
            words = W.split_words(batch.column("text"), W.ALPHANUMERIC)
            _, offsets = W.text_bytes(batch.column("text"))
            texts = batch.column("text").to_pylist()
            for i, spans in enumerate(batch.column("spans").to_pylist()):
                if not spans:
                    continue
                raw, kept, at = texts[i].encode(), [], 0
                for span in spans:
                    kept.append(raw[at : words.start[words.first[i] + span["start"]] - offsets[i]])
                    at = words.end[words.first[i] + span["end"] - 1] - offsets[i]
                texts[i] = b"".join([*kept, raw[at:]]).decode()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    spans = benchmark_spans(docs, benchmark, length).select("doc_id", "checksum", "spans")
    return _checked(docs).join(spans, ["doc_id", "checksum"]).mapInArrow(run, "doc_id long, text string")
