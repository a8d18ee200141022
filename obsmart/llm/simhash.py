"""Near-duplicate documents by SimHash fingerprints, searched in BK-trees.

A fingerprint has 64 bits, each set when more than half of a document's shingle
hashes have it set. Documents are linked when their fingerprints differ in few bits.

Equal fingerprints are one node. The others are dealt into shards so that every pair
within the distance meets in one: the bits are cut into bands, and as a differing bit
spoils one band only, some choice of the remaining bands agrees exactly. Each shard
keeps its fingerprints in a BK-tree, where the children of a node are keyed by their
distance to it, and a search follows only edges that the triangle inequality allows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from obsmart.llm.components import connected_components
from obsmart.llm.words import text_chunks
from obsmart.session import checkpoint_root, new_run_dir

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
#: Fingerprints in one tree; larger shards become several trees.
TREE_SIZE = 4096


def _fingerprint(text: str, shingle: int) -> int:
    """SimHash of one text; no words give zero."""
    found = text.encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    line = b" ".join(found)
    if len(found) <= shingle:
        hashes = [xxh64_intdigest(line, SEED)]
    else:
        gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
        starts = [0, *(gaps[: len(found) - shingle] + 1).tolist()]
        ends = [*gaps[shingle - 1 :].tolist(), len(line)]
        hashes = [xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts, ends)]
    n = len(hashes)
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    set_bits = 2 * bits.sum(axis=0, dtype=np.int32) > n
    return int(np.packbits(set_bits, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits as a signed integer) of each document.

    Words are separated by ASCII white space and A-Z is folded. A text of fewer words
    than a shingle is one shingle; null and wordless texts have the fingerprint zero.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text"):
            prints = [_fingerprint(x or "", shingle) for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(prints, np.uint64).view(np.int64))],
                names=["doc_id", "fingerprint"],
            )

    ids = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return ids.mapInArrow(run, "doc_id long, fingerprint long")


class BKTree:
    """Distinct 64-bit values; ``children[i]`` maps a distance to the child node at it."""

    def __init__(self, values: np.ndarray) -> None:
        self.values = values
        self.children: list[dict[int, int]] = [{} for _ in values]
        # Values sink together: all that reach a node are parted by their distance to it.
        waiting = [np.arange(len(values))] if len(values) else []
        while waiting:
            members = waiting.pop()
            node, rest = int(members[0]), members[1:]
            far = np.bitwise_count(values[rest] ^ values[node])
            for d in np.unique(far).tolist():
                below = rest[far == d]
                self.children[node][d] = int(below[0])
                waiting.append(below)

    def pairs(self, queries: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, int]]:
        """For each node reached: the indices of the queries within ``radius`` of it, and the node."""
        waiting = [(np.arange(len(queries)), 0)] if len(self.values) and len(queries) else []
        while waiting:
            asked, node = waiting.pop()
            far = np.bitwise_count(queries[asked] ^ self.values[node]).astype(np.int16)
            near = asked[far <= radius]
            if len(near):
                yield near, node
            for d, child in self.children[node].items():
                follow = asked[np.abs(far - d) <= radius]
                if len(follow):
                    waiting.append((follow, child))


def _star(size: int, pairs: Iterator[tuple[np.ndarray, int]]) -> np.ndarray:
    """Smallest index that each of ``size`` items is connected to through ``pairs``."""
    parent = list(range(size))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for near, node in pairs:
        for i in near.tolist():
            a, b = root(i), root(node)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return np.array([root(i) for i in range(size)], np.int64)


def _linked(max_bits: int) -> "callable":
    def run(shard: pd.DataFrame) -> pd.DataFrame:
        """Links inside one tree, or between a tree and the fingerprints of another one."""
        held = np.unique(shard.loc[shard["held"], "fingerprint"].to_numpy())
        others = np.unique(shard.loc[~shard["held"], "fingerprint"].to_numpy())
        values = np.concatenate([held, others])
        first = len(held) if len(others) else 0
        found = BKTree(held.view(np.uint64)).pairs(values[first:].view(np.uint64), max_bits)
        least = _star(len(values), ((near + first, node) for near, node in found))
        joined = np.flatnonzero(least != np.arange(len(values)))
        return pd.DataFrame({"a": values[joined], "b": values[least[joined]]})

    return run


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges (``a``, ``b``) that connect all fingerprints at most ``max_bits`` apart.

    ``prints`` has distinct values of ``fingerprint``. Not every close pair is returned,
    but enough of them that none is left unconnected.
    """
    bands = max_bits + 2
    edges = [round(64 * i / bands) for i in range(bands + 1)]
    masks = []
    for kept in combinations(range(bands), bands - max_bits):
        bits = sum((1 << edges[i + 1]) - (1 << edges[i]) for i in kept)
        masks.append(bits - (1 << 64) if bits >> 63 else bits)
    keys = F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)])
    dealt = prints.select("fingerprint", F.explode(keys).alias("key")).select("fingerprint", "key.*")
    sizes = dealt.groupBy("choice", "bits").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # Stored, so that Spark can split the join at a very large shard.
    path = new_run_dir(prints.sparkSession, "shard_sizes")
    sizes.write.parquet(path)
    dealt = dealt.join(prints.sparkSession.read.parquet(path), ["choice", "bits"])
    # A shard over the tree size becomes several trees. A task searches one of them for its own
    # fingerprints or for those of one later tree, so it holds two trees' worth at most.
    trees = F.ceil(F.col("n") / TREE_SIZE)
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("fingerprint"), trees))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), trees - 1)))
    met = met.select(
        "choice",
        "bits",
        "fingerprint",
        F.least("own", "other").alias("tree"),
        F.greatest("own", "other").alias("asked_by"),
        (F.col("own") <= F.col("other")).alias("held"),
    )
    return met.groupBy("choice", "bits", "tree", "asked_by").applyInPandas(_linked(max_bits), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked at ``max_bits`` or fewer differing bits.

    ``docs`` has ``doc_id`` and ``text``; further columns are ignored. Returns one row per
    document: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    smallest id reachable over links, the document itself included. Null, empty and
    wordless texts share the fingerprint zero and so one group. A document without id
    belongs to the group of its text but never names it; a group of only such documents
    has a null ``component_id``.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, shingle).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits))
    named = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    named = named.withColumn("root", F.coalesce("root", "fingerprint"))
    groups = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = named.join(groups, "root").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
