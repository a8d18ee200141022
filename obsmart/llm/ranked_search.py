"""The best documents for each of a set of query texts, by the words they share.

Documents are reduced to the words that occur in a query. With these sorted from the most
frequent to the rarest, a document is a path in a tree, and documents that share their
frequent words share the beginning of it. Every subtree knows the highest count of each
word and the least length penalty below it. That bounds the score of all its documents at
once, so the search for a query goes down the promising branches first and leaves out
those that can't reach the best ones found. The result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from obsmart.llm import words as W
from obsmart.session import new_run_dir

BEST = 10
#: Queries are searched for in blocks of about this many bytes of text, one after another.
BLOCK_BYTES = 16 << 20
#: Word counts of the documents in one tree, about.
TREE_COUNTS = 2 << 20
#: Documents in a leaf of the tree, at most.
LEAF = 64
#: Words of the queries that a tree is searched for at the same time, about.
GROUP_WORDS = 8192


@dataclass
class Queries:
    """Distinct query texts: their words as numbers into ``hashes``, the sorted word hashes."""

    hashes: np.ndarray
    words: list[np.ndarray]

    @classmethod
    def read(cls, texts: pa.Array) -> Queries:
        found = W.split_words(texts, W.ALPHANUMERIC, lower=True)
        hashes, number = np.unique(W.hash_words(found, W.ALPHANUMERIC), return_inverse=True)
        return cls(hashes, [np.unique(number[a:b]) for a, b in zip(found.first[:-1], found.first[1:])])


@dataclass
class Ranking:
    """What scores need besides a document: every word's weight and frequency rank, and the totals."""

    weight: np.ndarray
    rank: np.ndarray
    documents: int
    length: int


def _word_counts(queries: Broadcast):
    """Reduce documents to their length and how often they hold each query word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = queries.value.hashes
        for batch in W.text_chunks(batches, "text"):
            found = W.split_words(batch.column("text"), W.ALPHANUMERIC, lower=True)
            own = W.hash_words(found, W.ALPHANUMERIC)
            at = np.minimum(np.searchsorted(hashes, own), max(len(hashes) - 1, 0))
            hit = hashes[at] == own if len(hashes) else np.zeros(len(own), bool)
            text = W.place_in_text(found)[0]
            pairs, counts = np.unique(text[hit] * len(hashes) + at[hit], return_counts=True)
            ends = np.searchsorted(pairs, np.arange(batch.num_rows + 1) * len(hashes)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(found.counts, pa.int64()),
                    pa.ListArray.from_arrays(ends, pa.array(pairs % max(len(hashes), 1), pa.int32())),
                    pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32())),
                ],
                names=["doc_id", "n", "words", "counts"],
            )

    return run


class Tree:
    """Documents in the order of their paths; a subtree is a range of them.

    ``words`` holds the frequency ranks of all documents' words one document after
    another, ``first`` where each begins, ``penalty`` the length penalties, ``ids`` what
    breaks ties, and ``named`` whether that is a real id. No document may be without words.
    """

    def __init__(
        self, first: np.ndarray, words: np.ndarray, counts: np.ndarray, penalty: np.ndarray, ids: np.ndarray, named: np.ndarray
    ):
        size = np.diff(first)
        document = np.repeat(np.arange(len(size)), size)
        by_rank = np.lexsort((words, document))
        path = words[by_rank].astype(">u4").tobytes()
        order = np.array(sorted(range(len(size)), key=lambda i: path[4 * first[i] : 4 * first[i + 1]]), np.int64)
        self.size = size[order]
        self.first = np.append(0, np.cumsum(self.size))
        take = by_rank[np.repeat(first[order] - self.first[:-1], self.size) + np.arange(len(words))]
        self.words, self.counts = words[take], counts[take]
        self.penalty, self.ids, self.named = penalty[order], ids[order], named[order]
        self._grow(self._shared())

    def _shared(self) -> np.ndarray:
        """How many words from the start each path has in common with the one before."""
        document = np.repeat(np.arange(len(self.size)), self.size)
        depth = np.arange(len(self.words)) - self.first[document]
        same = (document > 0) & (depth < self.size[document - 1])
        same[same] = self.words[same] == self.words[(self.first[document - 1] + depth)[same]]
        return np.minimum.reduceat(np.where(same, self.size[document], depth), self.first[:-1])

    def _grow(self, shared: np.ndarray) -> None:
        """List the nodes, children side by side and after their parent."""
        ranges, kids, at = [(0, len(self.size))], [], 0
        while at < len(ranges):
            low, high = ranges[at]
            kids.append((len(ranges), len(ranges)))
            if high - low > LEAF:
                ranges += self._branches(shared, low, high)
                kids[-1] = (kids[-1][0], len(ranges))
            at += 1
        self.ranges, self.kids = np.array(ranges), np.array(kids)

    def _branches(self, shared: np.ndarray, low: int, high: int) -> list[tuple[int, int]]:
        """Where the paths of a range part; neighbours too small for a node of their own share one.

        A branch with over half of the documents is replaced by its own branches, so the
        tree stays shallow even if each path continues the one before.
        """
        parts, todo = [], [(low, high)]
        while todo:
            a, b = todo.pop()
            if b - a <= LEAF or ((a, b) != (low, high) and 2 * (b - a) <= high - low):
                parts.append((a, b))
                continue
            depth = shared[a + 1 : b]
            cuts = [a, *(a + 1 + np.flatnonzero(depth == depth.min())).tolist(), b]
            todo += zip(cuts[:-1], cuts[1:])
        merged = []
        for a, b in sorted(parts):
            if merged and b - merged[-1][0] <= LEAF:
                merged[-1] = (merged[-1][0], b)
            else:
                merged.append((a, b))
        return merged

    def _maxima(self, column: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per node the highest count of each word in ``column``, the least penalty and the least id."""
        most = np.zeros((len(self.ranges), width), np.int32)
        least = np.full((len(self.ranges), 2), np.iinfo(np.int64).max)
        leaves = np.flatnonzero(self.kids[:, 0] == self.kids[:, 1])
        leaves = leaves[np.argsort(self.ranges[leaves, 0])]
        leaf = np.repeat(leaves, self.ranges[leaves, 1] - self.ranges[leaves, 0])
        held = column >= 0
        np.maximum.at(most, (np.repeat(leaf, self.size)[held], column[held]), self.counts[held])
        np.minimum.at(least[:, 0], leaf, self.penalty)
        np.minimum.at(least[:, 1], leaf, self.ids)
        for node in range(len(self.ranges) - 1, -1, -1):
            a, b = self.kids[node]
            if a < b:
                most[node] = most[a:b].max(axis=0)
                least[node] = least[a:b].min(axis=0)
        return most, least[:, 0], least[:, 1]

    def search(self, queries: list[tuple[np.ndarray, np.ndarray]], best: list[Best]) -> None:
        """Enter the documents that belong there into ``best``, one for each query.

        A query is the ranks of its words and their weights.
        """
        wanted = np.unique(np.concatenate([ranks for ranks, _ in queries]))
        column = np.searchsorted(wanted, self.words)
        column[wanted[np.minimum(column, len(wanted) - 1)] != self.words] = -1
        most, penalty, ids = self._maxima(column, len(wanted))
        for (ranks, weights), found in zip(queries, best):
            own = np.searchsorted(wanted, ranks)
            place = np.full(len(wanted) + 1, -1)
            place[own] = np.arange(len(own))
            todo = [(score(weights, most[:1, own], penalty[:1])[0], 0)]
            while todo:
                bound, node = todo.pop()
                if not found.admits(bound, ids[node]):
                    continue
                a, b = self.kids[node]
                if a < b:
                    bounds = score(weights, most[a:b, own], penalty[a:b])
                    todo += ((bounds[i], a + i) for i in np.argsort(bounds, kind="stable"))
                    continue
                low, high = self.ranges[node]
                held = slice(self.first[low], self.first[high])
                to = place[column[held]]
                counts = np.zeros((high - low, len(own)), np.int64)
                document = np.repeat(np.arange(high - low), self.size[low:high])
                counts[document[to >= 0], to[to >= 0]] = self.counts[held][to >= 0]
                found.enter(score(weights, counts, self.penalty[low:high]), self.ids[low:high], self.named[low:high])


def score(weights: np.ndarray, counts: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """Sum of the weights, each scaled by a count that saturates, the later the higher the penalty."""
    counts = counts.astype(np.int64)
    return (1_000_000_000 * counts // (1000 * counts + 8 * penalty[:, None])) @ weights


class Best:
    """The highest scores above zero of one query, ties in the order of ids."""

    def __init__(self, size: int):
        self.size = size
        self.scores, self.ids, self.named = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)

    def admits(self, bound: int, least_id: int) -> bool:
        """Whether documents with scores up to ``bound`` and ids from ``least_id`` may belong here."""
        if len(self.scores) < self.size:
            return bound > 0
        return bound > self.scores[-1] or (bound == self.scores[-1] and least_id < self.ids[-1])

    def enter(self, scores: np.ndarray, ids: np.ndarray, named: np.ndarray) -> None:
        fit = scores > 0 if len(self.scores) < self.size else scores >= self.scores[-1]
        if fit.any():
            scores, ids = np.append(self.scores, scores[fit]), np.append(self.ids, ids[fit])
            order = np.lexsort((ids, -scores))[: self.size]
            self.scores, self.ids, self.named = scores[order], ids[order], np.append(self.named, named[fit])[order]


def _groups(queries: Queries) -> Iterator[list[int]]:
    """Numbers of queries that together have about ``GROUP_WORDS`` words; those without any are left out."""
    group, size = [], 0
    for i, words in enumerate(queries.words):
        if len(words) == 0:
            continue
        if group and size + len(words) > GROUP_WORDS:
            yield group
            group, size = [], 0
        group.append(i)
        size += len(words)
    if group:
        yield group


def _search(shared: Broadcast, k: int):
    """The best documents of a task for each query, one tree after another."""

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = batch.column("words").offsets.to_numpy()
            at = 0
            while at < batch.num_rows:
                to = max(at + 1, int(np.searchsorted(ends, ends[at] + TREE_COUNTS, side="right")) - 1)
                yield batch.slice(at, to - at)
                at = to

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, ranking = shared.value
        groups = list(_groups(queries))
        found = {i: Best(k) for group in groups for i in group}
        for batch in trees(batches):
            first = batch.column("words").offsets.to_numpy()
            n = batch.column("n").to_numpy()
            tree = Tree(
                (first - first[0]).astype(np.int64),
                ranking.rank[batch.column("words").flatten().to_numpy()],
                batch.column("counts").flatten().to_numpy(),
                10 + 90 * n * ranking.documents // ranking.length,
                batch.column("doc_id").fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False),
                batch.column("doc_id").is_valid().to_numpy(zero_copy_only=False),
            )
            for group in groups:
                asked = [(ranking.rank[queries.words[i]], ranking.weight[queries.words[i]]) for i in group]
                tree.search(asked, [found[i] for i in group])
        rows = [(i, best) for i, best in found.items() if len(best.scores)]
        if rows:
            ids = np.concatenate([best.ids for _, best in rows])
            missing = ~np.concatenate([best.named for _, best in rows])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat([i for i, _ in rows], [len(best.scores) for _, best in rows]), pa.int32()),
                    pa.array(ids, pa.int64(), mask=missing),
                    pa.array(np.concatenate([best.scores for _, best in rows]), pa.int64()),
                ],
                names=["query", "doc_id", "score"],
            )

    return run


def _rank_block(docs: DataFrame, items: list[Row], kind: str, k: int, root: str) -> DataFrame:
    """:func:`rank_documents` for a block of items; what comes back is stored under ``root``.

    ``kind`` is the type of the item ids.
    """
    spark = docs.sparkSession
    queries = Queries.read(pa.array([item["text"] for item in items], pa.string()))
    shared = spark.sparkContext.broadcast(queries)
    docs.mapInArrow(_word_counts(shared), "doc_id long, n long, words array<int>, counts array<int>").write.parquet(f"{root}/counts")
    shared.destroy()
    counted = spark.read.parquet(f"{root}/counts")
    total = counted.agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("length")).first()
    held = np.zeros(len(queries.hashes), np.int64)
    for row in counted.select(F.explode("words").alias("word")).groupBy("word").count().toLocalIterator():
        held[row["word"]] = row["count"]
    rank = np.empty(len(held), np.int64)
    rank[np.argsort(-held, kind="stable")] = np.arange(len(held))
    weight = [math.floor(1000 * math.log((2 * total["documents"] + 2) / (2 * int(n) + 1))) for n in held]
    ranking = Ranking(np.array(weight, np.int64), rank, total["documents"], total["length"])
    shared = spark.sparkContext.broadcast((queries, ranking))
    found = counted.where(F.size("words") > 0).mapInArrow(_search(shared, k), "query int, doc_id long, score long")
    nth = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    names = spark.createDataFrame([(i, item["item_id"]) for i, item in enumerate(items)], f"query int, item_id {kind}")
    best = found.withColumn("rank", nth).where(F.col("rank") <= k).join(F.broadcast(names), "query")
    best.select("item_id", "rank", "doc_id", "score").write.parquet(f"{root}/ranks")
    shared.destroy()
    return spark.read.parquet(f"{root}/ranks")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """The ``k`` highest-scoring documents for each item, as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Words are runs of letters, digits and non-ASCII characters with A-Z folded. A word
    weighs the more, the fewer documents hold it; a document scores with the weights of the
    item's words it holds, more for repeated words and for short documents. Equal scores go
    by ascending ``doc_id``, null last. ``docs`` has ``doc_id`` and ``text``, ``items`` has
    ``item_id`` and ``text``; further columns are ignored.

    Null and wordless texts are never found and count for no statistic; null and wordless
    items find nothing. Documents given twice are ranked twice; items that repeat both id
    and text are searched for once. An empty table on either side gives no rows.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    items = items.select("item_id", F.col("text").cast("string")).where("text IS NOT NULL").distinct()
    kind = items.schema["item_id"].dataType.simpleString()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, root = 1 + size // BLOCK_BYTES, new_run_dir(spark, "ranked_search")
    ranked = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for number in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).collect()
        ranked = ranked.union(_rank_block(docs, rows, kind, k, f"{root}/{number}"))
    return ranked
