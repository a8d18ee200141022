"""How document filters interact: what each one removes in every order they can be applied in.

Every document either passes or fails each filter, whatever the order. So it is enough to
count, for each part of a corpus, the documents with each combination of results: a small
table with one axis per filter. Any step of any order is a sum over that table in which
each axis contributes its passing cells, its failing ones or both.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsmart.llm import words as W
from obsmart.session import new_run_dir

FILTERS = "ABCDE"
LEAST_WORDS = 50
LEAST_DISTINCT_PERCENT = 65
MOST_CAPITALS_PERCENT = 5

_BYTES = np.arange(256)
_CAPITALS = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
_MARKS = np.isin(_BYTES, list(b"#$%&*|"))
#: Bytes that begin a character in UTF-8.
_CHARACTERS = (_BYTES & 0xC0) != 0x80

PASS, FAIL, ALL = np.array([1, 0]), np.array([0, 1]), np.array([1, 1])
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def failed_filters(texts: pa.Array) -> np.ndarray:
    """Which of the first four filters each text fails, as bits: 8 for A, 4 for B, 2 for C, 1 for D."""
    words = W.split_words(texts)
    at = W.text_bytes(texts)[1]

    def count(kind: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(kind[words.data], dtype=np.int64))[at])

    text, n = W.place_in_text(words)[0], words.counts
    order = np.lexsort((hashes := W.hash_words(words), text))
    new = np.ones(len(order), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (text[order][1:] != text[order][:-1])
    distinct = np.bincount(text[order][new], minlength=len(n))
    fails = (
        n < LEAST_WORDS,
        100 * distinct < LEAST_DISTINCT_PERCENT * n,
        100 * count(_CAPITALS) > MOST_CAPITALS_PERCENT * count(_CHARACTERS),
        count(_MARKS) > 0,
    )
    return sum(f.astype(np.int32) << (3 - i) for i, f in enumerate(fails))


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in W.text_chunks(batches, "text"):
        fails = pa.array(failed_filters(batch.column("text")), pa.int32())
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "part", "digest")), fails], names=["doc_id", "part", "digest", "fails"])


def filter_results(docs: DataFrame, root: str) -> DataFrame:
    """Per document ``doc_id``, ``part`` and ``fails``: a bit for each filter, 16 for A to 1 for E.

    The documents' results are stored under ``root`` before repeated texts are looked up:
    a join with stored tables is split where very many documents share one text.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    part = F.coalesce(F.col("source").cast("string"), F.lit(""))
    facts = docs.select(F.col("doc_id").cast("long"), part.alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text"))
    facts.mapInArrow(_judge, "doc_id long, part string, digest binary, fails int").write.parquet(f"{root}/results")
    judged = spark.read.parquet(f"{root}/results")
    repeated = judged.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    repeated.where("first < last").select("digest", "first").write.parquet(f"{root}/repeated")
    judged = judged.join(spark.read.parquet(f"{root}/repeated"), "digest", "left")
    again = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False)).cast("int")
    return judged.select("doc_id", "part", (2 * F.col("fails") + again).alias("fails"))


def contract(tables: np.ndarray) -> np.ndarray:
    """Counts of every order and step of the filters.

    ``tables`` holds, for each part and each kind of document (all, good, toxic), how many
    have each combination of results: two cells, passed and failed, along each further axis.
    The result has the axes part, order, step and :data:`COUNTS`.
    """
    n = tables.ndim - 2
    axes = [2 + i for i in range(n)]

    def total(choice: Sequence[np.ndarray]) -> np.ndarray:
        return np.einsum(tables, [0, 1, *axes], *(x for i in range(n) for x in (choice[i], [axes[i]])), [0, 1])

    def pick(**of) -> list[np.ndarray]:
        return [of["own"] if i == of["at"] else of["before"] if i in of["earlier"] else of["rest"] for i in range(n)]

    orders = list(permutations(range(n)))
    out = np.zeros((len(tables), len(orders), n, len(COUNTS)), np.int64)
    for row, order in enumerate(orders):
        for step, at in enumerate(order):
            earlier = set(order[:step])
            kept = total(pick(own=PASS, before=PASS, rest=ALL, at=at, earlier=earlier))
            removed = total(pick(own=FAIL, before=PASS, rest=ALL, at=at, earlier=earlier))
            failing = total(pick(own=FAIL, before=ALL, rest=ALL, at=at, earlier=earlier))
            alone = total(pick(own=FAIL, before=PASS, rest=PASS, at=at, earlier=earlier))
            out[:, row, step, :6] = np.stack(
                [kept[:, 0], removed[:, 0], (failing - removed)[:, 0], alone[:, 0], removed[:, 1], removed[:, 2]], axis=1
            )
    of = np.array(orders)
    for at in range(n):
        own = of == at
        out[:, own, 6] = out[:, own, 1].sum(axis=1, keepdims=True)
    return out


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    orders = ["".join(order) for order in permutations(FILTERS)]
    shape, steps = (3, *(2 for _ in FILTERS)), len(FILTERS)
    for batch in batches:
        for part, cells in zip(batch.column("part").to_pylist(), batch.column("cells")):
            table = np.zeros((3, 2 ** len(FILTERS)), np.int64)
            fails = cells.values.field("fails").to_numpy()
            table[:, fails] = [cells.values.field(kind).to_numpy() for kind in ("n", "good", "toxic")]
            counts = contract(table.reshape(1, *shape)).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([part] * len(counts), pa.string()),
                    pa.array(np.repeat(orders, steps), pa.string()),
                    pa.array(np.tile(np.arange(1, steps + 1), len(orders)), pa.int32()),
                    *(pa.array(column, pa.int64()) for column in counts.T),
                ],
                names=["part", "filter_order", "step", *COUNTS],
            )


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes from each part of the corpus, at every step of every order.

    The filters fail a text with A: under 50 words; B: under 65 distinct words in 100;
    C: over 5 capitals A-Z in 100 characters; D: any of ``#$%&*|``; E: the same text as a
    document with a smaller id. ``docs`` has ``doc_id``, ``text`` and ``source``, ``labels``
    has ``doc_id``, ``quality`` and ``toxic``; further columns are ignored.

    Returns per ``part`` (a source), ``filter_order`` and ``step`` the documents ``kept``
    after it and ``removed`` by it; ``redundant`` ones that its filter fails but an earlier
    one removed; ``unique_fails`` that no other filter fails; the ``good_lost`` and
    ``toxic_lost`` among the removed; and ``shapley``, what the filter removes in all
    orders together.

    A null text is empty, a null source the part with the empty name. A document without
    id repeats nothing and has no labels. Rows with one id and text are counted each, and
    don't repeat one another. Of several labels for an id, any that says good or toxic counts.
    An empty table gives no rows.
    """
    judged = filter_results(docs, new_run_dir(docs.sparkSession, "filter_audit"))
    said = labels.where("quality = 1 OR toxic = 1").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"),
    )
    cells = judged.join(said, "doc_id", "left").groupBy("part", "fails").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    tables = cells.groupBy("part").agg(F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("cells"))
    counts = ", ".join(f"{name} long" for name in COUNTS)
    return tables.mapInArrow(_report, f"part string, filter_order string, step int, {counts}")
