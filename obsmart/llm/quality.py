"""A text quality classifier that needs no labelled rows.

Several rough heuristics vote on every document, each allowed to abstain.
Expectation-maximisation over all votes estimates how reliable each heuristic is and
with that how likely a document with given votes is good. These posteriors label a
sample, on which a linear scorer over hashed word endings is trained; it also judges
documents on which the heuristics are silent or at odds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsmart.llm import words as W
from obsmart.session import checkpoint_root

#: Documents that the linear scorer is trained on, about.
SAMPLE_DOCUMENTS = 4000
#: Number of hashed features.
FEATURES = 1 << 14
#: A shorter text is scored as if neutral words filled it up, so one odd word decides nothing.
LEAST_WORDS = 20

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
_LOWER = (_BYTES >= 0x61) & (_BYTES <= 0x7A)
_NOT_NEWLINE = _BYTES != 0x0A
_SYMBOLS = np.isin(_BYTES, list(b"#$%&*<>{}[]|\\^~@=+_"))

#: Measured share, at most this for a good vote, at least this for a bad one.
HEURISTICS = (
    ("symbol_bytes", 0.01, 0.04),
    ("capital_letters", 0.15, 0.40),
    ("words_without_letters", 0.03, 0.15),
    ("words_ending_in_doubled_marks", 0.02, 0.15),
    ("repeated_lines", 0.35, 0.75),
    ("words_like_the_one_before", 0.05, 0.30),
)


#: Bad votes are meant to be sure ones: a heuristic casts them on at most this share of good texts.
FALSE_ALARMS = 0.001


def _per_text(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Number of set ``flags`` between consecutive offsets."""
    total = np.append(0, np.cumsum(flags, dtype=np.int64))
    return np.diff(total[at])


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def _echoes(words: W.Words) -> np.ndarray:
    """Words that are the same as the one before them in their text."""
    hashes = W.hash_words(words)
    return np.append(False, hashes[1:] == hashes[:-1])[: len(hashes)] & (W.place_in_text(words)[1] > 0)


def heuristic_votes(texts: pa.Array) -> np.ndarray:
    """Votes of every heuristic on every text: 0 abstains, 1 is bad, 2 is good."""
    words = W.split_words(texts)
    data, at = words.data, W.text_bytes(texts)[1]
    letters = np.append(0, np.cumsum(W.ALPHANUMERIC[data], dtype=np.int64))
    bare = letters[words.end] == letters[words.start]
    last, second = data[words.end - 1], data[np.maximum(words.end - 2, 0)]
    doubled = (last == second) & ~W.ALPHANUMERIC[last] & (words.end - words.start > 2)
    lines = W.split_words(texts, _NOT_NEWLINE)
    text, _ = W.place_in_text(lines)
    key = W.mix(W.hash_words(lines, _NOT_NEWLINE) + text.astype(np.uint64))
    seen = np.ones(len(key), bool)
    seen[np.unique(key, return_index=True)[1]] = False
    shares = (
        _share(_per_text(_SYMBOLS[data], at), np.diff(at)),
        _share(_per_text(_UPPER[data], at), _per_text(_UPPER[data] | _LOWER[data], at)),
        _share(_per_text(bare, words.first), words.counts),
        _share(_per_text(doubled, words.first), words.counts),
        _share(_per_text(seen, lines.first), lines.counts),
        _share(_per_text(_echoes(words), words.first), words.counts),
    )
    votes = [np.where(x >= bad, 1, np.where(x <= good, 2, 0)) for x, (_, good, bad) in zip(shares, HEURISTICS)]
    return np.where(words.counts[:, None] > 0, np.stack(votes, axis=1), 0)


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Share of each class, and how often each heuristic casts each vote on it.

    ``votes`` has the distinct vote patterns and ``counts`` how many documents cast them.
    Heuristics are taken as independent given the class; a fixed small count keeps rates
    off zero. As each heuristic knows only one kind of bad text, any bad vote counts at the
    start; this also decides which class is the good one.
    """
    good = np.where((votes == 1).any(axis=1), 0.1, np.where((votes == 2).any(axis=1), 0.9, 0.5))
    for _ in range(rounds):
        by_class = np.stack([1 - good, good]) * counts
        prior = (by_class.sum(axis=1) + 1) / (counts.sum() + 2)
        cast = np.stack([(by_class @ (votes == v)) for v in range(3)], axis=2)
        rates = (cast + 0.5) / (cast.sum(axis=2, keepdims=True) + 1.5)
        rates[1, :, 1] = np.minimum(rates[1, :, 1], FALSE_ALARMS)
        good = posterior(votes, prior, rates)
    return prior, rates


def posterior(votes: np.ndarray, prior: np.ndarray, rates: np.ndarray) -> np.ndarray:
    """Probability that documents with these votes are good."""
    log = np.log(prior)[:, None] + sum(np.log(rates[:, j, votes[:, j]]) for j in range(votes.shape[1]))
    return 1 / (1 + np.exp(np.clip(log[0] - log[1], -60, 60)))


def _features(words: W.Words) -> np.ndarray:
    """Hashed last three bytes of each word; a word like the one before counts as an echo."""
    code = np.zeros(len(words.start), np.uint64)
    for back in (1, 2, 3):
        at = words.end - back
        code = code << np.uint64(8) | np.where(at >= words.start, words.data[np.maximum(at, 0)], 0).astype(np.uint64)
    code[_echoes(words)] = 1 << 32
    return (W.mix(code) % np.uint64(FEATURES)).astype(np.int64)


def train_scorer(
    texts: Iterable[pa.RecordBatch], prior: np.ndarray, rates: np.ndarray, rounds: int = 300, rate: float = 1.0
) -> np.ndarray:
    """Weights of a logistic model on the shares of hashed features; the last one is the bias.

    The label of a text is the probability that one with its votes is good. Wordless texts
    take no part.
    """
    rows, columns, shares, labels = [], [], [], [np.zeros(0)]
    for batch in W.text_chunks(texts, "text"):
        words = W.split_words(batch.column("text"))
        text, _ = W.place_in_text(words)
        pairs, times = np.unique(text * FEATURES + _features(words), return_counts=True)
        row = pairs // FEATURES
        rows.append(row + sum(map(len, labels)))
        columns.append(pairs % FEATURES)
        shares.append(times / np.maximum(words.counts[row], LEAST_WORDS))
        judged = posterior(heuristic_votes(batch.column("text")), prior, rates)
        labels.append(np.where(words.counts > 0, judged, np.nan))
    good = np.concatenate(labels)
    some = ~np.isnan(good)
    row = (np.cumsum(some) - 1)[np.concatenate([*rows, np.zeros(0, int)])]
    good, column, share = good[some], np.concatenate([*columns, np.zeros(0, int)]), np.concatenate([*shares, np.zeros(0)])
    weights, seen = np.zeros(FEATURES + 1), np.full(FEATURES + 1, 1e-8)
    for _ in range(rounds if len(good) else 0):
        sums = np.bincount(row, share * weights[column], minlength=len(good)) + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(sums, -60, 60))) - good) / len(good)
        slope = np.append(np.bincount(column, error[row] * share, minlength=FEATURES), error.sum()) + 1e-7 * weights
        seen += slope**2
        weights -= rate * slope / np.sqrt(seen)
    return weights


def score_quality(docs: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Score each document: ``doc_id``, ``score`` (0 to 1, higher is better) and ``keep``.

    ``docs`` has ``doc_id`` and ``text``; further columns are ignored. Votes are counted over
    all documents; only the linear scorer is fitted on about ``sample`` of them, chosen by a
    hash of id and text. ``keep`` means a score of at least 0.5. A null, empty or wordless
    text has nothing to learn from: its score is 0. Rows without id and repeated rows are
    scored like any other. An empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        power = 3 ** np.arange(len(HEURISTICS))
        for batch in W.text_chunks(batches, "text"):
            votes = heuristic_votes(batch.column("text")) @ power
            found, n = np.unique(votes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], names=["votes", "n"])

    # at most 3 to the number of heuristics rows
    counted = docs.mapInArrow(vote, "votes long, n long").groupBy("votes").agg(F.sum("n").alias("n")).toPandas()
    patterns = counted["votes"].to_numpy()[:, None] // 3 ** np.arange(len(HEURISTICS)) % 3
    prior, rates = estimate_accuracies(patterns, counted["n"].to_numpy(np.float64))
    part = min(1.0, sample / max(1, int(counted["n"].sum())))
    drawn = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) < F.lit(int(part * (1 << 30)))
    texts = docs.where(drawn).select("text").toArrow().to_batches()
    weights = train_scorer(texts, prior, rates)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.text_chunks(batches, "text"):
            words = W.split_words(batch.column("text"))
            total = np.append(0, np.cumsum(weights[_features(words)]))
            sums = np.diff(total[words.first]) / np.maximum(words.counts, LEAST_WORDS) + weights[-1]
            result = np.where(words.counts > 0, 1 / (1 + np.exp(-np.clip(sums, -60, 60))), 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(result), pa.array(result >= 0.5)], names=["doc_id", "score", "keep"]
            )

    return docs.mapInArrow(score, "doc_id long, score double, keep boolean")
