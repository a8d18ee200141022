"""Toxicity of texts by a small recurrent network over overlapping windows.

A word enters as the sum of its own embedding and the mean embedding of its character
trigrams, so unseen forms of known insults are recognised. A gated recurrent unit reads each
window in both directions, attention weighs the words, and a text is as toxic as its worst
window. Labels are known for whole texts only, so training first weighs words and trigrams
by how often toxic texts have them, and learns from each text's most suspicious window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsmart.llm import words as W

WINDOW = 32
STRIDE = 16
#: Toxic texts that the network is trained on, about, and half as many as clean ones.
SAMPLE_TEXTS = 1000
BUCKETS = 1 << 14
#: Embeddings of words and trigrams of fewer texts aren't learnt.
LEAST_TEXTS = 5
WIDTH = 8
HIDDEN = 8
SEED = 3


@dataclass
class Inputs:
    """Distinct words of some texts, their trigrams, and windows of words (-1 behind the end)."""

    words: np.ndarray
    trigrams: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    text: np.ndarray


def read_inputs(texts: pa.Array) -> Inputs:
    """Words and windows of each text; every word of a text lies in at least one window."""
    found = W.split_words(texts, W.ALPHANUMERIC, lower=True)
    hashes, at, which = np.unique(W.hash_words(found, W.ALPHANUMERIC), return_index=True, return_inverse=True)
    start, size = found.start[at], found.end[at] - found.start[at]
    # trigrams of a word with a zero byte on either side
    first = np.append(0, np.cumsum(size))
    inside = np.arange(first[-1]) - np.repeat(first[:-1], size)
    place, last = np.repeat(start, size) + inside, np.repeat(size, size) - 1
    data = np.append(found.data, 0).astype(np.uint64)
    code = np.where(inside > 0, data[place - 1], 0) << np.uint64(16) | data[place] << np.uint64(8) | np.where(inside < last, data[place + 1], 0)
    trigrams = (W.mix(code) % np.uint64(BUCKETS)).astype(np.int64)
    counts = found.counts
    windows = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(len(counts)), windows)
    step = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
    begin = found.first[text] + STRIDE * step
    index = begin[:, None] + np.arange(WINDOW)
    held = index < found.first[text + 1][:, None]
    index = np.where(held, which[np.minimum(index, max(0, len(which) - 1))] if len(which) else 0, -1)
    return Inputs((hashes % np.uint64(BUCKETS)).astype(np.int64), trigrams, first, index, text)


def _means(table: np.ndarray, inputs: Inputs) -> np.ndarray:
    """Mean row of ``table`` over each word's trigrams."""
    if len(inputs.words) == 0:
        return np.zeros((0, table.shape[1]), table.dtype)
    return np.add.reduceat(table[inputs.trigrams], inputs.first[:-1]) / np.diff(inputs.first)[:, None].astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _read(x: np.ndarray, held: np.ndarray, u: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
    """States of a gated recurrent unit after each step of ``x`` (steps, windows, 3 x hidden)."""
    h, states, memory = np.zeros((x.shape[1], HIDDEN), np.float32), np.empty((*x.shape[:2], HIDDEN), np.float32), []
    for t in range(len(x)):
        past = h @ u
        gates = _sigmoid(x[t, :, : 2 * HIDDEN] + past[:, : 2 * HIDDEN])
        update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(x[t, :, 2 * HIDDEN :] + reset * past[:, 2 * HIDDEN :])
        if keep:
            memory.append((h, past, update, reset, new))
        h = np.where(held[t][:, None], new + update * (h - new), h)
        states[t] = h
    return states, memory


def _read_back(slopes: np.ndarray, held: np.ndarray, u: np.ndarray, memory: list) -> tuple[np.ndarray, np.ndarray]:
    """Slopes by the inputs and by ``u`` from those by the states."""
    dx, du, dh = np.zeros((*slopes.shape[:2], 3 * HIDDEN), np.float32), np.zeros_like(u), np.zeros_like(slopes[0])
    for t in reversed(range(len(slopes))):
        h, past, update, reset, new = memory[t]
        total = dh + slopes[t]
        mine = total * held[t][:, None]
        d_new = mine * (1 - update) * (1 - new**2)
        d_update = mine * (h - new) * update * (1 - update)
        d_reset = d_new * past[:, 2 * HIDDEN :] * reset * (1 - reset)
        dx[t] = np.concatenate([d_update, d_reset, d_new], axis=1)
        d_past = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
        du += h.T @ d_past
        dh = total - mine + mine * update + d_past @ u.T
    return dx, du


class Network:
    """Weights: ``word`` and ``char`` embeddings, per direction ``w``, ``b`` and ``u``, and the output."""

    def __init__(self) -> None:
        draw = np.random.default_rng(SEED)
        normal = lambda *shape, scale=0.3: (scale * draw.standard_normal(shape)).astype(np.float32)
        self.p = {"word": normal(BUCKETS, WIDTH, scale=0.01), "char": normal(BUCKETS, WIDTH, scale=0.01)}
        for d in "fb":
            self.p |= {f"w{d}": normal(WIDTH, 3 * HIDDEN), f"b{d}": np.zeros(3 * HIDDEN, np.float32), f"u{d}": normal(HIDDEN, 3 * HIDDEN)}
        self.p |= {"look": normal(2 * HIDDEN), "out": normal(2 * HIDDEN), "bias": np.zeros(1, np.float32)}

    def logits(self, vectors: np.ndarray, windows: np.ndarray, toxic: np.ndarray | None = None):
        """Log odds of each window; with labels also the slopes of the loss by weights and word vectors."""
        p, held, learn = self.p, windows.T >= 0, toxic is not None
        sides = []
        for d, turn in (("f", 1), ("b", -1)):
            x = (vectors @ p[f"w{d}"] + p[f"b{d}"])[windows.T[::turn]]
            states, memory = _read(x, held[::turn], p[f"u{d}"], learn)
            sides.append((states[::turn], memory))
        h = np.concatenate([sides[0][0], sides[1][0]], axis=2)
        look = np.where(held, h @ p["look"], -1e9)
        weight = np.exp(look - look.max(axis=0))
        weight /= weight.sum(axis=0)
        seen = np.einsum("tb,tbh->bh", weight, h)
        logits = seen @ p["out"] + p["bias"]
        if not learn:
            return logits
        error = ((_sigmoid(logits) - toxic) / len(toxic)).astype(np.float32)
        d_seen = error[:, None] * p["out"]
        d_weight = np.einsum("bh,tbh->tb", d_seen, h)
        d_look = weight * (d_weight - (weight * d_weight).sum(axis=0))
        dh = weight[:, :, None] * d_seen + d_look[:, :, None] * p["look"]
        slopes = {"out": seen.T @ error, "bias": error.sum(keepdims=True), "look": np.einsum("tb,tbh->h", d_look, h)}
        d_vectors = np.zeros_like(vectors)
        for d, turn, part, (_, memory) in (("f", 1, slice(0, HIDDEN), sides[0]), ("b", -1, slice(HIDDEN, None), sides[1])):
            dx, slopes[f"u{d}"] = _read_back(dh[::turn, :, part], held[::turn], p[f"u{d}"], memory)
            index, flat = windows.T[::turn].ravel(), dx.reshape(-1, 3 * HIDDEN)
            words = index >= 0
            slopes[f"w{d}"] = vectors[index[words]].T @ flat[words]
            slopes[f"b{d}"] = flat[words].sum(axis=0)
            np.add.at(d_vectors, index[words], flat[words] @ p[f"w{d}"].T)
        return slopes, d_vectors

    def vectors(self, inputs: Inputs) -> np.ndarray:
        """The word vectors that enter the recurrent units."""
        return self.p["word"][inputs.words] + _means(self.p["char"], inputs)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of each text's worst window; 0 for a text without words."""
        inputs = read_inputs(texts)
        worst = np.zeros(len(texts))
        if len(inputs.windows):
            np.maximum.at(worst, inputs.text, _sigmoid(self.logits(self.vectors(inputs), inputs.windows).astype(np.float64)))
        return worst


def _odds(features: np.ndarray, texts: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per bucket the log odds of toxic among the texts that have it, and whether they are many; zero if not.

    A word of one text only would tell that text's label, and teach the network to trust it.
    """
    pairs = np.unique(texts * BUCKETS + features)
    text, feature = pairs // BUCKETS, pairs % BUCKETS
    bad = np.bincount(feature[toxic[text] > 0], minlength=BUCKETS) / max(1, toxic.sum())
    good = np.bincount(feature[toxic[text] == 0], minlength=BUCKETS) / max(1, (1 - toxic).sum())
    prior = 4 / max(1, len(toxic))
    often = np.bincount(feature, minlength=BUCKETS) >= LEAST_TEXTS
    return np.where(often, np.log((bad + prior) / (good + prior)), 0).astype(np.float32), often


def _learn(network: Network, learnt: dict, parts: list, labels: list, chosen: list, moments: dict, draw, batch: int, rate: float, step: int) -> None:
    """One pass over the ``chosen`` windows of each part, with Adam's steps."""
    for k in draw.permutation(len(parts)):
        x, order = parts[k], draw.permutation(chosen[k])
        if len(order) == 0:
            continue
        for some in np.array_split(order, max(1, len(order) // batch)):
            words, windows = np.unique(x.windows[some], return_inverse=True)
            windows = windows.reshape(len(some), WINDOW) - (words[0] < 0)
            words = words[words >= 0]
            size = np.diff(x.first)[words]
            first = np.append(0, np.cumsum(size))
            used = Inputs(x.words[words], x.trigrams[np.repeat(x.first[words] - first[:-1], size) + np.arange(first[-1])], first, windows, some)
            slopes, d_vectors = network.logits(network.vectors(used), windows, labels[k][x.text[some]])
            slopes["word"], slopes["char"] = np.zeros_like(network.p["word"]), np.zeros_like(network.p["char"])
            np.add.at(slopes["word"], used.words, d_vectors)
            np.add.at(slopes["char"], used.trigrams, np.repeat(d_vectors / size[:, None], size, axis=0))
            for name, often in learnt.items():
                slopes[name][~often] = 0
            step += 1
            for name, slope in slopes.items():
                mean, square = moments[name]
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                network.p[name] -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)


def train(batches: Iterable[pa.RecordBatch], rounds: int = 3, steps: int = 80, batch: int = 256, rate: float = 0.01) -> Network:
    """Fit a network to ``text`` and ``toxic`` (0 or 1) of a few thousand texts.

    Each round picks every text's worst window by what is known so far, and some others of
    clean texts, and takes at least ``steps`` steps on them.
    """
    network, parts, labels = Network(), [], []
    for chunk in W.text_chunks(batches, "text"):
        parts.append(read_inputs(chunk.column("text")))
        labels.append(chunk.column("toxic").to_numpy(zero_copy_only=False).astype(np.float32))
    if not parts or len(np.unique(np.concatenate(labels))) < 2:
        network.p["bias"][:] = -4.0  # nothing to tell apart: no text is toxic
        return network
    pairs = []
    at = 0
    for x, y in zip(parts, labels):
        row, column = np.nonzero(x.windows >= 0)
        word = x.windows[row, column]
        own = np.unique((x.text[row] + at) * len(x.words) + word)
        text, word = own // len(x.words), own % len(x.words)
        size = np.diff(x.first)[word]
        begin = np.repeat(x.first[word] - np.cumsum(size) + size, size)
        pairs.append((text, x.words[word], np.repeat(text, size), x.trigrams[begin + np.arange(size.sum())]))
        at += len(y)
    toxic = np.concatenate(labels)
    text, word, of, trigram = (np.concatenate(x) for x in zip(*pairs))
    learnt = {}
    for name, feature, owner in (("word", word, text), ("char", trigram, of)):
        odds, learnt[name] = _odds(feature, owner, toxic)
        network.p[name][:, 0] += odds
    draw = np.random.default_rng(SEED)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in network.p.items()}
    step = 0
    for number in range(rounds):
        chosen = []
        for x, y in zip(parts, labels):
            vectors = network.vectors(x)
            if number:
                suspicion = network.logits(vectors, x.windows)
            else:
                suspicion = np.append(vectors[:, 0], -np.inf)[x.windows].max(axis=1, initial=-np.inf)
            order = np.lexsort((-suspicion, x.text))
            worst = order[np.unique(x.text[order], return_index=True)[1]]
            clean = np.flatnonzero(y[x.text] == 0)
            other = draw.choice(clean, min(len(clean), len(worst)), replace=False)
            chosen.append(np.union1d(worst, other).astype(np.int64))
        until = step + steps
        while step < until:
            _learn(network, learnt, parts, labels, chosen, moments, draw, batch, rate, step)
            step += sum(max(1, len(c) // batch) for c in chosen if len(c))
    return network


def score_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_TEXTS) -> DataFrame:
    """Score every text of ``docs``: ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic``; further
    columns are ignored. The network is trained on the texts of about ``sample`` toxic and
    twice as many clean documents, drawn by a hash of their id; of several labels the toxic
    one counts, and null texts and labels teach nothing. Every text is scored as a whole.
    Null and wordless texts score 0, rows without id and repeated rows are scored like any
    other, and without labels of both kinds all texts are clean.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
    known = known.agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    counts = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    limit = F.when(F.col("toxic") == 1, F.lit(sample / counts.get(1, 1))).otherwise(F.lit(2 * sample / counts.get(0, 1)))
    # about three times sample rows, so they can go to the texts
    drawn = F.broadcast(known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < limit * float(1 << 30)))
    chosen = texts.where("text IS NOT NULL").join(drawn, "doc_id").orderBy("doc_id")
    rows = chosen.select("text", "toxic").toArrow().to_batches()
    network = docs.sparkSession.sparkContext.broadcast(train(rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.text_chunks(batches, "text", W.CHUNK_BYTES // 2):
            scores = network.value.score(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))], names=["doc_id", "score", "predicted"]
            )

    return texts.mapInArrow(run, "doc_id long, score double, predicted int")
