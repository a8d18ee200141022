"""A class-based bigram language model, trained and applied to whole corpora.

Each word belongs to a class; a text's probability is that of its sequence of classes times
that of each word in its class. Classes are found by exchange: words move to the class in
which neighbouring classes predict each other best, round after round until few still move.

One word at a time can only move where the bigram counts of all are in one place, so the
start is made with a fixed number of symbols: the most frequent words, and groups of words
that end alike. Then rounds over all training texts follow, in which every frequent word
moves on its own, all at once, by the present classes of its neighbours. At last each rarer
word picks the class that fits best wherever it occurs.
Counts and classes cover all training texts and all words; those of a fixed number of
frequent words are sent to every task, the others are joined.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsmart.llm import words as W
from obsmart.session import checkpoint_root

#: Words that are symbols of their own.
OWN_SYMBOLS = 767
#: Symbols that all other words share at the start, by a hash of their last bytes.
ENDINGS = 256
ENDING_BYTES = 3
CLASSES = 64
#: Words whose counts and classes every task holds, and which move in every round.
SENT_WORDS = 1 << 16
#: Rounds end once words with at most this share of all tokens moved, or after this many.
SETTLED_SHARE = 0.1
ROUNDS = 10
#: Words whose neighbours travel in one row.
ROW_WORDS = 512


def _endings(words: W.Words, which: np.ndarray) -> np.ndarray:
    start, end = words.start[which], words.end[which]
    code = np.zeros(len(which), np.uint64)
    for back in range(1, ENDING_BYTES + 1):
        at = end - back
        code = code << np.uint64(8) | np.where(at >= start, words.data[np.maximum(at, 0)], 0).astype(np.uint64)
    return (W.mix(code) % np.uint64(ENDINGS)).astype(np.int64)


def _find(sorted_values: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value is in ``sorted_values``, and whether it is there."""
    if len(sorted_values) == 0:
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return at, sorted_values[at] == values


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in W.text_chunks(batches, "text"):
        words = W.split_words(batch.column("text"), lower=True)
        found, first, times = np.unique(W.hash_words(words), return_index=True, return_counts=True)
        columns = [pa.array(found.view(np.int64)), pa.array(times), pa.array(_endings(words, first).astype(np.int32))]
        yield pa.RecordBatch.from_arrays(columns, names=["word", "n", "ending"])


#: The end of a text is a token with a symbol of its own.
END = OWN_SYMBOLS
SYMBOLS = OWN_SYMBOLS + 1 + ENDINGS


@dataclass
class Vocabulary:
    """Hashes of the frequent words in order, and their counts.

    Tokens are numbered: first these words, then the end of a text, then all other words by
    their endings.
    """

    words: np.ndarray
    counts: np.ndarray

    @property
    def end(self) -> int:
        """Number of the end of a text."""
        return len(self.words)

    @property
    def size(self) -> int:
        """How many numbers there are."""
        return self.end + 1 + ENDINGS

    def look_up(self, words: W.Words) -> tuple[np.ndarray, np.ndarray]:
        """Hash and number of each word."""
        hashes = W.hash_words(words).view(np.int64)
        numbers, held = _find(self.words, hashes)
        far = np.flatnonzero(~held)
        numbers[far] = self.end + 1 + _endings(words, far)
        return hashes, numbers


def _with_ends(values: np.ndarray, words: W.Words, end: int) -> np.ndarray:
    """``values`` of the words with ``end`` behind each text, and one in front of all."""
    out = np.full(len(values) + len(words.first), end, np.int64)
    out[np.arange(len(values)) + 1 + W.place_in_text(words)[0]] = values
    return out


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1e-300))


def cluster(bigrams: np.ndarray, classes: int = CLASSES) -> np.ndarray:
    """Class of each symbol by exchange clustering.

    ``bigrams[a, b]`` is how often ``b`` follows ``a``. Starts with symbols dealt out by
    frequency; each symbol then moves to the class with the highest likelihood of all
    bigrams, until a sweep moves none.
    """
    total = bigrams.sum(axis=1)
    of = np.empty(len(bigrams), np.int64)
    by_count = np.argsort(-total, kind="stable")
    of[by_count] = np.arange(len(bigrams)) % classes
    member = np.eye(classes)[of]
    after, before = bigrams @ member, bigrams.T @ member
    pairs = member.T @ after
    size_a, size_b = pairs.sum(axis=1), pairs.sum(axis=0)
    moved = 1
    while moved:
        moved = 0
        for w in by_count.tolist():
            own, old = bigrams[w, w], of[w]
            follow, lead = after[w].copy(), before[w].copy()
            n_a, n_b = follow.sum(), lead.sum()
            if n_a + n_b == 0:
                continue
            follow[old] -= own
            lead[old] -= own
            pairs[old] -= follow
            pairs[:, old] -= lead
            pairs[old, old] -= own
            size_a[old] -= n_a
            size_b[old] -= n_b
            gain = (_xlogx(pairs + follow) - _xlogx(pairs)).sum(axis=1) + (_xlogx(pairs.T + lead) - _xlogx(pairs.T)).sum(axis=1)
            middle = np.diag(pairs)
            gain += _xlogx(middle + follow + lead + own) + _xlogx(middle) - _xlogx(middle + follow) - _xlogx(middle + lead)
            gain -= _xlogx(size_a + n_a) - _xlogx(size_a) + _xlogx(size_b + n_b) - _xlogx(size_b)
            new = int(np.argmax(gain))
            if gain[new] <= gain[old] + 1e-9 * abs(gain[old]):
                new = old
            pairs[new] += follow
            pairs[:, new] += lead
            pairs[new, new] += own
            size_a[new] += n_a
            size_b[new] += n_b
            if new != old:
                of[w] = new
                moved += 1
                after[:, old] -= bigrams[:, w]
                after[:, new] += bigrams[:, w]
                before[:, old] -= bigrams[w]
                before[:, new] += bigrams[w]
    return of


@dataclass
class ClassModel:
    """``steps[a, b]``: log10 probability of class ``b`` after class ``a``, over the smoothed size of ``b``.

    ``of`` has the class of each of the vocabulary's numbers; new words take that of their ending.
    """

    of: np.ndarray
    steps: np.ndarray
    vocabulary: Vocabulary
    tokens: int
    words: int
    texts: int


def _least_count(counts: DataFrame) -> int:
    """The count from which on at most ``SENT_WORDS`` words are as frequent.

    A sorted limit would send that many words from every task to Spark's driver; this takes
    one row for each range of counts.
    """
    ranges = counts.groupBy(F.floor(8 * F.log2("n")).alias("range")).agg(F.count(F.lit(1)).alias("words"), F.min("n").alias("least"))
    words, least = 0, (1 << 62)
    for row in ranges.orderBy(F.desc("range")).collect():
        words += row["words"]
        if words > SENT_WORDS:
            break
        least = row["least"]
    return least


def _count_neighbours(texts: DataFrame, vocabulary: Vocabulary, of: np.ndarray) -> np.ndarray:
    """How often each class (column) stands before each number, and in the second half, behind it.

    The result has a fixed size, whatever the corpus: it fits a task and Spark's driver.
    """
    width = 2 * CLASSES
    rows = -(-vocabulary.size // ROW_WORDS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, one = np.zeros(rows * ROW_WORDS * width, np.int32), np.int32(1)  # of one type, else adding is slow
        for batch in W.text_chunks(batches, "text"):
            words = W.split_words(batch.column("text"), lower=True)
            line = _with_ends(vocabulary.look_up(words)[1], words, vocabulary.end)
            classes = of[line]
            np.add.at(seen, line[1:] * width + classes[:-1], one)
            np.add.at(seen, line[:-1] * width + CLASSES + classes[1:], one)
        seen = seen.reshape(rows, -1)
        for row in np.flatnonzero(seen.any(axis=1)).tolist():
            yield pa.RecordBatch.from_arrays([pa.array([row], pa.int32()), pa.array([seen[row].tobytes()])], names=["row", "seen"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, seen in zip(batch.column("row").to_pylist(), batch.column("seen")):
                sums[row] = sums.get(row, 0) + np.frombuffer(seen.as_buffer(), np.int32).astype(np.int64)
        for row, seen in sums.items():
            # mostly zeros, and Spark's driver holds all rows at once
            packed = zlib.compress(seen.tobytes(), 1)
            yield pa.RecordBatch.from_arrays([pa.array([row], pa.int32()), pa.array([packed])], names=["row", "seen"])

    schema = "row int, seen binary"
    total = np.zeros((rows, ROW_WORDS * width))
    for row in texts.mapInArrow(count, schema).repartition("row").mapInArrow(add, schema).collect():
        total[row["row"]] = np.frombuffer(zlib.decompress(row["seen"]), np.int64)
    return total.reshape(-1, width)[: vocabulary.size]


def _fits(seen: np.ndarray, of: np.ndarray) -> np.ndarray:
    """How well each class (column) fits behind each class, and below that, in front of each."""
    pairs = np.zeros((CLASSES, CLASSES))
    np.add.at(pairs.T, of, seen[:, :CLASSES])
    pairs += 1
    return np.vstack([np.log(pairs / pairs.sum(axis=0)), np.log(pairs / pairs.sum(axis=1, keepdims=True)).T])


def _settle(texts: DataFrame, vocabulary: Vocabulary, of: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Move all numbers to the classes that fit their neighbours, until few tokens move; also returns the last fits."""
    while True:
        seen = _count_neighbours(texts, vocabulary, of)
        fits, tokens = _fits(seen, of), seen[:, :CLASSES].sum(axis=1)
        best = np.argmax((seen @ fits).round(6), axis=1)
        new = np.where(tokens > 0, best, of)
        moved = tokens[new != of].sum()
        of, rounds = new, rounds - 1
        if rounds <= 0 or moved <= SETTLED_SHARE * tokens.sum():
            return of, fits


def _choose_classes(texts: DataFrame, vocabulary: Vocabulary, of: np.ndarray, fits: np.ndarray) -> DataFrame:
    """``word`` and ``class`` of all words outside the vocabulary, by their neighbours' classes."""

    def find_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.text_chunks(batches, "text"):
            words = W.split_words(batch.column("text"), lower=True)
            hashes, numbers = vocabulary.look_up(words)
            line = of[_with_ends(numbers, words, vocabulary.end)]
            far = np.flatnonzero(numbers > vocabulary.end)
            at = far + 1 + W.place_in_text(words)[0][far]
            around = (line[at - 1] * CLASSES + line[at + 1]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(hashes[far]), pa.array(around)], names=["word", "around"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word, total = np.zeros(0, np.int64), np.zeros((0, CLASSES))
        # rounded, so that the order of summation doesn't decide between equal classes
        best = lambda w, x: pa.RecordBatch.from_arrays([pa.array(w), pa.array(np.argmax(x.round(6), axis=1).astype(np.int32))], names=["word", "class"])
        for batch in batches:
            if batch.num_rows == 0:
                continue
            around = batch.column("around").to_numpy()
            fit = fits[around // CLASSES] + fits[CLASSES + around % CLASSES]
            # the last word may go on in the next batch
            words, fit = np.append(word, batch.column("word").to_numpy()), np.vstack([total, fit])
            first = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
            words, fit = words[first], np.add.reduceat(fit, first)
            yield best(words[:-1], fit[:-1])
            word, total = words[-1:], fit[-1:]
        yield best(word, total)

    around = texts.mapInArrow(find_neighbours, "word long, around int")
    return around.repartition("word").sortWithinPartitions("word").mapInArrow(choose, "word long, class int")


def _class_lines(rows: DataFrame, vocabulary: Vocabulary, of: np.ndarray, texts: int, table: DataFrame) -> DataFrame:
    """Per ``row`` its ``doc_id``, ``known`` tokens, ``logs`` of all counts, and the class of each word.

    ``line`` has a byte for each word; ``far`` has place and class of those no task holds.
    """
    sent = rows.sparkSession.sparkContext.broadcast((vocabulary, of))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, of = sent.value
        counts = np.append(vocabulary.counts, np.zeros(1 + ENDINGS, np.int64))
        for batch in W.text_chunks(batches, "text"):
            words = W.split_words(batch.column("text"), lower=True)
            text, place = W.place_in_text(words)
            hashes, numbers = vocabulary.look_up(words)
            line, n = of[numbers].astype(np.uint8), counts[numbers]
            far = np.flatnonzero(numbers > vocabulary.end)
            per_text = lambda x: np.diff(np.append(0, np.cumsum(x))[words.first])
            ids, raw = batch.column("row").to_numpy(), line.tobytes()
            lines = [raw[a:b] for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist())]
            # a text's own figures travel in a row that has no word: its key is spread by id
            key = W.mix(ids.astype(np.uint64)).view(np.int64)
            known, logs = per_text(n > 0) + (texts > 0), per_text(np.log10(n + 1.0)) + np.log10(texts + 1.0)
            none = lambda kind: pa.nulls(len(far), kind)
            yield pa.RecordBatch.from_pydict({
                "row": pa.array(np.append(ids, ids[text[far]])),
                "doc_id": pa.concat_arrays([batch.column("doc_id"), none(pa.int64())]),
                "word": pa.array(np.append(key, hashes[far])),
                "place": pa.concat_arrays([pa.nulls(len(ids), pa.int32()), pa.array(place[far].astype(np.int32))]),
                "start": pa.array(np.append(np.zeros(len(ids)), line[far]).astype(np.int32)),
                "known": pa.concat_arrays([pa.array(known.astype(np.int64)), none(pa.int64())]),
                "logs": pa.concat_arrays([pa.array(logs.astype(np.float64)), none(pa.float64())]),
                "line": pa.concat_arrays([pa.array(lines, pa.binary()), none(pa.binary())]),
            })

    schema = "row long, doc_id long, word long, place int, start int, known long, logs double, line binary"
    met = rows.mapInArrow(measure, schema).join(table, "word", "left")
    far = F.col("place").isNotNull()
    return met.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.sum(F.when(far, (F.coalesce("n", F.lit(0)) > 0).cast("long")).otherwise(F.col("known"))).alias("known"),
        F.sum(F.when(far, F.log10(F.coalesce("n", F.lit(0)) + 1.0)).otherwise(F.col("logs"))).alias("logs"),
        F.first("line", ignorenulls=True).alias("line"),
        F.collect_list(F.when(far, F.col("place") * CLASSES + F.coalesce("class", "start"))).alias("far"),
    )


def _steps(batch: pa.RecordBatch, end: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts' classes in a row, with ``end`` in front and behind each, and where each text's last is."""
    lines, far = batch.column("line").to_pylist(), batch.column("far")
    sizes = np.array([len(x) for x in lines], np.int64)
    ends = np.cumsum(sizes + 1)
    line = np.frombuffer(bytes([end]) + b"".join(x + bytes([end]) for x in lines), np.uint8).astype(np.int64)
    code = far.flatten().to_numpy().astype(np.int64)
    line[np.repeat(ends - sizes, far.value_lengths().to_numpy()) + code // CLASSES] = code % CLASSES
    return line, ends


def _numbered(docs: DataFrame) -> DataFrame:
    # ids may be missing or repeated, so rows are told apart by a number of their own
    return docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string"))


def train(docs: DataFrame, rounds: int = ROUNDS) -> tuple[ClassModel, DataFrame]:
    """Fit the model to all ``text`` of ``docs``; also returns ``word``, ``n`` and ``class`` of all its words.

    Every row counts, repeated ones too; a null text is an empty one. Without rows the model
    knows no word and all classes are equally likely.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col("text").cast("string"))
    counts = texts.mapInArrow(_count_words, "word long, n long, ending int").groupBy("word")
    counts = counts.agg(F.sum("n").alias("n"), F.max("ending").alias("ending")).checkpoint()
    least = _least_count(counts)
    frequent = counts.where(F.col("n") >= least).toPandas()
    frequent = frequent.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    frequent["symbol"] = np.where(frequent.index < OWN_SYMBOLS, frequent.index, END + 1 + frequent["ending"])
    frequent = frequent.sort_values("word")
    vocabulary = Vocabulary(frequent["word"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64))
    symbols = np.append(frequent["symbol"].to_numpy(np.int64), np.arange(END, SYMBOLS))

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(SYMBOLS * SYMBOLS, np.int64)
        texts = 0
        for batch in W.text_chunks(batches, "text"):
            words = W.split_words(batch.column("text"), lower=True)
            line = _with_ends(symbols[vocabulary.look_up(words)[1]], words, END)
            seen += np.bincount(line[:-1] * SYMBOLS + line[1:], minlength=len(seen))
            texts += batch.num_rows
        pairs = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int32)), pa.array(seen[pairs])], names=["pair", "n"])

    # at most the square of the number of symbols, whatever the corpus
    table = texts.mapInArrow(count_bigrams, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    bigrams = np.zeros(SYMBOLS * SYMBOLS)
    bigrams[table["pair"].to_numpy(np.int64)] = table["n"]
    bigrams = bigrams.reshape(SYMBOLS, SYMBOLS)
    of, fits = _settle(texts, vocabulary, cluster(bigrams)[symbols], rounds)
    held = pa.table({"word": vocabulary.words, "class": of[: vocabulary.end].astype(np.int32)})
    chosen = _choose_classes(texts, vocabulary, of, fits).union(docs.sparkSession.createDataFrame(held, "word long, class int"))
    table = counts.drop("ending").join(chosen, "word").checkpoint()

    end, ended = int(of[vocabulary.end]), int(bigrams[:, END].sum())
    sizes = np.zeros((CLASSES, 2))
    for row in table.groupBy("class").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect():
        sizes[row["class"]] = row["n"], row["words"]
    words = int(sizes[:, 1].sum())
    sizes[end] += ended, 1

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            line, _ = _steps(batch, end)
            seen += np.bincount(line[:-1] * CLASSES + line[1:], minlength=len(seen))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(seen), dtype=np.int32)), pa.array(seen)], names=["pair", "n"])

    lines = _class_lines(_numbered(docs), vocabulary, of, ended, table).select("line", "far")
    pairs = np.zeros(CLASSES * CLASSES)
    for row in lines.mapInArrow(count_pairs, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        pairs[row["pair"]] = row["n"]
    pairs = pairs.reshape(CLASSES, CLASSES)
    share = (sizes[:, 0] + 1) / (sizes[:, 0].sum() + CLASSES)
    steps = np.log10((pairs + CLASSES * share) / (pairs.sum(axis=1, keepdims=True) + CLASSES)) - np.log10(sizes.sum(axis=1) + 1)
    return ClassModel(of, steps, vocabulary, int(sizes[:, 0].sum()), words, ended), table


def score(docs: DataFrame, model: ClassModel, counts: DataFrame) -> DataFrame:
    """Log10 probability of each text: ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score``.

    ``base_score`` is that of single tokens by their smoothed counts alone. A null or wordless
    text is just its end. ``counts`` are the words that :func:`train` returns.
    """
    steps, end = model.steps, int(model.of[model.vocabulary.end])
    size = float(np.log10(model.tokens + model.words + (model.texts > 0) + 1))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            line, ends = _steps(batch, end)
            sums = np.diff(np.append(0, np.cumsum(steps[line[:-1], line[1:]]))[ends], prepend=0)
            tokens, logs = np.diff(ends, prepend=0), batch.column("logs").to_numpy()
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_tokens": pa.array(tokens), "n_known": batch.column("known"),
                "base_score": pa.array(logs - tokens * size), "score": pa.array(logs + sums),
            })

    lines = _class_lines(_numbered(docs), model.vocabulary, model.of, model.texts, counts)
    return lines.mapInArrow(add_up, "doc_id long, n_tokens long, n_known long, base_score double, score double")
