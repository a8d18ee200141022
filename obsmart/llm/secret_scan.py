"""Secrets in texts: known forms, and values of credentials that are hard to guess.

Access keys, long hexadecimal numbers and plain assignments to names such as ``password``
are found by their form. Other values that stand where a credential is given are judged by
what they would cost someone who guesses them: the cheapest way to put the value together
from words, dates, repeats, runs on a keyboard and single characters. That tells secrets
from placeholders such as ``changeme2024`` and from prose.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from math import inf, log10

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsmart.llm import words as W

#: Kinds of spans, in the order of those that start at the same place.
KINDS = ("assign", "access", "hex", "guess")
LEAST_ASSIGNED, LEAST_ACCESS, LEAST_HEX = 6, 20, 24
#: A value that takes at least ten to this many guesses is a secret.
HARD_TO_GUESS = 10.0
#: Guessers know words that make up at least this share of all words: 100,000 at most.
KNOWN_WORD_SHARE = 1e-5
#: Longest word, and longest repeated piece, that a guesser tries.
LONGEST_PIECE = 32

ASSIGNED = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
#: Where credentials are given: behind such a name, or between user and host of an address.
CREDENTIAL = re.compile(
    r"""(?ai:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|(?:api|access|private|secret|auth)[_-]?key)"""
    r"""["']?\x20*(?::=|=>|[:=])\x20*(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']+))"""
    r"""|://[^\s/:@]+:([^\s/@]+)@"""
)
SIGN = re.compile("[:=]")
DATE = re.compile(
    r"(?a:(?:19|20)\d\d(?:[-/._]?(?:0?[1-9]|1[0-2])[-/._]?(?:0?[1-9]|[12]\d|3[01]))?"
    r"|(?:0?[1-9]|[12]\d|3[01])[-/._]?(?:0?[1-9]|[12]\d|3[01])[-/._]?(?:19|20)\d\d)"
)
KEYBOARD = ("`1234567890-=", " qwertyuiop[]\\", " asdfghjkl;'", " zxcvbnm,./")
SHIFTED = dict(zip('~!@#$%^&*()_+{}|:"<>?', "`1234567890-=[]\\;',./"))

_BYTES = np.arange(256)
_HEX = ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x66))
_LETTERS = W.ALPHANUMERIC & ~((_BYTES >= 0x30) & (_BYTES <= 0x39))
_CHARACTERS = (_BYTES & 0xC0) != 0x80
_KEYS = {key: (x, y) for y, row in enumerate(KEYBOARD) for x, key in enumerate(row) if key != " "}


def _step(a: str, b: str) -> tuple[int, int] | None:
    """The direction from one key to a neighbouring one."""
    a, b = (_KEYS.get(SHIFTED.get(c, c.lower())) for c in (a, b))
    if a is None or b is None or a == b:
        return None
    step = (b[0] - a[0], b[1] - a[1])
    return step if step in {(-1, 0), (1, 0), (0, -1), (0, 1), (1, -1), (-1, 1)} else None


def _character(c: str) -> float:
    """Guesses for one character, as a power of ten like all costs."""
    return log10(10 if "0" <= c <= "9" else 26 if "a" <= c <= "z" or "A" <= c <= "Z" else 33 if c < "\x80" else 1000)


def _capitals(word: str) -> float:
    """What capital letters add to the guesses for a word."""
    if word == word.lower():
        return 0.0
    return log10(2) if word[1:] == word[1:].lower() or word == word.upper() else log10(2) * len(word)


class Guesser:
    """Costs of values for someone who knows ``words`` and how many guesses each takes, as powers of ten."""

    def __init__(self, words: dict[str, float]):
        self.words = words
        self.cost = lru_cache(1 << 16)(self._cost)

    def _cost(self, value: str) -> float:
        """The least sum of costs over all ways to cut ``value`` into pieces.

        ``best[i]`` is the least cost of the first ``i`` characters. Keyboard runs are
        followed from key to key: a first key costs a choice of all, each turn one of six
        directions. A repeated piece costs what it costs once, and one digit for how often.
        """
        n = len(value)
        best = [0.0] + [inf] * n
        lower = value.lower() if len(value.lower()) == n else value
        dates: dict[int, float] = {}
        way, walk = None, inf
        repeats = [[inf] * LONGEST_PIECE for _ in range(LONGEST_PIECE + 1)]
        for end in range(1, n + 1):
            cost = best[end - 1] + _character(value[end - 1])
            for start in range(max(0, end - LONGEST_PIECE), end - 1):
                rank = self.words.get(lower[start:end])
                if rank is not None:
                    cost = min(cost, best[start] + rank + _capitals(value[start:end]))
            cost = min(cost, dates.pop(end, inf))
            step = _step(value[end - 2], value[end - 1]) if end > 1 else None
            if step:
                begun = best[end - 2] + log10(len(_KEYS)) + log10(6)
                way, walk = step, min(begun, walk + (0 if way == step else log10(6)))
                cost = min(cost, walk)
            else:
                way, walk = None, inf
            for size in range(1, min(LONGEST_PIECE, end // 2) + 1):
                again, at = inf, end % size
                if value[end - 1] == value[end - 1 - size] and value[end - size : end] == value[end - 2 * size : end - size]:
                    piece = value[end - size : end]
                    once = _character(piece) if size == 1 else self.cost(piece)
                    again = min(repeats[size][at], best[end - 2 * size] + once + 1)
                repeats[size][at] = again
                cost = min(cost, again)
            best[end] = cost
            found = DATE.match(value, end - 1)
            if found:  # a year, or one of its days, too
                whole = log10(200) + (log10(372) if found.end() - found.start() > 4 else 0)
                dates[found.end()] = min(dates.get(found.end(), inf), best[end - 1] + whole)
        return best[n]


def _assigning_lines(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each line with a colon or an equals sign: the patterns match nowhere else."""
    sign = SIGN.search(text)
    while sign:
        end = text.find("\n", sign.end())
        end = len(text) if end < 0 else end
        yield text.rfind("\n", 0, sign.start()) + 1, end
        sign = SIGN.search(text, end)


def find_secrets(text: str, guesser: Guesser) -> list[tuple[str, int, int, float | None]]:
    """Spans of ``text`` as kind, start, end and, for values of credentials, their guesses as a power of ten.

    Hexadecimal numbers are left to :func:`long_numbers`.
    """
    spans = []
    for match in ACCESS_KEY.finditer(text):
        if match.end() - match.start() >= LEAST_ACCESS:
            spans.append(("access", match.start(), match.end(), None))
    for low, high in _assigning_lines(text):
        for match in ASSIGNED.finditer(text, low, high):
            if match.end(1) - match.start(1) >= LEAST_ASSIGNED:
                spans.append(("assign", match.start(), match.end(), guesser.cost(match[1])))
        for match in CREDENTIAL.finditer(text, low, high):
            start, end = match.span(match.lastindex)
            if match.lastindex == 3:
                end = start + len(match[3].rstrip(".,;:!?)]}>"))
            cost = guesser.cost(text[start:end])
            if cost >= HARD_TO_GUESS:
                spans.append(("guess", start, end, cost))
    return spans


def long_numbers(texts: pa.Array) -> list[list[tuple[str, int, int, None]]]:
    """For each text its runs of hexadecimal digits that are long enough for a key."""
    runs = W.split_words(texts, _HEX)
    place = np.append(0, np.cumsum(_CHARACTERS[runs.data], dtype=np.int64))
    begins = place[W.text_bytes(texts)[1]]
    owner = W.place_in_text(runs)[0]
    out: list[list] = [[] for _ in range(len(texts))]
    for i in np.flatnonzero(runs.end - runs.start >= LEAST_HEX):
        text = owner[i]
        out[text].append(("hex", int(place[runs.start[i]] - begins[text]), int(place[runs.end[i]] - begins[text]), None))
    return out


def _merge(spans: Iterable[tuple]) -> list[tuple]:
    """Spans in order; a guessed one is left out where a known form holds all of it."""
    known = [s for s in spans if s[0] != "guess"]
    new = [s for s in spans if s[0] == "guess" and not any(a <= s[1] and s[2] <= b for _, a, b, _ in known)]
    return sorted(known + new, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in W.text_chunks(batches, "text"):
        words = W.split_words(batch.column("text"), _LETTERS, lower=True)
        _, first, counts = np.unique(W.hash_words(words, _LETTERS), return_index=True, return_counts=True)
        raw = words.data.tobytes()
        short = words.end[first] - words.start[first] <= 4 * LONGEST_PIECE
        texts = [raw[a:b].decode() if ok else None for a, b, ok in zip(words.start[first], words.end[first], short)]
        yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), pa.array(counts, pa.int64())], names=["word", "n"])


def known_words(docs: DataFrame, share: float = KNOWN_WORD_SHARE) -> dict[str, float]:
    """The frequent words of all texts and the guesses each takes, as powers of ten.

    At most ``1 / share`` words can be that frequent, however large the corpus is.
    """
    counts = docs.select("text").mapInArrow(_count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = counts.persist()
    try:
        total = counts.agg(F.sum("n")).first()[0] or 0
        frequent = counts.where((F.col("n") >= total * share) & F.col("word").isNotNull()).collect()
    finally:
        counts.unpersist()
    return {row["word"]: log10(total / row["n"]) for row in frequent}


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Per document its ``secrets``: ``kind``, ``start``, ``end`` and ``guesses`` of each, in order.

    Places count characters, the end excluded. Kinds are ``assign`` (a name such as
    ``password``, a sign and a value of 6 characters or more), ``access`` (an access key
    of 20 characters or more), ``hex`` (24 or more hexadecimal digits) and ``guess``: any other value
    given as a credential that takes at least ten to the power of :data:`HARD_TO_GUESS`
    guesses. ``guesses`` is that power for the values of ``assign`` and ``guess``.

    ``docs`` has ``doc_id`` and ``text``; further columns are ignored. Null and empty texts
    have no secrets. Each row is judged by itself, so repeated rows and ids give one row
    each. An empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    words = docs.sparkSession.sparkContext.broadcast(known_words(docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        guesser = Guesser(words.value)
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("guesses", pa.float64())])
        for batch in W.text_chunks(batches, "text"):
            column = batch.column("text")
            found = [
                [dict(zip(("kind", "start", "end", "guesses"), s)) for s in _merge(numbers + find_secrets(text, guesser))]
                for text, numbers in zip(column.to_pylist(), long_numbers(column))
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(kind))], names=["doc_id", "secrets"])

    return docs.mapInArrow(run, "doc_id long, secrets array<struct<kind:string,start:int,end:int,guesses:double>>")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document the number of secrets of each known form, all spans as text, and a digest of those of known form."""

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return scan_secrets(docs).select(
        "doc_id",
        *(count(kind) for kind in KINDS if kind != "guess"),
        F.sha2(written(F.filter("secrets", lambda s: s["kind"] != "guess")), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
    )
