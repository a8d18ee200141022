"""Words of many texts at once, as numpy arrays over one byte buffer.

Executors see texts as Arrow batches. Splitting them word by word in Python would
cost more than everything built on top, so words are found, hashed and combined
into windows with array operations on the raw UTF-8 bytes. All separators are
ASCII, which never occurs inside a multi-byte character.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts worked on together hold about this many bytes; one longer text goes alone.
CHUNK_BYTES = 2 << 20

_BYTES = np.arange(256)
#: Bytes that belong to a word when words end at ASCII white space.
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Bytes that belong to a word when only letters, digits and non-ASCII characters count.
ALPHANUMERIC = (
    (_BYTES >= 0x80)
    | ((_BYTES >= 0x30) & (_BYTES <= 0x39))
    | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
    | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
)
_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)
_CHAR_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = np.uint64(0xD1342543DE82EF95)


@dataclass
class Words:
    """``start``/``end`` of every word in ``data``; text ``i`` has words ``first[i]:first[i + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.first)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that each input bit reaches every output bit."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _CHAR_BASE)


def text_chunks(
    batches: Iterable[pa.RecordBatch], text: str, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each hold about ``max_bytes`` together."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = total[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(total, before + max_bytes, side="right")))
            yield batch.slice(at, to - at)
            at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes one after another and the offset of each; null is an empty text."""
    filled = pc.fill_null(texts, "").cast(pa.large_string())
    if len(filled) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = filled.buffers()
    at = np.frombuffer(offsets, np.int64)[filled.offset : filled.offset + len(filled) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def split_words(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE, lower: bool = False) -> Words:
    """Find the maximal runs of ``word_bytes`` in every text; ``lower`` folds A-Z first."""
    data, at = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = word_bytes[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = at[(at > 0) & (at < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start = np.flatnonzero(begins)
    return Words(data, start, np.flatnonzero(ends) + 1, np.searchsorted(start, at))


def hash_words(words: Words, word_bytes: np.ndarray = NOT_SPACE) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    start = words.start
    if len(start) == 0:
        return np.zeros(0, np.uint64)
    codes = np.where(word_bytes, _CODES, np.uint64(0))
    data = words.data[start[0] :]
    gaps = np.diff(start, append=len(words.data))
    place = np.arange(len(data)) - np.repeat(start - start[0], gaps)
    power = np.cumprod(np.full(int(gaps.max()), _CHAR_BASE))
    return mix(np.add.reduceat(codes[data] * power[place], start - start[0]))


def hash_windows(hashes: np.ndarray, length: int, base: int | np.uint64 = _WORD_BASE) -> np.ndarray:
    """A 64-bit hash of each run of ``length`` consecutive word hashes, texts not regarded."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, length):
        out *= np.uint64(base)
        out += hashes[k : k + n]
    return mix(out)


def window_starts(words: Words, length: int) -> np.ndarray:
    """Index of each word that starts ``length`` words of one text."""
    n = len(words.start)
    left = np.repeat(words.first[1:], words.counts) - np.arange(n)
    return np.flatnonzero(left >= length)


def place_in_text(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """For each word the number of its text and its position there."""
    text = np.repeat(np.arange(len(words.first) - 1), words.counts)
    return text, np.arange(len(words.start)) - words.first[text]
