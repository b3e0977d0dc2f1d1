"""Words, word hashes and n-gram hashes of whole Arrow text columns, as flat numpy arrays.

A word is a run of bytes other than the ASCII white space characters (space, tab, line feed,
vertical tab, form feed, carriage return). All functions take whole columns, so the work per word
is a few vector operations and no Python call.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

LETTER = np.zeros(256, dtype=bool)
LETTER[[*range(65, 91), *range(97, 123)]] = True
MARK = np.zeros(256, dtype=bool)
MARK[list(b"!#$%&*,.:;?")] = True

CHUNK_BYTES = 2 << 20

# odd multipliers of the polynomial hashes, and their inverses modulo 2**64
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """The words of several texts: ``first[i]:first[i + 1]`` are the words of text ``i``."""

    data: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, 1 << 16), base, dtype=np.uint64)
        table[0] = 1
        _powers[base] = table = np.cumprod(table, dtype=np.uint64)
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection), so that any bit range can serve as a hash."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a text column into runs of rows of at most ``max_bytes`` (one longer text stands alone).

    Nulls become empty texts. Yields the position of the first row and the rows.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + max_bytes, side="right")) - 1)
        yield low, texts[low:high]
        low = high


def split_words(texts: pa.Array, lower: bool = False, marks: bool = False) -> Words:
    """Find the words of all texts of a large_string column without nulls.

    With ``marks``, a word also ends where punctuation follows an ASCII letter.
    """
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer or b"", dtype=np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    if lower:
        data = data + np.where((data >= 65) & (data <= 90), np.uint8(32), np.uint8(0))
    inside = ~SPACE[data]
    fresh = np.zeros(len(data) + 1, dtype=bool)
    fresh[offsets] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | fresh[1:-1]
    ends[:-1] &= ~inside[1:] | fresh[1:-1]
    if marks:
        cut = np.flatnonzero(LETTER[data[:-1]] & MARK[data[1:]] & ~fresh[1:-1])
        ends[cut] = begins[cut + 1] = True
    start = np.flatnonzero(begins)
    return Words(data, np.searchsorted(start, offsets), start, np.flatnonzero(ends) + 1)


def _segment_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hash of ``values[start:end]`` for many segments by one running sum."""
    power = _power_table(base, len(values) + 1)
    inverse = _power_table(pow(base, -1, 1 << 64), len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * power[:len(values)], out=sums[1:])
    return mix((sums[end] - sums[start]) * inverse[start])


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    return _segment_hashes(words.data.astype(np.uint64) + np.uint64(1), words.start, words.end, _BYTE_BASE)


def gram_starts(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the first words of all ``size``-word windows that lie inside one text.

    Also returns, per text, where its windows begin in that list (one more entry at the end).
    """
    counts = np.maximum(np.diff(first) - size + 1, 0)
    begin = np.concatenate([[0], np.cumsum(counts)])
    shift = np.repeat(first[:-1] - begin[:-1], counts)
    return np.arange(begin[-1]) + shift, begin


def gram_hashes(hashes: np.ndarray, starts: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` words that begins at ``starts``."""
    return _segment_hashes(hashes, starts, starts + size, _WORD_BASE)


def distinct_words(words: Words) -> tuple[list[bytes], np.ndarray]:
    """The different words of a chunk, and for every word its place in that list."""
    _, at, place = np.unique(word_hashes(words), return_index=True, return_inverse=True)
    data = words.data.tobytes()
    return [data[a:b] for a, b in zip(words.start[at].tolist(), words.end[at].tolist())], place


class WordMemory(dict):
    """Results per word, kept between chunks; no more are added past a fixed number or size."""

    # what Python needs for an entry beside the bytes of the word and of its result
    ENTRY_BYTES = 170

    def __init__(self, limit: int = 400_000, limit_bytes: int = 80 << 20):
        super().__init__()
        self.limit, self.room = limit, limit_bytes

    def results(self, found: list[bytes], compute) -> list:
        """The result of every word; ``compute`` gets a list of the words that are not kept."""
        new = [word for word in found if word not in self]
        fresh = dict(zip(new, compute(new)))
        size = sum(len(word) + (len(result) if isinstance(result, bytes) else 0) for word, result in fresh.items()) + self.ENTRY_BYTES * len(fresh)
        if len(self) + len(fresh) <= self.limit and size <= self.room:
            self.room -= size
            self.update(fresh)
        return [fresh[word] if word in fresh else self[word] for word in found]
