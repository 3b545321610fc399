"""Words and word n-grams of Arrow text columns as NumPy arrays of 64-bit hashes.

A batch of texts is read as one UTF-8 byte buffer, so cutting words and hashing n-grams is
array arithmetic without a Python loop over documents or words. Two n-grams count as equal
when their 64-bit hashes are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
SLICE_BYTES = 256 << 10


@dataclass(frozen=True)
class Alphabet:
    """Which bytes belong to words, and whether A-Z count as a-z."""

    separators: bytes
    fold_case: bool = False

    def keep(self) -> np.ndarray:
        flags = np.ones(256, bool)
        flags[list(self.separators)] = False
        return flags

    def values(self) -> np.ndarray:
        """A random odd number per byte; a capital letter has that of its small letter if case is folded."""
        table = np.random.default_rng(20).integers(1, 1 << 62, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        if self.fold_case:
            table[65:91] = table[97:123]
        return table


#: White space separates words: tab, line feed, vertical tab, form feed, carriage return and blank.
SPACED = Alphabet(bytes([*range(0x09, 0x0E), 0x20]))
SPACED_FOLDED = Alphabet(SPACED.separators, fold_case=True)
#: Words are runs of ASCII letters and digits and all other characters beyond ASCII.
ALPHANUMERIC_FOLDED = Alphabet(
    bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]), fold_case=True
)
#: Words are runs of ASCII punctuation.
PUNCTUATION = Alphabet(bytes(b for b in range(256) if not (0x21 <= b < 0x7F and not chr(b).isalnum())))


@dataclass
class Words:
    """Words of several documents, in order; ``bounds[d]:bounds[d + 1]`` are those of document d."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def document_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, so that sums of them can be hashed again."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


@lru_cache(maxsize=4)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse modulo 2**64."""
    up, down = np.full(n, BASE, np.uint64), np.full(n, BASE_INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text or binary column and the offsets of its rows; null is empty."""
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of text, or one longer row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_buffer(batch[column])
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def find_words(data: np.ndarray, offsets: np.ndarray, alphabet: Alphabet) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and where each document's words begin; no word crosses a document's end."""
    inside = alphabet.keep()[data]
    first, last = inside.copy(), inside.copy()
    if len(data):
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        filled = offsets[1:] > offsets[:-1]
        heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
        first[heads], last[tails] = inside[heads], inside[tails]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def cut_words(data: np.ndarray, offsets: np.ndarray, alphabet: Alphabet) -> Words:
    """Cut and hash the words of each document."""
    starts, ends, bounds = find_words(data, offsets, alphabet)
    up, down = powers(1 << max(SLICE_BYTES, len(data) + 1).bit_length())
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(alphabet.values()[data] * up[: len(data)], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * down[starts])
    return Words(hashes, starts, ends, bounds)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of the n values from each position on, one for each start at which n values remain."""
    power, grams, done, length = hashes, None, 0, 1
    while True:
        if n & length:
            if grams is None:
                grams = power
            else:
                size = max(0, len(hashes) - done - length + 1)
                grams = mix(grams[:size] * BASE + power[done : done + size])
            done += length
        if done == n:
            return grams
        size = max(0, len(power) - length)
        power = mix(power[:size] * BASE + np.uint64(length) + power[length : length + size])
        length *= 2


def ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Start positions, as indexes of words, and hashes of all n-grams inside one document."""
    hashes = ngram_hashes(words.hashes, n)
    room = np.repeat(words.bounds[1:], words.counts())[: len(hashes)]
    at = np.flatnonzero(np.arange(len(hashes)) + n <= room)
    return at, hashes[at]
