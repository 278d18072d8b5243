"""Vectorised word and shingle hashes of Arrow text columns.

A word is a run of characters other than space, tab, line feed, vertical
tab, form feed and carriage return; A-Z count as a-z. Texts are read as the
UTF-8 bytes of the column, in blocks, so memory stays bounded however long a
single text is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

U64 = np.uint64
BLOCK_BYTES = 1 << 16
SLICE_BYTES = 8 << 20
_STEP = U64(0x9E3779B97F4A7C13)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value (a bijection)."""
    x = x ^ (x >> U64(30))
    x = x * U64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> U64(27))
    x = x * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def _grouped(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of all hashes, ordered so that equal ones follow each other, and where a new hash begins.

    Hashes are sorted together with their places, which take the lower bits;
    the upper bits tell the hashes apart, and equal ones are compared whole.
    """
    low = U64((1 << max(len(values) - 1, 1).bit_length()) - 1)
    packed = np.sort((mix(values) & ~low) | np.arange(len(values), dtype=U64))
    place = (packed & low).astype(np.int64)
    ordered = values[place]
    return place, np.concatenate([np.ones(min(len(values), 1), bool), ordered[1:] != ordered[:-1]])


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of one copy of every distinct hash, in no order, and the numbers of copies."""
    place, new = _grouped(values)
    first = np.flatnonzero(new)
    return place[first], np.diff(first, append=len(values))


def numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of one copy of every distinct hash, about in the order of ``mix``, and for each value the number of its copy."""
    place, new = _grouped(values)
    number = np.empty(len(values), np.int64)
    number[place] = np.cumsum(new) - 1
    return place[new], number


def _byte_values(fold: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=U64) * _STEP)
    if fold:
        values[65:91] = values[97:123]
    values[[9, 10, 11, 12, 13, 32]] = 0
    return values


_VALUE, _CASED = _byte_values(True), _byte_values(False)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


class _Powers:
    """Powers of an odd factor and of its inverse, modulo 2**64, grown on demand."""

    factor = 0xD6E8FEB86659FD93

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=U64)

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up), BLOCK_BYTES + 1)
            inverse = pow(self.factor, -1, 1 << 64)
            with np.errstate(over="ignore"):
                self.up, self.down = (np.cumprod(np.concatenate([np.ones(1, U64), np.full(size, f, U64)]), dtype=U64)
                                      for f in (self.factor, inverse))
        return self.up, self.down


_POWERS = _Powers()


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and its row offsets; nulls count as empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64, count=len(column) + 1 + column.offset)[column.offset:]
    data = column.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose texts hold about ``most`` bytes; a longer text comes alone."""
    if not batch.num_rows:
        return
    _, offsets = text_buffer(batch.column(batch.schema.get_field_index(column)))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + most, side="right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def word_starts(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions at which a word begins."""
    if not len(raw):
        return np.zeros(0, np.int64)
    inside = ~_SPACE[raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    rows = offsets[:-1][offsets[:-1] < len(raw)]
    begins[rows] = inside[rows]
    return np.flatnonzero(begins)


def word_spans(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions at which words begin and end."""
    starts = word_starts(raw, offsets)
    blanks = np.append(np.flatnonzero(_SPACE[raw]), len(raw))
    rows = offsets[np.searchsorted(offsets, starts, side="right")] if len(starts) else starts
    return starts, np.minimum(blanks[np.searchsorted(blanks, starts)], rows)


def spellings(column: pa.Array, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased bytes of the chosen words (numbers in the column's order), each between
    blanks, in one array, and the position of the blank after each."""
    raw, offsets = text_buffer(column)
    starts, stops = (x[chosen] for x in word_spans(raw, offsets))
    lengths = stops - starts + 1
    ends = np.cumsum(lengths) - 1
    found = np.full(int(lengths.sum()), 32, np.uint8)
    letters = np.ones(len(found), bool)
    letters[ends] = False
    found[letters] = _LOWER[raw[(np.arange(len(found)) + np.repeat(starts - (ends - lengths + 1), lengths))[letters]]]
    return found, ends


def word_hashes(column: pa.Array, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column in order, and the number of words of each row.

    ``fold`` makes A-Z count as a-z.
    """
    values = _VALUE if fold else _CASED
    raw, offsets = text_buffer(column)
    starts = word_starts(raw, offsets)
    hashes = np.empty(len(starts), dtype=U64)
    first = 0
    while first < len(starts):
        base = starts[first]
        last = int(np.searchsorted(starts, base + BLOCK_BYTES, side="right"))
        if last < len(starts):
            last = max(last - 1, first + 1)
        end = starts[last] if last < len(starts) else len(raw)
        up, down = _POWERS.to(end - base)
        at = starts[first:last] - base
        sums = np.add.reduceat(values[raw[base:end]] * up[:end - base], at)
        hashes[first:last] = mix(sums * down[at])
        first = last
    return hashes, np.diff(np.searchsorted(starts, offsets))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` words; fewer words count as one run."""
    if not len(words):
        return words
    width = min(size, len(words))
    count = len(words) - width + 1
    total = np.full(count, width, dtype=U64)
    for i in range(width):
        total = mix(total + words[i:i + count])
    return total


def small_batches(spark: SparkSession, most: str = "1m") -> None:
    """Have Spark hand texts to Python in batches of at most ``most`` bytes, for the rest of the session.

    A worker holds its batch several times over, and very long texts fill the default batch of 64 MB.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", most)
