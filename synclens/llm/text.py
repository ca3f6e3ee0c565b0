"""Vectorised work on the texts of an Arrow batch, and tables written between jobs.

A batch holds its texts as one run of UTF-8 bytes with row offsets.  The functions here
hash words and word sequences over that run with numpy, a slice of about a megabyte at a
time, so their memory follows the number of words and not the longest text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from synclens.session import new_location

SLICE = 1 << 20
BATCH_BYTES = 4 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_OFFSETS = 1 << 16


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the session's shared work folder and read it back.

    Later jobs start from the written table, so a lost executor repeats none of the work
    before it.
    """
    spark: SparkSession = df.sparkSession
    path = new_location(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts of a column, and where each row starts (one more than rows).

    A null has no bytes.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    starts = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1]
    first, last = int(starts[0]), int(starts[-1])
    return np.frombuffer(data, np.uint8)[first:last], starts.astype(np.int64) - first


def word_lists(texts: pa.Array, separators: str, carry: int = 0) -> Iterator[tuple[int, list[bytes], int]]:
    """Row, words and carried words of every text, in pieces of about ``SLICE`` bytes.

    Words end at the given ASCII characters, white space among them, and have A-Z in lower case.
    Each piece starts with the last ``carry`` words of the one before, counted as carried.
    """
    table = bytearray(bytes(range(256)).lower())
    for char in separators.encode("ascii"):
        table[char] = 32
    for row, text in enumerate(texts.cast(pa.binary())):
        data = (text.as_py() or b"").translate(table)
        at, words = 0, []
        while at < len(data):
            end = data.find(b" ", at + SLICE) if len(data) - at > SLICE else -1
            end = len(data) if end < 0 else end
            kept = words[len(words) - carry:] if carry and words else []
            words = kept + data[at:end].split()
            yield row, words, len(kept)
            at = end


_kept: list = [None, None]


def worker_state(key: Any, make: Callable[[], Any]) -> Any:
    """What a Python worker keeps between its tasks; a new kind of task drops the old."""
    if _kept[0] != key:
        _kept[:] = [None, None]
        _kept[:] = [key, make()]
    return _kept[1]


def in_slices(batches: Iterator[pa.RecordBatch],
              text: Callable[[pa.RecordBatch], pa.Array] = lambda b: b["text"]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``BATCH_BYTES`` of text, at least one row each."""
    for batch in batches:
        _, rows = text_bytes(text(batch))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(rows, rows[at] + BATCH_BYTES, side="right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def _mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def word_hasher(separators: str) -> WordHasher:
    """The worker's hasher of words between the given ASCII characters."""
    return worker_state(separators, lambda: WordHasher(separators))


class WordHasher:
    """Hashes the words of texts, a word being a longest run of the given bytes.

    ASCII letters count as lower case.  Equal words have equal 64-bit hashes.
    """

    def __init__(self, separators: str) -> None:
        self.word_byte = np.ones(256, bool)
        self.word_byte[list(separators.encode("ascii"))] = False
        self.value = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
        self.value[65:91] = self.value[97:123]
        self.power = np.full(_OFFSETS, _ODD)
        self.power[0] = 1
        np.multiply.accumulate(self.power, out=self.power)

    def __call__(self, data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash of each word in order, and for each row the index of its first word."""
        hashes, starts, at = [], [], 0
        while at < len(data):
            end = min(at + SLICE, len(data))
            while end < len(data) and self.word_byte[data[end]] and self.word_byte[data[end - 1]]:
                end += 1
            part = data[at:end]
            inside = self.word_byte[part]
            first = inside.copy()
            first[1:] &= ~inside[:-1]
            cuts = rows[np.searchsorted(rows, at):np.searchsorted(rows, end)] - at
            first[cuts] = inside[cuts]
            begin = np.flatnonzero(first)
            if len(begin):
                place = np.flatnonzero(inside)
                lead = np.searchsorted(place, begin)
                length = np.diff(np.append(lead, len(place)))
                place -= np.repeat(begin, length)
                place &= _OFFSETS - 1
                terms = self.value[part[inside]] * self.power[place]
                hashes.append(_mix(np.add.reduceat(terms, lead) + length.astype(np.uint64)))
                starts.append(begin + at)
            at = end
        if not hashes:
            return np.zeros(0, np.uint64), np.zeros(len(rows), np.int64)
        return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), rows)


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` consecutive words that start at each word."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = words[:count].copy()
    for j in range(1, size):
        total *= _ODD
        total += words[j:count + j]
    return _mix(total + np.uint64(size))


def within_rows(bounds: np.ndarray, size: int, count: int) -> np.ndarray:
    """Which of ``count`` starting words have ``size`` words left in their own row."""
    mask = np.zeros(count + 1, np.int32)
    ends = np.maximum(bounds[1:] - size + 1, bounds[:-1])
    np.add.at(mask, np.minimum(bounds[:-1], count), 1)
    np.add.at(mask, np.minimum(ends, count), -1)
    return np.cumsum(mask[:count]) > 0


def row_of(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The row that holds each word position."""
    return np.searchsorted(bounds, positions, side="right") - 1
