"""Remove long passages that occur more than once in a corpus.

A passage counts as repeated when some ``LENGTH`` bytes of it start at two places.  Anchors cut
every text into cells: the anchor of a string is the position near its start with the least hash,
so equal strings have their anchors at equal places.  A cell is a run of strings with one anchor.

Strings can only be equal where the bytes after their anchors are, which leaves the repeated
part of the corpus.  There, cells with the same bytes settle all of their strings at once.
What remains are the cells at the ends of repeated passages.  Their strings are put in suffix order,
so that equal ones become neighbours: a mergesort compares two strings by the length that they have in
common, which a binary search over polynomial hashes finds, and neighbours are confirmed by their bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synclens.llm.text import SLICE, materialise, text_bytes

LENGTH = 400
# Positions among which a string has its anchor, and the bytes that every string has after its anchor.
NEAR = 128
AFTER = 256
MARGIN = 1024
# Different cells around one anchor that a single task sorts.
GROUP = 5000
# Rows around one very common anchor, or with one very common cell or string, that a single task joins.
SHARE = 5000
_BASE = 0x9E3779B97F4A7C15
_BYTE = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def _hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Polynomial hashes of the 32 and of the ``AFTER`` bytes from each position on."""
    h, size, short = _BYTE[data], 1, None
    while size < AFTER:
        h = h[:-size] + h[size:] * np.uint64(pow(_BASE, size, 2**64))
        size *= 2
        short = h if size == 32 else short
    return short, h


def _string_hashes(long: np.ndarray, start: np.ndarray, size: np.ndarray | int = LENGTH) -> np.ndarray:
    """Hash of the ``size`` bytes from each start, at most three times ``AFTER``."""
    middle = long[start + (size - AFTER) // 2] * np.uint64(0xBF58476D1CE4E5B9)
    return _mix(long[start] + middle + _mix(long[start + size - AFTER]) + np.asarray(size).astype(np.uint64))


def _anchors(short: np.ndarray) -> np.ndarray:
    """The anchor of the string at each position: the least of ``NEAR`` hashes, the last if equal."""
    order = (_mix(short) >> np.uint64(32)) << np.uint64(32)
    order |= np.arange(len(short), 0, -1, dtype=np.uint64)
    size = 1
    while size < NEAR:
        order = np.minimum(order[:-size], order[size:])
        size *= 2
    return len(short) - (order & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _cells(data: np.ndarray, rows: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Row, first and last start, distance from the first to the anchor, key and hash of each cell.

    The bytes are taken a slice at a time.
    """
    for at in range(0, len(data), SLICE):
        low = max(0, at - MARGIN)
        part = np.zeros(min(len(data), at + SLICE + MARGIN) - low + MARGIN, np.uint8)
        part[:-MARGIN] = data[low:at + SLICE + MARGIN]
        short, long = _hashes(part)
        anchor = _anchors(short)
        # A string starts where its text has LENGTH bytes left.
        begin = np.clip(rows[:-1] - low, 0, len(anchor))
        stop = np.clip(rows[1:] - low - LENGTH + 1, 0, len(anchor))
        whole = stop > begin
        change = np.zeros(len(anchor) + 1, np.int32)
        change[begin[whole]] = 1
        change[stop[whole]] = -1
        anchor[np.cumsum(change[:-1]) == 0] = -1
        start = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
        last = np.append(start[1:], len(anchor)) - 1
        own = (anchor[start] >= 0) & (start + low >= at) & (start + low < at + SLICE)
        start, last = start[own], last[own]
        row = np.searchsorted(rows, start + low, side="right") - 1
        yield (row, start + low - rows[row], last + low - rows[row], anchor[start] - start, _mix(long[anchor[start]]),
               _string_hashes(long, start, last - start + LENGTH))


def _find_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, start, last, near, key, cell in _cells(*text_bytes(batch["text"])):
            yield pa.RecordBatch.from_arrays(
                [batch["doc"].take(pa.array(row)), pa.array(start.astype(np.int32)),
                 pa.array(last.astype(np.int32)), pa.array(near.astype(np.int32)),
                 pa.array(key.view(np.int64)), pa.array(cell.view(np.int64))],
                ["doc", "start", "last", "near", "key", "cell"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each listed cell."""
    for batch in batches:
        data, rows = text_bytes(batch["text"])
        cells = batch["cells"]
        row = np.repeat(np.arange(len(cells)), np.diff(cells.offsets.to_numpy()))
        cells = cells.flatten()
        fields = {f.name: cells.field(f.name) for f in cells.type}
        begin = rows[row] + fields["start"].to_numpy()
        end = rows[row] + fields["last"].to_numpy() + LENGTH
        for at in range(0, len(row), 10_000):
            some = slice(at, at + 10_000)
            yield pa.RecordBatch.from_arrays(
                [batch["doc"].take(pa.array(row[some])), *[f[some] for f in fields.values()],
                 pa.array([data[a:b].tobytes() for a, b in zip(begin[some], end[some])], pa.binary())],
                ["doc", *fields, "bytes"])


def _pieces(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of the given cells, the place of every string in them, its cell and its start in the cell."""
    pieces = table["bytes"].to_pylist()
    size = np.array([len(p) for p in pieces], np.int64)
    count = size - LENGTH + 1
    cell = np.repeat(np.arange(len(pieces)), count)
    start = np.arange(len(cell)) - np.repeat(np.cumsum(count) - count, count)
    data = np.frombuffer(b"".join(pieces) + bytes(MARGIN), np.uint8)
    return data, np.repeat(np.cumsum(size) - size, count) + start, cell, start


class _Suffixes:
    """Compares the strings at given places of some bytes by their longest common extension."""

    def __init__(self, data: np.ndarray) -> None:
        self.data = data
        # Polynomial hashes of 1, 2, 4, ... bytes from each place on.
        self.hashes = [_BYTE[data]]
        while 1 << len(self.hashes) <= LENGTH:
            h, size = self.hashes[-1], 1 << (len(self.hashes) - 1)
            self.hashes.append(h[:-size] + h[size:] * np.uint64(pow(_BASE, size, 2**64)))

    def extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes agree from two places on, at most ``LENGTH``, by binary search."""
        length = np.zeros(len(a), np.int64)
        for k in range(len(self.hashes) - 1, -1, -1):
            same = self.hashes[k][a + length] == self.hashes[k][b + length]
            length += same.astype(np.int64) << k
        return np.minimum(length, LENGTH)

    def before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the string at ``a`` comes before that at ``b``."""
        length = self.extension(a, b)
        return (length < LENGTH) & (self.data[a + length] < self.data[b + length])

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the bytes of two strings are the same, with no hash involved."""
        strings = np.lib.stride_tricks.sliding_window_view(self.data, LENGTH)
        return np.concatenate([np.zeros(0, bool), *[(strings[a[i:i + 4096]] == strings[b[i:i + 4096]]).all(axis=1)
                                                    for i in range(0, len(a), 4096)]])


def suffix_order(suffixes: _Suffixes, place: np.ndarray, part: np.ndarray) -> np.ndarray:
    """Order of the strings at the given places, by ``part`` and then by their bytes.

    A mergesort whose runs double in every round.  An element's new position is its own in its run
    plus the number of smaller ones in the neighbouring run, found by binary search for all elements at
    once.  Parts are sorted side by side and take part only as long as they have several runs.
    """
    order = np.argsort(part, kind="stable")
    _, first, size = np.unique(part[order], return_index=True, return_counts=True)
    first, size = np.repeat(first, size), np.repeat(size, size)
    run = 1
    while len(size) and run < size.max():
        at = np.flatnonzero(size > run)
        inner = at - first[at]
        left = inner // run % 2 == 0
        begin = np.where(left, inner // run * run + run, inner // run * run - run)
        low, high = np.minimum(begin, size[at]), np.minimum(begin + run, size[at])
        other = low.copy()
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            mine, its = place[order[at[open_]]], place[order[first[at[open_]] + middle]]
            # Of equal strings, those of the left run come first.
            passed = np.where(left[open_], suffixes.before(its, mine), ~suffixes.before(mine, its))
            low[open_] = np.where(passed, middle + 1, low[open_])
            high[open_] = np.where(passed, high[open_], middle)
        moved = order.copy()
        moved[first[at] + np.minimum(inner // run * run, begin) + inner % run + low - other] = order[at]
        order, run = moved, run * 2
    return order


def _sort_strings(group: pa.Table) -> pa.Table:
    """Strings of the cells around one anchor that another of these cells has too.

    Equal strings have the anchor at the same distance, so each distance is sorted by itself.
    """
    group = group.combine_chunks()
    data, place, cell, start = _pieces(group)
    near = group["near"].to_numpy()[cell] - start
    suffixes = _Suffixes(data)
    order = suffix_order(suffixes, place, near)
    together = near[order[1:]] == near[order[:-1]]
    alike = np.flatnonzero(together)
    alike = alike[suffixes.extension(place[order[alike]], place[order[alike + 1]]) == LENGTH]
    same = suffixes.equal(place[order[alike]], place[order[alike + 1]])
    if not same.all():
        # Different strings with one hash may have parted equal ones: sort by the bytes alone.
        text = data.tobytes()
        order = np.array(sorted(range(len(place)), key=lambda i: text[place[i]:place[i] + LENGTH]))
        alike = np.arange(len(order) - 1)
        same = suffixes.equal(place[order[alike]], place[order[alike + 1]])
    alike = alike[same]
    found = np.zeros(len(place), bool)
    found[order[alike]] = found[order[alike + 1]] = True
    found &= group["single"].to_numpy()[cell]
    start += group["start"].to_numpy()[cell]
    # Neighbouring starts make one span.
    at = np.flatnonzero(found)
    new = np.append(True, (np.diff(at) > 1) | (np.diff(cell[at]) > 0))[:len(at)]
    first, last = at[new], at[np.append(new[1:], True)[:len(at)]]
    return pa.table([group["doc"].take(pa.array(cell[first])), pa.array(start[first].astype(np.int32)),
                     pa.array(start[last].astype(np.int32))], names=["doc", "start", "last"])


def _list_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, place, cell, start = _pieces(batch)
        hashes = _string_hashes(_hashes(data)[1], place)
        start += batch["start"].to_numpy()[cell]
        yield pa.RecordBatch.from_arrays(
            [batch["doc"].take(pa.array(cell)), pa.array(start.astype(np.int32)),
             batch["single"].take(pa.array(cell)), pa.array(hashes.view(np.int64))],
            ["doc", "start", "single", "hash"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, rows = text_bytes(batch["text"])
        removed, spans, digests = [], [], []
        for i, found in enumerate(batch["spans"]):
            text = data[rows[i]:rows[i + 1]]
            cover = np.zeros(len(text) + 1, np.int32)
            if found.is_valid and len(found):
                np.add.at(cover, found.values.field("start").to_numpy(), 1)
                np.add.at(cover, found.values.field("last").to_numpy() + LENGTH, -1)
            gone = np.cumsum(cover[:-1]) > 0
            removed.append(int(np.count_nonzero(gone)))
            spans.append(int(np.count_nonzero(gone[1:] & ~gone[:-1]) + (len(gone) > 0 and gone[0])))
            digests.append(hashlib.sha256(text[~gone].tobytes()).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch["doc"].field("doc_id"), pa.array(np.diff(rows)), pa.array(removed, pa.int64()),
             pa.array(spans, pa.int64()), pa.array(digests, pa.string())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def _having(rows: DataFrame, values: DataFrame, on: list[str], count: str) -> DataFrame:
    """The ``rows`` that have one of the ``values``, with the columns of that value.

    Every value is listed once, with a ``count`` of its rows.  A passage may be so common that its rows are
    a large part of all: rows of such a value are dealt over several tasks, and the value is sent to each.
    """
    shares = F.ceil(F.col(count) / SHARE)
    common = values.filter(F.col(count) > SHARE).select(*on, shares.alias("shares"))
    share = F.when(F.col("shares").isNull(), 0).otherwise(F.pmod(F.xxhash64(*rows.columns), "shares"))
    rows = rows.join(F.broadcast(common), on, "left").withColumn("share", share).drop("shares")
    values = values.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), shares - 1)))
    return rows.join(values, [*on, "share"]).drop("share")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """What removing repeated passages takes from each document.

    ``docs`` has ``doc_id`` and ``text``, taken as UTF-8 bytes; a null text is empty.  Every byte
    is removed that lies in ``LENGTH`` bytes of one document which also start elsewhere, in the same
    or another document or row.  Returns per row ``doc_id, n_bytes, n_removed, n_spans`` (runs
    removed) and ``kept_sha256``, the digest of the bytes that stay.
    """
    docs = docs.select(F.struct("doc_id", F.xxhash64("text").alias("hash")).alias("doc"), "text")
    doc = docs.select("doc").schema["doc"].dataType.simpleString()
    cells = materialise(docs.mapInArrow(
        _find_cells, f"doc {doc}, start int, last int, near int, key long, cell long"), "cells")
    keys = cells.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    cells = materialise(_having(cells, keys, ["key"], "n").drop("n"), "repeated-cells")

    equal = materialise(cells.groupBy("key", "cell").agg(
        F.count("*").alias("n"), F.min(F.struct("doc", "start", "last", "near")).alias("one")), "equal-cells")
    # Around these anchors, a cell that occurs once may share strings with a different one.
    mixed = equal.groupBy("key").agg(F.count("*").alias("cells"), F.min("n").alias("least")).filter(
        "cells > 1 and least = 1").select("key", "cells")
    whole = _having(cells, equal.filter("n > 1").select("key", "cell", "n"), ["key", "cell"], "n")
    rest = _having(equal, mixed, ["key"], "cells").select(
        "one.doc", F.struct("one.start", "one.last", "one.near", "key", (F.col("n") == 1).alias("single"),
                            (F.col("cells") > GROUP).alias("many")).alias("of"))
    rest = docs.join(rest.groupBy("doc").agg(F.collect_list("of").alias("cells")), "doc")
    rest = materialise(rest.mapInArrow(
        _cut, f"doc {doc}, start int, last int, near int, key long, single boolean, many boolean, bytes binary"), "ends")

    span = f"doc {doc}, start int, last int"
    sorted_ = rest.filter("not many").groupBy("key").applyInArrow(_sort_strings, span)
    strings = rest.filter("many").mapInArrow(
        _list_strings, f"doc {doc}, start int, single boolean, hash long")
    shared = strings.groupBy("hash").agg(F.count("*").alias("n")).filter("n > 1")
    shared = _having(strings.filter("single"), shared, ["hash"], "n").select(
        "doc", "start", F.col("start").alias("last"))

    spans = whole.select("doc", "start", "last").unionByName(sorted_).unionByName(shared)
    spans = spans.groupBy("doc").agg(F.collect_list(F.struct("start", "last")).alias("spans"))
    return docs.join(spans, "doc", "left").select("doc", "text", "spans").mapInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
