"""Find benchmark passages in documents by winnowing.

A text's fingerprints are the smallest hash of five words in every nine neighbours, so any
thirteen words that two texts share yield a common fingerprint.  Where a document has a
fingerprint of the benchmark, the thirteen words around it are compared with those of the items.
Only windows that occur in an item leave a document, however common their single phrases are.
Windows with the same items are looked up together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from synclens.llm.text import (gram_hashes, in_slices, materialise, row_of, text_bytes,
                               within_rows, word_hasher)

WINDOW = 13
GRAM = 5
# Words end at every ASCII character that is neither a letter nor a digit.
SEPARATORS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
# A fixed-size filter of benchmark fingerprints and windows: 2^25 bits, four megabytes.
FILTER_BITS = 25


def _winnow(words: np.ndarray) -> np.ndarray:
    """The fingerprint of the ``WINDOW`` words from each word on."""
    grams = gram_hashes(words, GRAM)
    count = max(len(words) - WINDOW + 1, 0)
    least = grams[:count].copy()
    for j in range(1, WINDOW - GRAM + 1 if count else 0):
        np.minimum(least, grams[j:count + j], out=least)
    return least


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint, hash and number of words of every window; a shorter item is one window."""
    hasher = word_hasher(SEPARATORS)
    for batch in batches:
        words, bounds = hasher(*text_bytes(batch["text"]))
        prints, lengths = _winnow(words), np.diff(bounds)
        at = np.flatnonzero(within_rows(bounds, WINDOW, len(prints)))
        short = np.flatnonzero((lengths > 0) & (lengths < WINDOW))
        whole = np.concatenate([np.zeros(0, np.uint64), *[
            gram_hashes(words[bounds[r]:bounds[r + 1]], int(lengths[r])) for r in short]])
        rows = np.concatenate([row_of(bounds, at), short])
        yield pa.RecordBatch.from_arrays(
            [batch["item"].take(pa.array(rows)), pa.array(np.concatenate([prints[at], whole]).view(np.int64)),
             pa.array(np.concatenate([gram_hashes(words, WINDOW)[at], whole]).view(np.int64)),
             pa.array(np.concatenate([np.full(len(at), WINDOW), lengths[short]]).astype(np.int32))],
            ["item", "print", "window", "words"])


def _document_windows(lengths: list[int], bits: np.ndarray):
    """Number of words of each document, and its windows that pass the filter of the benchmark."""
    shift = np.uint64(64 - FILTER_BITS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = word_hasher(SEPARATORS)
        table = np.unpackbits(bits, bitorder="little").astype(bool)
        for batch in in_slices(batches):
            words, bounds = hasher(*text_bytes(batch["text"]))
            found = []
            for size in (WINDOW, *lengths):
                windows = gram_hashes(words, size)
                known = table[windows >> shift]
                if size == WINDOW:
                    known &= table[_winnow(words) >> shift]
                at = np.flatnonzero(known & within_rows(bounds, size, len(windows)))
                found.append((at, windows[at], np.full(len(at), size)))
            at, windows, size = (np.concatenate(x) for x in zip(*found))
            row = row_of(bounds, at)
            order = np.argsort(row, kind="stable")
            ends = np.searchsorted(row[order], np.arange(batch.num_rows + 1))
            hits = pa.StructArray.from_arrays(
                [pa.array((at - bounds[row])[order]), pa.array(windows[order].view(np.int64)),
                 pa.array(size[order].astype(np.int32))], ["at", "window", "words"])
            yield pa.RecordBatch.from_arrays(
                [batch["doc"], pa.array(np.diff(bounds)), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), hits)],
                ["doc", "n_words", "hits"])
    return run


def _filter(windows: DataFrame) -> np.ndarray:
    """Bits of all fingerprints and windows, of a fixed size."""
    hashes = windows.select(F.explode(F.array("print", "window")).alias("hash"))
    place = F.shiftrightunsigned("hash", 64 - FILTER_BITS) + 1  # value 1 is a bitmap's first bit
    bits = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for bucket, part in hashes.groupBy(F.bitmap_bucket_number(place)).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(place))).collect():
        bits[(bucket - 1) * len(part):bucket * len(part)] = np.frombuffer(part, np.uint8)
    return bits


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Measure how much of each document repeats benchmark items.

    ``docs`` has ``doc_id, text`` and any other columns; ``benchmark`` has ``item_id, text``.
    A document's row comes back as the struct ``row`` with ``n_words``, ``n_hit`` (words
    inside any thirteen consecutive words of an item, or inside a whole shorter item),
    ``n_items``, ``items_sha256`` (digest of the ids found, sorted as text) and
    ``contaminated`` (at least one word in twenty is hit).  Null texts have no words.  An
    item without an id counts for ``n_hit`` alone.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text")
    listed = materialise(items.mapInArrow(
        _item_windows, "item string, print long, window long, words int").distinct(), "benchmark-windows")
    lengths = sorted(r[0] for r in listed.filter(F.col("words") < WINDOW).select("words").distinct().collect())
    # Windows that occur in the same items have the same name, that of the first of them.
    same = ["n", "any", "sum"]
    sets = listed.groupBy("window", "words").agg(
        F.count("item").alias("n"), F.bit_xor(F.xxhash64("item")).alias("any"),
        F.sum(F.xxhash64(F.lit(1), "item").cast("decimal(38,0)")).alias("sum"))
    names = sets.groupBy(*same).agg(F.min(F.struct("window", "words")).alias("items"))
    windows = materialise(sets.join(names, same).select("window", "words", "items"), "benchmark-items")

    key = F.struct("doc_id", F.xxhash64("text").alias("hash")).alias("doc")
    texts = docs.select(key, "text")
    hit = "array<struct<at:long,window:long,words:int>>"
    found = materialise(texts.mapInArrow(
        _document_windows(lengths, _filter(listed)),
        f"doc {texts.schema['doc'].dataType.simpleString()}, n_words long, hits {hit}").distinct(), "document-windows")
    hits = materialise(found.select("doc", F.inline("hits")).join(windows, ["window", "words"]).select(
        "doc", "at", (F.col("at") + F.col("words")).alias("end"), "items"), "benchmark-hits")

    # Each window adds the words that none before it has reached.
    before = Window.partitionBy("doc").orderBy("at", "end").rowsBetween(Window.unboundedPreceding, -1)
    new = F.col("end") - F.greatest("at", F.coalesce(F.max("end").over(before), F.col("at")))
    covered = hits.select("doc", F.greatest(new, F.lit(0)).alias("new")).groupBy("doc").agg(F.sum("new").alias("n_hit"))
    held = hits.select("doc", "items").distinct().join(listed.select(
        F.struct("window", "words").alias("items"), "item").filter("item is not null"), "items").select("doc", "item")
    held = held.distinct().groupBy("doc").agg(F.sort_array(F.collect_list("item")).alias("listed"))
    hit_docs = covered.join(held, "doc", "left")
    result = found.select("doc", "n_words").join(hit_docs, "doc", "left").select(
        "doc", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("listed"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("listed", ","), F.lit("")), 256).alias("items_sha256"))
    rows = docs.select(F.struct("*").alias("row"), key).alias("d").join(
        result.alias("r"), F.col("d.doc.hash").eqNullSafe(F.col("r.doc.hash"))
        & F.col("d.doc.doc_id").eqNullSafe(F.col("r.doc.doc_id")))
    return rows.select("row", "n_words", "n_hit", "n_items", "items_sha256", (
        (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))
