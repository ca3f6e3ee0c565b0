"""Find phrases whose words occur together more often than their single counts explain.

Text repeats itself, so it is parsed before anything is counted.  Certain word endings trigger the
end of a chunk, wherever they occur, and equal passages therefore fall into equal chunks.  The
different chunks and how often each occurs are the dictionary of the corpus.  Phrases are counted
inside each chunk once and weighted by its frequency.  A chunk starts with the last words of the
one before, and a phrase counts where it ends, so those across a border count exactly once.

Longer phrases are only counted where both of their shorter parts may be frequent.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from synclens.llm.text import in_slices, materialise, text_bytes

UNKNOWN = "und"
# Phrases do not cross these characters.
BREAKS = ".,;:!?\n\v\f\r"
# One word ending in so many ends a chunk, and no chunk has more words than this.
TRIGGER = 32
CHUNK_WORDS = 4096
# Different phrases that a task counts before it hands them on.
COUNTED = 300_000
# Parts of a language's phrases that are ordered side by side.
PARTS = 64
# Bits of the filter of frequent phrases, of a fixed 16 megabytes.
FILTER_BITS = 27
_LETTERS = np.frombuffer(bytes(range(256)).lower(), np.uint8).copy()
_LETTERS[list(BREAKS.encode())] = ord(".")
_LETTERS[9] = ord(" ")


def _parse(longest: int):
    """Chunks of every text, and how many bytes of each repeat the chunk before."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            data, rows = text_bytes(batch["text"])
            data = np.append(_LETTERS[data], np.uint8(ord(" ")))
            inside = (data != ord(" ")) & (data != ord("."))
            first = inside.copy()
            first[1:] &= ~inside[:-1]
            starts = np.unique(np.concatenate([np.flatnonzero(first), rows[:-1][inside[rows[:-1]]]]))
            if not len(starts):
                continue
            words = np.searchsorted(starts, rows)
            row = np.searchsorted(words, np.arange(len(starts)), side="right") - 1
            # A word ends before the next gap or with its row.
            gaps = np.append(np.flatnonzero(~inside), len(data))
            ends = np.minimum(gaps[np.searchsorted(gaps, starts)], rows[row + 1])
            ending = sum(data[ends - k].astype(np.uint64) << np.uint64(8 * k - 8) for k in (1, 2, 3) if len(ends))
            cut = (ending * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
            place = np.arange(len(starts)) - words[row]
            last = (cut % np.uint64(TRIGGER) == 0) | (place % CHUNK_WORDS == CHUNK_WORDS - 1)
            last[words[1:][np.diff(words) > 0] - 1] = True
            last = np.flatnonzero(last)
            begin = np.append(0, last[:-1] + 1)
            lead = np.maximum(begin - longest + 1, words[row[begin]])
            raw = data.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch["lang"].take(pa.array(row[begin])), pa.array((starts[begin] - starts[lead]).astype(np.int32)),
                 pa.array([raw[a:b] for a, b in zip(starts[lead].tolist(), ends[last].tolist())], pa.binary())],
                ["lang", "lead", "chunk"])
    return run


def parse(docs: DataFrame, longest: int) -> DataFrame:
    """The dictionary of chunks: ``lang, lead, chunk, n``.

    ``docs`` has ``text`` and ``lang``.  The first ``lead`` bytes of a chunk repeat the one before it.
    """
    texts = docs.select("text", F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"))
    chunks = texts.mapInArrow(_parse(longest), "lang string, lead int, chunk binary")
    return chunks.groupBy("lang", "lead", "chunk").agg(F.count("*").alias("n"))


class _Frequent(dict):
    """Whether each word met so far may be frequent, and the same test for longer phrases."""

    def __init__(self, bits: np.ndarray) -> None:
        super().__init__()
        self.bits = bits.tobytes()

    def __missing__(self, word: bytes) -> bool:
        if len(self) > COUNTED:
            self.clear()
        self[word] = found = word != b"." and bool(self.test([word])[0])
        return found

    def test(self, phrases: list[bytes]) -> list[int]:
        bits, last = self.bits, (1 << FILTER_BITS) - 1
        return [bits[(at := crc32(p) & last) >> 3] >> (at & 7) & 1 for p in phrases]


def _phrases(chunk: bytes, lead: int, size: int, frequent: _Frequent | None) -> list[bytes]:
    """Phrases of ``size`` words that end after the first ``lead`` bytes, with frequent parts only."""
    if size == 1:
        return chunk[lead:].replace(b".", b" ").split()
    known = len(chunk[:lead].replace(b".", b" . ").split())
    words = chunk.replace(b".", b" . ").split()[max(known - size + 1, 0):]
    parts = words
    for k in range(1, size - 1):
        parts = [a + b" " + b for a, b in zip(parts, words[k:])]
    fits = [frequent[w] for w in words] if size == 2 else frequent.test(parts)
    return [a + b" " + b for a, b, x, y in zip(parts, words[size - 1:], fits, fits[1:])
            if x and y and b != b"." and b"." not in a]


def _count(size: int, bits):
    """Weighted counts of phrases, those of a task added up in parts."""
    def handed(counts: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, found in counts.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found), pa.string()), pa.array(list(found), pa.binary()).cast(pa.string()),
                 pa.array(list(found.values()), pa.int64())], ["lang", "phrase", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = _Frequent(bits.value) if bits else None
        counts: dict[str, Counter] = {}
        for batch in batches:
            for lang, lead, chunk, n in zip(*(batch[c].to_pylist() for c in ("lang", "lead", "chunk", "n"))):
                found = _phrases(chunk, lead, size, frequent)
                own = counts.get(lang)
                if own is None:
                    own = counts[lang] = Counter()
                if n == 1:
                    own.update(found)
                else:
                    for phrase in found:
                        own[phrase] += n
                if len(own) > COUNTED:
                    yield from handed({lang: counts.pop(lang)})
        yield from handed(counts)
    return run


def phrase_counts(chunks: DataFrame, size: int, shorter: DataFrame | None) -> DataFrame:
    """How often each phrase of ``size`` words occurs: ``lang, phrase, n``.

    ``shorter`` holds the frequent phrases with one word less.  They pass through a filter of fixed
    size, so phrases with a rare part may stay, but none with frequent parts is lost.
    """
    bits = None
    if shorter is not None:
        place = F.crc32(F.col("phrase").cast("binary")).bitwiseAND((1 << FILTER_BITS) - 1) + 1
        found = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
        for bucket, part in shorter.groupBy(F.bitmap_bucket_number(place)).agg(
                F.bitmap_construct_agg(F.bitmap_bit_position(place))).toLocalIterator():
            found[(bucket - 1) * len(part):bucket * len(part)] = np.frombuffer(part, np.uint8)
        bits = chunks.sparkSession.sparkContext.broadcast(found)
    counts = chunks.mapInArrow(_count(size, bits), "lang string, phrase string, n long")
    return counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, covered: int = 50,
                 most: int = 2000) -> DataFrame:
    """The phrases of each language whose parts are most bound to each other.

    ``docs`` has ``text`` and ``lang``; a null language is ``und`` and a null text has no words.  A
    phrase has 2 to ``longest`` words of one piece of text, and occurs ``least`` times or more.  Cut in
    two parts that occur ``l`` and ``r`` times, a phrase with ``a`` occurrences scores the whole part
    of a million times ``a * a / (l * r)``, and the cut with the lowest score counts.  A phrase is left out if a
    longer one makes up ``covered`` percent of its occurrences.

    Returns the ``most`` best of each language: ``lang, rank, phrase, a, l, r, n, score``, where ``n``
    is the number of all words in the language.  Exact for counts up to 10^16.
    """
    chunks = materialise(parse(docs, longest), "chunks")
    words = materialise(phrase_counts(chunks, 1, None), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    sizes = [words.filter(F.col("n") >= least)]
    for size in range(2, longest + 1):
        sizes.append(materialise(phrase_counts(chunks, size, sizes[-1]).filter(F.col("n") >= least), "phrases"))
    known = sizes[0].withColumn("size", F.lit(1))
    for size, counts in enumerate(sizes[1:], 2):
        known = known.unionByName(counts.withColumn("size", F.lit(size)))
    phrases = known.filter("size > 1")

    part = known.select("lang", F.col("phrase").alias("part"), F.col("n").alias("times"))
    cuts = phrases.select(
        "lang", "phrase", F.col("n").alias("a"), "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', k)")).withColumn(
        "rest", F.expr("substring_index(phrase, ' ', k - size)"))
    cuts = cuts.join(part.withColumnsRenamed({"part": "first", "times": "l"}), ["lang", "first"]).join(
        part.withColumnsRenamed({"part": "rest", "times": "r"}), ["lang", "rest"])
    score = F.expr("(cast(a as decimal(16)) * cast(a as decimal(16)) * 1000000bd) div "
                   "(cast(l as decimal(19)) * cast(r as decimal(19)))")
    best = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.expr("""flatten(transform(sequence(2, size - 1), s -> transform(sequence(0, size - s), i ->
        array_join(slice(split(phrase, ' '), i + 1, s), ' '))))""")
    longer = phrases.filter("size > 2").select("lang", "n", F.explode(inner).alias("phrase")).groupBy(
        "lang", "phrase").agg(F.max("n").alias("longer"))
    best = best.join(longer, ["lang", "phrase"], "left").filter(
        F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))
    # The best of each part of a language come first, so that no task orders all of its phrases.
    order = [F.desc("cut.score"), F.desc("a"), "phrase"]
    for part in (["lang", F.crc32(F.col("phrase").cast("binary")) % PARTS], ["lang"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*part).orderBy(*order)))
        best = best.filter(F.col("rank") <= most)
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r",
        F.col("total").alias("n"), "cut.score")
