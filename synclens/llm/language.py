"""Language identification by prediction with partial matching.

Each language keeps a tree of byte contexts: how often each byte followed the last two
bytes, the last byte, and no context.  A text's code length in a language is the sum over its
bytes of ``-log2`` of their probability there.  A byte that its longest known context has not
seen is coded by an escape and then in the next shorter one.  The counts are frozen after
training, so a byte's code length depends on its last two bytes alone, and whole batches are
scored by table lookup.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from synclens.llm.text import SLICE, text_bytes, worker_state

UNKNOWN = "und"
# Texts per language that train its tree.
TRAINING_TEXTS = 2000
# Code lengths are whole multiples of 1/UNIT bit, so that their sums are exact.
UNIT = 1024
# Per language: its name, its contexts, and how often each occurs, as packed numbers.
Model = tuple[tuple[str, bytes, bytes], ...]


def _contexts(data: np.ndarray, rows: np.ndarray, at: int) -> np.ndarray:
    """Each byte of a slice with the two before it in its text, as one number.

    Zeros stand before the start of a text.
    """
    code = data[at:at + SLICE].astype(np.int32)
    first = rows[np.searchsorted(rows, at - 1):np.searchsorted(rows, at + len(code))] - at
    for back in (1, 2):
        earlier = data[max(at - back, 0):at + len(code) - back]
        before = np.zeros(len(code), np.int32)
        before[len(code) - len(earlier):] = earlier
        for place in (first, first + 1)[:back]:
            before[place[(place >= 0) & (place < len(code))]] = 0
        code |= before << (8 * back)
    return code


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, rows = text_bytes(batch["text"])
        langs = batch["lang"].dictionary_encode()
        of_row = langs.indices.to_numpy()
        for at in range(0, len(data), SLICE):
            codes = _contexts(data, rows, at)
            ends = np.clip(rows, at, at + len(codes))
            of_byte = np.repeat(of_row, np.diff(ends))
            for k, lang in enumerate(langs.dictionary.to_pylist()):
                code, n = np.unique(codes[of_byte == k], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(code), pa.string()), pa.array(code), pa.array(n)],
                    ["lang", "code", "n"])


def train(labelled: DataFrame, texts: int = TRAINING_TEXTS) -> Model:
    """Count byte contexts of each language.

    ``labelled`` has ``text`` and ``lang``; rows with a null are skipped.  A language with
    more than about ``texts`` rows is represented by an even sample of that size, chosen by
    hash.
    """
    rows = labelled.dropna(subset=["text", "lang"]).select("text", "lang")
    sizes = rows.groupBy("lang").agg(F.count("*").alias("n"))
    part = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    # One row for each language that the model will hold.
    sample = rows.join(F.broadcast(sizes), "lang").filter(part * F.col("n") < texts).select("text", "lang")
    counts = sample.mapInArrow(_count, "lang string, code int, n long")
    found = counts.groupBy("lang", "code").agg(F.sum("n").alias("n")).toArrow()
    langs, codes, n = (found[c].to_numpy() for c in ("lang", "code", "n"))
    return tuple((lang, codes[langs == lang].astype(np.int32).tobytes(),
                  n[langs == lang].astype(np.int64).tobytes()) for lang in sorted(set(langs)))


def _shorten(codes: np.ndarray, counts: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Counts of the codes cut to their last ``bits`` bits."""
    kept, which = np.unique(codes & ((1 << bits) - 1), return_inverse=True)
    return kept, np.bincount(which, counts).astype(np.int64)


def _order(codes: np.ndarray, counts: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Bits of each seen byte in its context, and of the escape from each context."""
    size = 1 << (8 * order)
    total = np.bincount(codes >> 8, counts, size)
    distinct = np.bincount(codes >> 8, minlength=size)
    escape = np.zeros(size)
    seen = total > 0
    escape[seen] = np.log2((total + distinct)[seen] / distinct[seen])
    return np.log2((total + distinct)[codes >> 8] / counts), escape


class _Scorer:
    """Code lengths of every byte after every two bytes, in all languages."""

    def __init__(self, model: Model) -> None:
        self.langs = [lang for lang, _, _ in model]
        trees = [(np.frombuffer(codes, np.int32), np.frombuffer(n, np.int64)) for _, codes, n in model]
        seen = np.unique(np.concatenate([codes for codes, _ in trees]))
        self.place = np.full(1 << 24, -1, np.int32)
        self.place[seen] = np.arange(len(seen))
        self.known = np.zeros((len(seen), len(trees)), np.int32)
        self.short = np.zeros((1 << 16, len(trees)), np.int32)
        self.escape = np.zeros((1 << 16, len(trees)), np.int32)
        for k, (codes, counts) in enumerate(trees):
            bits = np.full(256, 8.0)
            for order in (0, 1):
                own, n = _shorten(codes, counts, 8 * order + 8)
                cost, escape = _order(own, n, order)
                bits = (escape[:, None] + bits.reshape(-1, 256)).ravel()
                bits[own] = cost
                bits = np.tile(bits, 256) if order == 0 else bits
            cost, escape = _order(codes, counts, 2)
            self.short[:, k] = np.rint(bits * UNIT)
            self.escape[:, k] = np.rint(escape * UNIT)
            self.known[:, k] = self.escape[seen >> 8, k] + self.short[seen & 0xFFFF, k]
            self.known[np.searchsorted(seen, codes), k] = np.rint(cost * UNIT)

    def __call__(self, data: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Code length of each text in each language."""
        total = np.zeros((len(rows) - 1, len(self.langs)), np.int64)
        full = np.flatnonzero(np.diff(rows))
        for at in range(0, len(data), SLICE):
            code = _contexts(data, rows, at)
            place = self.place[code]
            bits = self.known[place]
            new = np.flatnonzero(place < 0)
            bits[new] = self.escape[code[new] >> 8] + self.short[code[new] & 0xFFFF]
            own = full[(rows[full + 1] > at) & (rows[full] < at + SLICE)]
            total[own] += np.add.reduceat(bits, np.maximum(rows[own] - at, 0), axis=0, dtype=np.int64)
        return total


def has_letters(text: Column) -> Column:
    """Whether a text has any letter; a null has none."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Predict the language of each text.

    ``docs`` has ``text`` and any other columns; each row comes back as the struct ``row``
    with ``lang_pred`` and ``score``, the probability of that language among the known ones.
    A null text, or one without any letter, is ``und`` with score 0, as is every text where
    no language is known.  Equal code lengths go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, score = np.full(batch.num_rows, UNKNOWN, object), np.zeros(batch.num_rows)
            worded = np.flatnonzero(batch["worded"].to_numpy(zero_copy_only=False))
            if shared.value and len(worded):
                scorer = worker_state(shared.value, lambda: _Scorer(shared.value))
                bits = scorer(*text_bytes(batch["row"].field("text")))[worded] / UNIT
                best = bits.argmin(axis=1)
                names[worded] = np.array(scorer.langs, object)[best]
                odds = np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000))
                score[worded] = 1 / odds.sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(names, pa.string()), pa.array(score)],
                ["row", "lang_pred", "score"])

    rows = docs.select(F.struct("*").alias("row"), has_letters(F.col("text")).alias("worded"))
    return rows.mapInArrow(run, rows.select("row").schema.add("lang_pred", "string").add(
        "score", "double"))
