"""Draw documents that resemble a target corpus, by importance resampling.

A text's features are its runs of consecutive words, dealt into buckets by their CRC.  How much
more common each bucket is in the target than in the documents gives its gain, and a document's
weight is the mean gain of its features.  Gumbel noise added to the weights turns the highest
scores into a random draw without replacement.

Most of a text is made of few words.  The CRC states of the frequent words and pairs of words are
sent to every task, and everything else is computed where it stands.  Both ways give the same
bucket, so the totals are exact whatever counts as frequent.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from synclens.llm.text import materialise, word_lists

# Words end at every ASCII character that is neither a letter nor a digit.
SEPARATORS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
# Frequent words, and as many pairs, that every task knows, and their most bytes.
HEAD = 20_000
HEAD_BYTES = 64
# Different features that a task counts before it forgets the rarer half.
COUNTED = 200_000

Head = tuple[dict[bytes, int], dict[tuple[bytes, bytes], int]]


def _frequent(longest: int):
    """Each task's most frequent words, and pairs of words if runs are longer than one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [Counter(), Counter()]
        for batch in batches:
            for _, words, carried in word_lists(batch["text"], SEPARATORS, longest - 1):
                kinds[0].update(words[carried:])
                if longest > 1:
                    kinds[1].update(zip(words[max(carried - 1, 0):], words[max(carried, 1):]))
                for k, counts in enumerate(kinds):
                    if len(counts) > COUNTED:
                        kinds[k] = Counter(dict(counts.most_common(COUNTED // 2)))
        for counts in kinds:
            found = [(f if isinstance(f, tuple) else (f,), n) for f, n in counts.most_common(HEAD)]
            found = [(f, n) for f, n in found if sum(map(len, f)) <= HEAD_BYTES]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f for f, _ in found], pa.list_(pa.binary())),
                 pa.array([n for _, n in found], pa.int64())], ["words", "n"])
    return run


def frequent_states(texts: DataFrame, longest: int) -> Head:
    """CRC states of the most frequent words and pairs of words in the column ``text``."""
    counts = texts.mapInArrow(_frequent(longest), "words array<binary>, n long").groupBy("words").agg(
        F.sum("n").alias("n"))
    head: Head = {}, {}
    for size in range(1, min(longest, 2) + 1):
        top = counts.filter(F.size("words") == size).orderBy(F.desc("n"), "words").limit(HEAD)
        for (words,) in top.select("words").collect():
            state = crc32(b" ".join(words))
            if size == 1:
                head[0][bytes(words[0])] = state
            else:
                head[1][bytes(words[0]), bytes(words[1])] = state
    return head


def run_states(words: list[bytes], carried: int, longest: int, head: Head) -> Iterator[list[int]]:
    """CRC of every run of up to ``longest`` words, joined by a space.

    Runs that end within the first ``carried`` words are left out.  A run's CRC goes on from that
    of the same run without its last word.
    """
    known, pairs = head
    state = [known.get(w) or crc32(w) for w in words]
    yield state[carried:]
    for size in range(2, longest + 1):
        last = words[size - 1:]
        if size == 2:
            state = [pairs.get((a, b)) or crc32(b" " + b, s) for a, b, s in zip(words, last, state)]
        else:
            state = [crc32(b" " + w, s) for w, s in zip(last, state)]
        yield state[max(carried - size + 1, 0):]


def bucket_totals(texts: DataFrame, buckets: int, longest: int, head: Head) -> DataFrame:
    """How many features of the column ``text`` each bucket holds: ``bucket, n``."""
    shared = texts.sparkSession.sparkContext.broadcast(head)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, words, carried in word_lists(batch["text"], SEPARATORS, longest - 1):
                for states in run_states(words, carried, longest, shared.value):
                    total += np.bincount(np.array(states, np.int64) % buckets, minlength=buckets)
        full = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(total[full])], ["bucket", "n"])

    return texts.mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, buckets: int) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the documents.

    Both tables hold ``bucket, n``.  Every bucket counts as one feature more than it has.
    """
    every = docs.sparkSession.range(buckets).withColumnRenamed("id", "bucket")
    both = every.join(docs.withColumnRenamed("n", "s"), "bucket", "left").join(
        target.withColumnRenamed("n", "t"), "bucket", "left").fillna(0, ["s", "t"])
    found = both.select("bucket", "s", "t").toArrow()
    place, s, t = (found[c].to_numpy() for c in ("bucket", "s", "t"))
    gains = np.zeros(buckets, np.int64)
    all_s, all_t = float(s.sum() + buckets), float(t.sum() + buckets)
    gains[place] = np.floor(1000 * np.log((t + 1.0) * all_s / ((s + 1.0) * all_t)))
    return gains


def _weigh(gains: np.ndarray, longest: int, shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros((3, batch.num_rows), np.int64)
            for row, words, carried in word_lists(batch["text"], SEPARATORS, longest - 1):
                found[0, row] += len(words) - carried
                for states in run_states(words, carried, longest, shared.value):
                    found[1, row] += len(states)
                    found[2, row] += gains[np.array(states, np.int64) % len(gains)].sum()
            # Whole division goes down, also below zero.
            weight = found[2] // np.maximum(found[1], 1)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(found[0]), pa.array(found[1]), pa.array(weight)],
                ["doc_id", "n_words", "n_features", "weight"])
    return run


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of standard Gumbel noise, drawn from the id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.left(digest, F.lit(8)), 16, 10).cast("long") + F.lit(0.5)) / F.lit(2.0**32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def with_ranks(scored: DataFrame, percent: int) -> DataFrame:
    """Add ``rank``, from 1, to the highest ``percent`` of the ``eligible`` rows by ``score``.

    Ties go to the smaller ``doc_id``, null last.  Scores are whole numbers in a range that does not
    grow with the data, so counting how many rows lie above each score orders all rows without
    gathering them.
    """
    above = Window.orderBy(F.desc("score"))
    levels = scored.filter("eligible").groupBy("score").agg(F.count("*").alias("n"))
    levels = levels.select("score", (F.sum("n").over(above) - F.col("n")).alias("above"),
                           F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100).alias("drawn"))
    levels = levels.filter("above < drawn").withColumn("eligible", F.lit(True))
    near = scored.join(levels, ["score", "eligible"], "left")
    place = F.row_number().over(Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_last()))
    ranked = near.filter("above is not null").withColumn("rank", F.col("above") + place)
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= F.col("drawn"), F.col("rank")))
    rest = near.filter("above is null").withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).drop("above", "drawn", "eligible")


def importance_draw(docs: DataFrame, target: DataFrame, longest: int = 2, buckets: int = 10_000,
                    percent: int = 10, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Rank the documents of a random draw that follows the target's word frequencies.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``.  Features are all runs of up to
    ``longest`` words.  Returns per document ``doc_id``; ``n_features``; ``weight``, the mean gain of
    its features rounded down; ``score``, the weight with noise; and ``rank`` among the ``percent``
    of all documents with ``least_words`` words that are drawn, null for the others.  A null text
    has no features and weight 0.  Rows that repeat an id have the same noise.
    """
    texts = docs.select("text")
    head = frequent_states(texts, longest)
    shared = docs.sparkSession.sparkContext.broadcast(head)
    gains = bucket_gains(bucket_totals(texts, buckets, longest, head),
                         bucket_totals(target.select("text"), buckets, longest, head), buckets)
    rows = docs.select("doc_id", "text")
    weighed = rows.mapInArrow(_weigh(gains, longest, shared), rows.select("doc_id").schema.add(
        "n_words", "long").add("n_features", "long").add("weight", "long"))
    scored = materialise(weighed.select(
        "doc_id", "n_features", "weight", (F.col("weight") + gumbel_noise(F.col("doc_id"), seed)).alias("score"),
        (F.col("n_words") >= least_words).alias("eligible")), "importance-scores")
    return with_ranks(scored, percent).select("doc_id", "n_features", "weight", "score", "rank")
