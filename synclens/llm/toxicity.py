"""Score texts for toxicity, and find the sentences that make them so.

Labels say whether a whole document is toxic, not which of its sentences is.  Each sentence gets
its own probability, from the words and word beginnings in it.  A document is toxic unless all of
its sentences are harmless, so their probabilities are joined by a noisy-or, and the document
labels train the weights through it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Container, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Labelled documents of each kind that train the weights.
TRAINING_TEXTS = 4000
# Words count whole and by their first letters, so that other forms of a word are known too.
STEMS = (3, 4, 5)
LONGEST_WORD = 32
# Features must occur in so many training documents, and this many standard errors more or less
# often in toxic ones.
LEAST_DOCS = 3
LEAST_Z = 3.5
MOST_FEATURES = 1 << 16
STEPS = 400
RATE = 0.1
# Pulls weights towards zero, so that one seen in few documents stays small.
DECAY = 1e-4
# A sentence without any known feature is harmless; one with some starts from these odds.
START = -2.0
# A sentence ends at its mark or with its line.
SENTENCE = re.compile(r"[^.!?\n\v\f\r]+")
WORD = re.compile(r"[^\W_]+")

# Weight of every known feature, and the weight that all sentences with a feature share.
Model = tuple[dict[str, float], float]


def word_features(word: str) -> Iterator[str]:
    """A lower-case word, and its first letters marked by a star."""
    if len(word) <= LONGEST_WORD:
        yield word
    for size in STEMS:
        if len(word) > size:
            yield word[:size] + "*"


def _document_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for toxic, text in zip(batch["toxic"].to_pylist(), batch["text"]):
            words = {w for s in SENTENCE.finditer((text.as_py() or "").lower()) for w in WORD.findall(s[0])}
            found = list({f for w in words for f in word_features(w)})
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.string()), pa.array([toxic] * len(found), pa.int32())], ["feature", "toxic"])


def telling_features(sample: DataFrame, sizes: dict[int, int]) -> list[str]:
    """Features that are clearly more, or less, common in toxic documents of the sample.

    ``sizes`` says how many documents of each label it has.
    """
    counts = sample.mapInArrow(_document_features, "feature string, toxic int").groupBy("feature").agg(
        *[F.count_if(F.col("toxic") == k).alias(f"n{k}") for k in (0, 1)])
    shares = [F.col(f"n{k}") / F.lit(float(max(sizes.get(k, 0), 1))) for k in (0, 1)]
    joint = (F.col("n0") + F.col("n1")) / F.lit(float(sum(sizes.values())))
    error = F.sqrt(joint * (1 - joint) * F.lit(sum(1 / max(sizes.get(k, 0), 1) for k in (0, 1))))
    z = F.abs(shares[1] - shares[0]) / F.when(error > 0, error)
    top = counts.filter(F.col("n0") + F.col("n1") >= LEAST_DOCS).withColumn("z", z).filter(
        F.col("z") >= LEAST_Z).orderBy(F.desc("z"), "feature").limit(MOST_FEATURES)
    return sorted(r[0] for r in top.select("feature").collect())


def _sentences(text: str, known: _Known) -> Iterator[tuple[int, int, list[str]]]:
    """Start, end and known features of each sentence that has any, each feature once."""
    for sentence in SENTENCE.finditer(text):
        found = {f for w in WORD.findall(sentence[0].lower()) for f in known[w]}
        if found:
            yield *sentence.span(), sorted(found)


def _bags(features: list[str]):
    """Feature numbers of each different sentence of a document, with its label."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {f: k for k, f in enumerate(features)}
        known = _Known(place)
        for batch in batches:
            bags = [sorted({tuple(place[f] for f in found) for _, _, found in _sentences(t.as_py() or "", known)})
                    for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["toxic"], pa.array(bags, pa.list_(pa.list_(pa.int32())))], ["toxic", "bags"])
    return run


def fit(bags: list[list[list[int]]], toxic: np.ndarray, size: int) -> tuple[np.ndarray, float]:
    """Weights of ``size`` features, and the shared one, that best explain the documents' labels.

    ``bags`` holds the features of each sentence of each document.  The log-likelihood of
    the labels is climbed by a fixed number of Adam steps.
    """
    docs = np.repeat(np.arange(len(bags)), [len(b) for b in bags])
    sentences = [s for b in bags for s in b]
    lengths = np.array([len(s) for s in sentences], np.int64)
    of = np.repeat(np.arange(len(sentences)), lengths)
    feature = np.array([f for s in sentences for f in s], np.int64)
    weight, mean, square = (np.zeros(size + 1) for _ in range(3))
    weight[size] = START
    share = 1 / len(bags)
    for step in range(1, STEPS + 1):
        score = np.bincount(of, weight[feature], len(sentences)) + weight[size]
        p = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        # Log of the probability that all sentences of a document are harmless.
        harmless = np.bincount(docs, np.log1p(-np.minimum(p, 1 - 1e-12)), len(bags))
        clean = np.exp(harmless)
        pull = np.where(toxic == 1, clean / np.maximum(1 - clean, 1e-9), -1.0) * share
        by_sentence = pull[docs] * p
        slope = np.append(np.bincount(feature, by_sentence[of], size), by_sentence.sum())
        slope[:size] -= DECAY * weight[:size]
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weight += RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-9)
    return weight[:size], float(weight[size])


def train(docs: DataFrame, labels: DataFrame, texts: int = TRAINING_TEXTS) -> Model:
    """Learn weights from labelled documents.

    ``docs`` has ``doc_id, text`` and ``labels`` has ``doc_id, toxic``; other labels than 0 and 1 are
    skipped.  About ``texts`` documents of each label are used, chosen by a hash of the id.
    Without labelled documents nothing is known.
    """
    labels = labels.filter("doc_id is not null and toxic in (0, 1)").select(
        "doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    sizes = labels.groupBy("toxic").agg(F.count("*").alias("n"))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    # One row for each label, then a bounded number of ids.
    chosen = labels.join(F.broadcast(sizes), "toxic").filter(part * F.col("n") < texts).select("doc_id", "toxic")
    sample = docs.join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    counts = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    features = telling_features(sample, counts) if counts else []
    if not features:
        return {}, START
    found = sample.mapInArrow(_bags(features), "toxic int, bags array<array<int>>").toArrow()
    order = sorted(zip(found["bags"].to_pylist(), found["toxic"].to_pylist()))
    weight, shared = fit([b for b, _ in order], np.array([t for _, t in order]), len(features))
    return dict(zip(features, weight.tolist())), shared


class _Known(dict):
    """The known features of each word met so far."""

    def __init__(self, features: Container[str]) -> None:
        super().__init__()
        self.features = features

    def __missing__(self, word: str) -> tuple[str, ...]:
        if len(self) > 1 << 18:
            self.clear()
        self[word] = found = tuple(f for f in word_features(word) if f in self.features)
        return found


def toxicity(docs: DataFrame, model: Model, least: float = 0.5) -> DataFrame:
    """Score every text from 0 to 1, the probability that it is toxic.

    ``docs`` has ``doc_id`` and ``text``.  Returns ``doc_id``, ``score`` and ``sentences``, the start,
    end (in characters, exclusive) and score of each sentence that scores ``least`` or more by
    itself.  A null or empty text, or one without any known feature, scores 0.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, shared = broadcast.value
        known = _Known(weight)
        for batch in batches:
            scores, spans = [], []
            for text in batch["text"]:
                harmless, located = 0.0, []
                for start, end, found in _sentences(text.as_py() or "", known):
                    odds = shared + sum(weight[f] for f in found)
                    p = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
                    harmless += math.log1p(-p)
                    if p >= least:
                        located.append({"start": start, "end": end, "score": p})
                scores.append(-math.expm1(harmless))
                spans.append(located)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64()), pa.array(
                spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])))],
                ["doc_id", "score", "sentences"])

    rows = docs.select("doc_id", "text")
    added = StructType.fromDDL("score double, sentences array<struct<start:int,end:int,score:double>>")
    return rows.mapInArrow(run, StructType(rows.select("doc_id").schema.fields + added.fields))
