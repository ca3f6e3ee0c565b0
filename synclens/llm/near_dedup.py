"""Near duplicates of texts by b-bit MinHash.

A text is the set of its word sequences of one length.  ``HASHES`` minima stand for the set:
groups of them make keys, and two texts that agree on any key are candidates.  Two bits of every
minimum are packed into a short signature, from whose agreement the similarity of candidates is
estimated, allowing for chance.  Pairs whose estimate comes near the threshold are decided on
their full sets.

The size of the groups follows from the threshold: a pair that just reaches it shares no key with
a probability of 3 in 10 million, both at 0.8 and at 0.85.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from synclens.llm.components import components
from synclens.llm.text import WordHasher, gram_hashes, in_slices, materialise, text_bytes, word_hasher

HASHES = 192
# Probability with which a pair at the threshold may share no key.
MISSED = 1e-6
BITS = 2
CHANCE = 2.0 ** -BITS
# Texts and word sequences of a candidate group that are compared at a time.
BLOCK = 1000
BLOCK_SHINGLES = 1 << 21
# Members of a large group that stand in each of its blocks.
PIVOTS = 16
WHITE_SPACE = " \t\n\v\f\r"
MULTIPLIERS = np.random.default_rng(11).integers(0, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def key_layout(similar: int) -> tuple[int, int]:
    """Number of keys and of minima in each, for a threshold of ``similar`` percent.

    Keys of more minima make fewer candidates, so they have as many as ``MISSED`` allows.
    """
    rows = max((r for r in range(1, HASHES + 1)
                if (1 - (similar / 100) ** r) ** (HASHES // r) <= MISSED), default=1)
    return HASHES // rows, rows


def estimate_margin(similar: int) -> float:
    """Five standard errors of the estimate at the threshold, rounded up to a hundredth."""
    agree = CHANCE + (1 - CHANCE) * similar / 100
    return math.ceil(500 * math.sqrt(agree * (1 - agree) / HASHES) / (1 - CHANCE)) / 100


def shingle_sets(hasher: WordHasher, texts: pa.Array, shingle: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's sequences of ``shingle`` words."""
    words, bounds = hasher(*text_bytes(texts))
    grams = gram_hashes(words, shingle)
    return [np.unique(grams[a:b - shingle + 1]) if b - a >= shingle else gram_hashes(words[a:b], int(b - a))
            if b > a else grams[:0] for a, b in zip(bounds[:-1], bounds[1:])]


def _minima(sets: list[np.ndarray]) -> np.ndarray:
    """The minimum of every hash function over each of the sets, which are not empty."""
    found = np.zeros((len(sets), HASHES), np.uint64)
    ends = np.cumsum([len(s) for s in sets])
    at = 0
    while at < len(sets):
        # As many sets as fit the processor's cache.
        upto = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + 32_768)))
        values = np.concatenate(sets[at:upto])
        starts = np.append(0, ends[at:upto - 1] - (ends[at - 1] if at else 0))
        for j, factor in enumerate(MULTIPLIERS):
            found[at:upto, j] = np.minimum.reduceat(values * factor, starts)
        at = upto
    return found


def _signatures(batches: Iterator[pa.RecordBatch], shingle: int, similar: int) -> Iterator[pa.RecordBatch]:
    hasher = word_hasher(WHITE_SPACE)
    n_keys, n_minima = key_layout(similar)
    weights = MULTIPLIERS[:n_minima]
    for batch in in_slices(batches):
        sets = shingle_sets(hasher, batch["text"], shingle)
        full = np.flatnonzero([len(s) for s in sets])
        minima = _minima([sets[i] for i in full])
        keys = minima[:, :n_keys * n_minima].reshape(-1, n_keys, n_minima)
        keys = (keys * weights).sum(axis=2, dtype=np.uint64)
        keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93) + np.arange(n_keys, dtype=np.uint64)
        # The low bits of a product say little of its size, so they are taken after a shift.
        low = (minima >> np.uint64(20)).astype(np.uint8) & (2**BITS - 1)
        packed = np.packbits(np.stack([low & 1, low >> 1], axis=2).reshape(len(full), -1), axis=1)
        sums = np.zeros((len(sets), 2), np.int64)
        for i in full:
            mixed = sets[i] ^ (sets[i] >> np.uint64(33))
            sums[i] = (sets[i].sum(dtype=np.uint64).view(np.int64),
                       (mixed * MULTIPLIERS[0]).sum(dtype=np.uint64).view(np.int64))
        bands: list = [None] * len(sets)
        bits: list = [None] * len(sets)
        for row, i in enumerate(full):
            bands[i], bits[i] = keys[row].view(np.int64), packed[row].tobytes()
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(sums[:, 0]),
             pa.array(sums[:, 1]), pa.array(bands, pa.list_(pa.int64())), pa.array(bits, pa.binary())],
            ["doc_id", "n_shingles", "sum_a", "sum_b", "bands", "bits"])


def _links(group: pa.Table, shingle: int, similar: int) -> pa.Table:
    """Links between texts of a block that ``known`` does not connect yet, as few as connect them."""
    ids, sets = group["id"].to_numpy(), shingle_sets(word_hasher(WHITE_SPACE), group["text"], shingle)
    least_estimate = similar / 100 - estimate_margin(similar)
    bits = np.frombuffer(b"".join(group["bits"].to_pylist()), np.uint64).reshape(len(ids), -1)
    size = np.array([len(s) for s in sets])
    starts = np.cumsum(size) - size
    known, values = np.unique(np.concatenate(sets), return_inverse=True)
    low = np.uint64(0x5555555555555555)
    _, heads, known_label = np.unique(group["known"].to_numpy(), return_index=True, return_inverse=True)
    label = heads[known_label]
    for i in range(len(ids) - 1):
        differ = bits[i + 1:] ^ bits[i]
        differ = np.bitwise_count((differ | (differ >> np.uint64(1))) & low).sum(axis=1)
        estimate = ((1 - differ / HASHES) - CHANCE) / (1 - CHANCE)
        near = i + 1 + np.flatnonzero(estimate >= least_estimate)
        near = near[label[near] != label[i]]
        if len(near):
            own = np.zeros(len(known), bool)
            own[values[starts[i]:starts[i] + size[i]]] = True
            if len(near) * 4 > len(ids):
                shared = np.add.reduceat(own[values], starts, dtype=np.int64)[near]
            else:
                shared = np.array([np.count_nonzero(own[values[starts[j]:starts[j] + size[j]]]) for j in near])
            linked = near[100 * shared >= similar * (size[i] + size[near] - shared)]
            if len(linked):
                label[np.isin(label, label[linked])] = label[i]
    least = ids.copy()
    np.minimum.at(least, label, ids)
    a, b = ids[heads], least[label[heads]]
    return pa.table({"a": a[a != b], "b": b[a != b]})


def _blocks(count: Column, shingles: Column) -> Column:
    """Number of blocks for so many texts with so many word sequences."""
    return F.ceil(F.greatest(count / BLOCK, shingles / BLOCK_SHINGLES)).cast("int")


def _unsettled(members: DataFrame, linked: DataFrame) -> DataFrame:
    """What is left to compare in groups of several blocks, given the links found so far.

    Most of a large group is connected by then.  Only texts outside its largest cluster can
    bring new links, so these, in ``parts`` of their own, meet every block of the group.
    """
    rows = members.filter("blocks > 1").join(
        linked.select("id", F.col("component").alias("known")), "id", "left").withColumn(
        "known", F.coalesce("known", "id"))
    clusters = rows.groupBy("component", "known").agg(
        F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"))
    rest = clusters.groupBy("component").agg(
        F.max(F.struct("n", "shingles", "known")).alias("main"), F.sum("n").alias("n"),
        F.sum("shingles").alias("shingles")).select(
        "component", F.col("main.known").alias("main"),
        _blocks(F.col("n") - F.col("main.n"), F.col("shingles") - F.col("main.shingles")).alias("parts"))
    rows = rows.join(rest.filter("parts > 0"), "component")
    columns = ["component", "id", "bits", "known"]
    every = rows.select(*columns, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "block")
    outside = rows.filter("known <> main").select(
        *columns, F.pmod(F.xxhash64(F.lit(2), "id"), F.col("parts")).cast("int").alias("part"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    return every.unionByName(outside).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, similar: int = 85) -> DataFrame:
    """Group documents that are linked, directly or through others, by near-equal texts.

    Two texts are linked if they share at least ``similar`` percent of all their sequences of
    ``shingle`` words.

    ``docs`` has ``doc_id`` and ``text``.  Returns per row ``doc_id``; ``n_shingles``, the size of
    its set; ``component_id``, the smallest ``doc_id`` it is linked with, its own included; and
    ``kept``, whether that is its own.  A text with fewer than ``shingle`` words is one sequence.
    A text without words, or a document without an id, is linked with nothing and kept.  Rows
    that repeat an id count as one document.
    """
    rows = materialise(docs.select("doc_id", "text").mapInArrow(
        lambda batches: _signatures(batches, shingle, similar),
        "doc_id long, n_shingles long, sum_a long, sum_b long, bands array<long>, bits binary"),
        "signatures")
    same = ["n_shingles", "sum_a", "sum_b"]
    # Texts with equal sets are one node, named by their smallest id.
    sets = materialise(rows.filter("doc_id is not null and n_shingles > 0").groupBy(*same).agg(
        F.min("doc_id").alias("id"), F.first("bands").alias("bands"), F.first("bits").alias("bits")),
        "distinct-sets")

    keys = sets.select("id", F.explode("bands").alias("key"))
    first = keys.groupBy("key").agg(F.min("id").alias("b"), F.count("*").alias("n")).filter("n > 1")
    groups = components(keys.join(first, "key").select(F.col("id").alias("a"), "b"))
    groups = groups.unionByName(groups.select(F.col("component").alias("id"), "component").distinct())
    members = materialise(groups.join(sets.select("id", "n_shingles", "bits"), "id"), "candidates")
    sizes = members.groupBy("component").agg(
        F.count("*").alias("n"), _blocks(F.count("*"), F.sum("n_shingles")).alias("blocks"))
    members = members.join(sizes, "component").withColumn(
        "block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    texts = docs.select(F.col("doc_id").alias("id"), "text")

    def links(blocks: DataFrame) -> DataFrame:
        return blocks.join(texts, "id").groupBy("component", "part", "block").applyInArrow(
            lambda group: _links(group, shingle, similar), "a long, b long")

    # A large group is first compared block by block.  The same few members stand in each
    # block, so that what is alike in different blocks is connected through them.
    pivot = F.pmod(F.xxhash64(F.lit(1), "id"), F.greatest(F.lit(PIVOTS), F.floor(F.col("n") / PIVOTS))) == 0
    linked = components(links(members.select(
        "component", "id", "bits", F.col("id").alias("known"), F.lit(0).alias("part"), F.explode(
            F.when(pivot, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block"))).alias("block"))))
    rest = materialise(_unsettled(members, linked), "unsettled")
    more = rest if rest.isEmpty() else materialise(links(rest), "links")
    if not more.isEmpty():
        linked = components(more.unionByName(
            linked.select(F.col("id").alias("a"), F.col("component").alias("b"))))

    found = sets.select(*same, "id").join(linked, "id", "left").select(
        *same, F.coalesce("component", "id").alias("component"))
    out = rows.select("doc_id", *same).join(found, same, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.col("doc_id").eqNullSafe(component).alias("kept"))
