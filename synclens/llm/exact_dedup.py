"""Exact duplicates of texts, with frequent texts taken out before the shuffle.

A frequent-items sketch (Misra-Gries counters that merge across tasks) names the few texts
that may have very many copies.  Their true counts and surviving rows are looked up and sent
to every task, which settles their copies in place.  All other texts meet in an ordinary
shuffle, where no key is hot any more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synclens.llm.text import materialise

FREQUENT = 256
COUNTERS = 4096


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Which row of each group of equal texts stays.

    ``docs`` has ``doc_id`` and ``text``.  Returns one row per document: ``doc_id, keep_id,
    group_size, kept, text_sha256``.  A null text equals an empty one.  The row with the
    largest ``doc_id`` stays, a null id being the smallest; of rows that repeat an id with
    the same text, exactly one stays.
    """
    rows = materialise(docs.select(
        "doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"),
        F.monotonically_increasing_id().alias("row")), "digests")
    winner = F.max(F.struct("doc_id", "row")).alias("winner")
    size = F.count("*").alias("group_size")

    named = rows.select(F.explode(F.expr(
        f"approx_top_k(text_sha256, {FREQUENT}, {COUNTERS})")).alias("top")).select(
        F.col("top.item").alias("text_sha256"))
    # At most FREQUENT rows of a digest, a count and an id.
    frequent = materialise(
        rows.join(F.broadcast(named), "text_sha256", "left_semi").groupBy("text_sha256")
        .agg(winner, size), "frequent-texts")

    marked = rows.join(F.broadcast(frequent), "text_sha256", "left")
    settled = marked.filter(F.col("winner").isNotNull())
    others = marked.filter(F.col("winner").isNull()).select("doc_id", "text_sha256", "row")
    others = others.join(others.groupBy("text_sha256").agg(winner, size), "text_sha256")
    return settled.unionByName(others).select(
        "doc_id", F.col("winner.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("winner.row")).alias("kept"), "text_sha256")
