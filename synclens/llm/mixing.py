"""Mix document sources to target weights by systematic sampling.

Every source gets a target number of words.  Each of its documents then has the same
expected number of copies (target over size).  Documents are lined up within their source,
their expected copies are added up, one offset per source shifts the sums, and a document
is taken once for every whole number its stretch crosses.  Lining them up by size keeps the
words taken close to the target even where a few documents are very long; a source of only a
few documents can still miss it by part of its longest one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from synclens.llm.text import materialise

WORD = r"[^\x20\x09-\x0D]+"
LINE_ROWS = 100_000
OFFSETS = 16


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1),
                   share: float = 1.0, most: int = 3) -> DataFrame:
    """Target words of each source: ``source, source_size, target``.

    ``sizes`` has ``source`` and ``size``.  Sources in code-point order, null last, take the
    weights in turn and share ``share`` of all words.  No target exceeds ``most`` times its
    source's size; what is left over goes to the others by weight.  A source without words
    has target 0.

    With sources in order of size over weight, those at their limit come first, so one pass
    of running sums finds the level at which the others share the rest.
    """
    each = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    each = each.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int")))
    limit = F.col("source_size") * most
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    each = each.withColumn("level", (
        F.sum("source_size").over(whole) * share - F.coalesce(F.sum(limit).over(before), F.lit(0)))
        / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    # The first source below its limit has the level that all after it share.
    below = F.when(F.col("level") * F.col("weight") < limit, F.col("level"))
    each = each.withColumn("shared", F.first(below, ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    return each.select("source", "source_size", F.least(
        F.col("shared") * F.col("weight"), limit.cast("double")).alias("target"))


def _copies(upto: Column, rate: Column, offset: Column) -> Column:
    """Whole numbers between the sums before and after a document."""
    return (F.floor(upto * rate + offset) - F.floor((upto - 1) * rate + offset)).cast("long")


def with_copies(docs: DataFrame, sizes: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, how often each document is taken.

    ``docs`` has ``source``, ``size`` and ``doc_id``, which orders documents of equal size;
    equal rows are interchangeable.  ``sizes`` has ``source, size, doc_id`` of the same rows.
    A source is lined up in stretches of about ``LINE_ROWS`` rows: by size class, then by a
    hash of the id.  Only the stretches' row counts are added up for the whole source.

    The offset of a source is the one of ``OFFSETS``, spaced evenly from a random start, whose
    words come closest to the target.  This matters where a source has few documents.
    """
    # Eight classes for every doubling of size, each cut into stretches as its rows demand.
    size_class = F.floor(F.log2(F.col("size") + 1) * 8).cast("int").alias("class")
    classes = sizes.groupBy("source", size_class).agg(
        F.ceil(F.count("*") / LINE_ROWS).alias("parts"))

    def placed(df: DataFrame, *columns: Column) -> DataFrame:
        same = F.col("d.source").eqNullSafe(F.col("c.source")) & (F.col("d.class") == F.col("c.class"))
        return df.select(*columns, "doc_id", "source", "size", size_class).alias("d").join(
            classes.alias("c"), same).select("d.*", F.pmod(
                F.xxhash64(F.lit(seed), F.col("d.doc_id")), F.col("c.parts")).alias("part"))

    lines = placed(sizes).groupBy("source", "class", "part").agg(F.count("*").alias("n"))
    along = Window.partitionBy("source").orderBy("class", "part")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    lines = lines.withColumn("before", F.sum("n").over(along) - F.col("n")).alias("l").join(
        source_targets(sizes).alias("t"), F.col("l.source").eqNullSafe(F.col("t.source"))).select(
        "l.*", "t.source_size", "t.target", rate.alias("rate"))
    place = F.row_number().over(
        Window.partitionBy("source", "class", "part").orderBy("size", "doc_id"))
    same = (F.col("d.source").eqNullSafe(F.col("l.source"))
            & (F.col("d.class") == F.col("l.class")) & (F.col("d.part") == F.col("l.part")))

    def lined_up(df: DataFrame, *columns: Column) -> DataFrame:
        return placed(df, *columns).withColumn("place", place).alias("d").join(
            lines.alias("l"), same).select(
            "d.*", "source_size", "target", "rate", (F.col("before") + F.col("place")).alias("upto"))

    # Multiples of 2^-20 stay exact when whole copies are added to them.
    start = F.pmod(F.xxhash64(F.lit(seed), F.col("source")), F.lit((1 << 20) // OFFSETS)) / (1 << 20)
    tried = [start + k / OFFSETS for k in range(OFFSETS)]
    taken = lined_up(sizes).groupBy("source", "target").agg(*[
        F.sum(F.col("size") * _copies(F.col("upto"), F.col("rate"), offset)).alias(f"taken_{k}")
        for k, offset in enumerate(tried)])
    # One row for each source.
    offsets = taken.select("source", F.array_min(F.array(*[
        F.struct(F.abs(F.col(f"taken_{k}") - F.col("target")).alias("miss"), offset.alias("offset"))
        for k, offset in enumerate(tried)]))["offset"].alias("offset"))
    rows = lined_up(docs, F.struct(*docs.columns).alias("row"))
    return rows.alias("r").join(
        offsets.alias("o"), F.col("r.source").eqNullSafe(F.col("o.source"))).select(
        "row.*", "source_size", "target",
        _copies(F.col("upto"), F.col("rate"), F.col("offset")).alias("copies"))


def document_sizes(docs: DataFrame) -> DataFrame:
    """The written table ``doc_id, source, size`` of ``docs``."""
    return materialise(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")),
                       "mix-sizes")


def mix_report(docs: DataFrame) -> DataFrame:
    """What the mix takes of each document.

    ``docs`` has ``doc_id, text, source``.  A document without text has size 0 and takes 0
    words.  An empty table gives no rows.
    """
    sizes = document_sizes(docs)
    return with_copies(sizes, sizes).withColumn("taken", F.col("copies") * F.col("size"))


def mix(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each repeated as often as it is taken.

    ``docs`` has ``doc_id, text, source`` and any other columns, which are kept.  The copies are worked
    out on a narrow table; the documents are numbered and written first, and join it once.
    """
    rows = materialise(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")),
                       "mix-documents")
    sizes = materialise(rows.select("row", "doc.doc_id", "doc.source", word_count(F.col("doc.text")).alias("size")),
                        "mix-sizes")
    taken = with_copies(sizes, sizes).filter(F.col("copies") > 0).select("row", "copies")
    return rows.join(taken, "row").select(
        "doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
