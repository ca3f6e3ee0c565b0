"""Character spans of regular-expression matches, with built-in expressions only."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Matches whose spans are listed together.
BLOCK = 200


def add_matches(df: DataFrame, text: str, patterns: dict[str, str]) -> DataFrame:
    """Add ``<name>_found`` and ``<name>_between`` for every pattern.

    They hold the leftmost non-overlapping matches of ``text`` and the pieces around them, one
    piece more than matches; both are empty where nothing matches.
    """
    df = df.select("*", *[F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias(f"{k}_found")
                          for k, p in patterns.items()])
    none = F.array().cast("array<string>")
    return df.select("*", *[
        F.when(F.size(f"{k}_found") > 0, F.split(text, p, -1)).otherwise(none).alias(f"{k}_between")
        for k, p in patterns.items()])


def match_spans(name: str, rank: int, passes: Callable[[Column], Column] | None = None,
                extra: dict[str, Callable[[Column, Column, Column], Column]] | None = None) -> Column:
    """Spans in code points, end exclusive, of the matches of ``name`` that pass.

    ``extra`` adds fields computed from a match and the pieces before and after it.
    """
    found, between = F.col(f"{name}_found"), F.col(f"{name}_between")
    extra = extra or {}

    def span(match: Column, before: Column, after: Column, start: Column) -> Column:
        return F.struct(start.cast("int").alias("start"),
                        (start + F.length(match)).cast("int").alias("end"),
                        F.lit(name).alias("kind"), F.lit(rank).alias("rank"),
                        *[f(match, before, after).alias(k) for k, f in extra.items()])

    no_text = F.lit("")
    none = F.filter(F.array(span(no_text, no_text, no_text, F.lit(0))), lambda _: F.lit(False))

    def step(so_far: Column, i: Column) -> Column:
        match, before = F.get(found, i), F.get(between, i)
        start = so_far["at"] + F.length(before)
        longer = F.array_append(so_far["spans"], span(match, before, F.get(between, i + 1), start))
        spans = longer if passes is None else F.when(passes(match), longer).otherwise(so_far["spans"])
        return F.struct((start + F.length(match)).alias("at"), spans.alias("spans"))

    def block(so_far: Column, first: Column) -> Column:
        last = F.least(first + BLOCK, F.size(found)) - 1
        done = F.aggregate(F.sequence(first, last), F.struct(so_far["at"].alias("at"), none.alias("spans")), step)
        return F.struct(done["at"].alias("at"), F.array_append(so_far["blocks"], done["spans"]).alias("blocks"))

    # An appended array is copied, so the spans are added up in blocks.
    walked = F.aggregate(F.sequence(F.lit(0), F.size(found) - 1, F.lit(BLOCK)),
                         F.struct(F.lit(0).alias("at"), F.filter(F.array(none), lambda _: F.lit(False)).alias("blocks")),
                         block, lambda done: F.flatten(done["blocks"]))
    return F.when(F.size(found) > 0, walked).otherwise(none)


def outside(spans: Column, others: Column) -> Column:
    """The spans that share no character with any of ``others``."""
    return F.filter(spans, lambda s: ~F.exists(
        others, lambda o: (s["start"] < o["end"]) & (o["start"] < s["end"])))


def listed(spans: Column, order: Sequence[str]) -> Column:
    """``kind:start:end`` of every span, comma-joined in the order of the given fields."""
    keyed = F.transform(spans, lambda s: F.struct(
        *[s[f].alias(f"key_{f}") for f in order], s["kind"].alias("kind"),
        s["start"].alias("start"), s["end"].alias("end")))
    return F.array_join(F.transform(F.array_sort(keyed), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
