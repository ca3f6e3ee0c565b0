"""Relational operators expressed with built-in DataFrame operations.

Top-1-per-key selections are written as a grouped ``min`` over one comparable struct
rather than as a window: the aggregation runs partially on the map side, so a key that
holds a large share of the rows is reduced in every task before the shuffle instead of
landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from synclens.functions.expressions import days_before, epoch_micros

# Sort directions understood by ``latest_by``.
ASC_NULLS_LAST = "asc_nulls_last"
ASC_NULLS_FIRST = "asc_nulls_first"
DESC_NULLS_LAST = "desc_nulls_last"
DESC_NULLS_FIRST = "desc_nulls_first"


def _sort_parts(df: DataFrame, col: str, direction: str) -> list[Column]:
    """Components that, compared ascending, order rows by ``col`` in ``direction``.

    Descending order is obtained by negating a numeric image of the value, so only
    numeric, date and timestamp columns may be sorted descending.
    """
    c = F.col(col)
    dtype = df.schema[col].dataType.typeName()
    if direction.startswith("desc"):
        if dtype in ("timestamp_ntz", "timestamp"):
            image = -epoch_micros(c)
        elif dtype == "date":
            image = -F.datediff(c, F.lit("1970-01-01").cast("date"))
        elif dtype == "boolean":
            image = -c.cast("int")
        else:
            image = -c
    else:
        image = c
    null_flag = c.isNotNull() if direction.endswith("nulls_first") else c.isNull()
    return [null_flag, image]


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, str]],
              tie_break: Sequence[str] = (), output: Sequence[str] | None = None,
              also: Sequence[Column] = ()) -> DataFrame:
    """Keep one row per ``keys``: the first under ``order`` (pairs of column and direction),
    then the smallest under ``tie_break`` columns ascending with NULL last.  Exact copies
    count once.  Returns the ``output`` columns, or all of ``df``; no others are read than
    these and the ones that are compared.  ``also`` are named aggregates over all rows of a
    key, returned after them.

    Descending keys must be numeric, date or timestamp columns.  Text keys are compared
    ascending only.
    """
    parts: list[Column] = []
    # Where the result finds each column; ascending keys already hold their own value.
    place = {k: F.col(k) for k in keys}
    for col, direction in [*order, *((c, ASC_NULLS_LAST) for c in tie_break)]:
        parts += _sort_parts(df, col, direction)
        if direction.startswith("asc"):
            place.setdefault(col, F.col("_best")[f"_k{len(parts) - 1}"])
    output = list(output or df.columns)
    for col in output:
        if col not in place:
            place[col] = F.col("_best")[f"_k{len(parts)}"]
            parts.append(F.col(col))
    ranked = F.struct(*[p.alias(f"_k{i}") for i, p in enumerate(parts)])
    best = df.groupBy(*keys).agg(F.min(ranked).alias("_best"), *also)
    return best.select(*[place[c].alias(c) for c in output],
                       *[c for c in best.columns if c not in keys and c != "_best"])


def latest_by_desc_nulls_first(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                               output: Sequence[str]) -> DataFrame:
    """Keep one row per ``keys``: the greatest under ``order`` with every column descending
    and NULL ranking first, ties broken by the remaining ``output`` columns the same way.

    All columns may be of any comparable type, text included, because the whole order is
    one ``max`` over a struct of (is NULL, value) pairs.
    """
    rest = [c for c in output if c not in keys and c not in order]
    parts = []
    for i, c in enumerate(list(order) + rest):
        parts += [F.col(c).isNull().alias(f"_n{i}"), F.col(c).alias(f"_v{i}")]
    best = df.groupBy(*keys).agg(F.max(F.struct(*parts, F.struct(*[
        c for c in output if c not in keys]).alias("_row"))).alias("_best"))
    return best.select(*[F.col(k) for k in keys],
                       *[F.col("_best._row")[c].alias(c) for c in output if c not in keys]
                       ).select(*output)


def row_digest(*cols: str) -> Column:
    """A 64-bit hash of the columns' values together with which of them are NULL (so that
    NULLs in different columns cannot alias)."""
    nulls = F.concat(*[F.when(F.col(c).isNull(), F.lit("1")).otherwise(F.lit("0"))
                       for c in cols])
    return F.xxhash64(nulls, *[F.col(c) for c in cols])


def distinct_with_digest(df: DataFrame, keep: Sequence[str], compare: Sequence[str],
                         partition: Sequence[str] = ()) -> DataFrame:
    """``DISTINCT`` over ``keep`` and ``compare`` columns that outputs only ``keep``.

    The ``compare`` columns travel through the shuffle as one 8-byte digest instead of
    their values, so long texts that must be compared but are not needed afterwards (JSON
    documents, messages) are never shuffled.  Rows differing only in ``compare`` columns
    stay separate rows, as in the full ``DISTINCT``.  A digest collision matters only
    between rows equal in every ``keep`` column; when ``keep`` holds a fine key (an id),
    that is a handful of rows per key, so a wrong merge has a chance of about 2^-64 per
    pair of such rows.

    With ``partition`` (a subset of ``keep``) the narrowed rows are shuffled by those
    columns, so the distinct and later operators keyed by them reuse that layout.
    """
    narrow = df.select(*keep, row_digest(*compare).alias("_digest"))
    if partition:
        narrow = narrow.repartition(*partition)
    return narrow.distinct().drop("_digest")


def distinct_except(df: DataFrame, ignore: Sequence[str]) -> DataFrame:
    """``DISTINCT`` over every column but ``ignore``; NULLs compare equal."""
    return df.drop(*ignore).distinct()


def lookback_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                  left_day: str, right_day: str, days: int = 4) -> DataFrame:
    """Inner join on ``left_key = right_key`` keeping right rows whose day is on or after
    the left row's day minus ``days`` (NULL days never match).  Planned as an equi-join
    with a residual filter.  Column names must differ between the two sides."""
    cond = (F.col(left_key) == F.col(right_key)) & (
        F.col(right_day) >= days_before(left_day, days))
    return left.join(right, cond, "inner")


def period_counts(df: DataFrame, keys: Sequence[str], weight: Column | None = None,
                  name: str = "n") -> DataFrame:
    """Rows (or summed ``weight``) per group; aggregated partially before the shuffle."""
    agg = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return df.groupBy(*keys).agg(agg.cast("bigint").alias(name))


def running_total(df: DataFrame, partition: Sequence[str], order: str, value: str,
                  name: str) -> DataFrame:
    """Running sum of ``value`` per partition in ``order`` ascending with NULL last.

    Meant for inputs already reduced to one row per partition and period, so each window
    partition is small however skewed the raw data was.
    """
    w = (Window.partitionBy(*partition).orderBy(F.asc_nulls_last(order))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(name, F.sum(value).over(w))


def ordered_join(df: DataFrame, keys: Sequence[str], value: str, order: str, sep: str = " ",
                 limit: int | None = None, name: str = "joined") -> DataFrame:
    """Per group, the ``value``s in ``order`` joined with ``sep``; at most ``limit`` of them.

    With ``limit`` the rows are first ranked per group and cut to the first ``limit``, so
    the list collected per group never holds more than ``limit`` items; the rank window
    and the aggregation share one shuffle on ``keys``.
    """
    if limit is not None:
        w = Window.partitionBy(*keys).orderBy(F.asc_nulls_last(order))
        df = df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= limit)
    items = F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"),
                                                 F.col(value).alias("v"))))
    return df.groupBy(*keys).agg(F.array_join(F.transform(items, lambda x: x["v"]), sep)
                                 .alias(name))


def first_n(df: DataFrame, order: Sequence[str], n: int, per: Sequence[str] = ()) -> DataFrame:
    """The first ``n`` rows in ``order`` (ascending, NULL last), per group of ``per``
    columns or overall.  Overall it plans as a top-k (each task keeps its own first ``n``);
    per group it ranks within each group."""
    ordering = [F.asc_nulls_last(c) for c in order]
    if not per:
        return df.orderBy(*ordering).limit(n)
    w = Window.partitionBy(*per).orderBy(*ordering)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n) \
        .drop("_rank")


def normalize_nested(df: DataFrame, key: str, nested: Sequence[str]) -> dict[str, DataFrame]:
    """Split rows with nested struct columns into a parent table (every other column) and
    one child table per nested column (``key`` plus the struct's fields, one row per
    parent row whose struct is not NULL)."""
    out = {"parent": df.drop(*nested)}
    for name in nested:
        out[name] = df.where(F.col(name).isNotNull()).select(key, f"{name}.*")
    return out


def order_series(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort by ``keys`` ascending with NULL last."""
    return df.orderBy(*[F.asc_nulls_last(k) for k in keys])
