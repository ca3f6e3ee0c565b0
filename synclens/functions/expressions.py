"""Scalar column rules shared by the monitoring and star jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 8-4-4-4-12 hexadecimal digits, either case, nothing around them.
UUID_PATTERN = r"\A[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"

BYTES_PER_MIB = 1024 * 1024


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def as_uuid(col: Column | str, strict: bool = True) -> Column:
    """Canonical lower-case uuid text.  A non-NULL value that is not a uuid fails the job
    when ``strict``, else becomes NULL."""
    c = _c(col)
    ok = F.when(c.rlike(UUID_PATTERN), F.lower(c))
    if not strict:
        return ok
    return F.when(c.isNull(), F.lit(None).cast("string")).when(
        c.rlike(UUID_PATTERN), F.lower(c)).otherwise(
        F.raise_error(F.concat(F.lit("not a uuid: "), c)).cast("string"))


def null_if_placeholder(col: Column | str, text: str = "{}") -> Column:
    """NULL where the value is exactly the placeholder text."""
    return F.nullif(_c(col), F.lit(text))


def or_zero(col: Column | str) -> Column:
    return F.coalesce(_c(col), F.lit(0))


def to_mib(col: Column | str) -> Column:
    return _c(col).cast("double") / F.lit(float(BYTES_PER_MIB))


def day_of(col: Column | str) -> Column:
    return F.to_date(_c(col))


def month_of(col: Column | str) -> Column:
    """Year and month as ``yyyy-MM`` text; NULL for a NULL time."""
    return F.date_format(_c(col), "yyyy-MM")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Whole microseconds from ``start`` to ``end``; NULL if either is NULL."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Fractional seconds from ``start`` to ``end``; NULL if either is NULL."""
    return micros_between(start, end) / F.lit(1e6)


def epoch_micros(col: Column | str) -> Column:
    """Microseconds since 1970 of a zone-less timestamp, independent of the session zone."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                            _c(col))


def days_before(col: Column | str, n: int = 4) -> Column:
    return F.date_sub(_c(col), n)


def ordinal(col: Column | str) -> Column:
    """0-based attempt number made 1-based."""
    return _c(col) + F.lit(1)


def route_label(src: Column | str, dst: Column | str) -> Column:
    """``source->destination``; NULL if either name is NULL."""
    return F.concat(_c(src), F.lit("->"), _c(dst))


def strip_slash(col: Column | str) -> Column:
    """Remove exactly one final ``/``."""
    return F.regexp_replace(_c(col), r"/\z", "")


def slug(col: Column | str, prefix: str) -> Column:
    """Remove every occurrence of ``prefix``."""
    return F.replace(_c(col), F.lit(prefix), F.lit(""))


def conform(df: DataFrame, types: dict) -> DataFrame:
    """Cast the named columns to the given types, keeping column order; other columns pass
    through.  Casts follow the session's ANSI setting, so a value that does not cast fails
    the query rather than turning NULL."""
    return df.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c)
                       for c in df.columns])
