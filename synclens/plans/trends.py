"""Reports that follow sync activity over time: concurrency, volume against its own past, and
lasting changes of volume."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from synclens.functions.expressions import epoch_micros
from synclens.plans.reports import latest_attempt_versions

HOUR = 3_600_000_000
BASELINE_DAYS = 28
# Rows that a period of steady volume has at least.
LEAST_ROWS = 7


# --- concurrency ----------------------------------------------------------------------------

def sync_concurrency_hourly(attempts: DataFrame) -> DataFrame:
    """How many attempts run in each clock hour, at most at once, and for how many seconds.

    Attempts run from ``created_at`` up to, but not including, ``ended_at``; those without either, or
    that end before they run, are left out.  Only hours in which an attempt runs have a row.

    Attempts are reduced to starts and ends, and these to one change per moment.  Each hour is swept
    by itself, and the number still running is carried from hour to hour, of which there are few.  A
    long attempt therefore costs no more than a short one.
    """
    a = latest_attempt_versions(attempts, "created_at", "ended_at").where(
        F.col("created_at") < F.col("ended_at"))
    ends = F.array(F.struct(epoch_micros("created_at").alias("at"), F.lit(1).alias("step")),
                   F.struct(epoch_micros("ended_at").alias("at"), F.lit(-1).alias("step")))
    # An end on the full hour belongs to the hour before it.
    hour = F.floor((F.col("at") - F.when(F.col("step") < 0, 1).otherwise(0)) / HOUR)
    moments = a.select(F.explode(ends).alias("e")).select("e.*").withColumn("hour", hour).groupBy(
        "hour", "at").agg(
        F.sum("step").alias("change"), F.count_if(F.col("step") > 0).alias("started"),
        F.sum(F.col("step") * ((F.col("hour") + 1) * HOUR - F.col("at"))).alias("micros"))
    running = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    hours = moments.withColumn("running", running).groupBy("hour").agg(
        F.sum("change").alias("change"), F.sum("started").alias("started"),
        F.sum("micros").alias("micros"), F.greatest(F.max("running"), F.lit(0)).alias("top"))
    # One row per hour with a start or an end.
    along = Window.orderBy("hour")
    hours = hours.withColumn("after", F.sum("change").over(along)).withColumn(
        "next", F.lead("hour").over(along))
    carried = F.col("after") - F.col("change")
    busy = hours.select(
        "hour", (carried + F.col("started")).alias("attempts"),
        (carried + F.col("top")).alias("peak_attempts"), (carried * HOUR + F.col("micros")).alias("micros"))
    quiet = hours.where("after > 0 and next > hour + 1").select(
        F.explode(F.sequence(F.col("hour") + 1, F.col("next") - 1)).alias("hour"),
        F.col("after").alias("attempts"), F.col("after").alias("peak_attempts"),
        (F.col("after") * HOUR).alias("micros"))
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.col("hour").cast("int"))
    return busy.unionByName(quiet).select(
        start.alias("hour"), "attempts", "peak_attempts", (F.col("micros") / 1e6).alias("busy_seconds"))


# --- volume against its own past --------------------------------------------------------------

def median_of(values: Column) -> Column:
    """Exact median of an array: the mean of the two middle values if their number is even."""
    ordered, n = F.array_sort(values), F.size(values)
    low, high = (F.get(ordered, F.floor((n + k) / 2).cast("int")).cast("double") for k in (-1, 0))
    return F.when(n > 0, (low + high) / 2)


def sync_volume_baseline(volumes: DataFrame, days: int = BASELINE_DAYS) -> DataFrame:
    """Each connection's daily rows against the median of its ``days`` days before.

    ``volumes`` has ``connection_id, day, volume_rows``, one row per connection and day; rows without
    either key are left out.  Days without a row do not count, and neither does the day itself.
    """
    v = volumes.where("connection_id is not null and day is not null").select(
        "connection_id", "day", "volume_rows", F.unix_date("day").alias("_at"))
    before = Window.partitionBy("connection_id").orderBy("_at").rangeBetween(-days, -1)
    # At most ``days`` values.
    v = v.withColumn("_before", F.collect_list("volume_rows").over(before))
    v = v.withColumn("baseline_rows", median_of(F.col("_before")))
    return v.select("connection_id", "day", "volume_rows", F.size("_before").cast("bigint").alias("baseline_days"),
                    "baseline_rows", (F.col("volume_rows") / F.nullif("baseline_rows", F.lit(0.0))).alias("ratio"))


# --- lasting changes --------------------------------------------------------------------------

def steady_periods(y: np.ndarray, least: int = LEAST_ROWS) -> list[int]:
    """First index of each period of the cheapest split of ``y`` into periods of steady level.

    A period costs the squared distances from its mean and a penalty: ``ln(n)`` times the mean squared
    step between neighbours.  Equal costs go to fewer periods, then to earlier starts.
    """
    n = len(y)
    if n < 2 * least:
        return [0]
    y = y - y.mean()
    penalty = math.log(n) * float(np.mean(np.diff(y) ** 2))
    total, square = np.append(0, np.cumsum(y)), np.append(0, np.cumsum(y * y))
    # Sums of doubles differ by less than this where the exact costs are equal.
    near = 1e-9 * (float(square[-1]) + penalty)
    best: list[tuple[float, int, list[int]]] = [(0.0, 0, [])] + [(math.inf, 0, [])] * n
    cost = np.full(n + 1, math.inf)
    cost[0] = 0.0
    for end in range(least, n + 1):
        start = np.arange(0, end - least + 1)
        spread = square[end] - square[start] - (total[end] - total[start]) ** 2 / (end - start)
        found = cost[start] + np.maximum(spread, 0) + penalty
        least_cost = found.min()
        if math.isfinite(least_cost):
            ties = [(best[s][1] + 1, [*best[s][2], int(s)]) for s in np.flatnonzero(found <= least_cost + near)]
            best[end] = (float(least_cost), *min(ties))
            cost[end] = least_cost
    return best[n][2]


def _periods(connection: tuple[pa.Scalar, ...], days: pa.Table) -> pa.Table:
    days = days.sort_by("day")
    y = np.log1p(np.maximum(days["volume_rows"].to_numpy().astype(float), 0))
    starts = steady_periods(y)
    ends = [*starts[1:], len(y)]
    typical = [float(np.expm1(y[a:b].mean())) for a, b in zip(starts, ends)]
    change = [None] + [b / a if a else None for a, b in zip(typical, typical[1:])]
    return pa.table({
        "connection_id": pa.repeat(connection[0], len(starts)), "from_day": days["day"].take(starts),
        "to_day": days["day"].take([e - 1 for e in ends]), "days": np.subtract(ends, starts),
        "typical_rows": typical, "change": pa.array(change, pa.float64())})


def volume_change_points(volumes: DataFrame) -> DataFrame:
    """Each connection's periods of steady daily volume, with the change from one to the next.

    ``volumes`` is as for ``sync_volume_baseline``.  A connection has one small row per day, and all
    of its days are split together in one task.  They are handed over as an Arrow table, since building
    pandas frames for each connection takes longer than splitting its days.
    """
    v = volumes.where("connection_id is not null and day is not null").select(
        "connection_id", "day", F.coalesce("volume_rows", F.lit(0)).alias("volume_rows"))
    return v.groupBy("connection_id").applyInArrow(
        _periods, "connection_id string, from_day date, to_day date, days bigint, typical_rows double, change double")
