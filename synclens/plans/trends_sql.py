"""Reports over time as DuckDB statements, which tests compare with the Spark jobs."""

from synclens.plans.reports_sql import LATEST_ATTEMPT_VERSIONS, SYNC_VOLUME_BY_CONNECTION_DAILY

SYNC_CONCURRENCY_HOURLY = f"""
with a as (select id, created_at as b, ended_at as e from ({LATEST_ATTEMPT_VERSIONS}) where ended_at > created_at),
h as (select id, unnest(generate_series(date_trunc('hour', b), date_trunc('hour', e - interval 1 microsecond),
                                        interval 1 hour)) as hour, b, e from a),
p as (select id, hour, greatest(b, hour) as b, least(e, hour + interval 1 hour) as e from h),
m as (select hour, b as moment, 1 as step from p union all select hour, e, -1 from p),
r as (select hour, sum(step) over (partition by hour order by moment, step rows unbounded preceding) as n from m)
select hour, count(*) as attempts, max(top) as peak_attempts, sum(epoch_us(e) - epoch_us(b)) / 1e6 as busy_seconds
from p join (select hour, cast(max(n) as bigint) as top from r group by hour) using (hour) group by hour"""

SYNC_VOLUME_BASELINE = f"""
select connection_id, day, volume_rows, count(*) over w as baseline_days, median(volume_rows) over w as baseline_rows,
  volume_rows / nullif(median(volume_rows) over w, 0) as ratio
from ({SYNC_VOLUME_BY_CONNECTION_DAILY}) where connection_id is not null and day is not null
window w as (partition by connection_id order by day
             range between interval 28 days preceding and interval 1 day preceding)"""
