"""Freshness and outages as DuckDB statements, which tests compare with the Spark jobs."""

from synclens.plans.reports_sql import CONNECTION_SCHEDULES, LATEST_ATTEMPT_VERSIONS, LATEST_JOB_VERSIONS

_RUNS = f"""a as (
  select lower(j.scope) as connection_id, a.id, a.status, a.ended_at
  from ({LATEST_ATTEMPT_VERSIONS}) a join ({LATEST_JOB_VERSIONS}) j on j.id = a.job_id)"""

DATA_FRESHNESS_MONTHLY = f"""
with {_RUNS}, w as (select max(updated_at) as as_of from attempts),
r as (select distinct connection_id, ended_at as b, as_of, to_microseconds(cast(round(172800e6 / runs_per_day) as bigint)) as allowed
      from a join ({CONNECTION_SCHEDULES}) using (connection_id), w
      where a.status = 'succeeded' and runs_per_day is not null and ended_at < as_of),
s as (select connection_id, b, allowed, lead(b, 1, as_of) over (partition by connection_id order by b) as e from r),
m as (select *, unnest(generate_series(date_trunc('month', b), date_trunc('month', e), interval 1 month)) as month from s),
t as (select connection_id, strftime(month, '%Y-%m') as month,
        epoch_us(least(e, month + interval 1 month)) - epoch_us(greatest(b, month)) as observed,
        greatest(epoch_us(least(e, month + interval 1 month)) - epoch_us(greatest(b + allowed, month)), 0) as stale from m)
select connection_id, month, sum(observed) / 1e6 as observed_seconds, sum(stale) / 1e6 as stale_seconds,
  sum(stale) / sum(observed) as stale_share
from t group by all having sum(observed) > 0"""

CONNECTOR_OUTAGES = f"""
with {_RUNS},
c as (select distinct c.id as connection_id, x.actor_definition_id as connector_definition_id
      from connections c join actors x on x.id in (c.source_id, c.destination_id) where x.actor_definition_id is not null),
r as (select *, count(*) filter (where status = 'succeeded') over (
        partition by connector_definition_id order by ended_at, id rows between unbounded preceding and current row)
        - (status = 'succeeded')::int as run
      from a join c using (connection_id) where status in ('succeeded', 'failed') and ended_at is not null)
select connector_definition_id, arg_min(id, (ended_at, id)) filter (where status = 'failed') as first_attempt_id,
  min(ended_at) filter (where status = 'failed') as started_at, max(ended_at) filter (where status = 'failed') as last_failed_at,
  max(ended_at) filter (where status = 'succeeded') as recovered_at, count(*) filter (where status = 'failed') as attempts,
  count(distinct connection_id) filter (where status = 'failed') as connections
from r group by connector_definition_id, run having count(distinct connection_id) filter (where status = 'failed') >= 3"""
