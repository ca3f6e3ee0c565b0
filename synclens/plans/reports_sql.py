"""The monitoring reports stated as DuckDB SQL over the raw tables (see ``monitoring_sql``).

Approximate reports (percentiles, distinct-count sketches) have no statement here; their
tests bound the error against exact values instead.
"""

from synclens.plans import monitoring_sql as m

LATEST_ATTEMPT_VERSIONS = """
select * exclude (rn) from (
  select *, row_number() over (partition by id order by updated_at desc nulls last,
    ended_at desc nulls first, created_at desc nulls last, job_id asc nulls last,
    attempt_number asc nulls last, status asc nulls last, output asc nulls last,
    failure_summary asc nulls last, log_path asc nulls last,
    temporal_workflow_id asc nulls last) as rn
  from attempts) where rn = 1"""

LATEST_JOB_VERSIONS = """
select * exclude (rn) from (
  select *, row_number() over (partition by id order by updated_at desc nulls last,
    scope asc nulls last, status asc nulls last, config_type asc nulls last,
    config asc nulls last, created_at asc nulls last) as rn
  from jobs) where rn = 1"""

_LATEST = (f"latest_attempts as ({LATEST_ATTEMPT_VERSIONS}), "
           f"latest_jobs as ({LATEST_JOB_VERSIONS})")


_ROUTES = """
routes as (
  select c.id as connection_id, s.name || '->' || d.name as source2destination_name
  from connections c left join actors s on s.id = c.source_id
  left join actors d on d.id = c.destination_id)"""

RETRY_PROFILE = f"""
with {_LATEST}, {_ROUTES},
per as (select job_id, count(*) as n from latest_attempts group by job_id)
select r.source2destination_name, cast(coalesce(per.n, 0) as integer) as attempts_per_job,
  count(*) as jobs, count(*) filter (where j.status = 'succeeded') as succeeded_jobs
from latest_jobs j left join per on per.job_id = j.id
left join routes r on r.connection_id = lower(j.scope)
group by 1, 2"""

FAILURE_BREAKDOWN = f"""
with {_LATEST}, {_ROUTES},
f as (
  select job_id,
    case when json_valid(failure_summary) then
      case when json_extract_string(failure_summary, '$.failures') is not null
           then json_extract_string(failure_summary, '$.failures[0].failureOrigin')
           else json_extract_string(failure_summary, '$.failureOrigin') end end
      as failure_origin,
    case when json_valid(failure_summary) then
      case when json_extract_string(failure_summary, '$.failures') is not null
           then json_extract_string(failure_summary, '$.failures[0].failureType')
           else json_extract_string(failure_summary, '$.failureType') end end
      as failure_type
  from latest_attempts where status = 'failed')
select r.source2destination_name, f.failure_origin, f.failure_type,
  count(*) as failed_attempts, count(distinct f.job_id) as jobs
from f left join latest_jobs j on j.id = f.job_id
left join routes r on r.connection_id = lower(j.scope)
group by 1, 2, 3"""

CONNECTION_SCHEDULES = f"""
with c as ({m.STAGE_CONNECTIONS})
select connection_id, manual, time_unit, units,
  case when units > 0 then case time_unit
    when 'minutes' then 1440.0 / units when 'hours' then 24.0 / units
    when 'days' then 1.0 / units when 'weeks' then 1.0 / (7 * units) end end
    :: double as runs_per_day
from c"""

SCHEDULE_ADHERENCE_DAILY = f"""
with {_LATEST}, cs as ({CONNECTION_SCHEDULES}),
d as (
  select lower(scope) as connection_id, cast(created_at as date) as day,
    count(*) as actual_jobs, count(*) filter (where status = 'succeeded') as succeeded_jobs
  from latest_jobs where config_type = 'sync' and scope is not null group by 1, 2)
select d.connection_id, d.day, d.actual_jobs, d.succeeded_jobs, cs.runs_per_day as expected_runs
from d left join cs on cs.connection_id = d.connection_id"""

STALE_CONNECTIONS = f"""
with {_LATEST},
last as (
  select lower(j.scope) as connection_id, max(a.ended_at) as last_success_at
  from latest_attempts a join latest_jobs j on a.job_id = j.id
  where a.status = 'succeeded' group by 1)
select c.id as connection_id, c.name, last.last_success_at
from connections c left join last on last.connection_id = c.id
where c.status = 'active' and (last.last_success_at is null
  or last.last_success_at < (select max(updated_at) from attempts) - interval 7 day)"""

SYNC_VOLUME_BY_CONNECTION_DAILY = f"""
with {_LATEST},
sa as ({m.STAGE_ATTEMPTS.replace(" from attempts)", " from latest_attempts)")})
select lower(j.scope) as connection_id, cast(sa.ended_at as date) as day,
  count(*) as attempts, cast(sum(sa.volume_rows) as bigint) as volume_rows,
  sum(sa.volume_mb) as volume_mb
from sa join latest_jobs j on sa.job_id = j.id
where sa.status = 'succeeded' group by 1, 2"""

FAILURE_STREAKS = f"""
with {_LATEST},
j as (select lower(scope) as c, id, created_at, status from latest_jobs
      where status in ('succeeded', 'failed') and scope is not null),
o as (
  select *,
    sum(case when status = 'succeeded' then 1 else 0 end) over (
      partition by c order by created_at asc nulls first, id asc
      rows between unbounded preceding and current row) as grp,
    row_number() over (partition by c order by created_at desc nulls last, id desc) as rdesc
  from j),
runs as (select c, grp, count(*) filter (where status = 'failed') as run from o group by c, grp),
agg as (select c, count(*) as jobs, max(grp) as last_grp,
               max(case when rdesc = 1 then status end) as last_status
        from o group by c)
select agg.c as connection_id, agg.jobs,
  cast(coalesce((select max(run) from runs where runs.c = agg.c), 0) as bigint)
    as longest_failed_streak,
  cast(coalesce((select run from runs where runs.c = agg.c and runs.grp = agg.last_grp), 0)
       as bigint) as current_failed_streak,
  agg.last_status
from agg"""

LATE_ATTEMPT_UPDATES = """
select id, updated_at, min(status) as status, cast(max(lag) as integer) as lag_days from (
  select id, updated_at, status,
    date_diff('day', cast(coalesce(ended_at, created_at) as date), cast(updated_at as date))
      as lag
  from attempts) where lag > 4 group by id, updated_at"""

_VOL = "json_extract_string(output, '$.sync.standardSyncSummary.{k}')"


def _bad(key: str) -> str:
    v = _VOL.format(k=key)
    return f"({v} is not null and not regexp_full_match({v}, '-?[0-9]+'))"


ATTEMPT_JSON_QUARANTINE = f"""
select distinct * from (
  select id, updated_at, 'output' as bad_column, 'unparseable' as reason from attempts
  where output is not null and not json_valid(output)
  union all
  select id, updated_at, 'output', 'bad_volume' from attempts
  where json_valid(output) and ({_bad('recordsSynced')} or {_bad('bytesSynced')})
  union all
  select id, updated_at, 'failure_summary', 'unparseable' from attempts
  where failure_summary is not null and not json_valid(failure_summary))"""

INVALID_JOB_SCOPES = f"""
select distinct id, scope, issue from (
  select id, scope,
    case when scope is null then 'null'
         when not regexp_full_match(scope, {m._UUID}) then 'not_uuid'
         when scope <> lower(scope) then 'upper_case' end as issue
  from jobs) where issue is not null"""

JOBS_WITHOUT_ATTEMPTS = f"""
with {_LATEST}
select id as job_id, lower(scope) as connection_id, status, updated_at from latest_jobs
where id not in (select job_id from attempts)"""

ORPHAN_ATTEMPTS = """
select id, min(job_id) as job_id, count(*) as versions from attempts
where job_id not in (select id from jobs) group by id"""

CONNECTOR_USAGE = """
with a as (select id, actor_definition_id, tombstone from actors),
per as (select actor_definition_id, count(*) as actors,
               count(*) filter (where tombstone is not true) as live_actors
        from a group by 1),
src as (select a.actor_definition_id, count(*) as n from connections c
        join a on a.id = c.source_id group by 1),
dst as (select a.actor_definition_id, count(*) as n from connections c
        join a on a.id = c.destination_id group by 1)
select d.id as connector_definition_id, d.name as connector_name,
  coalesce(per.actors, 0) as actors, coalesce(per.live_actors, 0) as live_actors,
  coalesce(src.n, 0) as source_connections, coalesce(dst.n, 0) as destination_connections
from actor_definitions d left join per on per.actor_definition_id = d.id
left join src on src.actor_definition_id = d.id
left join dst on dst.actor_definition_id = d.id"""

CONNECTOR_RELIABILITY = f"""
with {_LATEST},
sa as ({m.STAGE_ATTEMPTS.replace(" from attempts)", " from latest_attempts)")}),
ends as (
  select c.id as connection_id, 'source' as role, c.source_id as actor_id from connections c
  union all
  select c.id, 'destination', c.destination_id from connections c),
e as (select ends.connection_id, ends.role, a.actor_definition_id, d.name as connector_name
      from ends join actors a on a.id = ends.actor_id
      join actor_definitions d on d.id = a.actor_definition_id)
select e.actor_definition_id as connector_definition_id, e.connector_name, e.role,
  count(distinct sa.job_id) as jobs, count(*) as attempts,
  count(*) filter (where sa.status = 'succeeded') as attempt_succeeded,
  count(*) filter (where sa.status = 'failed') as attempt_failed,
  100.0::double * count(*) filter (where sa.status = 'succeeded') / count(*) as success_rate,
  cast(sum(sa.volume_rows) as bigint) as volume_rows, sum(sa.volume_mb) as volume_mb
from sa join latest_jobs j on j.id = sa.job_id
join e on e.connection_id = lower(j.scope)
group by 1, 2, 3"""
