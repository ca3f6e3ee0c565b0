"""Checks of arrived data as DuckDB statements, which tests compare with the Spark jobs."""

from synclens.plans.reports_sql import LATEST_ATTEMPT_VERSIONS, LATEST_JOB_VERSIONS


def _unique(table: str, *keys: str) -> str:
    return f"""select '{table}' as table_name, 'id' as column_name, 'unique' as check_name,
  (select count(*) from {table}) as row_count,
  (select coalesce(cast(sum(n) as bigint), 0) from (select count(*) as n from {table} group by {', '.join(keys)})
   where n > 1) as failed_rows"""


def _reference(table: str, column: str, to: str, value: str = "") -> str:
    return f"""select '{table}', '{column}', 'not_null', count(*), count(*) filter (where {column} is null) from {table}
union all select '{table}', '{column}', 'reference', count(*),
  count(*) filter (where {column} is not null and {value or column} not in (select id from {to})) from {table}"""


SOURCE_TABLE_CHECKS = "\nunion all ".join([
    _unique("attempts", "id", "updated_at"), _unique("jobs", "id", "updated_at"), _unique("connections", "id"),
    _unique("actors", "id"), _unique("actor_definitions", "id"), _unique("workspaces", "id"),
    _reference("attempts", "job_id", "jobs"), _reference("jobs", "scope", "connections", "lower(scope)"),
    _reference("connections", "source_id", "actors"), _reference("connections", "destination_id", "actors"),
    _reference("actors", "workspace_id", "workspaces"),
    _reference("actors", "actor_definition_id", "actor_definitions")])


def _names(items: str, path: str) -> str:
    """The texts at ``path`` of a list of JSON values."""
    return (f"list_distinct([json_extract_string(x, '{path}') for x in cast({items} as json[]) "
            f"if json_type(x, '{path}') = 'VARCHAR'])")


def _list(column: str, path: str) -> str:
    """A JSON list at ``path``, NULL for anything else."""
    return f"""case when json_valid({column}) and json_type({column}, '{path}') = 'ARRAY'
  then json_extract({column}, '{path}') end"""


STREAM_DELIVERY = f"""
with j as (
  select id as job_id, lower(scope) as connection_id, {_list('config', '$.sync.configuredCatalog.streams')} as items
  from ({LATEST_JOB_VERSIONS})),
a as (
  select job_id, ended_at, {_list('output', '$.sync.output_catalog.streams')} as items
  from ({LATEST_ATTEMPT_VERSIONS}) where status = 'succeeded'),
kept as (select * from j where items is not null and job_id in (select job_id from a where items is not null)),
c as (select job_id, unnest({_names('items', '$.stream.name')}) as stream_name from kept),
d as (select job_id, stream_name, max(ended_at) as ended_at from (
        select job_id, ended_at, unnest({_names('items', '$.name')}) as stream_name from a
        where items is not null and job_id in (select job_id from kept)) group by 1, 2),
b as (select coalesce(c.job_id, d.job_id) as job_id, coalesce(c.stream_name, d.stream_name) as stream_name,
             c.job_id is not null as configured, d.job_id is not null as delivered, ended_at
      from c full join d on c.job_id = d.job_id and c.stream_name = d.stream_name)
select connection_id, stream_name, count(*) filter (where configured) as configured_jobs,
  count(*) filter (where delivered) as delivered_jobs,
  count(*) filter (where configured and not delivered) as missing_jobs, max(ended_at) as last_delivered_at
from b join kept using (job_id) group by 1, 2"""

FAILURE_SIGNATURES = f"""
with a as (
  select id, created_at, case when json_valid(failure_summary) then cast(failure_summary as json) end as s
  from ({LATEST_ATTEMPT_VERSIONS}) where status = 'failed'),
f as (
  select id, created_at, unnest(case
    when json_type(s, '$.failures') = 'ARRAY'
      then [x for x in cast(json_extract(s, '$.failures') as json[]) if json_type(x) = 'OBJECT']
    when json_type(s) = 'OBJECT' and json_type(s, '$.failures') is null then [s] end) as x from a),
m as (
  select id, created_at, case when json_type(x, '$.internalMessage') = 'VARCHAR' then
    trim(regexp_replace(regexp_replace(regexp_extract(json_extract_string(x, '$.internalMessage'), '^[^\\n\\r]*'),
      '[0-9]+', '#', 'g'), '[ \\t]+', ' ', 'g')) end as signature from f)
select signature, count(*) as failures, count(distinct id) as attempts, min(created_at) as first_seen_at,
  max(created_at) as last_seen_at from m group by 1"""

_IMAGES = " union ".join(f"""
select id, status, json_extract_string(config, '$.sync.{side}DockerImage') as name from j
where json_type(config, '$.sync.{side}DockerImage') = 'VARCHAR'""" for side in ("source", "destination"))

CONNECTOR_RELEASE_REGRESSIONS = f"""
with j as (select id, status, config from ({LATEST_JOB_VERSIONS})
           where status in ('succeeded', 'failed') and json_valid(config)),
i as (select *, regexp_matches(name, ':[^:/]*$') as tagged from ({_IMAGES}) where name <> ''),
r as (select case when tagged then regexp_replace(name, ':[^:/]*$', '') else name end as image,
        case when tagged then regexp_extract(name, ':([^:/]*)$', 1) end as version,
        count(*) as jobs, count(*) filter (where status = 'failed') as failed_jobs from i group by 1, 2),
o as (select *, coalesce(regexp_full_match(version, '[0-9]+([.][0-9]+)*'), false) as ordered,
        [lpad(x, 50, '0') for x in string_split(regexp_replace(version, '([.]0+)+$', ''), '.')] as place from r),
b as (select *, case when ordered then lag(version) over w end as previous_version,
        case when ordered then lag(jobs) over w end as n, case when ordered then lag(failed_jobs) over w end as f
      from o window w as (partition by image, ordered order by place, version))
select image, version, jobs, failed_jobs, failed_jobs / jobs as failure_rate, previous_version,
  failed_jobs / jobs - f / n as rate_change, (failed_jobs / jobs - f / n) / nullif(sqrt(
    (failed_jobs + f) / (jobs + n) * (1 - (failed_jobs + f) / (jobs + n)) * (1 / jobs + 1 / n)), 0) as z_score
from b"""
