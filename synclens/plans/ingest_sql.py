"""The star-loading, export and refresh queries stated as DuckDB SQL over the raw tables
(see ``monitoring_sql``)."""

from synclens.plans import links_sql, stars_sql

_ISO = ("'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,9})?"
        "(Z|[+-][0-9]{2}:?[0-9]{2})?'")

_LANDED = f"""
r as (select * exclude (rn) from (
        select *, row_number() over (partition by record_id order by emitted_at) as rn
        from star_records) where rn = 1),
p as (select record_id, emitted_at, payload,
             case when json_valid(payload) then payload end as j from r),
f as (select *, json_extract_string(j, '$.repository') as repository,
             json_extract_string(j, '$.user_id') as ut,
             json_extract_string(j, '$.starred_at') as st from p),
g as (select *,
        case when regexp_full_match(ut, '-?[0-9]+') then try_cast(ut as bigint) end as user_id,
        case when regexp_full_match(st, {_ISO})
             then cast(try_cast(st as timestamptz) at time zone 'UTC' as timestamp) end
          as starred_at
      from f),
landed as (select *,
  case when payload is null then 'null_payload' when j is null then 'unparseable'
       when repository is null or repository = '' then 'missing_repository'
       when user_id is null then 'bad_user_id' when st is null then 'missing_starred_at'
       when starred_at is null then 'bad_starred_at' end as reason
  from g)"""

_START = "timestamp '2020-01-01 00:00:00'"

STAR_RECORDS_QUARANTINE = f"""
with {_LANDED}
select record_id, emitted_at, reason from landed where reason is not null"""

_CURSORS = "cursors as (select repository, max(starred_at) as c from stargazers group by 1)"

_TAKEN_ALL = f"""
taken_all as (
  select l.record_id, l.repository, l.user_id, l.starred_at
  from landed l left join cursors c on c.repository = l.repository
  where l.reason is null and l.starred_at >= {_START}
    and l.starred_at >= coalesce(c.c, {_START}))"""

STAR_CURSOR_INCREMENT = f"""
with {_LANDED}, {_CURSORS}, {_TAKEN_ALL}
select * from taken_all"""

STAR_APPEND_DEDUP = f"""
with {_LANDED}
select repository, user_id, max(starred_at) as starred_at from (
  select repository, user_id, starred_at from stargazers
  union all
  select repository, user_id, starred_at from landed where reason is null)
group by repository, user_id"""

STAR_USER_NORMALIZE = f"""
with {_LANDED}
select record_id,
  case when regexp_full_match(json_extract_string(j, '$.user.id'), '-?[0-9]+')
       then try_cast(json_extract_string(j, '$.user.id') as bigint) end as user_id,
  json_extract_string(j, '$.user.login') as login,
  json_extract_string(j, '$.user.node_id') as node_id,
  json_extract_string(j, '$.user.type') as user_type,
  try_cast(json_extract_string(j, '$.user.site_admin') as boolean) as site_admin
from landed where reason is null and json_type(j, '$.user') = 'OBJECT'"""

_INGESTED = f"""
{_LANDED}, {_CURSORS}, {_TAKEN_ALL},
discovered as ({links_sql.DISCOVER_REPOSITORIES}),
listed as (select distinct unnest(string_split(repositories, ' ')) as repository
           from discovered),
ingested as (
  select repository, user_id, max(starred_at) as starred_at from (
    select repository, user_id, starred_at from stargazers
    union all
    select repository, user_id, starred_at from taken_all
    where repository in (select repository from listed where repository <> ''))
  group by repository, user_id)"""

STAR_SYNC_INGEST = f"with {_INGESTED} select * from ingested"


def _over_history(sql: str) -> str:
    return sql.replace("from stargazers s", "from ingested s")


STARS_REFRESH = f"""
with {_INGESTED}
select 'discovered_repositories' as table_name, count(*) as row_count from web_pages
union all select 'stargazers', count(*) from ingested
union all select 'star_quarantine', count(*) from landed where reason is not null
union all select 'star_detail', count(*) from ({_over_history(stars_sql.STAR_DETAIL)})
union all select 'star_growth', count(*) from (
  select distinct s.repository, strftime(s.starred_at, '%Y-%m')
  from ingested s left join stargazer_users u on s.user_id = u.id)"""

_RAW = ("attempts", "jobs", "connections", "actors", "actor_definitions", "workspaces")

CATALOG_REPLICATE = "\nunion all\n".join(
    f"select '{t}' as source_table, 'raw_{t}' as target_table, count(*) as row_count from {t}"
    for t in _RAW)

SNAPSHOT_EXPORT = "select * from attempts"

TABLE_REPLACE = "select * from stargazer_users"
