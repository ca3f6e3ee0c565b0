"""The star queries stated as DuckDB SQL over the raw tables (see ``monitoring_sql``)."""

STAR_DETAIL = """
select s.repository, s.starred_at, u.login as user_login
from stargazers s left join stargazer_users u on s.user_id = u.id"""

_GROWTH = """
select repository, starred_at_month, sum_stars,
  cast(sum(sum_stars) over (partition by repository order by starred_at_month asc nulls last
       rows between unbounded preceding and current row) as bigint) as cumulative_stargazers
from monthly order by repository, starred_at_month nulls last"""

STAR_GROWTH = f"""
with monthly as (
  select s.repository, strftime(s.starred_at, '%Y-%m') as starred_at_month,
         count(*) as sum_stars
  from stargazers s left join stargazer_users u on s.user_id = u.id group by 1, 2)
{_GROWTH}"""

UNIQUE_STARGAZER_USERS = """
select id, login, user_type, site_admin from (
  select *, row_number() over (partition by id order by login asc nulls last,
         user_type asc nulls last, site_admin asc nulls last) as rn
  from stargazer_users) where rn = 1"""

STAR_GROWTH_UNIQUE_USERS = f"""
with u as ({UNIQUE_STARGAZER_USERS}),
monthly as (
  select s.repository, strftime(s.starred_at, '%Y-%m') as starred_at_month,
         count(*) as sum_stars
  from stargazers s left join u on s.user_id = u.id group by 1, 2)
{_GROWTH}"""

REPOSITORY_STAR_SUMMARY = """
select repository, count(*) as stars, count(distinct user_id) as stargazers,
  min(starred_at) as first_star_at, max(starred_at) as last_star_at,
  count(*) filter (where year(starred_at) = 2024) as stars_2024
from stargazers group by repository"""

TOP_REPOSITORIES = """
select cast(row_number() over (order by stargazers desc, repository) as integer) as rank,
       repository, stargazers
from (select repository, count(distinct user_id) as stargazers
      from stargazers group by repository)
order by stargazers desc, repository limit 10"""

REPOSITORY_STAR_VELOCITY = """
with weekly as (
  select repository, cast(date_trunc('week', starred_at) as date) as week_start,
         count(*) as stars
  from stargazers where starred_at is not null group by 1, 2)
select w.repository, w.week_start, w.stars,
  cast((select sum(x.stars) from weekly x where x.repository = w.repository
        and x.week_start > w.week_start - interval 28 day
        and x.week_start <= w.week_start) as bigint) as trailing_4w_stars
from weekly w"""

REPOSITORY_STARGAZER_TYPES = f"""
with u as ({UNIQUE_STARGAZER_USERS}),
k as (
  select s.repository,
    case when u.id is null then 'unknown'
         when u.user_type = 'Bot' or ends_with(u.login, '[bot]') then 'bot'
         when u.user_type = 'Organization' then 'organization'
         else 'user' end as kind
  from stargazers s left join u on s.user_id = u.id)
select repository, count(*) as stars,
  count(*) filter (where kind = 'user') as user_stars,
  count(*) filter (where kind = 'bot') as bot_stars,
  count(*) filter (where kind = 'organization') as organization_stars,
  count(*) filter (where kind = 'unknown') as unknown_stars
from k group by repository"""
