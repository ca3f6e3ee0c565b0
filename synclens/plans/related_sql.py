"""Related repositories and users as DuckDB statements, which tests compare with the Spark jobs."""

RELATED_REPOSITORIES = """
with s as (select distinct repository, user_id from stargazers),
n as (select repository, count(*) as users from s group by 1),
p as (select a.repository, b.repository as related_repository, count(*) as shared
      from s a join s b on a.user_id = b.user_id and a.repository <> b.repository group by 1, 2),
r as (select p.repository, related_repository, shared, shared / (x.users + y.users - shared) as similarity
      from p join n x on x.repository = p.repository join n y on y.repository = related_repository)
select repository, row_number() over (partition by repository order by similarity desc, related_repository) as rank,
  related_repository, shared as shared_stargazers, similarity
from r qualify rank <= 10"""

COORDINATED_STARGAZERS = """
with recursive s as (select user_id, repository, min(starred_at) as at from stargazers
                     where starred_at is not null group by all),
p as (select a.user_id as a, b.user_id as b from s a join s b using (repository)
      where a.user_id <> b.user_id and b.at between a.at - interval 168 hours and a.at + interval 168 hours
      group by all having count(*) >= 3),
r as (select a, a as b from p union select r.a, p.b from r join p on p.a = r.b),
g as (select a as user_id, min(b) as group_id, count(*) as group_users from r group by all)
select g.*, count(*) as partners from g join p on p.a = g.user_id group by all"""
