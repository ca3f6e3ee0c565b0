"""The link queries stated as DuckDB SQL over the raw tables (see ``monitoring_sql``).

DuckDB's regular expressions never backtrack, so anchors have a simpler pattern here.
"""

_HIDDEN = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script\s*>|\z)|<style\b.*?(?:</style\s*>|\z)"
_ANCHOR = (r"""(?is)<a\s(?:[^>"']|"[^"]*"|'[^']*')*?"""
           r"""\bhref\s*=\s*("[^"]*"|'[^']*'|[^\s>"']+)""")

PREFIX = "https://codehost.example"


def _lit(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


EXTRACT_LINKS = f"""
with raw as (
  select page_id, regexp_extract_all(
           regexp_replace(html, {_lit(_HIDDEN)}, ' ', 'g'), {_lit(_ANCHOR)}, 1) as hrefs
  from web_pages),
exploded as (
  select page_id, unnest(hrefs) as raw, unnest(range(len(hrefs))) as pos from raw),
unquoted as (
  select page_id, cast(pos as integer) as pos,
    case when starts_with(raw, '"') or starts_with(raw, '''')
         then substr(raw, 2, length(raw) - 2) else raw end as h
  from exploded)
select page_id, pos,
  replace(replace(replace(replace(replace(h, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'),
          '&#39;', ''''), '&amp;', '&') as href
from unquoted"""

LINK_CANDIDATES = f"""
with links as ({EXTRACT_LINKS}),
kept as (
  select l.page_id, l.pos, regexp_replace(l.href, '/$', '') as link
  from links l join web_pages p on l.page_id = p.page_id
  where starts_with(l.href, '{PREFIX}') and not starts_with(l.href, p.url)
    and not ends_with(l.href, 'codehost.example'))
select page_id, pos, link from kept where len(string_split(link, '/')) = 5"""

LIVE_LINKS = f"""
with c as ({LINK_CANDIDATES})
select page_id, pos, link, replace(link, '{PREFIX}/', '') as repository from c
where link in (select url from link_status where status = 200)"""

DISCOVER_REPOSITORIES = f"""
with live as ({LIVE_LINKS}),
ranked as (select *, row_number() over (partition by page_id order by pos) as rn from live)
select p.page_id,
  coalesce((select string_agg(repository, ' ' order by pos) from ranked r
            where r.page_id = p.page_id and rn <= 10), '') as repositories
from web_pages p"""

REPOSITORY_LINK_COUNTS = f"""
with live as ({LIVE_LINKS})
select repository, count(distinct page_id) as pages, count(*) as links,
       min(pos) as first_pos
from live group by repository"""

DISCOVERED_REPOSITORY_STARS = f"""
with d as ({DISCOVER_REPOSITORIES}),
names as (
  select repository, count(distinct page_id) as pages
  from (select page_id, unnest(string_split(repositories, ' ')) as repository from d)
  where repository <> '' group by repository)
select n.repository, n.pages, count(s.repository) as stars,
  count(distinct s.user_id) as stargazers, max(s.starred_at) as last_star_at
from names n left join stargazers s on s.repository = n.repository
group by n.repository, n.pages"""
