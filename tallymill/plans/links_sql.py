"""DuckDB SQL for the link reports."""

from tallymill.plans.folder_sql import (
    LEAGUE,
    LINKS,
    RECRAWL,
    WORDED_PAGES,
    WORDS_BY_LISTED_DELIMITERS,
)

ORPHAN_PAGES = (
    f"WITH {LINKS} SELECT src AS page FROM adjacency EXCEPT SELECT dst FROM edges"
)

TOP_LINKS = f"""
WITH {LINKS} SELECT in_links AS cnt, page FROM in_degrees ORDER BY cnt DESC, page DESC LIMIT 10"""

LEAGUE_RANK = f"WITH {LINKS}, {LEAGUE} SELECT page, league_rank FROM league_ranks"

LINK_EDGE_LOAD = f"""
WITH {LINKS}
SELECT line_no, generate_subscripts(targets, 1)::INT AS link_no, src, unnest(targets) AS dst
FROM adjacency"""

PAGE_DEGREES = f"""
WITH {LINKS},
sources AS (SELECT src AS page, sum(len(targets))::BIGINT AS n FROM adjacency GROUP BY src)
SELECT page, coalesce(d.in_links, 0) AS in_links, coalesce(n, 0) AS out_links,
       d.in_links IS NOT NULL AS has_inlink, n IS NOT DISTINCT FROM 0 AS dead_end
FROM in_degrees d FULL JOIN sources USING (page)"""

POPULARITY_RANK_ALL = f"""
WITH {LINKS} SELECT page, in_links, rank() OVER (ORDER BY in_links) - 1 AS rank_below FROM in_degrees"""

DEGREE_DISTRIBUTION = f"""
SELECT direction, degree, count(*) AS pages,
       sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC)
       / sum(count(*)) OVER (PARTITION BY direction) AS share_at_least
FROM (SELECT unnest(['in', 'out']) AS direction, unnest([in_links, out_links]) AS degree
      FROM ({PAGE_DEGREES}))
GROUP BY direction, degree"""

ORPHAN_REPORT = f"""
WITH {LINKS},
orphans AS (SELECT src AS page FROM adjacency EXCEPT SELECT dst FROM edges),
fed AS (SELECT src, dst, count(*) OVER (PARTITION BY dst) AS sources FROM links)
SELECT page, line AS title, count(dst) AS targets, count(*) FILTER (sources = 1) AS sole_targets
FROM orphans LEFT JOIN fed ON src = page LEFT JOIN title_lines ON page_id = page
GROUP BY page, line"""

WANTED_PAGES = f"""
WITH {LINKS}
SELECT dst AS page, count(*) AS in_links, count(DISTINCT src) AS sources,
       dst IN (SELECT page_id FROM title_lines) AS has_title
FROM edges WHERE dst NOT IN (SELECT src FROM adjacency) GROUP BY dst"""

MUTUAL_LINKS = f"""
WITH {LINKS}, counted AS (SELECT src, dst, count(*) AS n FROM edges GROUP BY ALL)
SELECT ab.src AS page_a, ab.dst AS page_b, ab.n AS links_ab, ba.n AS links_ba
FROM counted ab JOIN counted ba ON ab.src = ba.dst AND ab.dst = ba.src
WHERE ab.src < ab.dst"""

BACKLINK_LINES = f"""
WITH {LINKS}
SELECT dst AS page, block_no, dst || ': ' || string_agg(src::VARCHAR, ' ' ORDER BY src) AS line
FROM (SELECT *, (row_number() OVER (PARTITION BY dst ORDER BY src) - 1) // 1000 AS block_no FROM links)
GROUP BY dst, block_no"""

RELATED_PAGES = f"""
WITH {LINKS}
SELECT a.dst AS page, b.dst AS related_page, count(*) AS shared_sources,
       (row_number() OVER (PARTITION BY a.dst ORDER BY count(*) DESC, b.dst DESC))::INT AS place
FROM links a JOIN links b ON a.src = b.src AND a.dst <> b.dst
GROUP BY a.dst, b.dst HAVING count(*) >= 2 QUALIFY place <= 5"""

SIMILAR_LINK_PAGES = f"""
WITH {LINKS}, sized AS (SELECT *, count(*) OVER (PARTITION BY src) AS n FROM links QUALIFY n >= 5)
SELECT a.src AS page_a, b.src AS page_b, count(*) / (a.n + b.n - count(*)) AS similarity
FROM sized a JOIN sized b ON a.dst = b.dst AND a.src < b.src
GROUP BY a.src, b.src, a.n, b.n HAVING 5 * count(*) >= 4 * (a.n + b.n - count(*))"""

LINK_RECRAWL_MERGE = f"""
WITH {LINKS}, {RECRAWL}
SELECT src, list_sort(flatten(list(targets))) AS targets, fetch_id,
       CASE WHEN fetch_id IS NULL THEN 'kept'
            WHEN src IN (SELECT src FROM adjacency) THEN 'replaced' ELSE 'added' END AS outcome
FROM current_lines GROUP BY src, fetch_id"""

RECRAWL_POPULARITY_CHANGES = f"""
WITH {LINKS}, {RECRAWL}
SELECT page, coalesce(b.in_links, 0) AS links_before, coalesce(a.in_links, 0) AS links_after,
       a.in_links IS NULL AND page IN (SELECT src FROM current_lines) AS new_orphan
FROM in_degrees b FULL JOIN current_in_degrees a USING (page)
WHERE b.in_links IS DISTINCT FROM a.in_links"""

PAGE_CHANGE_RATES = f"""
WITH {LINKS}, {RECRAWL},
compared AS (
  SELECT *, found <> lag(found) OVER (PARTITION BY src ORDER BY fetched_at NULLS FIRST, fetch_id) AS differs
  FROM (SELECT DISTINCT src, fetched_at, fetch_id, list_sort(list_distinct(targets)) AS found FROM fetches))
SELECT src AS page, count(*) AS fetches, count(*) FILTER (differs) AS changes,
       avg(differs::INT) AS change_rate, max(fetched_at) FILTER (differs) AS last_change
FROM compared GROUP BY src HAVING count(*) > 1"""

LEAGUE_FILE_AUDIT = f"""
WITH {LINKS},
listed AS (
  SELECT *, CASE WHEN regexp_full_match(line, '[+-]?[0-9]+') THEN TRY_CAST(line AS BIGINT) END AS page
  FROM (SELECT coalesce(line, '') AS line, count(*) AS copies FROM league_lines GROUP BY 1))
SELECT line, copies, page,
       CASE WHEN line = '' THEN 'blank' WHEN page IS NULL THEN 'bad_id'
            WHEN page IN (SELECT dst FROM edges) THEN 'ranked'
            WHEN page IN (SELECT src FROM adjacency) THEN 'orphan' ELSE 'unknown' END AS status,
       page IS NOT NULL AND sum(copies) OVER (PARTITION BY page) > 1 AS repeated
FROM listed"""

DUPLICATE_PAGE_MERGE = f"""
WITH {WORDS_BY_LISTED_DELIMITERS}, {LINKS}, {WORDED_PAGES},
survivors AS (
  SELECT page_id, first(page_id) OVER (PARTITION BY title_words ORDER BY in_links DESC, page_id DESC) AS heir
  FROM worded_pages)
SELECT coalesce(a.heir, src) AS src, coalesce(b.heir, dst) AS dst, count(*) AS links,
       count(*) FILTER (a.heir <> edges.src OR b.heir <> edges.dst) AS redirected
FROM edges LEFT JOIN survivors a ON a.page_id = src LEFT JOIN survivors b ON b.page_id = dst GROUP BY 1, 2"""

LINK_HISTORY = f"""
WITH {LINKS}, {RECRAWL},
lists AS (
  SELECT src, NULL::TIMESTAMP AS seen, flatten(list(targets)) AS targets FROM adjacency GROUP BY src
  UNION ALL
  SELECT src, fetched_at, arg_max(targets, fetch_id) FROM fetches WHERE fetched_at IS NOT NULL GROUP BY 1, 2),
versions AS (
  SELECT *, row_number() OVER by_time AS version, lead(seen) OVER by_time AS ended
  FROM lists WINDOW by_time AS (PARTITION BY src ORDER BY seen NULLS FIRST)),
runs AS (
  SELECT *, version - row_number() OVER (PARTITION BY src, dst ORDER BY version) AS run
  FROM (SELECT DISTINCT src, version, seen, ended, unnest(targets) AS dst FROM versions))
SELECT src, dst, (row_number() OVER (PARTITION BY src, dst ORDER BY run))::INT AS period_no,
       first(seen ORDER BY version) AS valid_from, last(ended ORDER BY version) AS valid_to
FROM runs GROUP BY src, dst, run"""
