"""DuckDB SQL for the graph reports that run in a fixed number of steps."""

from tallymill.plans.folder_sql import LINKS

_NEIGHBOURS = """
neighbours AS (
  SELECT src, dst FROM links WHERE src <> dst UNION SELECT dst, src FROM links WHERE src <> dst)"""

PAGE_TRIANGLES = f"""
WITH {LINKS}, {_NEIGHBOURS},
degrees AS (SELECT src AS page, count(*) AS n FROM neighbours GROUP BY src),
closed AS (
  SELECT a.src AS page, count(*) AS t
  FROM neighbours a JOIN neighbours b ON a.src = b.src AND a.dst < b.dst
  JOIN neighbours c ON c.src = a.dst AND c.dst = b.dst
  GROUP BY a.src)
SELECT page, coalesce(n, 0) AS neighbours, coalesce(t, 0) AS triangles,
       coalesce(t / (n * (n - 1) / 2), 0) AS clustering
FROM known_pages LEFT JOIN degrees USING (page) LEFT JOIN closed USING (page)"""

LINK_COMMUNITIES = f"""
WITH RECURSIVE {LINKS}, {_NEIGHBOURS},
voters AS (SELECT src, dst FROM neighbours UNION ALL SELECT page, page FROM known_pages),
labelled(pass, page, community) AS (
  SELECT 0, page, page FROM known_pages
  UNION ALL
  SELECT pass + 1, dst, first(community ORDER BY votes DESC, community DESC)
  FROM (SELECT pass, dst, community, count(*) AS votes
        FROM labelled JOIN voters ON src = page WHERE pass < 10 GROUP BY ALL)
  GROUP BY pass, dst)
SELECT page, community, count(*) OVER (PARTITION BY community) AS community_size
FROM labelled WHERE pass = 10"""

HUBS_AND_AUTHORITIES = f"""
WITH RECURSIVE {LINKS},
ways AS (SELECT 0 AS side, src, dst FROM edges UNION ALL SELECT 1, dst, src FROM edges),
scored(step, page, score) AS (
  SELECT 0, page, 1::DOUBLE FROM known_pages
  UNION ALL
  SELECT step + 1, dst, sum(score) / sum(sum(score)) OVER ()
  FROM scored JOIN ways ON src = page AND side = step % 2 WHERE step < 40 GROUP BY step, dst)
SELECT page, coalesce(sum(score) FILTER (step = 40), 0) AS hub,
       coalesce(sum(score) FILTER (step = 39), 0) AS authority
FROM scored GROUP BY page"""
