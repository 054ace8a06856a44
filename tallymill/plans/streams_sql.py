"""DuckDB SQL for the expected final state of the streaming jobs."""

from tallymill.plans.folder_sql import LEAGUE, LINKS, LISTED_WORDS, RECRAWL, VISITS
from tallymill.plans.links_sql import ORPHAN_PAGES

STREAM_WORD_COUNT = f"WITH {LISTED_WORDS} SELECT word, cnt FROM counts"

STREAM_ORPHAN_PAGES = ORPHAN_PAGES

STREAM_LEAGUE_RANK = (
    f"WITH {LINKS}, {LEAGUE} SELECT page, in_links, league_rank FROM league_ranks"
)

STREAM_RECRAWL_IN_LINKS = (
    f"WITH {LINKS}, {RECRAWL} SELECT page, in_links FROM current_in_degrees"
)

STREAM_VISIT_LOAD = f"""
WITH {VISITS} SELECT DISTINCT line, visitor, visitee, visit_time, cancelled FROM visits"""

STREAM_TOP_VISITOR_PAIRS = f"""
WITH {VISITS} SELECT pair, cnt FROM pair_totals ORDER BY cnt DESC, pair DESC LIMIT 10"""

STREAM_HOURLY_VISITS = f"""
WITH {VISITS}
SELECT desk, date_trunc('hour', visit_time) AS hour_start, count(*) AS visits,
       count(*) FILTER (cancelled) AS cancelled_visits,
       count(*) FILTER (file_date - visit_time::DATE > 7) AS late_visits
FROM visits WHERE visit_time IS NOT NULL GROUP BY ALL"""

STREAM_VISITOR_EPISODES = f"""
WITH {VISITS},
breaks AS (
  SELECT visitor, visit_time,
         visit_time > lag(visit_time) OVER (PARTITION BY visitor ORDER BY visit_time)
                      + INTERVAL 72 HOUR AS starts_anew
  FROM attended)
SELECT visitor, min(visit_time) AS first_visit, max(visit_time) AS last_visit, count(*) AS visits
FROM (SELECT *, count(*) FILTER (starts_anew) OVER (PARTITION BY visitor ORDER BY visit_time) AS episode
      FROM breaks)
GROUP BY visitor, episode"""
