"""DuckDB reference SQL for the reports that span several jobs or inputs."""

from tallymill.plans.folder_sql import LINKS
from tallymill.plans.links_sql import LEAGUE_RANK, ORPHAN_PAGES, TOP_LINKS
from tallymill.plans.titles_sql import TOP_WORD_STATS, TOP_WORDS, WORD_COUNT

TITLE_AND_LINK_BATCH = f"""
SELECT 'word_count' AS job, word || chr(9) || cnt AS line FROM ({WORD_COUNT})
UNION ALL SELECT 'top_words', word || chr(9) || cnt FROM ({TOP_WORDS})
UNION ALL SELECT 'top_word_stats', stat || chr(9) || value FROM ({TOP_WORD_STATS})
UNION ALL SELECT 'orphan_pages', page::VARCHAR FROM ({ORPHAN_PAGES})
UNION ALL SELECT 'top_links', cnt || chr(9) || page FROM ({TOP_LINKS})
UNION ALL SELECT 'league_rank', page || chr(9) || league_rank FROM ({LEAGUE_RANK})"""

REJECTED_LINES = f"""
WITH {LINKS}
SELECT 'link_lines' AS input_name, line_no,
       CASE WHEN regexp_matches(line, '[^: ]') THEN 'bad_id' ELSE 'blank' END AS reason, line
FROM link_lines WHERE line_no NOT IN (SELECT line_no FROM adjacency)
UNION ALL
SELECT 'visit_lines', line_no,
       CASE WHEN line IS NULL OR line = '' THEN 'blank' WHEN len(f) < 12 THEN 'short'
            WHEN f[7] = '' THEN 'no_pass' WHEN f[12] = '' THEN 'no_time' END AS reason, line
FROM (SELECT *, string_split(line, ',') AS f FROM visit_lines) WHERE reason IS NOT NULL"""
