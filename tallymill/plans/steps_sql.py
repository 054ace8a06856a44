"""DuckDB SQL for the individual steps of the core jobs."""

from tallymill.plans.folder_sql import (
    BUILT_IN_WORDS,
    LEAGUE,
    LINKS,
    STATS,
    STORED_COUNTS,
    VISITS,
    WORDS_BY_LISTED_STOP_WORDS,
)

READ_LINES = "SELECT line FROM title_lines WHERE line IS NOT NULL"

READ_LIST = f"WITH {LINKS}, {LEAGUE} SELECT page FROM league"

READ_COUNTS = f"WITH {STORED_COUNTS} SELECT word AS key, cnt FROM stored_lines"

TOKENIZE = f"WITH {BUILT_IN_WORDS} SELECT page_id, word FROM tokens"

DROP_STOP_WORDS = f"WITH {WORDS_BY_LISTED_STOP_WORDS} SELECT page_id, word FROM words"

COUNT_BY = (
    f"WITH {BUILT_IN_WORDS} SELECT word, count(*) AS cnt FROM tokens GROUP BY word"
)

WRITE_TSV = f"SELECT word || chr(9) || cnt AS line FROM ({COUNT_BY})"

TOP_K = f"{COUNT_BY} ORDER BY cnt DESC, word DESC LIMIT 10"

SORT_BY_KEY = f"{COUNT_BY} ORDER BY word"

INTEGER_STATS = (
    f"WITH measured AS ({COUNT_BY}), {STATS} SELECT * EXCLUDE (n) FROM stats"
)

STATS_ROWS = f"WITH measured AS ({COUNT_BY}), {STATS} SELECT stat, value FROM stat_rows"

PARSE_ADJACENCY = f"WITH {LINKS} SELECT line_no, src, targets FROM adjacency"

LINK_EDGES = f"WITH {LINKS} SELECT src, dst FROM edges"

IN_DEGREE = f"WITH {LINKS} SELECT page, in_links AS cnt FROM in_degrees"

LEAGUE_EDGES = (
    f"WITH {LINKS}, {LEAGUE} SELECT * FROM edges WHERE dst IN (SELECT page FROM league)"
)

RANK_BELOW = f"""
WITH {LINKS}, {LEAGUE} SELECT page, in_links AS cnt, league_rank AS rank FROM league_ranks"""

UNREFERENCED = (
    f"WITH {LINKS} SELECT page_id AS page FROM title_lines EXCEPT SELECT dst FROM edges"
)

PAGE_FLAGS = f"""
WITH {LINKS} SELECT page, page IN (SELECT dst FROM edges) AS has_inlink FROM known_pages"""

PARSE_VISITS = "SELECT line_no, string_split(line, ',') AS fields FROM visit_lines"

VALID_VISITS = (
    f"WITH {VISITS} SELECT line_no, string_split(line, ',') AS fields FROM visits"
)

STRIP_SPACES = f"""
WITH {VISITS} SELECT line_no, string_split(replace(line, ' ', ''), ',') AS fields FROM visits"""

WRITE_RECORDS = f"WITH {VISITS} SELECT replace(line, ' ', '') AS line FROM visits"

VISIT_COLUMNS = f"""
WITH {VISITS} SELECT line_no, visitor, visitee, f[12] AS visit_time, cancelled FROM visits"""

PARSE_VISIT_TIME = f"""
WITH {VISITS}
SELECT line_no, visitor, visitee, f[12] AS visit_time, cancelled, visits.visit_time AS visit_ts
FROM visits"""

PAIR_COUNTS = f"WITH {VISITS} SELECT pair, cnt FROM pair_totals"

ACTIVITY_SPAN = f"WITH {VISITS} SELECT * FROM spans"

VISITOR_REPORT = f"""
WITH {VISITS}
SELECT concat_ws(chr(9), visitor, strftime(first_visit, '%m/%d/%Y %H:%M'),
                 strftime(last_visit, '%m/%d/%Y %H:%M'), spans.visits) AS line
FROM spans"""
