"""DuckDB SQL for the title reports."""

from tallymill.plans.folder_sql import (
    BUILT_IN_WORDS,
    DOCUMENT_WORDS,
    LINKS,
    LISTED_WORDS,
    STATS,
    STORED_COUNTS,
    WORDED_PAGES,
    WORDS_BY_LISTED_DELIMITERS,
)

WORD_COUNT = f"WITH {BUILT_IN_WORDS} SELECT word, cnt FROM counts"

TOP_WORDS = f"WITH {LISTED_WORDS} SELECT word, cnt FROM counts ORDER BY cnt DESC, word DESC LIMIT 10"

TOP_WORD_STATS = f"""
WITH {WORDS_BY_LISTED_DELIMITERS},
measured AS (SELECT cnt FROM counts ORDER BY cnt DESC LIMIT 10), {STATS}
SELECT stat, value FROM stat_rows"""

TOP_WORDS_FROM_COUNTS = f"""
WITH {STORED_COUNTS} SELECT word, cnt FROM stored ORDER BY cnt DESC, word DESC LIMIT 10"""

VOCABULARY_STATS = f"""
WITH {LISTED_WORDS}, measured AS (SELECT cnt FROM counts), {STATS}
SELECT n AS words, "Sum" AS total, "Mean" AS mean_cnt, "Min" AS min_cnt, "Max" AS max_cnt,
       "Var" AS var_cnt
FROM stats"""

SORTED_VOCABULARY = f"""
WITH {LISTED_WORDS} SELECT word, row_number() OVER (ORDER BY word) AS word_no, cnt FROM counts"""

WORD_COUNT_MERGE = f"""
WITH {LISTED_WORDS}, {STORED_COUNTS}
SELECT word, coalesce(s.cnt, 0) AS old_cnt, coalesce(c.cnt, 0) AS new_cnt, old_cnt + new_cnt AS cnt
FROM stored s FULL JOIN counts c USING (word)"""

WORD_COVERAGE = f"""
WITH {LISTED_WORDS}
SELECT cnt, count(*) AS words, (sum(count(*)) OVER (ORDER BY cnt DESC))::BIGINT AS words_at_least,
       sum(sum(cnt)) OVER (ORDER BY cnt DESC) / sum(sum(cnt)) OVER () AS coverage
FROM counts GROUP BY cnt"""

STOP_WORD_REVIEW = f"""
WITH {LISTED_WORDS},
spread AS (
  SELECT trimmed AS word, count(DISTINCT page_id) AS found FROM tokens WHERE trimmed <> ''
  GROUP BY trimmed),
entries AS (SELECT DISTINCT word, true AS entry FROM stop_words WHERE word IS NOT NULL)
SELECT word, coalesce(found, 0) AS titles, entry IS NOT NULL AS listed
FROM spread FULL JOIN entries USING (word)
WHERE entry OR found * 1000 >= (SELECT count(*) FROM title_lines)"""

TITLE_WORD_INDEX = f"""
WITH {LISTED_WORDS}
SELECT word, block_no, list(page_id ORDER BY page_id) AS pages
FROM (SELECT *, (row_number() OVER (PARTITION BY word ORDER BY page_id) - 1) // 1000 AS block_no
      FROM (SELECT DISTINCT word, page_id FROM words))
GROUP BY word, block_no"""

TITLE_PHRASES = f"""
WITH {LISTED_WORDS},
pairs AS (
  SELECT word AS first_word, lead(word) OVER (PARTITION BY page_id ORDER BY place) AS second_word
  FROM words QUALIFY second_word IS NOT NULL)
SELECT first_word, second_word, cnt,
       cnt * sum(cnt) OVER ()
       / (sum(cnt) OVER (PARTITION BY first_word) * sum(cnt) OVER (PARTITION BY second_word)) AS lift
FROM (SELECT first_word, second_word, count(*) AS cnt FROM pairs GROUP BY ALL)
QUALIFY cnt >= 5"""

WORD_LINK_POPULARITY = f"""
WITH {LISTED_WORDS}, {LINKS}
SELECT word, count(*) AS pages, sum(n)::BIGINT AS in_links, count(*) FILTER (n = 0) AS unlinked_pages,
       first(page_id ORDER BY n DESC, page_id DESC) AS top_page
FROM (SELECT DISTINCT word, page_id, coalesce(in_links, 0) AS n
      FROM words LEFT JOIN in_degrees ON page = page_id)
GROUP BY word"""

DOCUMENT_TOP_WORDS = f"""
WITH {DOCUMENT_WORDS}
SELECT lang, word, count(*) AS cnt,
       (row_number() OVER (PARTITION BY lang ORDER BY count(*) DESC, word DESC))::INT AS place
FROM (SELECT lang, word FROM words) GROUP BY lang, word QUALIFY place <= 10"""

TITLE_AUTOCOMPLETE = f"""
WITH RECURSIVE {WORDS_BY_LISTED_DELIMITERS}, {LINKS}, {WORDED_PAGES},
beginnings AS (
  SELECT page_id, in_links, array_to_string(title_words, ' ') AS text, 0 AS length, 11::BIGINT AS pages
  FROM worded_pages
  UNION ALL
  SELECT page_id, in_links, text, length + 1, count(*) OVER (PARTITION BY left(text, length + 1))
  FROM beginnings WHERE pages > 10 AND length(text) > length)
SELECT left(text, length) AS typed, pages, list(page_id ORDER BY in_links DESC, page_id DESC)[:10] AS top_pages
FROM beginnings WHERE length > 0 GROUP BY typed, pages"""

ORPHAN_ADOPTERS = f"""
WITH {LISTED_WORDS}, {LINKS},
weighted AS (
  SELECT *, ln((SELECT count(*) FROM title_lines) / count(*) OVER (PARTITION BY word)) AS weight
  FROM (SELECT DISTINCT page_id, word FROM words)),
vectors AS (
  SELECT page_id, word, weight / sqrt(sum(weight * weight) OVER (PARTITION BY page_id)) AS weight,
         page_id IN (SELECT dst FROM edges) AS linked
  FROM weighted WHERE weight > 0),
cosines AS (
  SELECT o.page_id AS page, c.page_id AS adopter, sum(o.weight * c.weight) AS similarity
  FROM vectors o JOIN vectors c USING (word)
  WHERE c.linked AND NOT o.linked AND o.page_id IN (SELECT src FROM adjacency) GROUP BY ALL)
SELECT page, (row_number() OVER (PARTITION BY page ORDER BY round(similarity, 9) DESC, adopter DESC))::INT
         AS place, adopter, similarity
FROM cosines QUALIFY place <= 5"""
