"""Common table expressions that read the raw tables in DuckDB, shared by the ``*_sql`` modules."""

# Delimiters and stop words: the built-in defaults, and the overrides read from lookup tables.
_BUILT_IN_DELIMITERS = r"' ' || chr(9) || ',.;?!-_:[]@(){}*/'"
_LISTED_DELIMITERS = "(SELECT coalesce(string_agg(line, ''), '') FROM delimiter_lines)"
_BUILT_IN_STOP_WORDS = (
    "'the', 'a', 'an', 'and', 'of', 'to', 'in', 'am', 'is', 'are', 'at', 'not'"
)
_LISTED_STOP_WORDS = "SELECT word FROM stop_words WHERE word IS NOT NULL"


def _words_sql(delimiters: str, stop_words: str, source: str = "title_lines") -> str:
    return rf"""
separators AS (SELECT {delimiters} || chr(13) AS chars),
pieces AS (
  SELECT * EXCLUDE (parts), unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
  FROM (SELECT * EXCLUDE (line, chars),
               string_split(translate(line, chars, repeat(chr(10), length(chars))), chr(10)) AS parts
        FROM (SELECT *, (SELECT chars FROM separators) AS chars FROM {source}))),
tokens AS (
  SELECT * EXCLUDE (piece), lower(piece) AS word,
         regexp_replace(lower(piece), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS trimmed
  FROM pieces WHERE piece <> ''),
words AS (SELECT * FROM tokens WHERE trimmed NOT IN ({stop_words})),
counts AS (SELECT word, count(*) AS cnt FROM words GROUP BY word)"""


BUILT_IN_WORDS = _words_sql(_BUILT_IN_DELIMITERS, _BUILT_IN_STOP_WORDS)
LISTED_WORDS = _words_sql(_LISTED_DELIMITERS, _LISTED_STOP_WORDS)
WORDS_BY_LISTED_DELIMITERS = _words_sql(_LISTED_DELIMITERS, _BUILT_IN_STOP_WORDS)
WORDS_BY_LISTED_STOP_WORDS = _words_sql(_BUILT_IN_DELIMITERS, _LISTED_STOP_WORDS)
DOCUMENT_WORDS = _words_sql(
    _BUILT_IN_DELIMITERS,
    _BUILT_IN_STOP_WORDS,
    "(SELECT lang, text AS line FROM documents)",
)

# Requires a relation named ``measured`` with a ``cnt`` column.
STATS = """
stats AS (
  SELECT count(*) AS n, max(mean)::BIGINT AS "Mean", sum(cnt)::BIGINT AS "Sum",
         min(cnt) AS "Min", max(cnt) AS "Max",
         (sum((cnt - mean) * (cnt - mean)) // count(*))::BIGINT AS "Var"
  FROM (SELECT cnt, sum(cnt) OVER () // count(*) OVER () AS mean FROM measured)
  HAVING count(*) > 0),
stat_rows AS (
  SELECT stat, value FROM stats UNPIVOT (value FOR stat IN ("Mean", "Sum", "Min", "Max", "Var")))"""

STORED_COUNTS = r"""
stored_lines AS (
  SELECT * FROM (
    SELECT split_part(line, chr(9), 1) AS word, TRY_CAST(split_part(line, chr(9), 2) AS BIGINT) AS cnt
    FROM count_lines WHERE regexp_full_match(line, '[^\t]*\t[+-]?[0-9]+'))
  WHERE cnt IS NOT NULL),
stored AS (SELECT word, sum(cnt)::BIGINT AS cnt FROM stored_lines GROUP BY word)"""


def _parsed_links_sql(table: str) -> str:
    return f"""
  SELECT * EXCLUDE (line, ids), ids[1] AS src, ids[2:] AS targets
  FROM (SELECT *, [CASE WHEN regexp_full_match(token, '[+-]?[0-9]+')
                        THEN TRY_CAST(token AS BIGINT) END
                   FOR token IN regexp_extract_all(line, '[^: ]+')] AS ids
        FROM {table})
  WHERE len(ids) > 0 AND list_count(ids) = len(ids)"""


LINKS = f"""
adjacency AS ({_parsed_links_sql("link_lines")}),
edges AS (SELECT src, unnest(targets) AS dst FROM adjacency),
links AS (SELECT DISTINCT src, dst FROM edges),
known_pages AS (SELECT src AS page FROM adjacency UNION SELECT dst FROM edges),
in_degrees AS (SELECT dst AS page, count(*) AS in_links FROM edges GROUP BY dst)"""

LEAGUE = """
league AS (
  SELECT TRY_CAST(line AS BIGINT) AS page FROM league_lines
  WHERE regexp_full_match(line, '[+-]?[0-9]+') AND TRY_CAST(line AS BIGINT) IS NOT NULL),
league_ranks AS (
  SELECT page, in_links, rank() OVER (ORDER BY in_links) - 1 AS league_rank
  FROM in_degrees WHERE page IN (SELECT page FROM league))"""

RECRAWL = f"""
fetches AS ({_parsed_links_sql("recrawl_lines")}),
winners AS (
  SELECT * FROM fetches
  QUALIFY row_number() OVER (PARTITION BY src ORDER BY fetched_at DESC NULLS LAST, fetch_id DESC) = 1),
current_lines AS (
  SELECT src, targets, fetch_id FROM winners
  UNION ALL
  SELECT src, targets, NULL FROM adjacency WHERE src NOT IN (SELECT src FROM winners)),
current_in_degrees AS (
  SELECT page, count(*) AS in_links
  FROM (SELECT unnest(targets) AS page FROM current_lines) GROUP BY page)"""


def time_parts_sql(field: str) -> str:
    """Return SQL that extracts the leading month, day, year, hour and minute of a time field as a list."""
    pattern = r"^(\d{1,2})/(\d{1,2})/(\d{4})(\d{1,2}):(\d{1,2})"
    part_exprs = (
        f"TRY_CAST(regexp_extract({field}, '{pattern}', {n}) AS INT)"
        for n in range(1, 6)
    )
    return f"[{', '.join(part_exprs)}]"


def _parse_time_sql(field: str) -> str:
    return (
        f"try_strptime(array_to_string({time_parts_sql(field)}, ' '), '%m %d %Y %H %M')"
    )


# DuckDB lists are 1-indexed, so f[12] is 0-based field 11.
VISITS = f"""
records AS (
  SELECT *, string_split(line || repeat(',', 24), ',') AS entered,
         string_split(replace(line, ' ', '') || repeat(',', 24), ',') AS f
  FROM visit_lines),
visits AS (
  SELECT *, concat_ws(' ', f[1], f[2], f[3]) AS visitor, concat_ws(' ', f[20], f[21]) AS visitee,
         f[4] AS appointment, f[22] AS building, f[14] <> '' AS cancelled,
         {_parse_time_sql("f[9]")} AS leaving_time,
         {_parse_time_sql("f[11]")} AS booking_time,
         {_parse_time_sql("f[12]")} AS visit_time,
         {_parse_time_sql("f[13]")} AS end_time
  FROM records WHERE entered[7] <> '' AND entered[12] <> ''),
attended AS (SELECT * FROM visits WHERE NOT cancelled AND visit_time IS NOT NULL),
pair_totals AS (
  SELECT visitor || ' <------- ' || visitee AS pair, count(*) AS cnt FROM visits GROUP BY ALL),
spans AS (
  SELECT visitor, min(visit_time) FILTER (NOT cancelled) AS first_visit,
         max(visit_time) FILTER (NOT cancelled) AS last_visit, count(*) AS visits
  FROM visits GROUP BY visitor HAVING first_visit IS NOT NULL)"""

# Requires the WORDS_BY_LISTED_DELIMITERS and LINKS CTEs.
WORDED_PAGES = """
worded_pages AS (
  SELECT page_id, title_words, coalesce(in_links, 0) AS in_links
  FROM (SELECT page_id, list(word ORDER BY place) AS title_words FROM tokens GROUP BY page_id)
  LEFT JOIN in_degrees ON page = page_id)"""
