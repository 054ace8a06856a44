"""DuckDB SQL for the visitor log reports that have deterministic results."""

from tallymill.plans.folder_sql import VISITS, time_parts_sql

VISITOR_STATS_LEGACY = f"""
WITH {VISITS},
swapped AS (
  SELECT visitor, CASE WHEN NOT cancelled THEN
           make_timestamp(n[3], 1, 1, 0, 0, 0) + to_months(n[1] - 1) + to_days(n[2] - 1)
           + to_hours(n[5]) + to_minutes(n[4]) END AS moment
  FROM (SELECT *, {time_parts_sql("f[12]")} AS n FROM visits))
SELECT visitor, min(moment) AS first_visit, max(moment) AS last_visit, count(*) AS visits,
       concat_ws(chr(9), visitor, strftime(min(moment), '%m/%d/%Y %M:%H'),
                 strftime(max(moment), '%m/%d/%Y %M:%H'), count(*)) AS line
FROM swapped GROUP BY visitor HAVING min(moment) IS NOT NULL"""

PAIR_COUNTS_KEEP_SPACES = f"""
WITH {VISITS}
SELECT concat_ws(' ', entered[1], entered[2], entered[3], '<-------', entered[20], entered[21]) AS pair,
       count(*) AS cnt
FROM visits GROUP BY ALL"""

VISIT_TABLE_LOAD = (
    f"WITH {VISITS} SELECT line_no, visitor, visitee, visit_time, cancelled FROM visits"
)

VISIT_CORRECTIONS_MERGE = f"""
WITH {VISITS}
SELECT appointment, visitor, line_no, visit_time, cancelled,
       count(*) OVER (PARTITION BY appointment, visitor) AS deliveries
FROM visits WHERE appointment <> ''
QUALIFY row_number() OVER (PARTITION BY appointment, visitor ORDER BY file_date DESC, line_no DESC) = 1"""

VISITOR_STATS_MERGE = f"WITH {VISITS} SELECT * FROM spans"

VISIT_FEED_QUALITY = f"""
WITH {VISITS},
marked AS (SELECT *, min(line_no) OVER (PARTITION BY line) AS first_copy FROM visit_lines)
SELECT m.desk, date_trunc('month', m.file_date)::DATE AS file_month, count(*) AS line_rows,
       count(*) FILTER (len(string_split(m.line, ',')) <> 24) AS wrong_width,
       count(m.line) FILTER (first_copy < m.line_no) AS repeats,
       count(v.line_no) AS visits,
       count(v.line_no) - count(visit_time) AS untimed,
       count(*) FILTER (m.file_date - visit_time::DATE > 7) AS late
FROM marked m LEFT JOIN visits v ON v.line_no = m.line_no GROUP BY ALL"""

VISITEE_SUMMARY = f"""
WITH {VISITS}
SELECT visitee, count(*) AS visits, count(DISTINCT visitor) AS visitors,
       count(*) FILTER (cancelled) AS cancelled_visits,
       min(visit_time) FILTER (NOT cancelled) AS first_visit,
       max(visit_time) FILTER (NOT cancelled) AS last_visit
FROM visits GROUP BY visitee"""

TOP_VISITORS_PER_VISITEE = f"""
WITH {VISITS}
SELECT visitee, visitor, count(*) AS cnt,
       (row_number() OVER (PARTITION BY visitee ORDER BY count(*) DESC, visitor DESC))::INT AS place
FROM visits GROUP BY visitee, visitor QUALIFY place <= 10"""

VISITEE_MONTHLY_LEAGUE = f"""
WITH {VISITS},
ranked AS (
  SELECT *, rank() OVER (PARTITION BY visit_month ORDER BY visits) - 1 AS league_rank
  FROM (SELECT visitee, date_trunc('month', visit_time)::DATE AS visit_month, count(*) AS visits
        FROM attended GROUP BY ALL))
SELECT r.*, r.league_rank - earlier.league_rank AS rank_change
FROM ranked r LEFT JOIN ranked earlier
  ON earlier.visitee = r.visitee AND earlier.visit_month + INTERVAL 1 MONTH = r.visit_month"""

VISIT_ROLLUP = f"""
WITH {VISITS}
SELECT coalesce(b, 'all values') AS building, coalesce(a, 'all values') AS access_type,
       coalesce(m, 'all values') AS visit_month, count(*) AS visits,
       count(DISTINCT visitor) AS visitors, count(*) FILTER (cancelled) AS cancelled_visits
FROM (SELECT building AS b, f[6] AS a, strftime(visit_time, '%Y-%m') AS m, visitor, cancelled
      FROM visits WHERE visit_time IS NOT NULL)
GROUP BY CUBE (b, a, m) HAVING count(*) > 0"""

VISIT_OUTCOMES = f"""
WITH {VISITS}
SELECT building, date_trunc('month', visit_time)::DATE AS visit_month, count(*) AS expected,
       count(*) FILTER (f[5] = '') AS no_shows,
       count(*) FILTER (f[5] <> '' AND leaving_time IS NULL) AS never_signed_out,
       count(*) FILTER (f[5] <> '' AND leaving_time > end_time) AS overstays,
       coalesce(sum(date_diff('minute', end_time, leaving_time))
                FILTER (f[5] <> '' AND leaving_time > end_time), 0)::BIGINT AS overstay_minutes
FROM attended GROUP BY ALL"""

DAILY_VISIT_SPIKES = f"""
WITH {VISITS},
daily AS (SELECT desk, visit_time::DATE AS visit_date, count(*) AS n FROM attended GROUP BY ALL)
SELECT d.desk, d.visit_date, d.n AS visits, coalesce(sum(e.n), 0) / 4 AS baseline,
       d.n >= 10 AND d.n > 3 * baseline AS spike
FROM daily d LEFT JOIN daily e
  ON e.desk IS NOT DISTINCT FROM d.desk AND d.visit_date - e.visit_date IN (7, 14, 21, 28)
GROUP BY d.desk, d.visit_date, d.n"""

VISITOR_RETURN_GAPS = f"""
WITH {VISITS}
SELECT visitor, count(*) AS visit_days, median(gap) AS median_gap, max(gap)::INT AS longest_gap
FROM (SELECT visitor, d - lag(d) OVER (PARTITION BY visitor ORDER BY d) AS gap
      FROM (SELECT DISTINCT visitor, visit_time::DATE AS d FROM attended))
GROUP BY visitor HAVING count(*) >= 2"""

VISITOR_COHORTS = f"""
WITH {VISITS},
active AS (
  SELECT m, min(m) OVER (PARTITION BY visitor) AS cohort
  FROM (SELECT DISTINCT visitor, date_trunc('month', visit_time)::DATE AS m FROM attended))
SELECT cohort, date_diff('month', cohort, m)::INT AS months_since, count(*) AS visitors,
       count(*) / max(count(*)) OVER (PARTITION BY cohort) AS retention
FROM active GROUP BY cohort, m"""

PEAK_OCCUPANCY = f"""
WITH {VISITS},
stays AS (
  SELECT DISTINCT visitor, building, visit_time, end_time FROM attended WHERE end_time > visit_time),
present AS (
  SELECT m.building, moment, count(*) AS n
  FROM (SELECT DISTINCT building, visit_time AS moment FROM stays) m
  JOIN stays s ON s.building = m.building AND visit_time <= moment AND moment < end_time
  GROUP BY ALL)
SELECT building, moment::DATE AS visit_date, max(n) AS peak,
       first(moment ORDER BY n DESC, moment) AS peak_at
FROM present GROUP BY ALL"""

DOUBLE_BOOKINGS = f"""
WITH {VISITS},
booked AS (
  SELECT DISTINCT visitor, visitee, visit_time, end_time FROM attended WHERE end_time > visit_time),
met AS (
  SELECT a.*, count(*) - 1 AS others
  FROM booked a JOIN booked b
    ON a.visitor = b.visitor AND a.visit_time < b.end_time AND b.visit_time < a.end_time
  GROUP BY ALL)
SELECT visitor, count(*) AS bookings, count(*) FILTER (others > 0) AS clashing
FROM met GROUP BY visitor HAVING clashing > 0"""

CO_VISITORS = f"""
WITH {VISITS},
seats AS (
  SELECT *, count(*) OVER (PARTITION BY visitor) AS n
  FROM (SELECT DISTINCT visitor, appointment FROM visits WHERE NOT cancelled AND appointment <> ''))
SELECT a.visitor AS visitor_a, b.visitor AS visitor_b, count(*) AS shared_appointments,
       count(*) / (a.n + b.n - count(*)) AS overlap
FROM seats a JOIN seats b ON a.appointment = b.appointment AND a.visitor < b.visitor
GROUP BY a.visitor, b.visitor, a.n, b.n HAVING count(*) >= 2"""

FREQUENT_VISITEE_SETS = f"""
WITH {VISITS},
contacts AS (SELECT DISTINCT visitor, visitee FROM visits WHERE NOT cancelled AND visitee <> ' '),
pairs AS (
  SELECT a.visitor, a.visitee AS one, b.visitee AS two
  FROM contacts a JOIN contacts b ON a.visitor = b.visitor AND a.visitee < b.visitee
  QUALIFY count(*) OVER (PARTITION BY a.visitee, b.visitee) >= 10),
subsets AS (
  SELECT visitee AS visitees, 1 AS set_size FROM contacts
  UNION ALL
  SELECT concat_ws(',', one, two), 2 FROM pairs
  UNION ALL
  SELECT concat_ws(',', one, two, visitee), 3 FROM pairs JOIN contacts USING (visitor)
  WHERE two < visitee)
SELECT visitees, set_size, count(*) AS visitors FROM subsets GROUP BY ALL HAVING count(*) >= 10"""

VISITOR_SPELLINGS = f"""
WITH {VISITS}
SELECT visitor, count(*) AS spellings, first(spelling ORDER BY n DESC, spelling DESC) AS usual_spelling,
       sum(n)::BIGINT AS visits
FROM (SELECT visitor, array_to_string(entered[1:3], ',') AS spelling, count(*) AS n
      FROM visits GROUP BY ALL)
GROUP BY visitor HAVING count(*) >= 2"""

# DuckDB's levenshtein counts bytes, so compare the prefix and suffix at each character position instead.
SIMILAR_VISITOR_NAMES = f"""
WITH {VISITS},
people AS (
  SELECT visitor, f[1] AS surname, f[2] AS given, f[3] AS initial, count(*) AS n
  FROM visits WHERE f[1] <> '' GROUP BY ALL),
compared AS (
  SELECT a.visitor AS visitor_a, b.visitor AS visitor_b, a.n AS visits_a, b.n AS visits_b,
         a.surname AS x, b.surname AS y, unnest(range(length(a.surname) + 1)) AS i
  FROM people a JOIN people b ON a.given = b.given AND a.initial = b.initial AND a.visitor < b.visitor
  WHERE abs(length(a.surname) - length(b.surname)) <= 1)
SELECT DISTINCT visitor_a, visitor_b, visits_a, visits_b FROM compared
WHERE left(x, i) = left(y, i)
  AND (substr(x, i + 2) IN (substr(y, i + 1), substr(y, i + 2)) OR substr(x, i + 1) = substr(y, i + 2))"""

VISITOR_RETENTION_PURGE = f"""
WITH {VISITS},
dated AS (SELECT visitor, visitee, coalesce(visit_time::DATE, file_date) AS day FROM visits),
judged AS (SELECT *, max(day) OVER (PARTITION BY visitor) >= '2024-01-01' AS stays FROM dated)
SELECT CASE WHEN stays THEN visitor END AS visitor, visitee, date_trunc('month', day)::DATE AS visit_month,
       count(*) AS visits
FROM judged GROUP BY ALL"""

# The released dataset with real names instead of pseudonyms, because the pseudonyms depend on a secret.
RELEASED_DETAILS = f"""
WITH {VISITS},
by_day AS (
  SELECT line_no, visitor, visitee, strftime(visit_time, '%Y-%m-%d') AS day, day[:7] AS month,
         count(DISTINCT visitor) OVER (PARTITION BY visitee, visit_time::DATE) >= 5 AS daily
  FROM visits WHERE visit_time IS NOT NULL),
by_month AS (
  SELECT *, daily OR count(DISTINCT visitor) OVER (PARTITION BY daily, visitee, month) >= 5 AS named
  FROM by_day)
SELECT line_no, visitor, CASE WHEN named THEN visitee END AS visitee,
       CASE WHEN daily THEN day
            WHEN named OR count(DISTINCT visitor) OVER (PARTITION BY named, month) >= 5 THEN month END AS period
FROM by_month"""
