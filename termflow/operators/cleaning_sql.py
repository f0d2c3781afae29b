"""Reference SQL (DuckDB dialect) for cleaning and the automaton.

The automaton reference is a recursive walk along each student's numbered
rows, an evaluation strategy independent of the Spark scan.
"""

from termflow.sources.store_sql import AUDIT_CTE, STRIP_PATTERN

CLEAN_CTE = AUDIT_CTE + f""",
typed AS (
  SELECT t.file_id, t.row_num, a.path,
         regexp_replace(t.student_id, {STRIP_PATTERN}, '', 'g') AS id,
         CAST(regexp_extract(regexp_replace(t.period, {STRIP_PATTERN}, '', 'g'), '^([+-]?[0-9]+)', 1) AS BIGINT)
           AS period,
         regexp_replace(t.program, {STRIP_PATTERN}, '', 'g') AS program,
         CASE WHEN a.has_ppp THEN (CASE WHEN isnan(t.ppp) THEN NULL ELSE t.ppp END)
              WHEN a.has_ppa THEN (CASE WHEN isnan(t.ppa) THEN NULL ELSE t.ppa END)
              ELSE 0.0 END AS ppp,
         CASE WHEN a.has_ppa THEN (CASE WHEN isnan(t.ppa) THEN NULL ELSE t.ppa END) ELSE 0.0 END AS ppa,
         CASE WHEN a.has_status
              THEN regexp_replace(upper(coalesce(t.status, 'DESCONOCIDO')), {STRIP_PATTERN}, '', 'g') END
           AS source_state
  FROM term_records t JOIN audited a ON t.file_id = a.file_id AND a.outcome = 'ok'
),
clean AS (
  SELECT file_id, row_num, path, id, period, program,
         coalesce(last_value(ppp IGNORE NULLS) OVER w, 0.0) AS ppp,
         coalesce(last_value(ppa IGNORE NULLS) OVER w, 0.0) AS ppa,
         source_state
  FROM typed
  WINDOW w AS (PARTITION BY id ORDER BY period, path, row_num ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""

CLEAN_RECORDS = "WITH " + CLEAN_CTE + """
SELECT file_id, row_num, id, period, program, ppp, ppa, source_state FROM clean"""

# Transition rules: from state, condition, to state, symbol.
RULES_CTE = """
rules(from_state, cond, to_state, symbol) AS (VALUES
  ('Primera vez en una carrera', 'regular', 'Continuo regular', 'a'),
  ('Primera vez en una carrera', 'pap', 'PAP', 'b'),
  ('Continuo regular', 'regular', 'Continuo regular', 'a'),
  ('Continuo regular', 'pap', 'PAP', 'b'),
  ('PAP', 'pap', 'PAT', 'b'),
  ('PAT', 'recuperacion', 'Recuperación académica', 'e'),
  ('PAT', 'exclusion', 'Exclusión', 'd'),
  ('Recuperación académica', 'exclusion', 'Exclusión', 'd')
)"""

CONDITION_SQL = """CASE WHEN ppp >= 3.2 AND ppa >= 3.2 THEN 'regular'
            WHEN ppp >= 3.2 THEN 'recuperacion'
            WHEN ppa >= 3.2 THEN 'pap' ELSE 'exclusion' END"""

TRAJECTORY_CTE = CLEAN_CTE + "," + RULES_CTE + f""",
numbered AS (
  SELECT *, {CONDITION_SQL} AS cond,
         row_number() OVER (PARTITION BY id ORDER BY period, path, row_num) AS k
  FROM clean
),
walk AS (
  SELECT id, k, 'Primera vez en una carrera' AS state, 'n' AS symbol FROM numbered WHERE k = 1
  UNION ALL
  SELECT n.id, n.k, coalesce(r.to_state, w.state), coalesce(r.symbol, 'a')
  FROM walk w JOIN numbered n ON n.id = w.id AND n.k = w.k + 1
  LEFT JOIN rules r ON r.from_state = w.state AND r.cond = n.cond
),
trajectory AS (
  SELECT n.file_id, n.row_num, n.path, n.id, n.period, n.program, n.ppp, n.ppa, n.source_state,
         w.state, w.symbol, n.k, n.cond
  FROM numbered n JOIN walk w USING (id, k)
),
next_state AS (
  SELECT *, lead(state) OVER (PARTITION BY id ORDER BY k) AS next_state FROM trajectory
)"""

BUILD_TRAJECTORIES = "WITH RECURSIVE " + TRAJECTORY_CTE + """
SELECT file_id, row_num, id, period, program, ppp, ppa, source_state, state, symbol FROM trajectory"""

CLASSIFY_PERIODS = "WITH " + CLEAN_CTE + f"""
SELECT file_id, row_num, id, period, {CONDITION_SQL} AS condition,
       period = min(period) OVER (PARTITION BY id) AS first_period
FROM clean"""

NEXT_STATES = "WITH RECURSIVE " + TRAJECTORY_CTE + """
SELECT file_id, row_num, id, period, state, next_state FROM next_state"""

TRANSITION_COUNTS = "WITH RECURSIVE " + TRAJECTORY_CTE + """
SELECT state, next_state, count(*) AS n FROM next_state WHERE next_state IS NOT NULL GROUP BY ALL"""

MARKOV_PROBABILITIES = "WITH RECURSIVE " + TRAJECTORY_CTE + """
SELECT state, next_state, n, n / sum(n) OVER (PARTITION BY state) AS probability FROM (
  SELECT state, next_state, count(*) AS n FROM next_state WHERE next_state IS NOT NULL GROUP BY ALL)"""

TOP_NEXT_STATES = "WITH RECURSIVE " + TRAJECTORY_CTE + """,
probs AS (
  SELECT state, next_state, round(n / sum(n) OVER (PARTITION BY state), 4) AS probability FROM (
    SELECT state, next_state, count(*) AS n FROM next_state WHERE next_state IS NOT NULL GROUP BY ALL)
)
SELECT state, CAST(rank AS INTEGER) AS rank, next_state, probability FROM (
  SELECT *, row_number() OVER (PARTITION BY state ORDER BY probability DESC, next_state) AS rank FROM probs
) WHERE rank <= 3"""

STATE_COUNTS = "WITH RECURSIVE " + TRAJECTORY_CTE + """
SELECT state, count(*) AS n_rows, count(DISTINCT id) AS n_students FROM trajectory GROUP BY state"""

CURRENT_STATES = "WITH RECURSIVE " + TRAJECTORY_CTE + """
SELECT id, min(period) AS first_period, arg_max(period, k) AS last_period, arg_max(state, k) AS state,
       count(*) AS n_rows, count(DISTINCT period) AS n_periods
FROM trajectory GROUP BY id"""

REPEATED_PERIODS = "WITH " + CLEAN_CTE + """
SELECT id, period, count(*) AS n_rows, count(DISTINCT file_id) AS n_files,
       count(DISTINCT ppp) = 1 AND count(DISTINCT ppa) = 1 AS same_grades
FROM clean GROUP BY id, period HAVING count(*) >= 2"""

GRADE_PROXY_CHECK = "WITH " + CLEAN_CTE + """
SELECT count(*) AS n_rows, count(*) FILTER (WHERE ppp = ppa) AS n_equal,
       count(*) = count(*) FILTER (WHERE ppp = ppa) AS proxy FROM clean"""

SOURCE_STATE_NULL_PROFILE = "WITH " + CLEAN_CTE + """
SELECT count(*) FILTER (WHERE source_state IS NULL) AS n_null, count(*) AS n_rows,
       coalesce(100.0 * count(*) FILTER (WHERE source_state IS NULL) / nullif(count(*), 0), 0.0) AS null_percent
FROM clean"""

STATUS_VALUE_MAP = "WITH " + AUDIT_CTE + f"""
SELECT t.status AS raw,
       regexp_replace(upper(coalesce(t.status, 'DESCONOCIDO')), {STRIP_PATTERN}, '', 'g') AS cleaned,
       count(*) AS n
FROM term_records t JOIN audited a ON t.file_id = a.file_id AND a.outcome = 'ok' AND a.has_status
GROUP BY t.status"""

MARKOV_SOURCE_STATE = "WITH " + CLEAN_CTE + """,
paired AS (
  SELECT source_state, lead(source_state) OVER (PARTITION BY id ORDER BY period, path, row_num) AS next_source_state
  FROM clean
)
SELECT source_state, next_source_state, n, n / sum(n) OVER (PARTITION BY source_state) AS probability FROM (
  SELECT source_state, next_source_state, count(*) AS n FROM paired
  WHERE source_state IS NOT NULL AND next_source_state IS NOT NULL GROUP BY ALL)"""

ENCODE_PROGRAMS = "WITH " + CLEAN_CTE + """,
codes AS (SELECT name, CAST(row_number() OVER (ORDER BY name) - 1 AS INTEGER) AS program_code FROM degree_programs)
SELECT c.file_id, c.row_num, c.program, k.program_code,
       CASE WHEN k.program_code IS NULL THEN 'unknown programme' END AS error
FROM clean c LEFT JOIN codes k ON c.program = k.name"""

EVENTS_MARKOV = """
WITH paired AS (
  SELECT event_type,
         lead(event_type) OVER (PARTITION BY user_id ORDER BY ts, event_id, event_type) AS next_event_type
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
)
SELECT event_type, next_event_type, n, n / sum(n) OVER (PARTITION BY event_type) AS probability FROM (
  SELECT event_type, next_event_type, count(*) AS n FROM paired
  WHERE event_type IS NOT NULL AND next_event_type IS NOT NULL GROUP BY ALL)"""
