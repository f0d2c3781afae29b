"""Reference SQL (DuckDB dialect) for the model inputs."""

from termflow.operators.cleaning_sql import TRAJECTORY_CTE

CODES_CTE = TRAJECTORY_CTE + """,
labels AS (
  SELECT DISTINCT 'state' AS kind, state AS label FROM next_state
  UNION SELECT DISTINCT 'program', program FROM next_state WHERE program IS NOT NULL
  UNION SELECT DISTINCT 'target', next_state FROM next_state WHERE next_state IS NOT NULL
),
codes AS (
  SELECT kind, label, CAST(row_number() OVER (PARTITION BY kind ORDER BY label) - 1 AS INTEGER) AS code FROM labels
),
samples AS (
  SELECT n.file_id, n.row_num, n.id, n.period, n.ppp, n.ppa, s.code AS state_code,
         CAST(coalesce(p.code, -1) AS INTEGER) AS program_code, n.next_state, n.state, n.cond
  FROM next_state n
  JOIN codes s ON s.kind = 'state' AND s.label = n.state
  LEFT JOIN codes p ON p.kind = 'program' AND p.label = n.program
  WHERE n.next_state IS NOT NULL
)"""

CATEGORY_CODES = "WITH RECURSIVE " + CODES_CTE + " SELECT kind, label, code FROM codes"

TRAINING_SET = "WITH RECURSIVE " + CODES_CTE + """
SELECT file_id, row_num, id, period, ppp, ppa, state_code, program_code, next_state FROM samples"""

DATASET_SUMMARY = "WITH RECURSIVE " + CODES_CTE + """
SELECT (SELECT count(*) FROM trajectory) AS n_rows,
       (SELECT count(DISTINCT id) FROM trajectory) AS n_students,
       count(*) AS n_samples, CAST(4 AS INTEGER) AS n_features,
       CAST(count(DISTINCT next_state) AS INTEGER) AS n_targets,
       count(*) - CAST(ceil(round(0.2 * count(*), 9)) AS BIGINT) AS n_train,
       CAST(ceil(round(0.2 * count(*), 9)) AS BIGINT) AS n_test
FROM samples"""
