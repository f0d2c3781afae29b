"""Reference SQL (DuckDB dialect) for the file-store jobs.

Each constant is a complete query over the raw tables registered as views
under their own names; tests compare the Spark jobs with them.  The CTE
fragments are shared by the cleaning and trajectory references.
"""

# Latest upload of each path, with the number of uploads of that path.
CURRENT_FILES_CTE = """
current_files AS (
  SELECT path, file_id, uploaded_at, n_bytes, headers, n_uploads FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY uploaded_at DESC, file_id DESC) AS rn,
           count(*) OVER (PARTITION BY path) AS n_uploads
    FROM upload_files) WHERE rn = 1
)"""

# Landing files, the directory rule and the per-directory read order.
SELECTED_FILES_CTE = CURRENT_FILES_CTE + """,
landing AS (
  SELECT file_id, path, regexp_extract(path, '^(.*/)', 1) AS directory
  FROM current_files WHERE contains(path, '/landing/')
),
landing_dirs AS (
  SELECT directory, bool_or(suffix(path, '.csv')) AS has_csv FROM landing GROUP BY directory
),
flagged_files AS (
  SELECT l.file_id, l.path, l.directory,
         CASE WHEN contains(l.path, '.') THEN lower(regexp_extract(l.path, '\\.([^.]*)$', 1)) END AS extension,
         suffix(l.path, '.csv') OR (suffix(l.path, '.xlsx') AND NOT d.has_csv) AS selected
  FROM landing l JOIN landing_dirs d USING (directory)
),
source_files AS (
  SELECT file_id, path, directory, extension, selected,
         CASE WHEN selected THEN CAST(row_number() OVER (PARTITION BY directory, selected ORDER BY path) AS INTEGER) END
           AS read_order
  FROM flagged_files
)"""

# Header aliases: logical column, alias, priority.
ALIASES_CTE = """
aliases(logical, alias, priority) AS (VALUES
  ('id', 'ID', 1), ('id', 'id', 2), ('id', 'Id', 3), ('id', 'ID_ESTUDIANTE', 4), ('id', 'MATRICULA', 5),
  ('period', 'PERIODO', 1), ('period', 'periodo', 2), ('period', 'Periodo', 3), ('period', 'SEMESTRE', 4),
  ('period', 'ANIO_PERIODO', 5),
  ('program', 'PROGRAMA', 1), ('program', 'programa', 2), ('program', 'Programa', 3), ('program', 'CARRERA', 4),
  ('program', 'PROGRAMA_ACADEMICO', 5),
  ('ppp', 'PROMEDIO', 1), ('ppp', 'promedio', 2), ('ppp', 'Promedio', 3), ('ppp', 'PPP', 4),
  ('ppp', 'PROMEDIO_PERIODICO', 5),
  ('ppa', 'PROMEDIO_ACUMULADO', 1), ('ppa', 'promedio_acumulado', 2), ('ppa', 'Promedio_acumulado', 3),
  ('ppa', 'PPA', 4), ('ppa', 'PROMEDIO_ACUM', 5),
  ('source_state', 'ESTADO', 1), ('source_state', 'estado', 2), ('source_state', 'Estado', 3),
  ('source_state', 'ESTADO_AUTOMATA', 4), ('source_state', 'estado_automata', 5),
  ('source_state', 'ESTADO_ACADEMICO', 6)
)"""

RESOLVED_CTE = SELECTED_FILES_CTE + "," + ALIASES_CTE + """,
header_cells AS (
  SELECT file_id, CAST(generate_subscripts(headers, 1) AS INTEGER) AS position, unnest(headers) AS header
  FROM current_files WHERE contains(path, '/landing/') AND headers IS NOT NULL
),
first_cells AS (
  SELECT file_id, header, min(position) AS position FROM header_cells GROUP BY file_id, header
),
winners AS (
  SELECT file_id, logical, arg_min(position, priority) AS position
  FROM first_cells JOIN aliases ON header = alias GROUP BY file_id, logical
),
resolved AS (
  SELECT h.file_id, h.position, h.header, w.logical
  FROM header_cells h LEFT JOIN winners w ON h.file_id = w.file_id AND h.position = w.position
),
supplied AS (
  SELECT file_id, list(logical) AS cols FROM winners GROUP BY file_id
)"""

# Unicode white space at either end (RE2 spelling of Java's (?U)\\s).
STRIP_PATTERN = "'^[\\t\\n\\x0b\\f\\r\\x{85}\\pZ]+|[\\t\\n\\x0b\\f\\r\\x{85}\\pZ]+$'"

AUDIT_CTE = RESOLVED_CTE + f""",
row_checks AS (
  SELECT file_id, count(*) AS n_rows,
         bool_or(sid IS NULL OR sid = '') AS any_bad_id,
         bool_or(per IS NULL OR NOT regexp_full_match(per, '[+-]?[0-9]+(\\.[0-9]*)?')) AS any_bad_period
  FROM (SELECT file_id, regexp_replace(student_id, {STRIP_PATTERN}, '', 'g') AS sid,
               regexp_replace(period, {STRIP_PATTERN}, '', 'g') AS per FROM term_records)
  GROUP BY file_id
),
audit AS (
  SELECT s.file_id, s.path, coalesce(r.n_rows, 0) AS n_rows,
         CASE WHEN c.headers IS NULL THEN []::VARCHAR[]
              ELSE list_filter(['id', 'period', 'program'], lambda x: NOT list_contains(coalesce(p.cols, []), x)) END
           AS missing_columns,
         list_contains(coalesce(p.cols, []), 'ppp') AS has_ppp,
         list_contains(coalesce(p.cols, []), 'ppa') AS has_ppa,
         list_contains(coalesce(p.cols, []), 'source_state') AS has_status,
         c.n_bytes, r.any_bad_id, r.any_bad_period
  FROM source_files s JOIN current_files c USING (file_id)
  LEFT JOIN supplied p USING (file_id) LEFT JOIN row_checks r USING (file_id)
  WHERE s.selected
),
audited AS (
  SELECT *, CASE WHEN n_bytes IS NULL THEN 'missing'
                 WHEN n_bytes = 0 THEN 'empty'
                 WHEN len(missing_columns) > 0 THEN 'missing_columns'
                 WHEN has_ppp AND NOT has_ppa THEN 'no_ppa'
                 WHEN coalesce(any_bad_id, false) THEN 'bad_id'
                 WHEN coalesce(any_bad_period, false) THEN 'bad_period'
                 ELSE 'ok' END AS outcome
  FROM audit
)"""

CURRENT_FILES = "WITH " + CURRENT_FILES_CTE + " SELECT * FROM current_files"

SELECT_SOURCE_FILES = "WITH " + SELECTED_FILES_CTE + " SELECT * FROM source_files"

RESOLVE_HEADERS = "WITH " + RESOLVED_CTE + " SELECT file_id, position, header, logical FROM resolved"

AUDIT_SOURCES = (
    "WITH " + AUDIT_CTE + " SELECT file_id, path, CAST(n_rows AS BIGINT) AS n_rows, missing_columns, outcome FROM audited"
)

GRADE_FALLBACK_MODES = "WITH " + AUDIT_CTE + """
SELECT file_id, path,
       CASE WHEN has_ppp AND has_ppa THEN 'both' WHEN has_ppa THEN 'copy_ppa' ELSE 'zeros' END AS mode,
       CAST(n_rows AS BIGINT) AS n_rows
FROM audited WHERE outcome = 'ok'"""

LATEST_SNAPSHOT = "WITH " + CURRENT_FILES_CTE + """,
parts AS (
  SELECT path, file_id, string_split(path, '/') AS seg FROM current_files WHERE n_bytes IS NOT NULL
),
located AS (
  SELECT path, file_id, array_to_string(seg[1:2], '/') AS root,
         array_to_string(seg[3:], '/') AS rest FROM parts WHERE len(seg) > 2
),
ruled AS (
  SELECT *, CASE WHEN regexp_full_match(rest, 'procesado_[^/]*\\.csv') THEN 1
                 WHEN rest = 'checkpoint_dataset_procesado.csv' THEN 2
                 WHEN rest = 'data/checkpoint_dataset_procesado.csv' THEN 3
                 WHEN rest = 'data/checkpoint_dataset_procesado.xlsx' THEN 4
                 WHEN regexp_full_match(rest, 'data/[^/]*\\.csv') THEN 5 END AS rule
  FROM located
)
SELECT root, path, file_id, CAST(rule AS INTEGER) AS rule FROM (
  SELECT *, row_number() OVER (PARTITION BY root ORDER BY rule, path DESC) AS rn FROM ruled WHERE rule IS NOT NULL
) WHERE rn = 1"""
