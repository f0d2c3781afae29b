"""Reference SQL (DuckDB dialect) for the stored metrics documents."""

_NUM = "('DOUBLE', 'BIGINT', 'UBIGINT')"


def _num(doc: str, key: str) -> str:
    return f"CASE WHEN json_type({doc}, '$.{key}') IN {_NUM} THEN CAST(json_extract({doc}, '$.{key}') AS DOUBLE) END"


PARSED_CTE = """
parsed AS (
  SELECT report_id, path, written_at, body,
         coalesce(json_valid(body) AND json_type(body) = 'OBJECT', false) AS valid
  FROM metric_reports
),
sections AS (
  SELECT *,
    CASE WHEN valid AND json_type(body, '$.validacion') = 'OBJECT' THEN json_extract(body, '$.validacion')
         WHEN valid AND json_type(body, '$.resultado') = 'OBJECT' THEN json_extract(body, '$.resultado')
         WHEN valid THEN '{}'::JSON END AS v,
    CASE WHEN valid AND json_type(body, '$.resultado') = 'OBJECT' THEN json_extract(body, '$.resultado') END AS r0
  FROM parsed
)"""

LOAD_METRIC_REPORTS = "WITH " + PARSED_CTE + f"""
SELECT report_id, path, written_at, valid,
       CASE WHEN valid THEN coalesce({_num('v', 'accuracy_test')}, {_num('v', 'accuracy')}, 0.0) END AS accuracy_test,
       CASE WHEN valid THEN coalesce({_num('coalesce(r0, v)', 'precision_macro')}, 0.0) END AS precision_macro,
       CASE WHEN valid THEN coalesce({_num('coalesce(r0, v)', 'recall_macro')}, 0.0) END AS recall_macro,
       CASE WHEN valid THEN coalesce(CAST({_num('coalesce(r0, v)', 'n_muestras_test')} AS BIGINT), 0) END AS n_test
FROM sections"""

CV_SUMMARY = "WITH " + PARSED_CTE + """,
scores AS (
  SELECT report_id, CAST(json_extract(body, '$.validacion.cross_val_scores') AS DOUBLE[]) AS s
  FROM parsed
  WHERE valid AND json_type(body, '$.validacion.cross_val_scores') = 'ARRAY'
    AND json_array_length(json_extract(body, '$.validacion.cross_val_scores')) > 0
)
SELECT report_id, CAST(len(s) AS INTEGER) AS n_folds, round(list_avg(s), 4) AS cv_mean,
       round(sqrt(list_sum(list_transform(s, lambda x: (x - list_avg(s)) * (x - list_avg(s)))) / len(s)), 4) AS cv_std
FROM scores"""

REPORT_CONFUSION_METRICS = "WITH " + PARSED_CTE + """,
mats AS (
  SELECT report_id, CAST(json_extract(body, '$.matriz_confusion.etiquetas') AS VARCHAR[]) AS labels,
         CAST(json_extract(body, '$.matriz_confusion.valores_absolutos') AS DOUBLE[][]) AS m
  FROM parsed
  WHERE valid AND json_type(body, '$.matriz_confusion.etiquetas') = 'ARRAY'
    AND json_type(body, '$.matriz_confusion.valores_absolutos') = 'ARRAY'
),
ok AS (
  SELECT * FROM mats
  WHERE len(labels) > 0 AND len(m) = len(labels)
    AND list_bool_and(list_transform(m, lambda row: len(row) = len(labels)
        AND list_bool_and(list_transform(row, lambda x: x IS NOT NULL AND x >= 0 AND x = floor(x)))))
    AND list_sum(list_transform(m, lambda row: list_sum(row))) > 0
),
cells AS (
  SELECT report_id, i, m[i][i] AS tp, list_sum(m[i]) AS row_sum,
         list_sum(list_transform(m, lambda row: row[i])) AS col_sum,
         list_sum(list_transform(m, lambda row: list_sum(row))) AS n
  FROM ok, range(1, len(labels) + 1) AS t(i)
),
prf AS (
  SELECT *, CASE WHEN col_sum > 0 THEN tp / col_sum ELSE 0.0 END AS p,
            CASE WHEN row_sum > 0 THEN tp / row_sum ELSE 0.0 END AS r
  FROM cells
)
SELECT report_id, CAST(any_value(n) AS BIGINT) AS n, sum(tp) / any_value(n) AS accuracy,
       avg(p) AS precision_macro, avg(r) AS recall_macro,
       avg(CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0.0 END) AS f1_macro,
       sum(CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0.0 END * row_sum) / any_value(n) AS f1_weighted
FROM prf GROUP BY report_id"""
