"""Reference SQL (DuckDB dialect) for the evaluation aggregates over the baseline predictor."""

from termflow.operators.features_sql import CODES_CTE

PREDICTIONS_CTE = CODES_CTE + """,
parted AS (
  SELECT *, CASE WHEN row_num % 5 = 0 THEN 'test' ELSE 'train' END AS part FROM samples
),
pair_labels AS (
  SELECT state, cond, next_state AS pair_label FROM (
    SELECT state, cond, next_state,
           row_number() OVER (PARTITION BY state, cond ORDER BY count(*) DESC, next_state) AS r
    FROM parted WHERE part = 'train' GROUP BY state, cond, next_state
  ) WHERE r = 1
),
predictions AS (
  SELECT p.file_id, p.row_num, p.part, p.next_state AS label, coalesce(l.pair_label, p.state) AS prediction
  FROM parted p LEFT JOIN pair_labels l USING (state, cond)
),
test_rows AS (SELECT label, prediction FROM predictions WHERE part = 'test'),
test_labels AS (SELECT label AS cls FROM test_rows UNION SELECT prediction FROM test_rows),
per_class AS (
  SELECT cls, tp, support, predicted,
         CASE WHEN predicted > 0 THEN tp / predicted ELSE 0.0 END AS precision,
         CASE WHEN support > 0 THEN tp / support ELSE 0.0 END AS recall
  FROM (
    SELECT c.cls,
           (SELECT count(*) FROM test_rows t WHERE t.label = c.cls AND t.prediction = c.cls) AS tp,
           (SELECT count(*) FROM test_rows t WHERE t.label = c.cls) AS support,
           (SELECT count(*) FROM test_rows t WHERE t.prediction = c.cls) AS predicted
    FROM test_labels c)
),
per_class_f1 AS (
  SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
  FROM per_class
)"""

BASELINE_PREDICTIONS = "WITH RECURSIVE " + PREDICTIONS_CTE + """
SELECT file_id, row_num, part, label, prediction FROM predictions"""

ACCURACY = "WITH RECURSIVE " + PREDICTIONS_CTE + """
SELECT part, count(*) AS n, count(*) FILTER (WHERE prediction = label) AS n_correct,
       count(*) FILTER (WHERE prediction = label) / count(*) AS accuracy
FROM predictions GROUP BY part"""

OVERFITTING_GAP = "WITH RECURSIVE " + PREDICTIONS_CTE + """,
acc AS (
  SELECT avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) FILTER (WHERE part = 'train') AS tr,
         avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) FILTER (WHERE part = 'test') AS te
  FROM predictions
)
SELECT round(tr, 4) AS accuracy_train, round(te, 4) AS accuracy_test, round(abs(te - round(tr, 4)), 4) AS gap FROM acc"""

CONFUSION_MATRIX = "WITH RECURSIVE " + PREDICTIONS_CTE + """
SELECT a.cls AS label, b.cls AS prediction,
       (SELECT count(*) FROM test_rows t WHERE t.label = a.cls AND t.prediction = b.cls) AS n
FROM test_labels a, test_labels b"""

CONFUSION_NORMALIZED = "WITH RECURSIVE " + PREDICTIONS_CTE + """,
classes AS (SELECT DISTINCT label AS cls FROM predictions WHERE part = 'train'),
kept AS (
  SELECT label, prediction FROM test_rows
  WHERE label IN (SELECT cls FROM classes) AND prediction IN (SELECT cls FROM classes)
),
grid AS (
  SELECT a.cls AS label, b.cls AS prediction,
         (SELECT count(*) FROM kept k WHERE k.label = a.cls AND k.prediction = b.cls) AS n
  FROM classes a, classes b
)
SELECT label, prediction, n,
       coalesce(n / nullif(sum(n) OVER (PARTITION BY label), 0), 0.0) AS share
FROM grid"""

CLASSIFICATION_REPORT = "WITH RECURSIVE " + PREDICTIONS_CTE + """
SELECT cls AS row_label, precision, recall, f1, support FROM per_class_f1
UNION ALL
SELECT 'accuracy', NULL, NULL, sum(tp) / sum(support), sum(support) FROM per_class_f1
UNION ALL
SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM per_class_f1
UNION ALL
SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), sum(support) FROM per_class_f1"""

MACRO_PRECISION_RECALL = "WITH RECURSIVE " + PREDICTIONS_CTE + """
SELECT round(avg(precision), 4) AS precision_macro, round(avg(recall), 4) AS recall_macro FROM per_class_f1"""
