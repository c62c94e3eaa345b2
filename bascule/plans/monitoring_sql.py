"""DuckDB reference SQL for the monitoring-log queries."""

_CLASSES = """
WITH d AS (SELECT DISTINCT ON (datetime_from, datetime_to) * FROM bridge_predictions),
c AS (SELECT CASE WHEN outcome = 'open' THEN 1 ELSE 0 END AS actual,
             CASE WHEN prediction = 'open' THEN 1 ELSE 0 END AS predicted FROM d)"""

MONITORING_CONFUSION_MATRIX_SQL = f"""{_CLASSES},
cells AS (SELECT a AS actual, p AS predicted FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) v(a, p))
SELECT cells.actual, cells.predicted,
       (SELECT count(*) FROM c WHERE c.actual = cells.actual AND c.predicted = cells.predicted) AS rows
FROM cells"""

MONITORING_ACCURACY_SQL = f"""{_CLASSES}
SELECT count(*) AS rows, count(*) FILTER (WHERE actual <> predicted) AS errors,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE actual = predicted) / count(*) END AS accuracy,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE actual <> predicted) / count(*) END AS error_rate
FROM c"""

MONITORING_CLASSIFICATION_REPORT_SQL = f"""{_CLASSES},
k AS (SELECT cls, count(*) FILTER (WHERE actual = cls AND predicted = cls) AS tp,
             count(*) FILTER (WHERE actual <> cls AND predicted = cls) AS fp,
             count(*) FILTER (WHERE actual = cls AND predicted <> cls) AS fn
      FROM c, (VALUES (0), (1)) v(cls) GROUP BY cls),
m AS (SELECT cls, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
             CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall, tp + fn AS support FROM k),
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
      FROM m)
SELECT CAST(cls AS VARCHAR) AS label, precision, recall, f1, support FROM f
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM f
UNION ALL SELECT 'weighted avg',
       CASE WHEN sum(support) = 0 THEN 0.0 ELSE sum(precision * support) / sum(support) END,
       CASE WHEN sum(support) = 0 THEN 0.0 ELSE sum(recall * support) / sum(support) END,
       CASE WHEN sum(support) = 0 THEN 0.0 ELSE sum(f1 * support) / sum(support) END, sum(support)::BIGINT FROM f"""

RECENT_PREDICTIONS_SQL = """
WITH d AS (SELECT DISTINCT ON (datetime_from, datetime_to) * FROM bridge_predictions)
SELECT CAST(row_number() OVER (ORDER BY try_strptime(datetime_from, '%Y-%m-%d %H:%M:%S.%f %z') DESC NULLS LAST,
                                        try_strptime(datetime_to, '%Y-%m-%d %H:%M:%S.%f %z') DESC NULLS LAST,
                                        datetime_from DESC, datetime_to DESC) AS INT) AS rank,
       prediction, outcome, datetime_from, datetime_to
FROM d ORDER BY rank LIMIT 4"""
