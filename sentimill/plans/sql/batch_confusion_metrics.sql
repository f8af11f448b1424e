-- Per run and batch confusion counts and metrics of logged predictions.
WITH rows AS (
  SELECT DISTINCT run_id, batch_id, row_id, label, prediction FROM predictions
), kept AS (
  SELECT * FROM rows WHERE label IS NOT NULL
), counts AS (
  SELECT run_id, batch_id, count(*) AS n,
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn
  FROM kept GROUP BY run_id, batch_id
)
SELECT run_id, batch_id, n, tp, fp, fn, tn,
       (tp + tn)::DOUBLE / n AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS "precision",
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS recall,
       CASE WHEN tp = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1,
       CASE WHEN n < 2 THEN NULL
            WHEN tp + fn = 0 OR fp + tn = 0 THEN CASE WHEN fp + fn = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1.0 - n::DOUBLE * (fp + fn) / ((tp + fn)::DOUBLE * (fp + tn)) END AS r2
FROM counts
