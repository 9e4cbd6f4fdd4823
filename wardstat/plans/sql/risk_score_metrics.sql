-- uses: risk_score_predictions AS p
-- uses: build_cohort AS cohort
-- Recall, precision and F1 of the thresholded risk score.
WITH j AS (SELECT p.prediction, c.readmitted_30d AS y FROM p JOIN cohort c ON p.hadm_id = c.hadm_id),
k AS (SELECT count(*) FILTER (WHERE prediction = 1 AND y = 1) AS tp, count(*) FILTER (WHERE prediction = 1 AND y <> 1) AS fp,
             count(*) FILTER (WHERE prediction <> 1 AND y = 1) AS fn FROM j),
r AS (SELECT CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
             CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision FROM k)
SELECT recall, precision, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM r
