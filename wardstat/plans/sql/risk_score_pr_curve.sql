-- uses: risk_score_cohort AS s
-- Precision, recall and F1 at every distinct risk score (predict score >= t).
WITH g AS (
  SELECT CAST(score AS DOUBLE) AS threshold, count(*) FILTER (WHERE readmitted_30d = 1) AS pos,
         count(*) FILTER (WHERE readmitted_30d <> 1) AS neg FROM s GROUP BY score
), c AS (
  SELECT threshold, sum(pos) OVER (ORDER BY threshold DESC) AS tp, sum(neg) OVER (ORDER BY threshold DESC) AS fp,
         (SELECT count(*) FROM s WHERE readmitted_30d = 1) AS p FROM g
), m AS (
  SELECT threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, tp / (tp + fp) AS precision,
         CASE WHEN p > 0 THEN tp / p ELSE 0.0 END AS recall FROM c
)
SELECT threshold, tp, fp, precision, recall, 2 * precision * recall / (precision + recall + 1e-10) AS f1 FROM m
