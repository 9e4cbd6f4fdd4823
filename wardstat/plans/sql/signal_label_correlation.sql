-- uses: risk_score_cohort AS s
-- uses: context_features AS ctx
-- uses: lab_features AS lb
-- Pearson correlation of four per-stay signals with the label.
WITH b AS (
  SELECT s.readmitted_30d AS y, CAST(s.score AS DOUBLE) AS risk_score, CAST(ctx.n_meds AS DOUBLE) AS n_meds,
         lb.creat_last, CAST(ctx.prior_visits_count AS DOUBLE) AS prior_visits_count
  FROM s JOIN ctx ON s.hadm_id = ctx.hadm_id LEFT JOIN lb ON s.hadm_id = lb.hadm_id
)
SELECT 'risk_score' AS signal, CASE WHEN count(risk_score) >= 2 AND stddev_pop(risk_score) > 0 AND stddev_pop(y) > 0 THEN covar_pop(risk_score, y) / (stddev_pop(risk_score) * stddev_pop(y)) END AS correlation FROM b
UNION ALL
SELECT 'n_meds', CASE WHEN count(n_meds) >= 2 AND stddev_pop(n_meds) > 0 AND stddev_pop(y) > 0 THEN covar_pop(n_meds, y) / (stddev_pop(n_meds) * stddev_pop(y)) END FROM b
UNION ALL
SELECT 'creat_last', CASE WHEN count(creat_last) >= 2 AND stddev_pop(creat_last) > 0 AND stddev_pop(y) > 0 THEN covar_pop(creat_last, y) / (stddev_pop(creat_last) * stddev_pop(y)) END FROM (SELECT * FROM b WHERE creat_last IS NOT NULL) t
UNION ALL
SELECT 'prior_visits_count', CASE WHEN count(prior_visits_count) >= 2 AND stddev_pop(prior_visits_count) > 0 AND stddev_pop(y) > 0 THEN covar_pop(prior_visits_count, y) / (stddev_pop(prior_visits_count) * stddev_pop(y)) END FROM b
