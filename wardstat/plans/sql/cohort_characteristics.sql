-- uses: build_cohort AS cohort
-- uses: context_features AS context
WITH stays AS (
  SELECT c.*, a.admission_type, a.insurance, a.race, x.n_meds, x.n_diagnoses
  FROM cohort c JOIN admissions a ON a.hadm_id = c.hadm_id JOIN context x ON x.hadm_id = c.hadm_id
), texts AS (
  SELECT hadm_id, readmitted_30d, unnest(['gender', 'admission_type', 'insurance', 'race', 'curr_service']) AS characteristic,
         coalesce(unnest([gender, admission_type, insurance, race, curr_service]), '(missing)') AS level
  FROM stays
), measured AS (
  SELECT readmitted_30d, unnest(['anchor_age', 'prior_visits_count', 'los_days', 'n_meds', 'n_diagnoses']) AS characteristic,
         '' AS level, unnest([anchor_age::DOUBLE, prior_visits_count, los_days, n_meds, n_diagnoses]) AS v
  FROM stays
  UNION ALL
  SELECT t.readmitted_30d, l.characteristic, l.level, CASE WHEN t.level = l.level THEN 1.0 ELSE 0.0 END
  FROM (SELECT DISTINCT characteristic, level FROM texts) l JOIN texts t ON t.characteristic = l.characteristic
), stats AS (
  SELECT characteristic, level,
         count(v) FILTER (readmitted_30d = 1) AS n_readmitted, count(v) FILTER (readmitted_30d = 0) AS n_other,
         avg(v) FILTER (readmitted_30d = 1) AS mean_readmitted, avg(v) FILTER (readmitted_30d = 0) AS mean_other,
         var_pop(v) FILTER (readmitted_30d = 1) AS v1, var_pop(v) FILTER (readmitted_30d = 0) AS v0
  FROM measured GROUP BY characteristic, level
)
SELECT characteristic, level, n_readmitted, n_other, mean_readmitted, mean_other,
       CASE WHEN v1 + v0 > 0 THEN (mean_readmitted - mean_other) / sqrt((v1 + v0) / 2) END AS smd
FROM stats
