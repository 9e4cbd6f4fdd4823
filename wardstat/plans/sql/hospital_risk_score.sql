-- uses: build_cohort AS cohort
-- uses: lab_item_stats AS labs
SELECT hadm_id, admissions_past_year, score,
       CASE WHEN score >= 7 THEN 'high' WHEN score >= 5 THEN 'intermediate' ELSE 'low' END AS risk
FROM (
  SELECT hadm_id, admissions_past_year, CAST(
    CASE WHEN (SELECT max(last) FROM labs l WHERE l.hadm_id = c.hadm_id AND itemid = 51222) < 12 THEN 1 ELSE 0 END
    + CASE WHEN (SELECT max(last) FROM labs l WHERE l.hadm_id = c.hadm_id AND itemid = 50983) < 135 THEN 1 ELSE 0 END
    + CASE WHEN upper(curr_service) = 'OMED' THEN 2 ELSE 0 END
    + CASE WHEN hadm_id IN (SELECT hadm_id FROM procedures_icd WHERE hadm_id IS NOT NULL) THEN 1 ELSE 0 END
    + CASE WHEN admission_type ILIKE '%emer%' OR admission_type ILIKE '%urgent%' THEN 1 ELSE 0 END
    + CASE WHEN los_days >= 5 THEN 2 ELSE 0 END
    + CASE WHEN admissions_past_year > 5 THEN 5 WHEN admissions_past_year >= 2 THEN 2 ELSE 0 END AS INTEGER) AS score
  FROM (
    SELECT c.*, a.admission_type,
           (SELECT count(*) FROM admissions o WHERE o.subject_id = c.subject_id AND o.admittime < c.admittime
              AND o.admittime >= c.admittime - INTERVAL 365 DAY) AS admissions_past_year
    FROM cohort c JOIN admissions a ON a.hadm_id = c.hadm_id) c
) s
