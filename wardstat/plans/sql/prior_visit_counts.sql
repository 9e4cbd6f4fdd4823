-- Zero-based position of each surviving stay among its patient's surviving stays.
SELECT hadm_id, subject_id,
       CAST(row_number() OVER (PARTITION BY subject_id ORDER BY admittime ASC NULLS LAST, hadm_id) - 1 AS BIGINT) AS prior_visits_count
FROM admissions WHERE deathtime IS NULL
