-- Loaded, removed for death, kept and readmitted stays.
WITH loaded AS (
  SELECT a.*, lead(a.admittime) OVER (PARTITION BY a.subject_id ORDER BY a.admittime ASC NULLS LAST, a.hadm_id) AS next_admittime
  FROM admissions a JOIN patients p ON a.subject_id = p.subject_id
), lab AS (
  SELECT deathtime, date_diff('microsecond', dischtime, next_admittime) / 86400e6 AS gap FROM loaded
)
SELECT count(*) AS loaded,
       count(*) FILTER (WHERE deathtime IS NOT NULL) AS removed_death,
       count(*) FILTER (WHERE deathtime IS NULL) AS kept,
       count(*) FILTER (WHERE deathtime IS NULL AND gap BETWEEN 0 AND 30) AS readmitted,
       CASE WHEN count(*) FILTER (WHERE deathtime IS NULL) = 0 THEN NULL
            ELSE 100.0 * count(*) FILTER (WHERE deathtime IS NULL AND gap BETWEEN 0 AND 30)
                 / count(*) FILTER (WHERE deathtime IS NULL) END AS readmitted_pct
FROM lab
