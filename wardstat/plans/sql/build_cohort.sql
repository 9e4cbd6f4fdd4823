-- Labelled cohort: one row per surviving admission with a known patient.
WITH loaded AS (
  SELECT a.subject_id, a.hadm_id, a.admittime, a.dischtime, a.deathtime, p.anchor_age, p.gender
  FROM admissions a JOIN patients p ON a.subject_id = p.subject_id
), svc AS (
  SELECT hadm_id, curr_service FROM (
    SELECT hadm_id, curr_service,
           row_number() OVER (PARTITION BY hadm_id ORDER BY transfertime DESC NULLS FIRST, curr_service DESC) AS rn
    FROM services WHERE curr_service IS NOT NULL AND hadm_id IS NOT NULL) t
  WHERE rn = 1
), labelled AS (
  SELECT l.*, lead(admittime) OVER (PARTITION BY subject_id ORDER BY admittime ASC NULLS LAST, hadm_id) AS next_admittime
  FROM loaded l
)
SELECT l.subject_id, l.hadm_id, l.admittime, l.dischtime, l.deathtime, l.anchor_age, l.gender,
       coalesce(s.curr_service, 'UNKNOWN') AS curr_service, l.next_admittime,
       date_diff('microsecond', l.dischtime, l.next_admittime) / 86400e6 AS days_to_next,
       CAST(CASE WHEN date_diff('microsecond', l.dischtime, l.next_admittime) / 86400e6 BETWEEN 0 AND 30 THEN 1 ELSE 0 END AS INTEGER) AS readmitted_30d,
       CAST(row_number() OVER (PARTITION BY l.subject_id ORDER BY l.admittime ASC NULLS LAST, l.hadm_id) - 1 AS BIGINT) AS prior_visits_count,
       date_diff('microsecond', l.admittime, l.dischtime) / 86400e6 AS los_days,
       CAST(CASE WHEN l.gender = 'M' THEN 1 ELSE 0 END AS INTEGER) AS gender_M
FROM labelled l LEFT JOIN svc s ON l.hadm_id = s.hadm_id
WHERE l.deathtime IS NULL
