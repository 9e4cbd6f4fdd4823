-- Next admission, signed gap and 30-day label for every admission.
WITH nxt AS (
  SELECT hadm_id, subject_id, dischtime,
         lead(admittime) OVER (PARTITION BY subject_id ORDER BY admittime ASC NULLS LAST, hadm_id) AS next_admittime
  FROM admissions
)
SELECT hadm_id, subject_id, next_admittime,
       date_diff('microsecond', dischtime, next_admittime) / 86400e6 AS days_to_next,
       CAST(CASE WHEN date_diff('microsecond', dischtime, next_admittime) / 86400e6 BETWEEN 0 AND 30 THEN 1 ELSE 0 END AS INTEGER) AS readmitted_30d
FROM nxt
