-- Latest service of every admission, or UNKNOWN.
WITH svc AS (
  SELECT hadm_id, curr_service FROM (
    SELECT hadm_id, curr_service,
           row_number() OVER (PARTITION BY hadm_id ORDER BY transfertime DESC NULLS FIRST, curr_service DESC) AS rn
    FROM services WHERE curr_service IS NOT NULL AND hadm_id IS NOT NULL) t
  WHERE rn = 1
)
SELECT a.hadm_id, coalesce(s.curr_service, 'UNKNOWN') AS curr_service
FROM admissions a LEFT JOIN svc s ON a.hadm_id = s.hadm_id
