-- Last non-null service per stay; undated rows count as latest, ties to the greatest text.
SELECT hadm_id, curr_service FROM (
  SELECT hadm_id, curr_service,
         row_number() OVER (PARTITION BY hadm_id ORDER BY transfertime DESC NULLS FIRST, curr_service DESC) AS rn
  FROM services WHERE curr_service IS NOT NULL AND hadm_id IS NOT NULL) t
WHERE rn = 1
