-- uses: build_cohort AS cohort
-- uses: latest_service AS s
-- uses: medication_lists AS m
-- uses: diagnosis_lists AS dx
-- uses: procedure_lists AS px
-- uses: latest_discharge_note AS n
-- uses: vital_features AS v
-- uses: lab_features AS lb
-- Cohort stays covered by each feature block.
WITH blocks AS (
  SELECT 'services' AS block, hadm_id FROM s UNION ALL SELECT 'prescriptions', hadm_id FROM m
  UNION ALL SELECT 'diagnoses', hadm_id FROM dx UNION ALL SELECT 'procedures', hadm_id FROM px
  UNION ALL SELECT 'notes', hadm_id FROM n UNION ALL SELECT 'vitals', hadm_id FROM v
  UNION ALL SELECT 'labs', hadm_id FROM lb
)
SELECT block, count(DISTINCT b.hadm_id) AS block_keys,
       count(DISTINCT b.hadm_id) FILTER (WHERE b.hadm_id IN (SELECT hadm_id FROM cohort)) AS matched,
       (SELECT count(*) FROM cohort) AS cohort
FROM blocks b GROUP BY block
