-- uses: build_cohort AS cohort
-- uses: medication_lists AS m
-- uses: diagnosis_lists AS dx
-- uses: procedure_lists AS px
-- The nine context features per cohort stay.
WITH f AS (
  SELECT c.*, coalesce(m.med_list_text, 'empty') AS med, coalesce(dx.diagnosis_list_text, 'empty') AS dxt,
         coalesce(px.procedure_list_text, 'empty') AS pxt
  FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
), k AS (
  SELECT *, CAST(CASE WHEN length(med) > 0 THEN length(med) - length(replace(med, ' ', '')) + 1 ELSE 0 END AS INTEGER) AS n_meds,
         CAST(CASE WHEN length(dxt) > 0 THEN length(dxt) - length(replace(dxt, ' ', '')) + 1 ELSE 0 END AS INTEGER) AS n_diagnoses,
         CAST(CASE WHEN length(pxt) > 0 THEN length(pxt) - length(replace(pxt, ' ', '')) + 1 ELSE 0 END AS INTEGER) AS n_procs
  FROM f
)
SELECT hadm_id, CAST(anchor_age AS DOUBLE) AS anchor_age, gender_M, prior_visits_count,
       coalesce(los_days, (SELECT median(los_days) FROM cohort)) AS los_days,
       n_meds, n_diagnoses, n_procs,
       CAST(CASE WHEN lower(curr_service) LIKE '%surg%' THEN 1 ELSE 0 END AS INTEGER) AS is_surgery,
       CAST(anchor_age * n_meds AS DOUBLE) AS age_x_meds
FROM k
