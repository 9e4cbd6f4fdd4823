-- uses: build_cohort AS cohort
-- uses: medication_lists AS m
-- uses: diagnosis_lists AS dx
-- uses: procedure_lists AS px
-- uses: latest_discharge_note AS n
-- The four text features of every cohort stay, placeholder when absent.
SELECT c.hadm_id, coalesce(m.med_list_text, 'empty') AS med_list_text,
       coalesce(dx.diagnosis_list_text, 'empty') AS diagnosis_list_text,
       coalesce(px.procedure_list_text, 'empty') AS procedure_list_text,
       coalesce(n.clinical_text, 'empty') AS clinical_text
FROM cohort c LEFT JOIN m ON c.hadm_id = m.hadm_id LEFT JOIN dx ON c.hadm_id = dx.hadm_id
     LEFT JOIN px ON c.hadm_id = px.hadm_id LEFT JOIN n ON c.hadm_id = n.hadm_id
