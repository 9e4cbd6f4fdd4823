-- uses: filled_text_lists AS f
-- Note, diagnoses and procedures in one text per cohort stay.
SELECT hadm_id,
       CASE WHEN clinical_text = 'empty' THEN '' ELSE clinical_text END
       || ' ' || chr(10) || ' DIAGNOSES: ' || diagnosis_list_text
       || ' ' || chr(10) || ' PROCEDURES: ' || procedure_list_text AS hybrid_text
FROM f
