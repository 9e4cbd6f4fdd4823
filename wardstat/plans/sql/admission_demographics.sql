-- Age and gender of admissions with a known patient.
SELECT a.hadm_id, a.subject_id, p.anchor_age, p.gender,
       CAST(CASE WHEN p.gender = 'M' THEN 1 ELSE 0 END AS INTEGER) AS gender_M
FROM admissions a JOIN patients p ON a.subject_id = p.subject_id
