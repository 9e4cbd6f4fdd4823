-- uses: note_admission_keys AS note_keys
WITH events AS (
  SELECT 'services' AS table_name, hadm_id, subject_id, transfertime AS at FROM services
  UNION ALL SELECT 'chartevents', hadm_id, subject_id, charttime FROM chartevents
  UNION ALL SELECT 'labevents', hadm_id, subject_id, charttime FROM labevents
  UNION ALL SELECT 'prescriptions', hadm_id, subject_id, starttime FROM prescriptions
  UNION ALL SELECT 'diagnoses_icd', hadm_id, subject_id, NULL FROM diagnoses_icd
  UNION ALL SELECT 'procedures_icd', hadm_id, subject_id, NULL FROM procedures_icd
  UNION ALL SELECT 'noteevents', k.hadm_id, n.subject_id, TRY_CAST(n.charttime AS TIMESTAMP)
  FROM noteevents n LEFT JOIN note_keys k ON k.raw_hadm_id = n.hadm_id
)
SELECT e.table_name, count(*) AS rows_read, count(*) FILTER (e.hadm_id IS NULL) AS no_stay,
       count(*) FILTER (e.hadm_id IS NOT NULL AND a.hadm_id IS NULL) AS unknown_stay,
       count(*) FILTER (e.subject_id <> a.subject_id) AS other_patient,
       CASE WHEN e.table_name NOT IN ('diagnoses_icd', 'procedures_icd')
            THEN count(*) FILTER (coalesce(e.at < a.admittime, false) OR coalesce(e.at > a.dischtime, false)) END AS outside_stay
FROM events e LEFT JOIN admissions a ON a.hadm_id = e.hadm_id
GROUP BY e.table_name
