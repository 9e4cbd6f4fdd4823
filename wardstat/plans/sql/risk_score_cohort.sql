-- uses: build_cohort AS cohort
-- uses: latest_discharge_note AS n
-- Cohort stays with label and note risk score (0 without a note).
SELECT c.hadm_id, c.readmitted_30d,
       CAST(CASE WHEN n.clinical_text IS NULL THEN 0 ELSE CASE WHEN regexp_matches(lower(n.clinical_text), 'non.?complian') THEN 1 ELSE 0 END
     + CASE WHEN regexp_matches(lower(n.clinical_text), 'refus') THEN 1 ELSE 0 END
     + CASE WHEN regexp_matches(lower(n.clinical_text), 'against medical advice') THEN 1 ELSE 0 END
     + CASE WHEN regexp_matches(lower(n.clinical_text), ' ama ') THEN 1 ELSE 0 END
     + CASE WHEN regexp_matches(lower(n.clinical_text), 'homeless') THEN 1 ELSE 0 END
     + CASE WHEN regexp_matches(lower(n.clinical_text), 'shelter') THEN 1 ELSE 0 END
     + CASE WHEN regexp_matches(lower(n.clinical_text), 'undomiciled') THEN 1 ELSE 0 END
     + CASE WHEN regexp_matches(lower(n.clinical_text), 'substance') THEN 1 ELSE 0 END
     + CASE WHEN regexp_matches(lower(n.clinical_text), 'alcohol') THEN 1 ELSE 0 END
     + CASE WHEN regexp_matches(lower(n.clinical_text), 'etoh') THEN 1 ELSE 0 END
     + CASE WHEN regexp_matches(lower(n.clinical_text), 'unstable') THEN 1 ELSE 0 END
     + CASE WHEN regexp_matches(lower(n.clinical_text), 'frail') THEN 1 ELSE 0 END
     + CASE WHEN regexp_matches(lower(n.clinical_text), 'dementia') THEN 1 ELSE 0 END
     + CASE WHEN regexp_matches(lower(n.clinical_text), 'fall') THEN 1 ELSE 0 END
     + CASE WHEN regexp_matches(lower(n.clinical_text), 'metast') THEN 1 ELSE 0 END
     + CASE WHEN regexp_matches(lower(n.clinical_text), 'hospice') THEN 1 ELSE 0 END
     + CASE WHEN regexp_matches(lower(n.clinical_text), 'palliative') THEN 1 ELSE 0 END
     + CASE WHEN regexp_matches(lower(n.clinical_text), 'poor prognosis') THEN 1 ELSE 0 END
     + CASE WHEN regexp_matches(lower(n.clinical_text), 'severe') THEN 1 ELSE 0 END
     + CASE WHEN regexp_matches(lower(n.clinical_text), 'critical') THEN 1 ELSE 0 END END AS INTEGER) AS score
FROM cohort c LEFT JOIN n ON c.hadm_id = n.hadm_id
