-- Distinct risk patterns per note.
SELECT row_id, CAST(CASE WHEN regexp_matches(lower(text), 'non.?complian') THEN 1 ELSE 0 END
     + CASE WHEN regexp_matches(lower(text), 'refus') THEN 1 ELSE 0 END
     + CASE WHEN regexp_matches(lower(text), 'against medical advice') THEN 1 ELSE 0 END
     + CASE WHEN regexp_matches(lower(text), ' ama ') THEN 1 ELSE 0 END
     + CASE WHEN regexp_matches(lower(text), 'homeless') THEN 1 ELSE 0 END
     + CASE WHEN regexp_matches(lower(text), 'shelter') THEN 1 ELSE 0 END
     + CASE WHEN regexp_matches(lower(text), 'undomiciled') THEN 1 ELSE 0 END
     + CASE WHEN regexp_matches(lower(text), 'substance') THEN 1 ELSE 0 END
     + CASE WHEN regexp_matches(lower(text), 'alcohol') THEN 1 ELSE 0 END
     + CASE WHEN regexp_matches(lower(text), 'etoh') THEN 1 ELSE 0 END
     + CASE WHEN regexp_matches(lower(text), 'unstable') THEN 1 ELSE 0 END
     + CASE WHEN regexp_matches(lower(text), 'frail') THEN 1 ELSE 0 END
     + CASE WHEN regexp_matches(lower(text), 'dementia') THEN 1 ELSE 0 END
     + CASE WHEN regexp_matches(lower(text), 'fall') THEN 1 ELSE 0 END
     + CASE WHEN regexp_matches(lower(text), 'metast') THEN 1 ELSE 0 END
     + CASE WHEN regexp_matches(lower(text), 'hospice') THEN 1 ELSE 0 END
     + CASE WHEN regexp_matches(lower(text), 'palliative') THEN 1 ELSE 0 END
     + CASE WHEN regexp_matches(lower(text), 'poor prognosis') THEN 1 ELSE 0 END
     + CASE WHEN regexp_matches(lower(text), 'severe') THEN 1 ELSE 0 END
     + CASE WHEN regexp_matches(lower(text), 'critical') THEN 1 ELSE 0 END AS INTEGER) AS risk_score
FROM noteevents WHERE text IS NOT NULL
