-- uses: hybrid_note_text AS h
-- Risk score and tagged, truncated section text per cohort stay.
SELECT hadm_id, risk_score, '[RISK_SCORE: ' || CAST(risk_score AS VARCHAR) || '] ' || substring(section, 1, 1500) AS tagged_text
FROM (SELECT hadm_id, CAST(CASE WHEN regexp_matches(lower(hybrid_text), 'non.?complian') THEN 1 ELSE 0 END
     + CASE WHEN regexp_matches(lower(hybrid_text), 'refus') THEN 1 ELSE 0 END
     + CASE WHEN regexp_matches(lower(hybrid_text), 'against medical advice') THEN 1 ELSE 0 END
     + CASE WHEN regexp_matches(lower(hybrid_text), ' ama ') THEN 1 ELSE 0 END
     + CASE WHEN regexp_matches(lower(hybrid_text), 'homeless') THEN 1 ELSE 0 END
     + CASE WHEN regexp_matches(lower(hybrid_text), 'shelter') THEN 1 ELSE 0 END
     + CASE WHEN regexp_matches(lower(hybrid_text), 'undomiciled') THEN 1 ELSE 0 END
     + CASE WHEN regexp_matches(lower(hybrid_text), 'substance') THEN 1 ELSE 0 END
     + CASE WHEN regexp_matches(lower(hybrid_text), 'alcohol') THEN 1 ELSE 0 END
     + CASE WHEN regexp_matches(lower(hybrid_text), 'etoh') THEN 1 ELSE 0 END
     + CASE WHEN regexp_matches(lower(hybrid_text), 'unstable') THEN 1 ELSE 0 END
     + CASE WHEN regexp_matches(lower(hybrid_text), 'frail') THEN 1 ELSE 0 END
     + CASE WHEN regexp_matches(lower(hybrid_text), 'dementia') THEN 1 ELSE 0 END
     + CASE WHEN regexp_matches(lower(hybrid_text), 'fall') THEN 1 ELSE 0 END
     + CASE WHEN regexp_matches(lower(hybrid_text), 'metast') THEN 1 ELSE 0 END
     + CASE WHEN regexp_matches(lower(hybrid_text), 'hospice') THEN 1 ELSE 0 END
     + CASE WHEN regexp_matches(lower(hybrid_text), 'palliative') THEN 1 ELSE 0 END
     + CASE WHEN regexp_matches(lower(hybrid_text), 'poor prognosis') THEN 1 ELSE 0 END
     + CASE WHEN regexp_matches(lower(hybrid_text), 'severe') THEN 1 ELSE 0 END
     + CASE WHEN regexp_matches(lower(hybrid_text), 'critical') THEN 1 ELSE 0 END AS INTEGER) AS risk_score,
             CASE WHEN length(regexp_extract(lower(hybrid_text), '(?:assessment|impression|plan|discharge instructions)([\s\S]*?)(?:signed|dictated|\z)', 1)) > 50
            THEN regexp_replace(regexp_extract(lower(hybrid_text), '(?:assessment|impression|plan|discharge instructions)([\s\S]*?)(?:signed|dictated|\z)', 1), '^[\s\x0b\x1c-\x1f\x85\pZ]+|[\s\x0b\x1c-\x1f\x85\pZ]+$', '', 'g')
            ELSE right(lower(hybrid_text), 1000) END AS section FROM h) t
