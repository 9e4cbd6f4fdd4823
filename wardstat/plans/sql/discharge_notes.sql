-- Discharge summaries with numeric key and parsed time.
SELECT row_id, CASE WHEN TRY_CAST(regexp_replace(hadm_id, '^[\s\x0b\x1c-\x1f\x85\pZ]+|[\s\x0b\x1c-\x1f\x85\pZ]+$', '', 'g') AS DECIMAL(38, 10))
               = floor(TRY_CAST(regexp_replace(hadm_id, '^[\s\x0b\x1c-\x1f\x85\pZ]+|[\s\x0b\x1c-\x1f\x85\pZ]+$', '', 'g') AS DECIMAL(38, 10)))
          THEN TRY_CAST(TRY_CAST(regexp_replace(hadm_id, '^[\s\x0b\x1c-\x1f\x85\pZ]+|[\s\x0b\x1c-\x1f\x85\pZ]+$', '', 'g') AS DECIMAL(38, 10)) AS BIGINT) END AS hadm_id, TRY_CAST(charttime AS TIMESTAMP) AS charttime, text
FROM noteevents WHERE category = 'Discharge summary'
