-- Distinct note key texts with their whole-number value.
SELECT raw_hadm_id, CASE WHEN TRY_CAST(regexp_replace(raw_hadm_id, '^[\s\x0b\x1c-\x1f\x85\pZ]+|[\s\x0b\x1c-\x1f\x85\pZ]+$', '', 'g') AS DECIMAL(38, 10))
               = floor(TRY_CAST(regexp_replace(raw_hadm_id, '^[\s\x0b\x1c-\x1f\x85\pZ]+|[\s\x0b\x1c-\x1f\x85\pZ]+$', '', 'g') AS DECIMAL(38, 10)))
          THEN TRY_CAST(TRY_CAST(regexp_replace(raw_hadm_id, '^[\s\x0b\x1c-\x1f\x85\pZ]+|[\s\x0b\x1c-\x1f\x85\pZ]+$', '', 'g') AS DECIMAL(38, 10)) AS BIGINT) END AS hadm_id
FROM (SELECT DISTINCT hadm_id AS raw_hadm_id FROM noteevents WHERE hadm_id IS NOT NULL) k
