-- uses: discharge_notes AS d
-- Assessment or plan section of each discharge summary, else its tail.
SELECT row_id, CASE WHEN length(regexp_extract(lower(text), '(?:assessment|impression|plan|discharge instructions)([\s\S]*?)(?:signed|dictated|\z)', 1)) > 50
            THEN regexp_replace(regexp_extract(lower(text), '(?:assessment|impression|plan|discharge instructions)([\s\S]*?)(?:signed|dictated|\z)', 1), '^[\s\x0b\x1c-\x1f\x85\pZ]+|[\s\x0b\x1c-\x1f\x85\pZ]+$', '', 'g')
            ELSE right(lower(text), 1000) END AS section
FROM d WHERE text IS NOT NULL
