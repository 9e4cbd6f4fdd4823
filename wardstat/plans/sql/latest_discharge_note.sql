-- uses: discharge_notes AS d
-- Latest discharge summary per stay, whitespace collapsed.
SELECT hadm_id, trim(regexp_replace(first(text ORDER BY charttime DESC NULLS FIRST, row_id DESC), '[\s\x0b\x1c-\x1f\x85\pZ]+', ' ', 'g')) AS clinical_text
FROM d WHERE hadm_id IS NOT NULL AND text IS NOT NULL GROUP BY hadm_id
