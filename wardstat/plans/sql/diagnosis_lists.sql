-- Codes per stay in billing order.
SELECT hadm_id, string_agg(coalesce(icd_code, 'nan'), ' ' ORDER BY seq_num, coalesce(icd_code, 'nan')) AS diagnosis_list_text
FROM diagnoses_icd WHERE hadm_id IS NOT NULL GROUP BY hadm_id
