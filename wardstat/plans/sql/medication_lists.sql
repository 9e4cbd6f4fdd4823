-- Distinct lower-cased drug names per stay, code-point order.
SELECT hadm_id, string_agg(DISTINCT lower(coalesce(drug, 'nan')), ' ' ORDER BY lower(coalesce(drug, 'nan'))) AS med_list_text
FROM prescriptions WHERE hadm_id IS NOT NULL GROUP BY hadm_id
