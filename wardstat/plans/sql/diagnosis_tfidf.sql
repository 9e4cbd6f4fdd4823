-- uses: build_cohort AS cohort
-- uses: train_test_split AS s
-- uses: diagnosis_lists AS b
-- TF-IDF fitted on training rows: top 1500 terms by total count (ties by term),
-- idf = ln((1 + n) / (1 + df)) + 1, rows scaled to unit length.
WITH docs AS (
  SELECT c.hadm_id, s.split, coalesce(b.diagnosis_list_text, 'empty') AS text
  FROM cohort c JOIN s ON c.hadm_id = s.hadm_id LEFT JOIN b ON c.hadm_id = b.hadm_id
), toks AS (
  SELECT * FROM (SELECT hadm_id, split, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term FROM docs) t
  
), stats AS (
  SELECT term, count(*) AS total, count(DISTINCT hadm_id) AS df FROM toks WHERE split = 'train' GROUP BY term
), vocab AS (
  SELECT term, ln((1.0 + (SELECT count(*) FROM docs WHERE split = 'train')) / (1.0 + df)) + 1 AS idf
  FROM stats ORDER BY total DESC, term ASC LIMIT 1500
), raw AS (
  SELECT t.hadm_id, t.term, count(*) * v.idf AS w FROM toks t JOIN vocab v ON t.term = v.term GROUP BY t.hadm_id, t.term, v.idf
)
SELECT hadm_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY hadm_id)) AS weight FROM raw
