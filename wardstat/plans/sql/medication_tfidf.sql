-- uses: build_cohort AS cohort
-- uses: train_test_split AS s
-- uses: medication_lists AS b
-- TF-IDF fitted on training rows: top 800 terms by total count (ties by term),
-- idf = ln((1 + n) / (1 + df)) + 1, rows scaled to unit length.
WITH docs AS (
  SELECT c.hadm_id, s.split, coalesce(b.med_list_text, 'empty') AS text
  FROM cohort c JOIN s ON c.hadm_id = s.hadm_id LEFT JOIN b ON c.hadm_id = b.hadm_id
), toks AS (
  SELECT * FROM (SELECT hadm_id, split, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term FROM docs) t
  WHERE term NOT IN ('i', 'me', 'my', 'myself', 'we', 'our', 'ours', 'ourselves', 'you', 'your', 'yours', 'yourself', 'yourselves', 'he', 'him', 'his', 'himself', 'she', 'her', 'hers', 'herself', 'it', 'its', 'itself', 'they', 'them', 'their', 'theirs', 'themselves', 'what', 'which', 'who', 'whom', 'this', 'that', 'these', 'those', 'am', 'is', 'are', 'was', 'were', 'be', 'been', 'being', 'have', 'has', 'had', 'having', 'do', 'does', 'did', 'doing', 'a', 'an', 'the', 'and', 'but', 'if', 'or', 'because', 'as', 'until', 'while', 'of', 'at', 'by', 'for', 'with', 'about', 'against', 'between', 'into', 'through', 'during', 'before', 'after', 'above', 'below', 'to', 'from', 'up', 'down', 'in', 'out', 'on', 'off', 'over', 'under', 'again', 'further', 'then', 'once', 'here', 'there', 'when', 'where', 'why', 'how', 'all', 'any', 'both', 'each', 'few', 'more', 'most', 'other', 'some', 'such', 'no', 'nor', 'not', 'only', 'own', 'same', 'so', 'than', 'too', 'very', 's', 't', 'can', 'will', 'just', 'don', 'should', 'now', 'i''ll', 'you''ll', 'he''ll', 'she''ll', 'we''ll', 'they''ll', 'i''d', 'you''d', 'he''d', 'she''d', 'we''d', 'they''d', 'i''m', 'you''re', 'he''s', 'she''s', 'it''s', 'we''re', 'they''re', 'i''ve', 'we''ve', 'you''ve', 'they''ve', 'isn''t', 'aren''t', 'wasn''t', 'weren''t', 'haven''t', 'hasn''t', 'hadn''t', 'don''t', 'doesn''t', 'didn''t', 'won''t', 'wouldn''t', 'shan''t', 'shouldn''t', 'mustn''t', 'can''t', 'couldn''t', 'cannot', 'could', 'here''s', 'how''s', 'let''s', 'ought', 'that''s', 'there''s', 'what''s', 'when''s', 'where''s', 'who''s', 'why''s', 'would')
), stats AS (
  SELECT term, count(*) AS total, count(DISTINCT hadm_id) AS df FROM toks WHERE split = 'train' GROUP BY term
), vocab AS (
  SELECT term, ln((1.0 + (SELECT count(*) FROM docs WHERE split = 'train')) / (1.0 + df)) + 1 AS idf
  FROM stats ORDER BY total DESC, term ASC LIMIT 800
), raw AS (
  SELECT t.hadm_id, t.term, count(*) * v.idf AS w FROM toks t JOIN vocab v ON t.term = v.term GROUP BY t.hadm_id, t.term, v.idf
)
SELECT hadm_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY hadm_id)) AS weight FROM raw
