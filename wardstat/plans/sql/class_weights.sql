-- uses: build_cohort AS cohort
-- uses: train_test_split AS s
-- Balanced class weights over training rows.
WITH t AS (SELECT c.readmitted_30d FROM cohort c JOIN s ON c.hadm_id = s.hadm_id WHERE s.split = 'train')
SELECT readmitted_30d, count(*) AS rows, (SELECT count(*) FROM t) / (2.0 * count(*)) AS weight FROM t GROUP BY readmitted_30d
