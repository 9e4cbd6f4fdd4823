-- uses: build_cohort AS cohort
-- Position in patient order; the last ceil(0.2 n) positions are the hold-out.
WITH p AS (SELECT hadm_id, row_number() OVER (ORDER BY subject_id, admittime ASC NULLS LAST, hadm_id) AS position,
                  count(*) OVER () AS n FROM cohort)
SELECT hadm_id, CAST(position AS BIGINT) AS position,
       CASE WHEN position > n - ceil(0.2 * n) THEN 'test' ELSE 'train' END AS split FROM p
