-- uses: risk_score_cohort AS s
-- uses: risk_score_threshold AS t
-- Thresholded risk score per cohort stay.
SELECT hadm_id, score, CAST(CASE WHEN score > (SELECT threshold FROM t) THEN 1 ELSE 0 END AS INTEGER) AS prediction FROM s
