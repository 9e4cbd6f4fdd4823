-- uses: risk_score_cohort AS s
-- Readmission rate per risk score value.
SELECT score, count(*) AS admissions, count(*) FILTER (WHERE readmitted_30d = 1) AS readmitted,
       count(*) FILTER (WHERE readmitted_30d = 1) / count(*) AS rate FROM s GROUP BY score
