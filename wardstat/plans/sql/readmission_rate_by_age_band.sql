-- uses: build_cohort AS cohort
-- Readmission rate per decade of anchor age.
SELECT CAST(floor(anchor_age / 10) * 10 AS INTEGER) AS age_band, count(*) AS admissions,
       count(*) FILTER (WHERE readmitted_30d = 1) AS readmitted,
       count(*) FILTER (WHERE readmitted_30d = 1) / count(*) AS rate
FROM cohort GROUP BY 1
