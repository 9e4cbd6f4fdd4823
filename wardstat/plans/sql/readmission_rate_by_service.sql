-- uses: build_cohort AS cohort
-- Readmission rate per last service.
SELECT curr_service, count(*) AS admissions,
       count(*) FILTER (WHERE readmitted_30d = 1) AS readmitted,
       count(*) FILTER (WHERE readmitted_30d = 1) / count(*) AS rate
FROM cohort GROUP BY curr_service
