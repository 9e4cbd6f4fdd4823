-- uses: build_cohort AS cohort
-- uses: context_features AS context
-- uses: vital_features AS vitals
-- uses: lab_features AS labs
-- Every numeric feature compared between the earliest calendar period and each later one.
WITH wide AS (
  SELECT p.anchor_year_group AS period, x.* EXCLUDE (hadm_id), v.* EXCLUDE (hadm_id), l.* EXCLUDE (hadm_id)
  FROM cohort c JOIN patients p ON p.subject_id = c.subject_id JOIN context x ON x.hadm_id = c.hadm_id
  LEFT JOIN vitals v ON v.hadm_id = c.hadm_id LEFT JOIN labs l ON l.hadm_id = c.hadm_id
), doubles AS (
  SELECT period, CAST(COLUMNS(* EXCLUDE (period)) AS DOUBLE) FROM wide
), long AS (
  SELECT feature, period, round(value, 6) AS value
  FROM doubles UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (period))))
), base AS (SELECT min(period) AS period FROM long
), sizes AS (
  SELECT feature, period, count(value) AS n, count(*) AS rows FROM long GROUP BY feature, period
), pairs AS (
  SELECT o.feature, o.period, b.n AS n_base, o.n AS n_period, 1 - b.n / b.rows AS missing_base, 1 - o.n / o.rows AS missing_period
  FROM sizes o JOIN sizes b ON b.feature = o.feature AND b.period = (SELECT period FROM base)
  WHERE o.period <> b.period
), points AS (
  SELECT p.feature, p.period, l.value, count(*) FILTER (WHERE l.period <> p.period) AS b, count(*) FILTER (WHERE l.period = p.period) AS o
  FROM pairs p JOIN long l ON l.feature = p.feature AND (l.period = p.period OR l.period = (SELECT period FROM base))
  WHERE l.value IS NOT NULL GROUP BY p.feature, p.period, l.value
), shares AS (
  SELECT feature, period, sum(b) OVER up / sum(b) OVER (PARTITION BY feature, period) AS sb,
         sum(o) OVER up / sum(o) OVER (PARTITION BY feature, period) AS so
  FROM points WINDOW up AS (PARTITION BY feature, period ORDER BY value)
), gaps AS (SELECT feature, period, max(abs(sb - so)) AS distance FROM shares GROUP BY feature, period)
SELECT feature, period, n_base, n_period, missing_base, missing_period,
       CASE WHEN n_base > 0 AND n_period > 0 THEN distance END AS distance
FROM pairs LEFT JOIN gaps USING (feature, period)
