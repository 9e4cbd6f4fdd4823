-- Measurement features known at the end of each day of a stay: every day looks at
-- all readings stored by then.
WITH named(itemid, concept) AS (VALUES
  (220045, 'hr'), (220179, 'sbp'), (220050, 'sbp'), (220180, 'dbp'), (220051, 'dbp'), (220210, 'resp_rate'), (224690, 'resp_rate'),
  (220277, 'spo2'), (223761, 'temp'), (223762, 'temp'), (51300, 'wbc'), (51301, 'wbc'), (50912, 'creat'), (50931, 'gluc'),
  (50809, 'gluc'), (51222, 'hgb'), (51221, 'hgb'), (51265, 'plt'), (50983, 'na'), (50971, 'k'), (50963, 'bnp')
), stays AS (
  SELECT hadm_id, admittime, dischtime, CAST(ceil(date_diff('microsecond', admittime, dischtime) / 86400000000.0) AS INTEGER) AS days
  FROM admissions
), grid AS (
  SELECT hadm_id, day, least(admittime + to_hours(24 * day), dischtime) AS as_of
  FROM (SELECT *, CAST(unnest(range(1, days + 1)) AS INTEGER) AS day FROM stays WHERE days > 0)
), events AS (
  SELECT hadm_id, itemid, valuenum AS v, charttime, coalesce(storetime, charttime) AS known FROM chartevents
  UNION ALL
  SELECT hadm_id, itemid, valuenum, charttime, coalesce(storetime, charttime) FROM labevents
), items AS (
  SELECT hadm_id, day, concept, itemid, avg(v) AS mean, first(v ORDER BY charttime DESC NULLS FIRST, v DESC) AS last,
         first(v ORDER BY charttime ASC NULLS LAST, v ASC) AS earliest
  FROM grid JOIN events USING (hadm_id) JOIN named USING (itemid)
  WHERE known <= as_of AND v IS NOT NULL AND NOT isnan(v) GROUP BY hadm_id, day, concept, itemid
), concepts AS (
  SELECT hadm_id, day, concept, avg(mean) AS mean, avg(last) AS last, avg(last - earliest) AS trend
  FROM items GROUP BY hadm_id, day, concept
)
SELECT hadm_id, day, any_value(as_of) AS as_of,
       max(mean) FILTER (WHERE concept = 'dbp') AS dbp_mean,
       max(mean) FILTER (WHERE concept = 'hr') AS hr_mean,
       max(mean) FILTER (WHERE concept = 'resp_rate') AS resp_rate_mean,
       max(mean) FILTER (WHERE concept = 'sbp') AS sbp_mean,
       max(mean) FILTER (WHERE concept = 'spo2') AS spo2_mean,
       max(mean) FILTER (WHERE concept = 'temp') AS temp_mean,
       max(last) FILTER (WHERE concept = 'dbp') AS dbp_last,
       max(last) FILTER (WHERE concept = 'hr') AS hr_last,
       max(last) FILTER (WHERE concept = 'resp_rate') AS resp_rate_last,
       max(last) FILTER (WHERE concept = 'sbp') AS sbp_last,
       max(last) FILTER (WHERE concept = 'spo2') AS spo2_last,
       max(last) FILTER (WHERE concept = 'temp') AS temp_last,
       max(trend) FILTER (WHERE concept = 'dbp') AS dbp_trend,
       max(trend) FILTER (WHERE concept = 'hr') AS hr_trend,
       max(trend) FILTER (WHERE concept = 'resp_rate') AS resp_rate_trend,
       max(trend) FILTER (WHERE concept = 'sbp') AS sbp_trend,
       max(trend) FILTER (WHERE concept = 'spo2') AS spo2_trend,
       max(trend) FILTER (WHERE concept = 'temp') AS temp_trend,
       max(mean) FILTER (WHERE concept = 'bnp') AS bnp_mean,
       max(mean) FILTER (WHERE concept = 'creat') AS creat_mean,
       max(mean) FILTER (WHERE concept = 'gluc') AS gluc_mean,
       max(mean) FILTER (WHERE concept = 'hgb') AS hgb_mean,
       max(mean) FILTER (WHERE concept = 'k') AS k_mean,
       max(mean) FILTER (WHERE concept = 'na') AS na_mean,
       max(mean) FILTER (WHERE concept = 'plt') AS plt_mean,
       max(mean) FILTER (WHERE concept = 'wbc') AS wbc_mean,
       max(last) FILTER (WHERE concept = 'bnp') AS bnp_last,
       max(last) FILTER (WHERE concept = 'creat') AS creat_last,
       max(last) FILTER (WHERE concept = 'gluc') AS gluc_last,
       max(last) FILTER (WHERE concept = 'hgb') AS hgb_last,
       max(last) FILTER (WHERE concept = 'k') AS k_last,
       max(last) FILTER (WHERE concept = 'na') AS na_last,
       max(last) FILTER (WHERE concept = 'plt') AS plt_last,
       max(last) FILTER (WHERE concept = 'wbc') AS wbc_last,
       max(trend) FILTER (WHERE concept = 'bnp') AS bnp_trend,
       max(trend) FILTER (WHERE concept = 'creat') AS creat_trend,
       max(trend) FILTER (WHERE concept = 'gluc') AS gluc_trend,
       max(trend) FILTER (WHERE concept = 'hgb') AS hgb_trend,
       max(trend) FILTER (WHERE concept = 'k') AS k_trend,
       max(trend) FILTER (WHERE concept = 'na') AS na_trend,
       max(trend) FILTER (WHERE concept = 'plt') AS plt_trend,
       max(trend) FILTER (WHERE concept = 'wbc') AS wbc_trend
FROM grid LEFT JOIN concepts USING (hadm_id, day) GROUP BY hadm_id, day
