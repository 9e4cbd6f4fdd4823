-- uses: vital_concept_stats AS cs
-- One wide row per stay: {concept}_{stat} columns.
SELECT hadm_id,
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
       max(trend) FILTER (WHERE concept = 'temp') AS temp_trend
FROM cs GROUP BY hadm_id
