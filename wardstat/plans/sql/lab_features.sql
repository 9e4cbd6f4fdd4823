-- uses: lab_concept_stats AS cs
-- One wide row per stay: {concept}_{stat} columns.
SELECT hadm_id,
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
FROM cs GROUP BY hadm_id
