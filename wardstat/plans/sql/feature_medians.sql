-- uses: build_cohort AS cohort
-- uses: medication_lists AS m
-- uses: diagnosis_lists AS dx
-- uses: procedure_lists AS px
-- uses: latest_discharge_note AS n
-- uses: vital_features AS v
-- uses: lab_features AS lb
-- Exact median of every imputed numeric column.
SELECT 'anchor_age' AS column_name, CAST(median(anchor_age) AS DOUBLE) AS median FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'days_to_next' AS column_name, CAST(median(days_to_next) AS DOUBLE) AS median FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'los_days' AS column_name, CAST(median(los_days) AS DOUBLE) AS median FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'dbp_mean' AS column_name, CAST(median(dbp_mean) AS DOUBLE) AS median FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'hr_mean' AS column_name, CAST(median(hr_mean) AS DOUBLE) AS median FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'resp_rate_mean' AS column_name, CAST(median(resp_rate_mean) AS DOUBLE) AS median FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'sbp_mean' AS column_name, CAST(median(sbp_mean) AS DOUBLE) AS median FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'spo2_mean' AS column_name, CAST(median(spo2_mean) AS DOUBLE) AS median FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'temp_mean' AS column_name, CAST(median(temp_mean) AS DOUBLE) AS median FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'dbp_last' AS column_name, CAST(median(dbp_last) AS DOUBLE) AS median FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'hr_last' AS column_name, CAST(median(hr_last) AS DOUBLE) AS median FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'resp_rate_last' AS column_name, CAST(median(resp_rate_last) AS DOUBLE) AS median FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'sbp_last' AS column_name, CAST(median(sbp_last) AS DOUBLE) AS median FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'spo2_last' AS column_name, CAST(median(spo2_last) AS DOUBLE) AS median FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'temp_last' AS column_name, CAST(median(temp_last) AS DOUBLE) AS median FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'dbp_trend' AS column_name, CAST(median(dbp_trend) AS DOUBLE) AS median FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'hr_trend' AS column_name, CAST(median(hr_trend) AS DOUBLE) AS median FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'resp_rate_trend' AS column_name, CAST(median(resp_rate_trend) AS DOUBLE) AS median FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'sbp_trend' AS column_name, CAST(median(sbp_trend) AS DOUBLE) AS median FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'spo2_trend' AS column_name, CAST(median(spo2_trend) AS DOUBLE) AS median FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'temp_trend' AS column_name, CAST(median(temp_trend) AS DOUBLE) AS median FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'bnp_mean' AS column_name, CAST(median(bnp_mean) AS DOUBLE) AS median FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'creat_mean' AS column_name, CAST(median(creat_mean) AS DOUBLE) AS median FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'gluc_mean' AS column_name, CAST(median(gluc_mean) AS DOUBLE) AS median FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'hgb_mean' AS column_name, CAST(median(hgb_mean) AS DOUBLE) AS median FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'k_mean' AS column_name, CAST(median(k_mean) AS DOUBLE) AS median FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'na_mean' AS column_name, CAST(median(na_mean) AS DOUBLE) AS median FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'plt_mean' AS column_name, CAST(median(plt_mean) AS DOUBLE) AS median FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'wbc_mean' AS column_name, CAST(median(wbc_mean) AS DOUBLE) AS median FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'bnp_last' AS column_name, CAST(median(bnp_last) AS DOUBLE) AS median FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'creat_last' AS column_name, CAST(median(creat_last) AS DOUBLE) AS median FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'gluc_last' AS column_name, CAST(median(gluc_last) AS DOUBLE) AS median FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'hgb_last' AS column_name, CAST(median(hgb_last) AS DOUBLE) AS median FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'k_last' AS column_name, CAST(median(k_last) AS DOUBLE) AS median FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'na_last' AS column_name, CAST(median(na_last) AS DOUBLE) AS median FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'plt_last' AS column_name, CAST(median(plt_last) AS DOUBLE) AS median FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'wbc_last' AS column_name, CAST(median(wbc_last) AS DOUBLE) AS median FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'bnp_trend' AS column_name, CAST(median(bnp_trend) AS DOUBLE) AS median FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'creat_trend' AS column_name, CAST(median(creat_trend) AS DOUBLE) AS median FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'gluc_trend' AS column_name, CAST(median(gluc_trend) AS DOUBLE) AS median FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'hgb_trend' AS column_name, CAST(median(hgb_trend) AS DOUBLE) AS median FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'k_trend' AS column_name, CAST(median(k_trend) AS DOUBLE) AS median FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'na_trend' AS column_name, CAST(median(na_trend) AS DOUBLE) AS median FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'plt_trend' AS column_name, CAST(median(plt_trend) AS DOUBLE) AS median FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'wbc_trend' AS column_name, CAST(median(wbc_trend) AS DOUBLE) AS median FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
