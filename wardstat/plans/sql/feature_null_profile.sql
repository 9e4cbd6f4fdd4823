-- uses: build_cohort AS cohort
-- uses: medication_lists AS m
-- uses: diagnosis_lists AS dx
-- uses: procedure_lists AS px
-- uses: latest_discharge_note AS n
-- uses: vital_features AS v
-- uses: lab_features AS lb
-- Missing values per column of the joined feature table.
SELECT 'subject_id' AS column_name, count(*) FILTER (WHERE subject_id IS NULL) AS nulls, count(*) AS rows FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'admittime' AS column_name, count(*) FILTER (WHERE admittime IS NULL) AS nulls, count(*) AS rows FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'dischtime' AS column_name, count(*) FILTER (WHERE dischtime IS NULL) AS nulls, count(*) AS rows FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'deathtime' AS column_name, count(*) FILTER (WHERE deathtime IS NULL) AS nulls, count(*) AS rows FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'anchor_age' AS column_name, count(*) FILTER (WHERE anchor_age IS NULL) AS nulls, count(*) AS rows FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'gender' AS column_name, count(*) FILTER (WHERE gender IS NULL) AS nulls, count(*) AS rows FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'curr_service' AS column_name, count(*) FILTER (WHERE curr_service IS NULL) AS nulls, count(*) AS rows FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'next_admittime' AS column_name, count(*) FILTER (WHERE next_admittime IS NULL) AS nulls, count(*) AS rows FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'days_to_next' AS column_name, count(*) FILTER (WHERE days_to_next IS NULL) AS nulls, count(*) AS rows FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'readmitted_30d' AS column_name, count(*) FILTER (WHERE readmitted_30d IS NULL) AS nulls, count(*) AS rows FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'prior_visits_count' AS column_name, count(*) FILTER (WHERE prior_visits_count IS NULL) AS nulls, count(*) AS rows FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'los_days' AS column_name, count(*) FILTER (WHERE los_days IS NULL) AS nulls, count(*) AS rows FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'gender_M' AS column_name, count(*) FILTER (WHERE gender_M IS NULL) AS nulls, count(*) AS rows FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'med_list_text' AS column_name, count(*) FILTER (WHERE med_list_text IS NULL) AS nulls, count(*) AS rows FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'diagnosis_list_text' AS column_name, count(*) FILTER (WHERE diagnosis_list_text IS NULL) AS nulls, count(*) AS rows FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'procedure_list_text' AS column_name, count(*) FILTER (WHERE procedure_list_text IS NULL) AS nulls, count(*) AS rows FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'clinical_text' AS column_name, count(*) FILTER (WHERE clinical_text IS NULL) AS nulls, count(*) AS rows FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'dbp_mean' AS column_name, count(*) FILTER (WHERE dbp_mean IS NULL) AS nulls, count(*) AS rows FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'hr_mean' AS column_name, count(*) FILTER (WHERE hr_mean IS NULL) AS nulls, count(*) AS rows FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'resp_rate_mean' AS column_name, count(*) FILTER (WHERE resp_rate_mean IS NULL) AS nulls, count(*) AS rows FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'sbp_mean' AS column_name, count(*) FILTER (WHERE sbp_mean IS NULL) AS nulls, count(*) AS rows FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'spo2_mean' AS column_name, count(*) FILTER (WHERE spo2_mean IS NULL) AS nulls, count(*) AS rows FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'temp_mean' AS column_name, count(*) FILTER (WHERE temp_mean IS NULL) AS nulls, count(*) AS rows FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'dbp_last' AS column_name, count(*) FILTER (WHERE dbp_last IS NULL) AS nulls, count(*) AS rows FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'hr_last' AS column_name, count(*) FILTER (WHERE hr_last IS NULL) AS nulls, count(*) AS rows FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'resp_rate_last' AS column_name, count(*) FILTER (WHERE resp_rate_last IS NULL) AS nulls, count(*) AS rows FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'sbp_last' AS column_name, count(*) FILTER (WHERE sbp_last IS NULL) AS nulls, count(*) AS rows FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'spo2_last' AS column_name, count(*) FILTER (WHERE spo2_last IS NULL) AS nulls, count(*) AS rows FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'temp_last' AS column_name, count(*) FILTER (WHERE temp_last IS NULL) AS nulls, count(*) AS rows FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'dbp_trend' AS column_name, count(*) FILTER (WHERE dbp_trend IS NULL) AS nulls, count(*) AS rows FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'hr_trend' AS column_name, count(*) FILTER (WHERE hr_trend IS NULL) AS nulls, count(*) AS rows FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'resp_rate_trend' AS column_name, count(*) FILTER (WHERE resp_rate_trend IS NULL) AS nulls, count(*) AS rows FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'sbp_trend' AS column_name, count(*) FILTER (WHERE sbp_trend IS NULL) AS nulls, count(*) AS rows FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'spo2_trend' AS column_name, count(*) FILTER (WHERE spo2_trend IS NULL) AS nulls, count(*) AS rows FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'temp_trend' AS column_name, count(*) FILTER (WHERE temp_trend IS NULL) AS nulls, count(*) AS rows FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'bnp_mean' AS column_name, count(*) FILTER (WHERE bnp_mean IS NULL) AS nulls, count(*) AS rows FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'creat_mean' AS column_name, count(*) FILTER (WHERE creat_mean IS NULL) AS nulls, count(*) AS rows FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'gluc_mean' AS column_name, count(*) FILTER (WHERE gluc_mean IS NULL) AS nulls, count(*) AS rows FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'hgb_mean' AS column_name, count(*) FILTER (WHERE hgb_mean IS NULL) AS nulls, count(*) AS rows FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'k_mean' AS column_name, count(*) FILTER (WHERE k_mean IS NULL) AS nulls, count(*) AS rows FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'na_mean' AS column_name, count(*) FILTER (WHERE na_mean IS NULL) AS nulls, count(*) AS rows FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'plt_mean' AS column_name, count(*) FILTER (WHERE plt_mean IS NULL) AS nulls, count(*) AS rows FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'wbc_mean' AS column_name, count(*) FILTER (WHERE wbc_mean IS NULL) AS nulls, count(*) AS rows FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'bnp_last' AS column_name, count(*) FILTER (WHERE bnp_last IS NULL) AS nulls, count(*) AS rows FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'creat_last' AS column_name, count(*) FILTER (WHERE creat_last IS NULL) AS nulls, count(*) AS rows FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'gluc_last' AS column_name, count(*) FILTER (WHERE gluc_last IS NULL) AS nulls, count(*) AS rows FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'hgb_last' AS column_name, count(*) FILTER (WHERE hgb_last IS NULL) AS nulls, count(*) AS rows FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'k_last' AS column_name, count(*) FILTER (WHERE k_last IS NULL) AS nulls, count(*) AS rows FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'na_last' AS column_name, count(*) FILTER (WHERE na_last IS NULL) AS nulls, count(*) AS rows FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'plt_last' AS column_name, count(*) FILTER (WHERE plt_last IS NULL) AS nulls, count(*) AS rows FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'wbc_last' AS column_name, count(*) FILTER (WHERE wbc_last IS NULL) AS nulls, count(*) AS rows FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'bnp_trend' AS column_name, count(*) FILTER (WHERE bnp_trend IS NULL) AS nulls, count(*) AS rows FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'creat_trend' AS column_name, count(*) FILTER (WHERE creat_trend IS NULL) AS nulls, count(*) AS rows FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'gluc_trend' AS column_name, count(*) FILTER (WHERE gluc_trend IS NULL) AS nulls, count(*) AS rows FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'hgb_trend' AS column_name, count(*) FILTER (WHERE hgb_trend IS NULL) AS nulls, count(*) AS rows FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'k_trend' AS column_name, count(*) FILTER (WHERE k_trend IS NULL) AS nulls, count(*) AS rows FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'na_trend' AS column_name, count(*) FILTER (WHERE na_trend IS NULL) AS nulls, count(*) AS rows FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'plt_trend' AS column_name, count(*) FILTER (WHERE plt_trend IS NULL) AS nulls, count(*) AS rows FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
UNION ALL
SELECT 'wbc_trend' AS column_name, count(*) FILTER (WHERE wbc_trend IS NULL) AS nulls, count(*) AS rows FROM cohort c LEFT JOIN m USING (hadm_id) LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id)
     LEFT JOIN n USING (hadm_id) LEFT JOIN v USING (hadm_id) LEFT JOIN lb USING (hadm_id)
