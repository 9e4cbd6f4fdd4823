-- uses: build_cohort AS cohort
-- uses: lab_features AS lb
-- Lab features of every cohort stay, nulls replaced by cohort medians.
WITH j AS (SELECT c.hadm_id, lb.bnp_mean, lb.creat_mean, lb.gluc_mean, lb.hgb_mean, lb.k_mean, lb.na_mean, lb.plt_mean, lb.wbc_mean, lb.bnp_last, lb.creat_last, lb.gluc_last, lb.hgb_last, lb.k_last, lb.na_last, lb.plt_last, lb.wbc_last, lb.bnp_trend, lb.creat_trend, lb.gluc_trend, lb.hgb_trend, lb.k_trend, lb.na_trend, lb.plt_trend, lb.wbc_trend FROM cohort c LEFT JOIN lb USING (hadm_id))
SELECT hadm_id, coalesce(bnp_mean, (SELECT median(bnp_mean) FROM j)) AS bnp_mean,
       coalesce(creat_mean, (SELECT median(creat_mean) FROM j)) AS creat_mean,
       coalesce(gluc_mean, (SELECT median(gluc_mean) FROM j)) AS gluc_mean,
       coalesce(hgb_mean, (SELECT median(hgb_mean) FROM j)) AS hgb_mean,
       coalesce(k_mean, (SELECT median(k_mean) FROM j)) AS k_mean,
       coalesce(na_mean, (SELECT median(na_mean) FROM j)) AS na_mean,
       coalesce(plt_mean, (SELECT median(plt_mean) FROM j)) AS plt_mean,
       coalesce(wbc_mean, (SELECT median(wbc_mean) FROM j)) AS wbc_mean,
       coalesce(bnp_last, (SELECT median(bnp_last) FROM j)) AS bnp_last,
       coalesce(creat_last, (SELECT median(creat_last) FROM j)) AS creat_last,
       coalesce(gluc_last, (SELECT median(gluc_last) FROM j)) AS gluc_last,
       coalesce(hgb_last, (SELECT median(hgb_last) FROM j)) AS hgb_last,
       coalesce(k_last, (SELECT median(k_last) FROM j)) AS k_last,
       coalesce(na_last, (SELECT median(na_last) FROM j)) AS na_last,
       coalesce(plt_last, (SELECT median(plt_last) FROM j)) AS plt_last,
       coalesce(wbc_last, (SELECT median(wbc_last) FROM j)) AS wbc_last,
       coalesce(bnp_trend, (SELECT median(bnp_trend) FROM j)) AS bnp_trend,
       coalesce(creat_trend, (SELECT median(creat_trend) FROM j)) AS creat_trend,
       coalesce(gluc_trend, (SELECT median(gluc_trend) FROM j)) AS gluc_trend,
       coalesce(hgb_trend, (SELECT median(hgb_trend) FROM j)) AS hgb_trend,
       coalesce(k_trend, (SELECT median(k_trend) FROM j)) AS k_trend,
       coalesce(na_trend, (SELECT median(na_trend) FROM j)) AS na_trend,
       coalesce(plt_trend, (SELECT median(plt_trend) FROM j)) AS plt_trend,
       coalesce(wbc_trend, (SELECT median(wbc_trend) FROM j)) AS wbc_trend
FROM j
