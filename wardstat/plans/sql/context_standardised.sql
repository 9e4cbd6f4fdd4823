-- uses: context_features AS ctx
-- uses: train_test_split AS s
-- Context features standardised with training means and population deviations.
WITH j AS (SELECT ctx.*, s.split FROM ctx JOIN s ON ctx.hadm_id = s.hadm_id),
st AS (SELECT avg(coalesce(anchor_age, 0)) AS m0, stddev_pop(coalesce(anchor_age, 0)) AS s0, avg(coalesce(gender_M, 0)) AS m1, stddev_pop(coalesce(gender_M, 0)) AS s1, avg(coalesce(prior_visits_count, 0)) AS m2, stddev_pop(coalesce(prior_visits_count, 0)) AS s2, avg(coalesce(los_days, 0)) AS m3, stddev_pop(coalesce(los_days, 0)) AS s3, avg(coalesce(n_meds, 0)) AS m4, stddev_pop(coalesce(n_meds, 0)) AS s4, avg(coalesce(n_diagnoses, 0)) AS m5, stddev_pop(coalesce(n_diagnoses, 0)) AS s5, avg(coalesce(n_procs, 0)) AS m6, stddev_pop(coalesce(n_procs, 0)) AS s6, avg(coalesce(is_surgery, 0)) AS m7, stddev_pop(coalesce(is_surgery, 0)) AS s7, avg(coalesce(age_x_meds, 0)) AS m8, stddev_pop(coalesce(age_x_meds, 0)) AS s8 FROM j WHERE split = 'train')
SELECT hadm_id,
       (coalesce(anchor_age, 0) - m0) / CASE WHEN s0 > 0 THEN s0 ELSE 1 END AS anchor_age,
       (coalesce(gender_M, 0) - m1) / CASE WHEN s1 > 0 THEN s1 ELSE 1 END AS gender_M,
       (coalesce(prior_visits_count, 0) - m2) / CASE WHEN s2 > 0 THEN s2 ELSE 1 END AS prior_visits_count,
       (coalesce(los_days, 0) - m3) / CASE WHEN s3 > 0 THEN s3 ELSE 1 END AS los_days,
       (coalesce(n_meds, 0) - m4) / CASE WHEN s4 > 0 THEN s4 ELSE 1 END AS n_meds,
       (coalesce(n_diagnoses, 0) - m5) / CASE WHEN s5 > 0 THEN s5 ELSE 1 END AS n_diagnoses,
       (coalesce(n_procs, 0) - m6) / CASE WHEN s6 > 0 THEN s6 ELSE 1 END AS n_procs,
       (coalesce(is_surgery, 0) - m7) / CASE WHEN s7 > 0 THEN s7 ELSE 1 END AS is_surgery,
       (coalesce(age_x_meds, 0) - m8) / CASE WHEN s8 > 0 THEN s8 ELSE 1 END AS age_x_meds
FROM j, st
