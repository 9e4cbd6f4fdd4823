-- Episodes of care: stays of a patient that share a moment belong together.
WITH stays AS (
  SELECT subject_id, hadm_id, admittime, greatest(admittime, coalesce(dischtime, admittime)) AS stay_end FROM admissions
), marked AS (
  SELECT *, CASE WHEN admittime <= max(stay_end) OVER (PARTITION BY subject_id ORDER BY admittime, hadm_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS opens FROM stays
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY subject_id ORDER BY admittime, hadm_id) AS episode FROM marked
), episodes AS (
  SELECT subject_id, episode, arg_min(hadm_id, (admittime, hadm_id)) AS first_hadm_id, min(admittime) AS episode_start,
         max(stay_end) AS episode_end, count(*) AS stays
  FROM numbered GROUP BY subject_id, episode
), gaps AS (
  SELECT *, date_diff('microsecond', episode_end,
                      lead(episode_start) OVER (PARTITION BY subject_id ORDER BY episode)) / 86400e6 AS days_to_next
  FROM episodes
)
SELECT subject_id, first_hadm_id, episode_start, episode_end, stays, days_to_next,
       CAST(coalesce(days_to_next <= 30, false) AS INTEGER) AS returned_30d
FROM gaps
