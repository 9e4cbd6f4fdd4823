-- uses: build_cohort AS cohort
-- uses: train_test_split AS split
-- Link of every charted and laboratory concept with readmission on the training rows.
WITH named(source, itemid, concept) AS (VALUES
  ('chartevents', 220045, 'hr'), ('chartevents', 220179, 'sbp'), ('chartevents', 220050, 'sbp'),
  ('chartevents', 220180, 'dbp'), ('chartevents', 220051, 'dbp'), ('chartevents', 220210, 'resp_rate'),
  ('chartevents', 224690, 'resp_rate'), ('chartevents', 220277, 'spo2'), ('chartevents', 223761, 'temp'),
  ('chartevents', 223762, 'temp'), ('labevents', 51300, 'wbc'), ('labevents', 51301, 'wbc'), ('labevents', 50912, 'creat'),
  ('labevents', 50931, 'gluc'), ('labevents', 50809, 'gluc'), ('labevents', 51222, 'hgb'), ('labevents', 51221, 'hgb'),
  ('labevents', 51265, 'plt'), ('labevents', 50983, 'na'), ('labevents', 50971, 'k'), ('labevents', 50963, 'bnp')
), events AS (
  SELECT 'chartevents' AS source, hadm_id, itemid, charttime, CASE WHEN NOT isnan(valuenum) THEN valuenum END AS v FROM chartevents
  UNION ALL
  SELECT 'labevents', hadm_id, itemid, charttime, CASE WHEN NOT isnan(valuenum) THEN valuenum END FROM labevents
), dictionary AS (
  SELECT e.source, e.itemid, coalesce(n.concept, 'item_' || e.itemid) AS concept
  FROM (SELECT DISTINCT source, itemid FROM events WHERE itemid IS NOT NULL) e LEFT JOIN named n USING (source, itemid)
), items AS (
  SELECT source, hadm_id, itemid, avg(v) AS mean, first(v ORDER BY charttime DESC NULLS FIRST, v DESC) AS last,
         first(v ORDER BY charttime ASC NULLS LAST, v ASC) AS earliest
  FROM events WHERE v IS NOT NULL AND hadm_id IS NOT NULL GROUP BY source, hadm_id, itemid
), stats AS (
  SELECT source, hadm_id, concept, avg(mean) AS mean, avg(last) AS last, avg(last - earliest) AS trend
  FROM items JOIN dictionary USING (source, itemid) GROUP BY source, hadm_id, concept
), long AS (
  SELECT source, hadm_id, concept, unnest(['mean', 'last', 'trend']) AS statistic, round(unnest([mean, last, trend]), 6) AS value
  FROM stats
), ranked AS (
  SELECT source, concept, statistic, readmitted_30d AS label,
         rank() OVER same + (count(*) OVER (PARTITION BY source, concept, statistic, value) - 1) / 2.0 AS place
  FROM long JOIN cohort USING (hadm_id) JOIN split USING (hadm_id) WHERE split = 'train'
  WINDOW same AS (PARTITION BY source, concept, statistic ORDER BY value)
), sums AS (
  SELECT source, concept, statistic, count(*) AS n, count(*) FILTER (WHERE label = 1) AS p,
         sum(place) FILTER (WHERE label = 1) AS places
  FROM ranked GROUP BY source, concept, statistic
), areas AS (
  SELECT *, CASE WHEN p > 0 AND p < n THEN (places - p * (p + 1) / 2.0) / (p * (n - p)) END AS roc_auc FROM sums
)
SELECT e.source, e.concept, e.statistic, coalesce(n, 0) AS admissions, coalesce(p, 0) AS readmitted, roc_auc,
       CASE WHEN roc_auc IS NOT NULL THEN (roc_auc - 0.5) / sqrt((n + 1) / (12.0 * p * (n - p))) END AS z
FROM (SELECT source, concept, unnest(['mean', 'last', 'trend']) AS statistic
      FROM (SELECT DISTINCT source, concept FROM dictionary)) e
LEFT JOIN areas USING (source, concept, statistic)
