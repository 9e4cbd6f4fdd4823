-- Per (stay, vital item) mean, last and trend of the readings.
WITH r AS (
  SELECT hadm_id, itemid, CASE WHEN isnan(valuenum) THEN NULL ELSE valuenum END AS v, charttime
  FROM chartevents WHERE itemid IN (220045, 220179, 220050, 220180, 220051, 220210, 224690, 220277, 223761, 223762) AND hadm_id IS NOT NULL
)
SELECT hadm_id, itemid, avg(v) AS mean,
       first(v ORDER BY charttime DESC NULLS FIRST, v DESC) AS last,
       first(v ORDER BY charttime DESC NULLS FIRST, v DESC) - first(v ORDER BY charttime ASC NULLS LAST, v ASC) AS trend
FROM r WHERE v IS NOT NULL GROUP BY hadm_id, itemid
