-- uses: chart_item_stats AS items
-- Per (stay, vital concept) unweighted average of the item statistics.
SELECT i.hadm_id, m.concept, avg(i.mean) AS mean, avg(i.last) AS last, avg(i.trend) AS trend
FROM items i JOIN (VALUES (220045, 'hr'), (220179, 'sbp'), (220050, 'sbp'), (220180, 'dbp'), (220051, 'dbp'), (220210, 'resp_rate'), (224690, 'resp_rate'), (220277, 'spo2'), (223761, 'temp'), (223762, 'temp')) AS m(itemid, concept) ON i.itemid = m.itemid
GROUP BY i.hadm_id, m.concept
