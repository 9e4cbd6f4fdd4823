-- uses: lab_item_stats AS items
-- Per (stay, lab concept) unweighted average of the item statistics.
SELECT i.hadm_id, m.concept, avg(i.mean) AS mean, avg(i.last) AS last, avg(i.trend) AS trend
FROM items i JOIN (VALUES (51300, 'wbc'), (51301, 'wbc'), (50912, 'creat'), (50931, 'gluc'), (50809, 'gluc'), (51222, 'hgb'), (51221, 'hgb'), (51265, 'plt'), (50983, 'na'), (50971, 'k'), (50963, 'bnp')) AS m(itemid, concept) ON i.itemid = m.itemid
GROUP BY i.hadm_id, m.concept
