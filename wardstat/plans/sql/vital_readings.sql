-- Vital readings with their concept name.
SELECT c.hadm_id, c.itemid, m.concept, c.charttime, c.valuenum
FROM chartevents c JOIN (VALUES (220045, 'hr'), (220179, 'sbp'), (220050, 'sbp'), (220180, 'dbp'), (220051, 'dbp'), (220210, 'resp_rate'), (224690, 'resp_rate'), (220277, 'spo2'), (223761, 'temp'), (223762, 'temp')) AS m(itemid, concept) ON c.itemid = m.itemid
