-- Rows read and kept by the extraction filters.
SELECT 'chartevents' AS source, count(*) AS rows_read, count(*) FILTER (WHERE itemid IN (220045, 220179, 220050, 220180, 220051, 220210, 224690, 220277, 223761, 223762)) AS rows_kept FROM chartevents
UNION ALL
SELECT 'labevents', count(*), count(*) FILTER (WHERE itemid IN (51300, 51301, 50912, 50931, 50809, 51222, 51221, 51265, 50983, 50971, 50963)) FROM labevents
UNION ALL
SELECT 'noteevents', count(*), count(*) FILTER (WHERE category = 'Discharge summary') FROM noteevents
