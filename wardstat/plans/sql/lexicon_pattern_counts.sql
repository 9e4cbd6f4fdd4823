-- Discharge summaries mentioning each risk pattern.
SELECT 'non.?complian' AS pattern, count(*) FILTER (WHERE regexp_matches(lower(text), 'non.?complian')) AS notes FROM noteevents WHERE category = 'Discharge summary' AND text IS NOT NULL
UNION ALL
SELECT 'refus' AS pattern, count(*) FILTER (WHERE regexp_matches(lower(text), 'refus')) AS notes FROM noteevents WHERE category = 'Discharge summary' AND text IS NOT NULL
UNION ALL
SELECT 'against medical advice' AS pattern, count(*) FILTER (WHERE regexp_matches(lower(text), 'against medical advice')) AS notes FROM noteevents WHERE category = 'Discharge summary' AND text IS NOT NULL
UNION ALL
SELECT ' ama ' AS pattern, count(*) FILTER (WHERE regexp_matches(lower(text), ' ama ')) AS notes FROM noteevents WHERE category = 'Discharge summary' AND text IS NOT NULL
UNION ALL
SELECT 'homeless' AS pattern, count(*) FILTER (WHERE regexp_matches(lower(text), 'homeless')) AS notes FROM noteevents WHERE category = 'Discharge summary' AND text IS NOT NULL
UNION ALL
SELECT 'shelter' AS pattern, count(*) FILTER (WHERE regexp_matches(lower(text), 'shelter')) AS notes FROM noteevents WHERE category = 'Discharge summary' AND text IS NOT NULL
UNION ALL
SELECT 'undomiciled' AS pattern, count(*) FILTER (WHERE regexp_matches(lower(text), 'undomiciled')) AS notes FROM noteevents WHERE category = 'Discharge summary' AND text IS NOT NULL
UNION ALL
SELECT 'substance' AS pattern, count(*) FILTER (WHERE regexp_matches(lower(text), 'substance')) AS notes FROM noteevents WHERE category = 'Discharge summary' AND text IS NOT NULL
UNION ALL
SELECT 'alcohol' AS pattern, count(*) FILTER (WHERE regexp_matches(lower(text), 'alcohol')) AS notes FROM noteevents WHERE category = 'Discharge summary' AND text IS NOT NULL
UNION ALL
SELECT 'etoh' AS pattern, count(*) FILTER (WHERE regexp_matches(lower(text), 'etoh')) AS notes FROM noteevents WHERE category = 'Discharge summary' AND text IS NOT NULL
UNION ALL
SELECT 'unstable' AS pattern, count(*) FILTER (WHERE regexp_matches(lower(text), 'unstable')) AS notes FROM noteevents WHERE category = 'Discharge summary' AND text IS NOT NULL
UNION ALL
SELECT 'frail' AS pattern, count(*) FILTER (WHERE regexp_matches(lower(text), 'frail')) AS notes FROM noteevents WHERE category = 'Discharge summary' AND text IS NOT NULL
UNION ALL
SELECT 'dementia' AS pattern, count(*) FILTER (WHERE regexp_matches(lower(text), 'dementia')) AS notes FROM noteevents WHERE category = 'Discharge summary' AND text IS NOT NULL
UNION ALL
SELECT 'fall' AS pattern, count(*) FILTER (WHERE regexp_matches(lower(text), 'fall')) AS notes FROM noteevents WHERE category = 'Discharge summary' AND text IS NOT NULL
UNION ALL
SELECT 'metast' AS pattern, count(*) FILTER (WHERE regexp_matches(lower(text), 'metast')) AS notes FROM noteevents WHERE category = 'Discharge summary' AND text IS NOT NULL
UNION ALL
SELECT 'hospice' AS pattern, count(*) FILTER (WHERE regexp_matches(lower(text), 'hospice')) AS notes FROM noteevents WHERE category = 'Discharge summary' AND text IS NOT NULL
UNION ALL
SELECT 'palliative' AS pattern, count(*) FILTER (WHERE regexp_matches(lower(text), 'palliative')) AS notes FROM noteevents WHERE category = 'Discharge summary' AND text IS NOT NULL
UNION ALL
SELECT 'poor prognosis' AS pattern, count(*) FILTER (WHERE regexp_matches(lower(text), 'poor prognosis')) AS notes FROM noteevents WHERE category = 'Discharge summary' AND text IS NOT NULL
UNION ALL
SELECT 'severe' AS pattern, count(*) FILTER (WHERE regexp_matches(lower(text), 'severe')) AS notes FROM noteevents WHERE category = 'Discharge summary' AND text IS NOT NULL
UNION ALL
SELECT 'critical' AS pattern, count(*) FILTER (WHERE regexp_matches(lower(text), 'critical')) AS notes FROM noteevents WHERE category = 'Discharge summary' AND text IS NOT NULL
