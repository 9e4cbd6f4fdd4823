-- uses: risk_score_cohort AS s
-- Exact ROC area of the risk score; ties count half.
SELECT CASE WHEN sum(CASE WHEN readmitted_30d = 1 THEN 1 ELSE 0 END) = 0 OR sum(CASE WHEN readmitted_30d <> 1 THEN 1 ELSE 0 END) = 0 THEN NULL
       ELSE (SELECT sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0.0 END)
             FROM s a, s b WHERE a.readmitted_30d = 1 AND b.readmitted_30d <> 1)
            / (sum(CASE WHEN readmitted_30d = 1 THEN 1 ELSE 0 END) * sum(CASE WHEN readmitted_30d <> 1 THEN 1 ELSE 0 END)) END AS auc
FROM s
