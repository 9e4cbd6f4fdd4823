-- uses: risk_score_pr_curve AS c
-- Best-F1 point with precision above 0.40 (else best overall), lowest threshold on ties.
SELECT threshold, precision, recall, f1 FROM c
ORDER BY CASE WHEN precision > 0.40 THEN 1 ELSE 0 END DESC, f1 DESC, threshold ASC LIMIT 1
