-- uses: vital_features AS v
-- The stream's final table equals the batch vital features.
SELECT * FROM v
