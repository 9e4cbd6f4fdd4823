-- uses: lab_features AS lb
-- The stream's final table equals the batch lab features.
SELECT * FROM lb
