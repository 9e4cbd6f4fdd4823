-- Admissions that did not end in death.
SELECT * FROM admissions WHERE deathtime IS NULL
