-- Admission to discharge in fractional days.
SELECT hadm_id, date_diff('microsecond', admittime, dischtime) / 86400e6 AS los_days FROM admissions
