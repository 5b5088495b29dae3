-- Readings without exact repeats.
SELECT DISTINCT * FROM readings
