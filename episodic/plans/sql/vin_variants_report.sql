-- Vehicle keys spelled several ways: same after trimming white space and upper-casing ASCII letters.
WITH raw AS (
    SELECT vin, count(*) AS rows FROM readings WHERE vin IS NOT NULL GROUP BY vin
)
SELECT translate(regexp_replace(vin, '^\s+|\s+$', '', 'g'),
                 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS canonical,
       count(*) AS variants, sum(rows) AS rows
FROM raw
GROUP BY canonical
HAVING count(*) >= 2
