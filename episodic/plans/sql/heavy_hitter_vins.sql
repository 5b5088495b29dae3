-- Vehicle keys with at least 1 % of all alarm firings (exact counts).
WITH per_vin AS (
    SELECT vin, count(*) AS firings_est
    FROM (
        UNPIVOT (
            SELECT * FROM readings
            WHERE vin IS NOT NULL AND ts > 956678797000 AND ts < 10000000000000
        ) ON COLUMNS('^alm_common_') INTO NAME alarm VALUE flag
    )
    WHERE flag = 1
    GROUP BY vin
)
SELECT vin, firings_est FROM per_vin
WHERE firings_est >= 0.01 * (SELECT sum(firings_est) FROM per_vin)
