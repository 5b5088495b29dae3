-- Episodes per vin and alarm from the decoded readings table (gap 15000 ms).
WITH firing AS (
    SELECT vin, alarm, ts, min(veh_odo) AS odo
    FROM (
        UNPIVOT (
            SELECT * FROM readings
            WHERE vin IS NOT NULL AND ts > 956678797000 AND ts < 10000000000000
        ) ON COLUMNS('^alm_common_') INTO NAME alarm VALUE flag
    )
    WHERE flag = 1
    GROUP BY vin, alarm, ts
), marked AS (
    SELECT *,
        CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > 15000 THEN 1 ELSE 0 END AS new_episode
    FROM firing
    WINDOW w AS (PARTITION BY vin, alarm ORDER BY ts)
), numbered AS (
    SELECT *, sum(new_episode) OVER (PARTITION BY vin, alarm ORDER BY ts) AS episode
    FROM marked
)
SELECT vin, alarm, min(ts) AS start_ms, max(ts) AS end_ms,
       arg_min_null(odo, ts) AS start_mileage, max(ts) - min(ts) AS duration_ms
FROM numbered
GROUP BY vin, alarm, episode
