-- The update log (close on any alarm) from the decoded readings table:
-- episodes (gap 15000 ms), spans (idle 900000 ms), as-of = greatest alarm-reading ts.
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
), episode AS (
    SELECT vin, alarm, min(ts) AS start_ms, max(ts) AS end_ms, arg_min_null(odo, ts) AS start_mileage
    FROM (SELECT *, sum(new_episode) OVER (PARTITION BY vin, alarm ORDER BY ts) AS e FROM marked)
    GROUP BY vin, alarm, e
), reading AS (
    SELECT DISTINCT vin, ts FROM firing
), span_marked AS (
    SELECT *,
        CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > 900000 THEN 1 ELSE 0 END AS new_span
    FROM reading
    WINDOW w AS (PARTITION BY vin ORDER BY ts)
), span_numbered AS (
    SELECT *, sum(new_span) OVER (PARTITION BY vin ORDER BY ts) AS s FROM span_marked
), span_of AS (
    SELECT vin, ts, max(ts) OVER (PARTITION BY vin, s) AS span_last,
           max(ts) OVER (PARTITION BY vin) AS vin_last
    FROM span_numbered
), placed AS (
    SELECT e.*, so.span_last,
           so.span_last < so.vin_last OR so.span_last + 900000 < (SELECT max(ts) FROM reading) AS expired,
           (SELECT min(r.ts) FROM reading r
             WHERE r.vin = e.vin AND r.ts > e.end_ms + 15000 AND r.ts <= so.span_last) AS close_ms
    FROM episode e JOIN span_of so ON so.vin = e.vin AND so.ts = e.start_ms
)
SELECT vin, alarm, start_ms, start_ms AS end_ms, 1 AS status, 1 AS event_type, start_mileage, start_ms AS emit_ms
FROM placed
UNION ALL
SELECT vin, alarm, start_ms, end_ms, 0, 1, start_mileage, close_ms FROM placed WHERE close_ms IS NOT NULL
UNION ALL
SELECT vin, alarm, start_ms, end_ms, 2, 1, start_mileage, span_last + 900000
FROM placed WHERE close_ms IS NULL AND expired
