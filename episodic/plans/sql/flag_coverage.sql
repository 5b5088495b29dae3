-- Per catalog alarm: rows reporting the flag, rows firing, rows with a value other than 0 or 1.
SELECT c.alarm, c.position,
       count(u.flag) AS reported,
       count(u.flag) FILTER (WHERE u.flag = 1) AS firing,
       count(u.flag) FILTER (WHERE u.flag NOT IN (0, 1)) AS invalid
FROM alarm_catalog c
LEFT JOIN (
    UNPIVOT readings ON COLUMNS('^alm_common_') INTO NAME alarm VALUE flag
) u ON u.alarm = c.alarm
GROUP BY c.alarm, c.position
