-- Redelivered lines: each line whose exact text was received before, with the first copy.
WITH grp AS (
    SELECT value, count(*) AS copies, arg_min(line_id, (received_at, line_id)) AS first_line_id
    FROM telemetry_lines GROUP BY value HAVING count(*) > 1
)
SELECT t.line_id, g.first_line_id, g.copies
FROM telemetry_lines t JOIN grp g ON t.value = g.value
WHERE t.line_id <> g.first_line_id
