-- Report time text to a UTC timestamp: ISO-8601 (zone or date alone), else y-M-d H:m:s,
-- else y-M-d H:m:s SSS; other text gives the epoch, null stays null.
SELECT report_id,
       CASE WHEN reported_at IS NOT NULL THEN coalesce(
           CASE WHEN regexp_full_match(reported_at,
                     '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
                THEN timezone('UTC', TRY_CAST(reported_at AS TIMESTAMPTZ)) END,
           CASE WHEN regexp_full_match(reported_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(reported_at, '%Y-%m-%d') AS TIMESTAMP) END,
           CASE WHEN regexp_full_match(reported_at, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
                THEN try_strptime(reported_at, '%Y-%m-%d %H:%M:%S') END,
           CASE WHEN regexp_full_match(reported_at, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2} [0-9]{3}')
                THEN try_strptime(reported_at, '%Y-%m-%d %H:%M:%S %g') END,
           TIMESTAMP '1970-01-01 00:00:00') END AS reported_at
FROM diag_reports
