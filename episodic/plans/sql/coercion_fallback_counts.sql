-- Per cleaned report column: null texts, texts no rule accepts (decimal: also NaN and infinities), parsed texts.
WITH t AS (
    SELECT *,
        regexp_replace(odometer_km, '^\s+|\s+$', '', 'g') AS odo_t,
        regexp_replace(pack_voltage, '^\s+|\s+$', '', 'g') AS pv_t,
        regexp_replace(cell_temp_max, '^\s+|\s+$', '', 'g') AS ct_t
    FROM diag_reports
), ok AS (
    SELECT
        reported_at, odometer_km, pack_voltage, soc, energy_wh, cell_temp_max,
        coalesce(
            CASE WHEN regexp_full_match(reported_at,
                      '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
                 THEN timezone('UTC', TRY_CAST(reported_at AS TIMESTAMPTZ)) END,
            CASE WHEN regexp_full_match(reported_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN CAST(try_strptime(reported_at, '%Y-%m-%d') AS TIMESTAMP) END,
            CASE WHEN regexp_full_match(reported_at, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
                 THEN try_strptime(reported_at, '%Y-%m-%d %H:%M:%S') END,
            CASE WHEN regexp_full_match(reported_at, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2} [0-9]{3}')
                 THEN try_strptime(reported_at, '%Y-%m-%d %H:%M:%S %g') END
        ) IS NOT NULL AS at_ok,
        (regexp_full_match(odo_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            OR odo_t IN ('NaN', 'Infinity', '+Infinity', '-Infinity')) AS odo_ok,
        (regexp_full_match(ct_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            OR ct_t IN ('NaN', 'Infinity', '+Infinity', '-Infinity')) AS ct_ok,
        regexp_full_match(pv_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND TRY_CAST(CAST(TRY_CAST(pv_t AS DOUBLE) AS VARCHAR) AS DECIMAL(38, 18)) IS NOT NULL AS pv_ok,
        regexp_full_match(soc, '[+-]?[0-9]+') AND TRY_CAST(soc AS INTEGER) IS NOT NULL AS soc_ok,
        regexp_full_match(energy_wh, '[+-]?[0-9]+') AND TRY_CAST(energy_wh AS BIGINT) IS NOT NULL AS wh_ok
    FROM t
)
SELECT 'reported_at' AS "column", count(*) FILTER (WHERE reported_at IS NULL) AS nulls,
       count(*) FILTER (WHERE reported_at IS NOT NULL AND NOT at_ok) AS fallbacks,
       count(*) FILTER (WHERE reported_at IS NOT NULL AND at_ok) AS parsed FROM ok
UNION ALL
SELECT 'odometer_km', count(*) FILTER (WHERE odometer_km IS NULL),
       count(*) FILTER (WHERE odometer_km IS NOT NULL AND NOT odo_ok),
       count(*) FILTER (WHERE odometer_km IS NOT NULL AND odo_ok) FROM ok
UNION ALL
SELECT 'pack_voltage', count(*) FILTER (WHERE pack_voltage IS NULL),
       count(*) FILTER (WHERE pack_voltage IS NOT NULL AND NOT coalesce(pv_ok, false)),
       count(*) FILTER (WHERE pack_voltage IS NOT NULL AND coalesce(pv_ok, false)) FROM ok
UNION ALL
SELECT 'soc', count(*) FILTER (WHERE soc IS NULL),
       count(*) FILTER (WHERE soc IS NOT NULL AND NOT coalesce(soc_ok, false)),
       count(*) FILTER (WHERE soc IS NOT NULL AND coalesce(soc_ok, false)) FROM ok
UNION ALL
SELECT 'energy_wh', count(*) FILTER (WHERE energy_wh IS NULL),
       count(*) FILTER (WHERE energy_wh IS NOT NULL AND NOT coalesce(wh_ok, false)),
       count(*) FILTER (WHERE energy_wh IS NOT NULL AND coalesce(wh_ok, false)) FROM ok
UNION ALL
SELECT 'cell_temp_max', count(*) FILTER (WHERE cell_temp_max IS NULL),
       count(*) FILTER (WHERE cell_temp_max IS NOT NULL AND NOT ct_ok),
       count(*) FILTER (WHERE cell_temp_max IS NOT NULL AND ct_ok) FROM ok
