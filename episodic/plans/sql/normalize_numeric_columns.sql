-- Text numbers of diagnostic reports cast by the lenient rules (unparsable text gives zero).
WITH t AS (
    SELECT report_id, vin, odometer_km, pack_voltage, soc, energy_wh, cell_temp_max,
           regexp_replace(odometer_km, '^\s+|\s+$', '', 'g') AS odo_t,
           regexp_replace(pack_voltage, '^\s+|\s+$', '', 'g') AS pv_t,
           regexp_replace(cell_temp_max, '^\s+|\s+$', '', 'g') AS ct_t
    FROM diag_reports
), d AS (
    SELECT *,
        CASE WHEN regexp_full_match(odo_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  OR odo_t IN ('NaN', 'Infinity', '+Infinity', '-Infinity')
             THEN TRY_CAST(replace(odo_t, '+Infinity', 'Infinity') AS DOUBLE) END AS odo_d,
        CASE WHEN regexp_full_match(pv_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(pv_t AS DOUBLE) END AS pv_d,
        CASE WHEN regexp_full_match(ct_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  OR ct_t IN ('NaN', 'Infinity', '+Infinity', '-Infinity')
             THEN TRY_CAST(replace(ct_t, '+Infinity', 'Infinity') AS DOUBLE) END AS ct_d
    FROM t
)
SELECT report_id, vin,
       CASE WHEN odometer_km IS NOT NULL THEN coalesce(odo_d, 0.0) END AS odometer_km,
       CASE WHEN pack_voltage IS NOT NULL
            THEN coalesce(TRY_CAST(CAST(pv_d AS VARCHAR) AS DECIMAL(38, 18)), 0) END AS pack_voltage,
       CASE WHEN soc IS NOT NULL
            THEN coalesce(CASE WHEN regexp_full_match(soc, '[+-]?[0-9]+') THEN TRY_CAST(soc AS INTEGER) END, 0) END AS soc,
       CASE WHEN energy_wh IS NOT NULL
            THEN coalesce(CASE WHEN regexp_full_match(energy_wh, '[+-]?[0-9]+') THEN TRY_CAST(energy_wh AS BIGINT) END, 0) END AS energy_wh,
       CASE WHEN cell_temp_max IS NOT NULL THEN coalesce(ct_d, 0.0) END AS cell_temp_max
FROM d
