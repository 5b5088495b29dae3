"""Reference SQL, for DuckDB over the landed tables registered as views
under their names, stating exactly what some queries return.  Tests run
each statement and compare it with the Spark query of the same name."""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")

# Query name -> SQL file in sql/, named for what it computes.
REFERENCE_SQL_FILES = {
    "vehicle_alarm_episodes": "vehicle_alarm_episodes.sql",
    "alarm_updates_from_readings": "alarm_updates_from_readings.sql",
    "flag_coverage": "flag_coverage.sql",
    "distinct_readings": "distinct_readings.sql",
    "vin_variants_report": "vin_variants_report.sql",
    "heavy_hitter_vins_approx": "heavy_hitter_vins.sql",
    "duplicate_lines": "duplicate_lines.sql",
    "normalize_numeric_columns": "normalize_numeric_columns.sql",
    "normalize_timestamp_columns": "normalize_timestamp_columns.sql",
    "coercion_fallback_counts": "coercion_fallback_counts.sql",
}


def reference_sql() -> dict[str, str]:
    out = {}
    for name, file in REFERENCE_SQL_FILES.items():
        with open(os.path.join(SQL_DIR, file)) as f:
            out[name] = f.read()
    return out
