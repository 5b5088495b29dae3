"""The alarm catalog, status codes and the default time parameters."""

from __future__ import annotations

from pyspark.sql import SparkSession

# The 19 alarm flag names of the telemetry format, in catalog order (position 1..19).
ALARMS: tuple[str, ...] = (
    "alm_common_temp_diff",
    "alm_common_temp_high",
    "alm_common_esd_high",
    "alm_common_esd_low",
    "alm_common_soc_low",
    "alm_common_sc_high",
    "alm_common_sc_low",
    "alm_common_soc_high",
    "alm_common_soc_hop",
    "alm_common_esd_unmatch",
    "alm_common_sc_consistency",
    "alm_common_insulation",
    "alm_common_dcdc_temp",
    "alm_common_brk",
    "alm_common_dcdc_st",
    "alm_common_dmc_temp",
    "alm_common_hvil_st",
    "alm_common_dm_temp",
    "alm_common_esd_charge_over",
)

# The three flags that legacy terminals send and the legacy parser reads.
LEGACY_ALARMS: tuple[str, ...] = ALARMS[:3]

# Update status codes.
CLOSED, OPENED, TIMED_OUT = 0, 1, 2
# Every update carries event type 1.
EVENT_TYPE = 1

# An episode ends when its alarm is quiet for more than GAP_MS; a vehicle's
# activity span ends when it has no alarm reading for more than IDLE_MS.
GAP_MS = 15_000
IDLE_MS = 900_000
# A production setting of the gap.
PRODUCTION_GAP_MS = 30_000

# Plausible event times, both bounds excluded (epoch milliseconds).
MIN_TS_EXCLUSIVE = 956_678_797_000
MAX_TS_EXCLUSIVE = 10_000_000_000_000

# Alarm timelines are cut into event-time buckets of this width so that one
# busy vehicle is spread over many tasks.  Must be at least GAP_MS + IDLE_MS.
BUCKET_MS = 3_600_000

# A catalog defines a bitmask of at most 63 alarms.
MAX_CATALOG = 63


def catalog_names(spark: SparkSession, catalog_path: str | None) -> tuple[str, ...]:
    """Alarm names in catalog order, read from an ``alarm_catalog`` table.

    The catalog is a small dimension (it defines the flag columns of the
    schema), so its names are read on the driver; its size is checked.
    """
    if catalog_path is None:
        return ALARMS
    rows = (
        spark.read.parquet(catalog_path)
        .select("position", "alarm")
        .where("alarm is not null")
        .orderBy("position")
        .limit(MAX_CATALOG + 1)
        .collect()
    )
    names = tuple(r["alarm"] for r in rows)
    if len(names) > MAX_CATALOG:
        raise ValueError(f"an alarm catalog holds at most {MAX_CATALOG} alarms")
    if not names:
        raise ValueError(f"the alarm catalog {catalog_path} names no alarm")
    return names

