"""Alarm episodes from vehicle telemetry, as Spark DataFrame jobs.

Raw JSON telemetry lines are parsed leniently into typed readings, the alarm
flags that fire are picked out, each vehicle's firings of one alarm are grouped
into episodes separated by a quiet gap, and an update log reports when each
episode opens (status 1), closes (status 0) or times out with its vehicle
(status 2).  The same operators serve bounded tables and Structured Streaming.
"""

from episodic.functions.catalog import ALARMS, GAP_MS, IDLE_MS

__all__ = ["ALARMS", "GAP_MS", "IDLE_MS"]
