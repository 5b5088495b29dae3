"""Readings under a placeholder VIN, split into the devices that sent them.

Unconfigured terminals all report the same VIN, so their episodes interleave.
Their odometers tell them apart: two readings at most ``idle_ms`` apart may come
from one device if the odometer rose no faster than a vehicle drives.  Readings
that such links connect form a device.

No pairs are built.  Take readings that all lie within ``idle_ms`` of each other,
in order of their odometer.  If two of them are linked, each reading between them
is linked to one of the two, so a device is a stretch of that order, and two
running extremes show where it ends.  Such sets are:

* the readings of one time slot, ``idle_ms`` wide;
* of two neighbouring slots, readings whose offset in the later slot is not
  greater than the offset in the earlier one.  Offsets are compared by their
  highest differing bit: readings that share the higher bits form a set, those of
  the earlier slot with a 1 there and those of the later slot with a 0.

Slots are reduced to their stretches first, so what is linked across slots are few
nodes, whatever the number of readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from episodic.functions.catalog import IDLE_MS
from episodic.operators.components import connected_components
from episodic.operators.timeline import keep

#: VINs that terminals send until they are configured.
PLACEHOLDER_VINS = ("0" * 17,)
#: Odometers count in tenths of a kilometre; some terminals send whole kilometres.
SLACK = 10
#: Least time for a tenth of a kilometre, at 200 km/h.
MS_PER_TENTH = 1_800


def _begins_stretch(keys: Sequence[str]) -> Column:
    """Whether no reading before this one, in odometer order within ``keys``, is
    linked to this one or to one after it."""
    # Apart by more than the slack, the higher reading must be later by the time
    # the distance takes: its time less that of its odometer must not be lower.
    rest = F.col("ts") - MS_PER_TENTH * F.col("tenths")
    up = Window.partitionBy(*keys).orderBy("tenths", "ts")
    down = Window.partitionBy(*keys).orderBy(F.desc("tenths"), F.desc("ts"))
    least_before = F.min(rest).over(up.rowsBetween(Window.unboundedPreceding, -1))
    most_from_here = F.max(rest).over(down.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    apart = F.col("tenths") - F.lag("tenths").over(up) > SLACK
    return least_before.isNull() | (apart & (most_from_here < least_before - SLACK * MS_PER_TENTH))


def _sets_across_slots(idle_ms: int) -> Column:
    """The sets (earlier slot, bit, higher bits) that a reading belongs to."""
    offset, slot = F.col("ts") - F.col("slot") * idle_ms, F.col("slot")
    found = []
    for bit in range((idle_ms - 1).bit_length()):
        is_set = F.shiftright(offset, bit).bitwiseAND(F.lit(1)) == 1
        found.append(F.struct(F.when(is_set, slot).otherwise(slot - 1).alias("earlier"), F.lit(bit).alias("bit"), F.shiftright(offset, bit + 1).alias("high")))
    for earlier in (slot, slot - 1):  # equal offsets: exactly idle_ms apart
        found.append(F.struct(earlier.alias("earlier"), F.lit(-1).alias("bit"), offset.alias("high")))
    return F.array(*found)


def split_placeholders(accepted: DataFrame, vins: Sequence[str] = PLACEHOLDER_VINS, idle_ms: int = IDLE_MS) -> DataFrame:
    """``accepted`` readings of the placeholder ``vins`` with ``device_id``, the
    least ``line_id`` of their device.  It is null where the odometer is null or
    not finite.  ``line_id`` must be unique."""
    known = F.col("veh_odo").isNotNull() & ~F.isnan("veh_odo") & (F.abs("veh_odo") < float("inf"))
    # Tenths stay doubles, so that an absurdly large odometer cannot overflow.
    rows = keep(
        accepted.where(F.col("vin").isin(*vins)).select(
            "line_id", "vin", "ts", "veh_odo", F.when(known, F.round(F.col("veh_odo") * 10)).alias("tenths")
        )
    )
    points = rows.where("tenths is not null").groupBy("vin", "ts", "tenths").agg(F.min("line_id").alias("first_line"))
    points = points.withColumn("slot", F.floor(F.col("ts") / idle_ms))
    so_far = Window.partitionBy("vin", "slot").orderBy("tenths", "ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    points = points.withColumn("begins", _begins_stretch(["vin", "slot"]))
    points = keep(points.withColumn("node", F.last(F.when(F.col("begins"), F.col("first_line")), ignorenulls=True).over(so_far)))

    across = points.select("vin", "ts", "tenths", "node", F.inline(_sets_across_slots(idle_ms)))
    keys = ["vin", "earlier", "bit", "high"]
    before = F.lag("node").over(Window.partitionBy(*keys).orderBy("tenths", "ts"))
    links = across.select("node", before.alias("before"), _begins_stretch(keys).alias("begins"))
    joined = connected_components(links.where("not begins").select(F.col("node").alias("a"), F.col("before").alias("b")))

    named = points.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    nodes = named.groupBy("node", "component").agg(F.min("first_line").alias("least"))
    devices = nodes.groupBy("component").agg(F.min("least").alias("device_id"))
    device_of = points.join(nodes.join(devices, "component").select("node", "device_id"), "node")
    return rows.join(device_of.select("vin", "ts", "tenths", "device_id"), ["vin", "ts", "tenths"], "left").select(
        "line_id", "vin", "ts", "veh_odo", "device_id"
    )
