"""Placeholder VINs split into devices, against all pairs.  Readings are made up."""

import math
import random

import pytest

from episodic.operators.devices import split_placeholders

T0 = 1_780_000_000_000
VIN = "0" * 17


def brute_force(rows, idle):
    rows = [(i, v, t, math.floor(abs(o) * 10 + 0.5) * (1 if o >= 0 else -1)) for i, v, t, o in rows if o is not None and math.isfinite(o)]
    root = {r[0]: r[0] for r in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in rows:
        for b in rows:
            wait, rise = b[2] - a[2], b[3] - a[3]
            if a[1] == b[1] and 0 <= wait <= idle and rise >= -10 and 1800 * (rise - 10) <= wait:
                low, high = sorted((find(a[0]), find(b[0])))
                root[high] = low
    return {i: find(i) for i in root}


@pytest.mark.parametrize("seed, idle, n, span, km", [(1, 900_000, 300, 60, 400), (2, 900_000, 600, 20, 300), (3, 40_000, 500, 40, 12), (4, 40_000, 300, 60, 30)])
def test_devices_match_all_pairs(spark, seed, idle, n, span, km):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        t = T0 + rng.choice([rng.randrange(span * idle), idle * rng.randrange(span) + 7])
        rows.append((i * 3 + 1, rng.choice([VIN, VIN, "spare"]), t, rng.choice([round(rng.uniform(-1, km), 1), float(rng.randrange(km))])))
    rows += [(10_000 + i, *r[1:]) for i, r in enumerate(rows[:20])]  # redelivered
    rows += [(20_000, VIN, T0, None), (20_001, VIN, T0, math.nan), (20_002, VIN, T0, math.inf), (20_003, VIN, T0, 1e300)]
    rng.shuffle(rows)
    expected = brute_force(rows, idle)
    assert 3 < len(set(expected.values())) < len(expected) - 50
    lines = spark.createDataFrame([*rows, (1, "other", T0, 1.0)], "line_id long, vin string, ts long, veh_odo double")
    found = split_placeholders(lines, (VIN, "spare"), idle).collect()
    assert len(found) == len(rows)
    assert {r.line_id: r.device_id for r in found} == {r[0]: expected.get(r[0]) for r in rows}


def test_no_placeholder_lines(spark):
    lines = spark.createDataFrame([(1, "other", T0, 1.0)], "line_id long, vin string, ts long, veh_odo double")
    assert split_placeholders(lines).collect() == []
