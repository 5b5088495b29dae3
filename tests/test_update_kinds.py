"""Each kind of update by itself, against the plain-Python model.  Readings are made up for the tests."""

import random
from collections import defaultdict

from model import update_log as model_log

from episodic.functions.catalog import ALARMS
from episodic.operators import updates as U
from episodic.operators.timeline import build_timeline

T0 = 1_780_000_000_000


def test_opened_closed_and_timed_out(spark):
    rng, rows, clock = random.Random(7), [], defaultdict(lambda: T0)
    for _ in range(300):
        vin = rng.choice(["A", "A", "B", ""])
        clock[vin] += rng.choice([0, 1_000, 15_000, 15_001, 60_000, 900_000, 900_001, 4_000_000])
        rows.append((vin, clock[vin], rng.choice([None, 1.0, 2.0]), rng.choice([1, 2, 3])))
    tl = build_timeline(spark.createDataFrame(rows, "vin string, ts bigint, veh_odo double, mask bigint"), ALARMS)
    named = [(v, t, o, {ALARMS[i] for i in range(2) if m >> i & 1}) for v, t, o, m in rows]
    for policy, closed in (("any_alarm", U.closed_on_any_alarm), ("own", U.closed_on_recurrence)):
        log = model_log(named, policy)
        for status, found in ((1, U.opened(tl)), (0, closed(tl)), (2, U.timed_out(tl, policy))):
            expected = {r for r in log if r[4] == status}
            assert expected and {tuple(r) for r in found.select(*U.UPDATE_COLUMNS).collect()} == expected
