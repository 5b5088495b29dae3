"""Random small fleets against the plain-Python model, and report queries
against brute force.  Inputs are made up for the test."""

from collections import Counter

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import model
from episodic.functions.catalog import ALARMS, LEGACY_ALARMS
from episodic.operators import reports
from episodic.operators import updates as U
from episodic.plans import jobs

T0 = 1_700_000_000_000
READING = st.tuples(
    st.sampled_from(["V1", "V2", "v1", ""]),
    # Times on a coarse grid so that equal times, exact gaps and bucket
    # edges all occur.
    st.integers(min_value=0, max_value=400).map(lambda k: T0 + k * 5_000),
    st.one_of(st.none(), st.integers(min_value=0, max_value=50).map(float)),
    st.frozensets(st.sampled_from(LEGACY_ALARMS), min_size=1),
)


def as_readings_table(spark, rows):
    data = [(v, t, o, *[1 if a in al else 0 for a in LEGACY_ALARMS]) for v, t, o, al in rows]
    schema = "vin string, ts bigint, veh_odo double, " + ", ".join(f"{a} int" for a in LEGACY_ALARMS)
    return spark.createDataFrame(data, schema)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(READING, min_size=1, max_size=60))
def test_random_fleets_match_model(spark, rows):
    df = as_readings_table(spark, rows)
    tl = jobs.readings_timeline(df, LEGACY_ALARMS, bucket_ms=915_000)
    for policy in ("any_alarm", "own", "repeat"):
        got = Counter(tuple(r) for r in U.update_log(tl, policy).select(*U.UPDATE_COLUMNS).collect())
        exp = Counter(model.update_log([(v, t, o, set(a)) for v, t, o, a in rows], policy))
        assert got == exp, policy
    eps = U.episode_table(tl).collect()
    # Episodes of one vin and alarm are more than the gap apart.
    by_key = {}
    for e in eps:
        by_key.setdefault((e.vin, e.alarm), []).append((e.start_ms, e.end_ms))
    for spans in by_key.values():
        spans.sort()
        for (s1, e1), (s2, _e2) in zip(spans, spans[1:]):
            assert s2 - e1 > 15_000


def test_reports_against_brute_force(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.01/telemetry_lines.parquet")
    eps = U.episode_table(jobs.lines_timeline(lines))
    pdf = eps.toPandas()

    summary = reports.vehicle_alarm_summary(eps)
    top = reports.top_vehicles_by_alarm_time(summary).toPandas()
    s = pdf.groupby(["vin", "alarm"]).agg(
        episodes=("start_ms", "size"), total_duration_ms=("duration_ms", "sum")
    ).reset_index()
    s["vin_bytes"] = s["vin"].map(lambda v: v.encode("utf-8"))
    s = s.sort_values(["alarm", "total_duration_ms", "episodes", "vin_bytes"], ascending=[True, False, False, True])
    s["rank"] = s.groupby("alarm").cumcount() + 1
    exp = s[s["rank"] <= 10][["alarm", "rank", "vin", "total_duration_ms", "episodes"]]
    got = top.sort_values(["alarm", "rank"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(
        got.astype({"rank": "int64"}), exp.reset_index(drop=True).astype({"rank": "int64"}), check_dtype=False
    )

    q = reports.duration_quantiles(eps).collect()
    for r in q:
        d = sorted(pdf.loc[pdf["alarm"] == r.alarm, "duration_ms"])
        n = len(d)
        assert r.episodes == n
        for qq, v in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)):
            target = max(1, -(-int(qq * n * 1000) // 1000))
            positions = [i + 1 for i, x in enumerate(d) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= max(1, 0.01 * n)

    pairs = Counter(tuple(r) for r in reports.overlapping_episodes(eps, ALARMS).collect())
    pos = {a: i for i, a in enumerate(ALARMS)}
    brute = Counter()
    for vin, g in pdf.groupby("vin"):
        recs = list(g.itertuples(index=False))
        for a in recs:
            for b in recs:
                if pos[a.alarm] < pos[b.alarm] and a.start_ms <= b.end_ms and b.start_ms <= a.end_ms:
                    ov = min(a.end_ms, b.end_ms) - max(a.start_ms, b.start_ms)
                    brute[(vin, a.alarm, a.start_ms, b.alarm, b.start_ms, ov)] += 1
    assert pairs == brute


def test_alarm_cooccurrence_against_brute_force(spark, data_dir):
    from episodic.plans import queries as Q

    tables = f"{data_dir}/odd"
    got = Counter({(r.alarm_a, r.alarm_b): (r.readings, r.vehicles) for r in Q.alarm_cooccurrence(spark, tables).collect()})
    readings = Q.filter_alarm_readings(spark, tables).collect()
    pos = {a: i for i, a in enumerate(ALARMS)}
    n, vins = Counter(), {}
    for r in readings:
        fired = sorted(r.alarms, key=pos.get)
        for i, a in enumerate(fired):
            for b in fired[i + 1 :]:
                n[(a, b)] += 1
                vins.setdefault((a, b), set()).add(r.vin)
    assert got == Counter({k: (n[k], len(vins[k])) for k in n})
