import random
from datetime import datetime, timedelta, timezone

from rillet.operators.asof import as_of_join

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)


def test_as_of_join_matches_brute_force(spark):
    rnd = random.Random(17)
    versions, t = [], T0
    for v in range(1, 400):
        # bursts with equal times, and gaps of up to three days
        t = t + (timedelta(0) if rnd.random() < 0.2 else timedelta(seconds=rnd.choice([1, 60, 3600, 86400 * 3])))
        versions.append((rnd.randint(0, 6), rnd.randint(-100, 100), v, t))
    span = (t - T0).total_seconds()
    events = [(i, rnd.randint(-1, 7), T0 + timedelta(seconds=rnd.uniform(-3600, span + 3600))) for i in range(3000)]
    events += [(3000 + i, versions[i][0], versions[i][3]) for i in range(0, len(versions), 7)]  # exactly at an update
    ev = spark.createDataFrame(events, "id long, number long, ingest_ts timestamp")
    ctl = spark.createDataFrame(versions, "ctl_key long, ctl_value long, version long, ingest_ts timestamp")
    got = {r.id: r.ctl_value for r in
           as_of_join(ev, "number", "ingest_ts", ctl, "ctl_key", "ingest_ts", "version", ["ctl_value"]).collect()}
    for i, number, ts in events:
        best = None
        for key, value, version, vts in versions:
            if key == number and vts <= ts and (best is None or version > best[0]):
                best = (version, value)
        assert got[i] == (best[1] if best else None), (i, number, ts)
    assert len(got) == len(events)


def test_as_of_join_any_slice_same_answer(spark):
    versions = [(1, 10, 1, T0), (1, 20, 2, T0 + timedelta(hours=50)), (2, 5, 3, T0 + timedelta(hours=1))]
    events = [(0, 1, T0 + timedelta(hours=49)), (1, 1, T0 + timedelta(hours=50)), (2, 2, T0), (3, 2, T0 + timedelta(hours=99))]
    ev = spark.createDataFrame(events, "id long, number long, ingest_ts timestamp")
    ctl = spark.createDataFrame(versions, "ctl_key long, ctl_value long, version long, ingest_ts timestamp")
    for seconds in (60, 3600, 86400):
        out = as_of_join(ev, "number", "ingest_ts", ctl, "ctl_key", "ingest_ts", "version", ["ctl_value"], seconds)
        assert {r.id: r.ctl_value for r in out.collect()} == {0: 10, 1: 20, 2: None, 3: 5}


def test_arrival_times_that_go_back_give_one_row_an_event(spark):
    versions = [(1, 10, 1, T0 + timedelta(hours=5)), (1, 20, 2, T0 + timedelta(hours=1)), (1, 30, 3, T0 + timedelta(hours=9)),
                (None, 99, 4, T0), (1, 99, 5, None)]
    events = [(0, 1, T0), (1, 1, T0 + timedelta(hours=2)), (2, 1, T0 + timedelta(hours=6)), (3, 1, T0 + timedelta(hours=9)),
              (4, None, T0 + timedelta(hours=9)), (5, 1, None), (5, 1, None)]
    ev = spark.createDataFrame(events, "id long, number long, ingest_ts timestamp")
    ctl = spark.createDataFrame(versions, "ctl_key long, ctl_value long, version long, ingest_ts timestamp")
    out = as_of_join(ev, "number", "ingest_ts", ctl, "ctl_key", "ingest_ts", "version", ["ctl_value"]).collect()
    assert sorted((r.id, r.ctl_value or 0) for r in out) == [(0, 0), (1, 20), (2, 20), (3, 30), (4, 0), (5, 0), (5, 0)]
