"""Strict jobs on small tables built by the test: they pass on clean lines and fail on a bad one."""

import os
import tempfile
from datetime import datetime, timedelta, timezone

import pytest

from rillet.operators.sessions import with_sessions
from rillet.plans import control, sessions, timed
from rillet.sources.tables import SCHEMAS

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)


def _folder(spark, tables):
    d = tempfile.mkdtemp(prefix="run-strict-")
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(os.path.join(d, f"{name}.parquet"))
    return d


def test_strict_timed_parse_and_summary_on_clean_lines(spark):
    rows = [(0, i, T0 + timedelta(seconds=i), line) for i, line in
            enumerate(["a,60000", "b,+61000,x", ",73000", "nocomma", None, "", "a,0060500"])]
    d = _folder(spark, {"timed_msgs": rows + [rows[0]]})
    parsed = sorted(tuple(r) for r in timed.parse_timed_lines_strict(spark, d).collect())
    assert parsed == [(0, 0, "a", 60000), (0, 1, "b", 61000), (0, 2, "", 73000), (0, 6, "a", 60500)]
    summary = {(r.key, r.window_start): r.cnt for r in timed.event_time_summary_strict(spark, d).collect()}
    assert summary == {("a", "1970-01-01 00:01:00.000"): 1, ("b", "1970-01-01 00:01:00.000"): 1,
                       ("", "1970-01-01 00:01:12.000"): 1}


# A malformed number, made up for the test.
@pytest.mark.parametrize("bad", ["a,", "a,12.5", "a, 5", "a,99999999999999999999"])
def test_strict_timed_parse_fails_on_bad_number(spark, bad):
    d = _folder(spark, {"timed_msgs": [(0, 0, T0, "a,1"), (0, 1, T0, bad)]})
    with pytest.raises(Exception, match="malformed"):
        timed.parse_timed_lines_strict(spark, d).collect()
    with pytest.raises(Exception, match="malformed"):
        timed.parse_timed_lines_strict(spark, d).count()
    with pytest.raises(Exception, match="malformed"):
        timed.parse_timed_lines_strict(spark, d).select("key").collect()


def test_key_value_parse_fails_on_short_line(spark):
    d = _folder(spark, {"left_msgs": [(0, 0, T0, "a b"), (0, 1, T0, "single")]})
    with pytest.raises(Exception, match="two fields"):
        sessions.parse_key_value_lines(spark, d).collect()
    with pytest.raises(Exception, match="two fields"):
        sessions.parse_key_value_lines(spark, d).count()


def test_control_snapshot_fails_on_bad_line(spark):
    d = _folder(spark, {"control_msgs": [(1, T0, "1 10"), (2, T0, "1 x")]})
    with pytest.raises(Exception, match="malformed control line"):
        control.control_latest_snapshot(spark, d).collect()
    with pytest.raises(Exception, match="malformed control line"):
        control.control_snapshot_as_of(spark, d, T0 - timedelta(seconds=5)).collect()


def test_control_snapshot_leaves_out_later_updates(spark):
    late = T0 + timedelta(seconds=9)
    d = _folder(spark, {"control_msgs": [(1, T0, "1 10"), (2, T0, "1 11"), (3, late, "1 12"), (4, late, "2 20")]})
    got = control.control_snapshot_as_of(spark, d, T0 + timedelta(seconds=5)).collect()
    assert [tuple(r) for r in got] == [(1, 11, 2)]


def test_delay_jobs_take_the_smallest_number(spark):
    d = _folder(spark, {"timed_msgs": [(0, 0, T0, "a,-9223372036854775808"), (0, 1, T0, "a,5")]})
    assert timed.key_delay_profile(spark, d).first().max_delay_ms == 2**63 - 1
    assert timed.event_delay_quantiles(spark, d).first().n == 2


def test_sessions_keep_large_record_ids(spark):
    rows = [("L", "0:1", 2**53 + 1, "a", "x", T0), ("R", "f:1", None, "a", "y", T0)]
    df = spark.createDataFrame(rows, "side string, src string, koffset long, key string, value string, ingest_ts timestamp")
    found = with_sessions(df.coalesce(1)).collect()
    assert {r.side: r.koffset for r in found} == {"L": 2**53 + 1, "R": None}


def test_control_enrichment_as_of(spark):
    keyed = [(0, 0, T0 + timedelta(seconds=5), "a 1"), (0, 1, T0 + timedelta(seconds=15), "b +1"),
             (0, 2, T0 + timedelta(seconds=15), "c 9"), (0, 3, T0, "d 01")]
    ctl = [(1, T0 + timedelta(seconds=1), "1 10"), (2, T0 + timedelta(seconds=10), "1 20")]
    d = _folder(spark, {"keyed_msgs": keyed, "control_msgs": ctl})
    got = {r.name: r.ctl_value for r in control.control_stream_enrichment(spark, d).collect()}
    assert got == {"a": 10, "b": 20, "c": None, "d": None}
