"""Stream jobs on small landed files: restarts, dedup, window closing and the session join."""

import os
import tempfile
import threading
import time
from datetime import datetime, timedelta, timezone

from rillet.operators import scan
from rillet.sinks.kv import FileHash
from rillet.sources.tables import SCHEMAS
from rillet.streaming import eventtime, feeds, sessions, wordcount
from rillet.streaming.runs import INTERVAL_KEY

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)


def _land(spark, folder, name, rows, index):
    """Write ``rows`` as one Parquet file, the ``index``-th arrival in ``folder``."""
    scratch = tempfile.mkdtemp(prefix="run-land-")
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(scratch)
    part = [f for f in os.listdir(scratch) if f.startswith("part-") and f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    dst = os.path.join(folder, f"part-{index:05d}.parquet")
    os.replace(os.path.join(scratch, part), dst)
    os.utime(dst, (1_000_000 + index, 1_000_000 + index))


def _words(rows):
    return [(0, i, T0 + timedelta(seconds=s), None, line) for i, s, line in rows]


def test_running_counts_resume_without_recounting(spark):
    base = tempfile.mkdtemp(prefix="run-words-")
    src, cp = os.path.join(base, "in"), os.path.join(base, "cp")
    store = FileHash(os.path.join(base, "store"), "counts")
    _land(spark, src, "word_msgs", _words([(0, 0, "a b"), (1, 1, "a  ")]), 0)
    wordcount.running_counts_to_hash(spark, src, store, cp)
    first = dict(wordcount.read_hash_totals(spark, store).collect())
    assert first == {"a": "2", "b": "1"}
    # the replayed copy of record 1 lands again with the next file
    _land(spark, src, "word_msgs", _words([(1, 1, "a  "), (2, 2, " b"), (3, 3, "")]), 1)
    wordcount.running_counts_to_hash(spark, src, store, cp)
    wordcount.running_counts_to_hash(spark, src, store, cp)
    final = dict(wordcount.read_hash_totals(spark, store).collect())
    assert final == {"a": "2", "b": "2", "": "2"}


def test_windows_count_every_token_however_late(spark):
    """One partition lags three hours and lands after a restart; windows of both kinds still hold all tokens."""
    base = tempfile.mkdtemp(prefix="run-windows-")
    for slide, share in ((None, 1), ("1 second", 5)):
        src, out, cp = (os.path.join(base, str(share), name) for name in ("in", "out", "cp"))
        _land(spark, src, "word_msgs", [(0, i, T0 + timedelta(hours=3, seconds=i), None, "a b") for i in range(8)], 0)
        wordcount.windowed_counts_stream(spark, src, out, cp, "5 seconds", slide)
        behind = [(1, i, T0 + timedelta(seconds=i), None, "a") for i in range(8)]
        _land(spark, src, "word_msgs", [*behind, (0, 0, T0 + timedelta(hours=3), None, "a b")], 1)
        wordcount.windowed_counts_stream(spark, src, out, cp, "5 seconds", slide)
        rows = wordcount.read_windowed_counts(spark, out).collect()
        assert sum(r["count"] for r in rows) == 24 * share
        assert {(r.window_end - r.window_start).total_seconds() for r in rows} == {5}


def test_stream_event_time_summary_counts_by_micro_batch(spark):
    base = tempfile.mkdtemp(prefix="run-summary-")
    src, out = os.path.join(base, "in"), os.path.join(base, "out")
    times = [60000, 61000, 73000, 60500, 60600, 90000]
    for i, ms in enumerate(times):
        _land(spark, src, "timed_msgs", [(0, i, T0 + timedelta(seconds=i), f"k,{ms}")], i)
    eventtime.summary_stream(spark, src, out, os.path.join(base, "cp"), max_files_per_trigger=1)
    got = {r.window_start: r.cnt for r in eventtime.read_summary(spark, out).collect()}
    assert got["1970-01-01 00:01:00.000"] == 3
    assert got["1970-01-01 00:01:12.000"] == 1
    assert "1970-01-01 00:01:30.000" not in got


def test_stream_session_join_fixture(spark):
    base = tempfile.mkdtemp(prefix="run-sessions-")
    left_src, right_src = os.path.join(base, "left"), os.path.join(base, "right")

    def at(ms):
        return T0 + timedelta(milliseconds=ms)

    _land(spark, left_src, "left_msgs", [(0, 0, at(1000), "a l1"), (0, 1, at(21000), "a l2")], 0)
    _land(spark, right_src, "right_lines",
          [("f", 1, at(45000), "a r1"), ("f", 2, at(75000), "a r2"), ("f", 3, at(105001), "a r3")], 0)
    far = T0 + timedelta(days=2)
    _land(spark, left_src, "left_msgs", [(-1, 0, far, "~end ~end")], 1)
    _land(spark, right_src, "right_lines", [("~end", 0, far, "~end ~end")], 1)
    out = os.path.join(base, "out")
    sessions.session_join_stream(spark, left_src, right_src, out, os.path.join(base, "cp"), max_files_per_trigger=1)
    pairs = sorted(r.pair for r in sessions.read_pairs(spark, out).collect())
    assert pairs == ["l1 <=> r1", "l1 <=> r2", "l2 <=> r1", "l2 <=> r2"]


def test_late_rows_extend_and_join_sessions(spark):
    """Rows three hours behind land after a restart: one makes a pair, one joins two sessions that had been apart."""
    base = tempfile.mkdtemp(prefix="run-late-sessions-")
    left, right, out, cp = (os.path.join(base, name) for name in ("left", "right", "out", "cp"))

    def run():
        sessions.session_rows_stream(spark, left, right, out, cp, max_files_per_trigger=1)
        return sorted((r.pair, (r.session_start - T0.replace(tzinfo=None)).total_seconds()) for r in sessions.read_session_pairs(spark, out).collect())

    def at(seconds):
        return T0 + timedelta(seconds=seconds)

    _land(spark, left, "left_msgs", [(0, 0, at(0), "a l1"), (0, 1, at(50), "a l2"), (0, 2, at(50), "b l3"), (0, 3, at(10_800), "a l4")], 0)
    _land(spark, right, "right_lines", [("f", 1, at(5), "a r1"), ("f", 2, at(10_830), "a r2")], 0)
    assert run() == [("l1 <=> r1", 0), ("l4 <=> r2", 10_800)]
    _land(spark, left, "left_msgs", [(1, 0, at(35), "a l5"), (0, 0, at(0), "a l1")], 1)
    _land(spark, right, "right_lines", [("f", 1, at(5), "a r1"), ("g", 1, at(80), "b r3")], 1)
    assert run() == [("l1 <=> r1", 0), ("l2 <=> r1", 0), ("l3 <=> r3", 50), ("l4 <=> r2", 10_800), ("l5 <=> r1", 0)]


def test_stream_as_table_emits_each_record_once(spark):
    base = tempfile.mkdtemp(prefix="run-table-")
    src, out = os.path.join(base, "in"), os.path.join(base, "out")
    rows = [(0, 0, T0, "acct-1 5"), (0, 1, T0, "acct-2 7"), (0, 0, T0, "acct-1 5")]
    _land(spark, src, "keyed_msgs", rows, 0)
    feeds.stream_as_table(spark, src, "keyed_msgs", "rillet_keyed_test", out, os.path.join(base, "cp"))
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == [(0, 0, "acct-1 5"), (0, 1, "acct-2 7")]


def test_event_windows_are_published_and_restated(spark):
    base = tempfile.mkdtemp(prefix="run-lenient-")
    src, out = os.path.join(base, "in"), os.path.join(base, "out")
    times = [60000, 61000, 73000, 60500, 60600, 90000]  # the fourth and fifth meet a watermark of 63000
    for i, ms in enumerate(times):
        _land(spark, src, "timed_msgs", [(0, i, T0 + timedelta(seconds=i), f"k,{ms}")], i)
        if i % 2:
            eventtime.event_windows_stream(spark, src, out, os.path.join(base, "cp"), max_files_per_trigger=1)
    published = {r.window_start[14:19]: (r.cnt, r.latest[17:]) for r in eventtime.read_published(spark, out).collect()}
    assert published == {"01:00": (2, "01.000"), "01:12": (1, "13.000"), "01:30": (1, "30.000")}
    restated = {r.window_start[14:19]: (r.cnt, r.late_rows) for r in eventtime.read_restated(spark, out).collect()}
    assert restated == {"01:00": (4, 2), "01:12": (1, 0), "01:30": (1, 0)}


def test_per_arrival_stream_fixture_across_batches(spark):
    from rillet.streaming import stateful

    base = tempfile.mkdtemp(prefix="run-arrival-")
    left_src, right_src = os.path.join(base, "left"), os.path.join(base, "right")

    def at(ms):
        return T0 + timedelta(milliseconds=ms)

    _land(spark, left_src, "left_msgs", [(0, 0, at(1000), "a l1"), (0, 1, at(21000), "a l2")], 0)
    _land(spark, right_src, "right_lines", [("f", 1, at(45000), "a r1")], 0)
    _land(spark, left_src, "left_msgs", [(0, 2, at(200000), "b l9")], 1)
    _land(spark, right_src, "right_lines", [("f", 2, at(75000), "a r2"), ("f", 3, at(105001), "a r3")], 1)
    out = os.path.join(base, "out")
    stateful.per_arrival_stream(spark, left_src, right_src, out, os.path.join(base, "cp"), max_files_per_trigger=1)
    rows = stateful.read_output(spark, out, stateful.PER_ARRIVAL_SCHEMA).where("key = 'a'").orderBy("arrival_ts").collect()
    assert [(r.left_values, r.right_values) for r in rows] == [
        (["l1"], []), (["l1", "l2"], []), (["l1", "l2"], ["r1"]), (["l1", "l2"], ["r1", "r2"]), ([], ["r3"])]


def test_changelog_stream_across_restart(spark):
    from rillet.streaming import stateful

    base = tempfile.mkdtemp(prefix="run-changelog-")
    src, out, cp = os.path.join(base, "in"), os.path.join(base, "out"), os.path.join(base, "cp")
    _land(spark, src, "word_msgs", _words([(0, 0, "a a"), (1, 1, "a")]), 0)
    stateful.changelog_stream(spark, src, out, cp)
    _land(spark, src, "word_msgs", _words([(2, 2, "b a")]), 1)
    stateful.changelog_stream(spark, src, out, cp)
    log = sorted(tuple(r) for r in stateful.read_output(spark, out, stateful.CHANGELOG_SCHEMA).collect())
    assert log == [(0, 0, "a", True, 2), (0, 1, "a", False, 2), (0, 1, "a", True, 3), (0, 2, "a", False, 3),
                   (0, 2, "a", True, 4), (0, 2, "b", True, 1)]


def test_merged_keys_stream_emits_left_keys_only(spark):
    base = tempfile.mkdtemp(prefix="run-merged-")
    left_src, right_src, out = os.path.join(base, "left"), os.path.join(base, "right"), os.path.join(base, "out")
    _land(spark, left_src, "left_msgs", [(0, 0, T0, "a l1"), (0, 1, T0, "B l2 x")], 0)
    _land(spark, right_src, "right_lines", [("f", 1, T0, "c r1")], 0)
    sessions.merged_keys_stream(spark, left_src, right_src, out, os.path.join(base, "cp"))
    assert sorted(tuple(r) for r in spark.read.parquet(out).collect()) == [(0, 0, "a"), (0, 1, "B")]


def test_control_history_keeps_late_versions(spark):
    from rillet.streaming import control

    base = tempfile.mkdtemp(prefix="run-control-")
    src, history, events, out = (os.path.join(base, name) for name in ("in", "history", "events", "out"))
    for index, rows in enumerate(([(1, T0, "1 10"), (10, T0 + timedelta(seconds=60), "1 100")], [(1, T0, "1 10"), (5, T0 + timedelta(seconds=30), "1 50")])):
        _land(spark, src, "control_msgs", rows, index)
        control.control_history_stream(spark, src, history, os.path.join(base, "cp"))
    assert sorted((r.ctl_value, r.version) for r in control.control_history(spark, history).read().collect()) == [(10, 1), (50, 5), (100, 10)]
    _land(spark, events, "keyed_msgs", [(0, i, T0 + timedelta(seconds=s), "a 1") for i, s in enumerate((5, 40, 70))], 0)
    control.enrichment_stream(spark, events, history, out, os.path.join(base, "cp-events"))
    assert sorted((r.koffset, r.ctl_value) for r in spark.read.parquet(out).collect()) == [(0, 10), (1, 50), (2, 100)]


def test_account_totals_are_corrected_by_late_control_versions(spark):
    from rillet.streaming import control

    base = tempfile.mkdtemp(prefix="run-accounts-")
    events, updates, out, cp = (os.path.join(base, name) for name in ("events", "control", "out", "cp"))

    def run():
        control.account_totals_stream(spark, events, updates, out, cp, max_files_per_trigger=1)
        return sorted(tuple(r)[:1] + tuple(r)[2:] for r in control.read_account_totals(spark, out).collect())

    _land(spark, events, "keyed_msgs", [(0, i, T0 + timedelta(seconds=s), line) for i, (s, line) in enumerate([(5, "a 1"), (40, "a 01"), (40, "b 2"), (50, "bad"), (51, None)])], 0)
    _land(spark, updates, "control_msgs", [(1, T0, "1 10"), (9, T0, "1  3")], 0)
    assert run() == [("a", 2, 0, 20), ("b", 1, 1, None)]
    # version 2 should have been there for the second event, and number 2 had a value all along; event 0 comes again
    _land(spark, updates, "control_msgs", [(2, T0 + timedelta(seconds=30), "1 50"), (3, T0, "2 -7"), (1, T0, "1 10")], 1)
    _land(spark, events, "keyed_msgs", [(0, 0, T0 + timedelta(seconds=5), "a 1"), (1, 0, T0 + timedelta(seconds=31), "a 1")], 1)
    assert run() == [("a", 3, 0, 110), ("b", 1, 0, -7)]
    assert spark.read.parquet(f"{out}/unreadable").count() == 3


def test_archive_keeps_each_record_once_and_unchanged(spark):
    from rillet.streaming import archive

    base = tempfile.mkdtemp(prefix="run-archive-")
    out, cp = os.path.join(base, "out"), os.path.join(base, "cp")
    sources = {name: os.path.join(base, name) for name in ("word_msgs", "keyed_msgs")}
    lines = [None, "", "  ", "a\tb\r\n", "é"]
    words = [(0, i, T0 + timedelta(days=i), "web", line) for i, line in enumerate(lines)]
    _land(spark, sources["keyed_msgs"], "keyed_msgs", [(0, 0, T0, "x 1")], 0)
    for index, rows in enumerate((words[2:], words[:3])):
        _land(spark, sources["word_msgs"], "word_msgs", rows, index)
        archive.archive_topics(spark, sources, out, cp)
    rows = archive.read_archive(spark, out).collect()
    assert sorted((r.topic, r.koffset, r.msg_key, r.line) for r in rows if r.topic == "word_msgs") == [("word_msgs", i, "web", line) for i, line in enumerate(lines)]
    assert [(r.koffset, r.msg_key, r.line) for r in rows if r.topic == "keyed_msgs"] == [(0, None, "x 1")]
    assert os.path.isdir(os.path.join(out, "topic=word_msgs", "arrival_day=2026-03-04"))


def test_event_time_stream_declares_watermark(spark):
    base = tempfile.mkdtemp(prefix="run-assign-")
    src = os.path.join(base, "in")
    _land(spark, src, "timed_msgs", [(0, 0, T0, "k,60000")], 0)
    stream = eventtime.event_time_stream(spark, src)
    assert stream.isStreaming
    assert "EventTimeWatermark" in stream._jdf.queryExecution().logical().toString()
    assert "10 seconds" in stream._jdf.queryExecution().logical().toString()


def test_running_count_emits_new_total_per_batch(spark):
    base = tempfile.mkdtemp(prefix="run-emits-")
    src, cp = os.path.join(base, "in"), os.path.join(base, "cp")
    store = FileHash(os.path.join(base, "store"), "counts")
    _land(spark, src, "word_msgs", _words([(0, 0, "a a")]), 0)
    wordcount.running_counts_to_hash(spark, src, store, cp)
    _land(spark, src, "word_msgs", _words([(1, 1, "a")]), 1)
    wordcount.running_counts_to_hash(spark, src, store, cp)
    writes = sorted((r.batch_id, r.field, r.value) for r in spark.read.option("recursiveFileLookup", True).parquet(f"{store.path}/rows").collect())
    assert [(f, v) for _, f, v in writes] == [("a", "2"), ("a", "3")]


def test_stream_jobs_take_a_streaming_frame(spark):
    from rillet.streaming.runs import stream_source

    base = tempfile.mkdtemp(prefix="run-frame-")
    src = os.path.join(base, "in")
    _land(spark, src, "word_msgs", _words([(0, 0, "a b a")]), 0)
    frame = stream_source(spark, src, "word_msgs").select("kpart", "koffset", "ingest_ts", "line")
    store = FileHash(os.path.join(base, "store"), "counts")
    wordcount.running_counts_to_hash(spark, frame, store, os.path.join(base, "cp"))
    assert dict(wordcount.read_hash_totals(spark, store).collect()) == {"a": "2", "b": "1"}


def test_stream_start_leaves_session_settings(spark):
    base = tempfile.mkdtemp(prefix="run-settings-")
    src, out = os.path.join(base, "in"), os.path.join(base, "out")
    _land(spark, src, "keyed_msgs", [(0, 0, T0, "acct-1 5")], 0)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    feeds.stream_as_table(spark, src, "keyed_msgs", "rillet_settings_test", out, os.path.join(base, "cp"))
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_state_partitions_follow_the_session_setting(spark):
    from rillet.streaming.runs import STATE_PARTITIONS_KEY, default_state_partitions

    spark.conf.set(STATE_PARTITIONS_KEY, "3")
    try:
        assert default_state_partitions(spark) == 3
    finally:
        spark.conf.unset(STATE_PARTITIONS_KEY)
    assert default_state_partitions(spark) == spark.sparkContext.defaultParallelism


def test_records_far_behind_are_kept_across_a_restart(spark):
    base = tempfile.mkdtemp(prefix="run-behind-")
    src, out, cp = os.path.join(base, "in"), os.path.join(base, "out"), os.path.join(base, "cp")
    ahead = [(0, i, T0 + timedelta(hours=i), "acct-1 5") for i in range(4)]
    behind = [(1, i, T0 + timedelta(minutes=i), "acct-2 5") for i in range(4)]
    for index, rows in enumerate((ahead, behind + ahead[:1])):
        _land(spark, src, "keyed_msgs", rows, index)
        feeds.ingest_records_once(spark, src, "keyed_msgs", out, cp)
    got = sorted((r.kpart, r.koffset) for r in spark.read.parquet(out).collect())
    assert got == [(p, i) for p in (0, 1) for i in range(4)]


def test_old_files_are_read(spark):
    base = tempfile.mkdtemp(prefix="run-old-")
    src, out, cp = os.path.join(base, "in"), os.path.join(base, "out"), os.path.join(base, "cp")
    for index in (10 * 86_400, 0):  # the second file to land is ten days older
        _land(spark, src, "keyed_msgs", [(0, index, T0, "acct-1 5")], index)
        feeds.ingest_records_once(spark, src, "keyed_msgs", out, cp)
    assert sorted(r.koffset for r in spark.read.parquet(out).collect()) == [0, 10 * 86_400]


def test_job_with_an_interval_runs_until_stopped(spark):
    base = tempfile.mkdtemp(prefix="run-on-")
    src, store = os.path.join(base, "in"), FileHash(os.path.join(base, "store"), "counts")

    def totals_become(expected):
        end = time.monotonic() + 60
        while time.monotonic() < end:
            if os.path.isdir(store.path) and dict(wordcount.read_hash_totals(spark, store).collect()) == expected:
                return True
            time.sleep(0.5)
        return False

    _land(spark, src, "word_msgs", _words([(0, 0, "a b")]), 0)
    spark.conf.set(INTERVAL_KEY, "1 second")
    try:
        job = threading.Thread(target=wordcount.running_counts_to_hash, args=(spark, src, store, os.path.join(base, "cp")))
        job.start()
        assert totals_become({"a": "1", "b": "1"})
        _land(spark, src, "word_msgs", _words([(1, 1, "a")]), 1)
        assert totals_become({"a": "2", "b": "1"})
    finally:
        spark.conf.unset(INTERVAL_KEY)
        for query in spark.streams.active:
            query.stop()
    job.join(30)
    assert not job.is_alive()


def test_scan_of_a_stream_of_unknown_size_takes_few_partitions(spark):
    from rillet.operators.scan import scan_partitions

    rows = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 100).load()
    found = []
    query = rows.writeStream.foreachBatch(lambda batch, i: found.append(scan_partitions(batch))).start()
    end = time.monotonic() + 60
    while not found and time.monotonic() < end:
        time.sleep(0.2)
    query.stop()
    assert found and found[0] <= 4


def test_windows_are_read_with_one_shuffle(spark):
    base = tempfile.mkdtemp(prefix="run-read-")
    src, out = os.path.join(base, "in"), os.path.join(base, "out")
    _land(spark, src, "word_msgs", [(0, i, T0 + timedelta(seconds=299 + i), None, "a b") for i in range(3)], 0)
    wordcount.windowed_counts_stream(spark, src, out, os.path.join(base, "cp"), "5 seconds", "1 second")
    rows = wordcount.read_windowed_counts(spark, out)
    assert rows._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    counts = {(r.window_start.timestamp() - T0.timestamp(), r["count"]) for r in rows.collect() if r.word == "a"}
    assert counts == {(295, 1), (296, 2), (297, 3), (298, 3), (299, 3), (300, 2), (301, 1)}


def test_state_partitions_follow_what_has_landed(spark, monkeypatch):
    base = tempfile.mkdtemp(prefix="run-state-")
    src, cp = os.path.join(base, "in"), os.path.join(base, "cp")
    _land(spark, src, "timed_msgs", [(0, 0, T0, "k,60000")], 0)
    size = os.path.getsize(os.path.join(src, "part-00000.parquet"))
    monkeypatch.setattr(scan, "TARGET_PARTITION_BYTES", size // 10)
    eventtime.summary_stream(spark, src, os.path.join(base, "out"), cp)
    assert len([p for p in os.listdir(os.path.join(cp, "state", "0")) if p.isdigit()]) >= 10
