from datetime import datetime, timedelta, timezone

from rillet.operators import sessions as ops

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)


def _fixture(spark):
    rows = [("L", "a", "l1", 1000), ("L", "a", "l2", 21000), ("R", "a", "r1", 45000), ("R", "a", "r2", 75000),
            ("R", "a", "r3", 105001)]
    left = [(0, i, T0 + timedelta(milliseconds=ms), k, v) for i, (s, k, v, ms) in enumerate(rows) if s == "L"]
    right = [("f", i, T0 + timedelta(milliseconds=ms), k, v) for i, (s, k, v, ms) in enumerate(rows) if s == "R"]
    ldf = spark.createDataFrame(left, "kpart int, koffset long, ingest_ts timestamp, key string, value string")
    rdf = spark.createDataFrame(right, "file_name string, line_no long, ingest_ts timestamp, key string, value string")
    return ops.with_sessions(ops.tagged_union(ldf, rdf, ["kpart", "koffset"], ["file_name", "line_no"]))


def test_session_join_pairs_fixture(spark):
    s = _fixture(spark)
    pairs = sorted(r.pair for r in ops.session_pairs(s, ["kpart", "koffset"], ["file_name", "line_no"]).collect())
    assert pairs == ["l1 <=> r1", "l1 <=> r2", "l2 <=> r1", "l2 <=> r2"]


def test_cogroup_fixture(spark):
    groups = ops.cogroup_report(ops.session_groups(_fixture(spark))).orderBy("session_start").collect()
    assert [(g.left_values, g.right_values) for g in groups] == [(["l1", "l2"], ["r1", "r2"]), ([], ["r3"])]
    assert groups[1].report == "Data in stream1: \nData in stream2: \na<=>r3\n"
    assert groups[0].report.startswith("Data in stream1: \na<=>l1\na<=>l2\nData in stream2: \n")


def test_per_arrival_fixture(spark):
    rows = ops.per_arrival(_fixture(spark)).orderBy("arrival_ts").collect()
    assert [(r.left_values, r.right_values) for r in rows] == [
        (["l1"], []), (["l1", "l2"], []), (["l1", "l2"], ["r1"]), (["l1", "l2"], ["r1", "r2"]), ([], ["r3"])]


def test_session_counts_law(spark):
    s = _fixture(spark)
    counts = ops.session_counts(s).collect()
    assert sum(c.pairs for c in counts) == 4
