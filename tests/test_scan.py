import random
from datetime import datetime, timedelta, timezone

from rillet.operators.scan import running_max_before, running_sum_by, scan_partitions, sessionize

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)


def _skewed(n=3000, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 30)}"
        rows.append((i, key, rnd.randint(0, 200) * 1_000_000 + rnd.randint(0, 3) * 10, rnd.randint(-50, 50)))
    return rows


def test_running_max_before_matches_brute_force(spark):
    rows = _skewed()
    df = spark.createDataFrame(rows, "id long, k string, t long, v long")
    got = {r.id: r.max_before for r in running_max_before(df, ["t", "id"], "v", num_partitions=5).collect()}
    best = None
    for r in sorted(rows, key=lambda r: (r[2], r[0])):
        assert got[r[0]] == best
        best = r[3] if best is None else max(best, r[3])


def test_running_sum_by_matches_brute_force(spark):
    rows = _skewed()
    df = spark.createDataFrame(rows, "id long, k string, t long, v long")
    got = {r.id: r.rs for r in running_sum_by(df, "k", ["t", "id"], "v", "rs", num_partitions=6).collect()}
    acc = {}
    for r in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        acc[r[1]] = acc.get(r[1], 0) + r[3]
        assert got[r[0]] == acc[r[1]]


def test_sessionize_matches_brute_force_and_partitioning(spark):
    rows = _skewed()
    df = spark.createDataFrame(rows, "id long, k string, t long, v long")
    from pyspark.sql import functions as F

    df = df.withColumn("ts", F.timestamp_micros("t"))
    expected = {}
    prev = None
    for r in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        if prev is None or prev[1] != r[1] or r[2] - prev[2] > 2_000_000:
            start = r[2]
        expected[r[0]] = start
        prev = r
    for parts in (1, 4, 9):
        got = sessionize(df, "k", "ts", 2.0, ["id"], num_partitions=parts).collect()
        epoch = datetime(1970, 1, 1)
        assert {r.id: (r.session_start - epoch) // timedelta(microseconds=1) for r in got} == expected


def test_session_gap_boundary(spark):
    rows = [(0, "a", T0), (1, "a", T0 + timedelta(seconds=30)), (2, "a", T0 + timedelta(seconds=60, microseconds=1))]
    df = spark.createDataFrame(rows, "id long, k string, ts timestamp")
    got = {r.id: r.session_start for r in sessionize(df, "k", "ts", 30, ["id"]).collect()}
    assert got[0] == got[1]
    assert got[2] != got[1]


def test_scans_across_small_arrow_batches(spark):
    rows = _skewed(2500, seed=11)
    df = spark.createDataFrame(rows, "id long, k string, t long, v long")
    from pyspark.sql import functions as F

    df = df.withColumn("ts", F.timestamp_micros("t"))
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    try:
        sess = {r.id: r.session_start for r in sessionize(df, "k", "ts", 2.0, ["id"], num_partitions=3).collect()}
        sums = {r.id: r.rs for r in running_sum_by(df, "k", ["t", "id"], "v", "rs", num_partitions=3).collect()}
        maxes = {r.id: r.max_before for r in running_max_before(df, ["t", "id"], "v", num_partitions=3).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    epoch = datetime(1970, 1, 1)
    prev, acc, best = None, {}, None
    for r in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        if prev is None or prev[1] != r[1] or r[2] - prev[2] > 2_000_000:
            start = r[2]
        assert (sess[r[0]] - epoch) // timedelta(microseconds=1) == start
        acc[r[1]] = acc.get(r[1], 0) + r[3]
        assert sums[r[0]] == acc[r[1]]
        prev = r
    for r in sorted(rows, key=lambda r: (r[2], r[0])):
        assert maxes[r[0]] == best
        best = r[3] if best is None else max(best, r[3])


def test_running_sum_null_segment_spans_partitions(spark):
    rows = [(i, None if i % 2 else "a", i, 1) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, k string, t long, v long")
    got = {r.id: r.rs for r in running_sum_by(df, "k", ["t", "id"], "v", "rs", num_partitions=6).collect()}
    assert got[399] == 200 and got[398] == 200
    assert sorted(got[i] for i in range(1, 400, 2)) == list(range(1, 201))


def test_partition_count_of_a_second_scan_follows_the_tables_read(spark, tmp_path):
    spark.range(20_000).selectExpr("id % 7 AS k", "timestamp_seconds(id) AS ts", "id").write.parquet(str(tmp_path / "rows"))
    found = sessionize(spark.read.parquet(str(tmp_path / "rows")), "k", "ts", 30, ["id"])
    assert scan_partitions(found) == scan_partitions(spark.range(1))
