from datetime import datetime, timedelta, timezone

from rillet.operators import scan, words
from rillet.plans.words import running_count_changelog, word_records
from rillet.sources.tables import SCHEMAS

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)


def _records(spark, lines):
    rows = [(0, i, T0 + timedelta(milliseconds=ms), line) for i, (ms, line) in enumerate(lines)]
    return spark.createDataFrame(rows, "kpart int, koffset long, ingest_ts timestamp, line string")


def test_word_count_fixture(spark):
    df = _records(spark, [(0, "Rain, rain on the roof"), (1, "the roof leaks. Rain,")])
    out = {r.word: r["count"] for r in words.word_counts(words.tokens(df, drop_empty=True)).collect()}
    assert out == {"Rain,": 2, "rain": 1, "on": 1, "the": 2, "roof": 2, "leaks.": 1}


def test_tokens_positions_and_empty_tokens(spark):
    df = _records(spark, [(0, " a  b  "), (1, ""), (2, "   "), (3, None)])
    got = sorted((r.koffset, r.pos, r.word) for r in words.tokens(df).collect())
    assert got == [(0, 1, ""), (0, 2, "a"), (0, 3, ""), (0, 4, "b"), (1, 1, "")]


def test_tumbling_boundaries(spark):
    df = _records(spark, [(0, "a"), (4999, "a"), (5000, "a")])
    out = {r.window_start: r["count"] for r in words.windowed_counts(words.tokens(df), "ingest_ts", "5 seconds").collect()}
    assert sorted(out.values()) == [1, 2]


def test_sliding_each_token_in_five_windows(spark):
    df = _records(spark, [(10000, "x")])
    out = words.sliding_counts(words.tokens(df), "ingest_ts", 5, 1).collect()
    starts = sorted(int((r.window_start.replace(tzinfo=timezone.utc) - T0).total_seconds() * 1000) for r in out)
    assert starts == [6000, 7000, 8000, 9000, 10000]


def test_sliding_matches_spark_window(spark):
    lines = [(i * 377, f"w{i % 7} w{i % 3}  w1") for i in range(300)]
    toks = words.tokens(_records(spark, lines))
    a = {(r.window_start, r.word, r["count"]) for r in words.sliding_counts(toks, "ingest_ts", 5, 1).collect()}
    b = {(r.window_start, r.word, r["count"]) for r in words.windowed_counts(toks, "ingest_ts", "5 seconds", "1 second").collect()}
    assert a == b


def test_running_totals_and_changelog(spark):
    df = _records(spark, [(0, "a a"), (1, "a"), (2, "b a")])
    toks = words.tokens(df)
    run = sorted((r.koffset, r.pos, r.running_total) for r in words.running_totals(toks, ["ingest_ts", "kpart", "koffset", "pos"]).collect())
    assert run == [(0, 1, 1), (0, 2, 2), (1, 1, 3), (2, 1, 1), (2, 2, 4)]
    log = sorted((r.koffset, r.word, r.is_add, r.total)
                 for r in words.count_changelog(toks, ["kpart", "koffset"], ["ingest_ts", "kpart", "koffset"]).collect())
    assert log == [(0, "a", True, 2), (1, "a", False, 2), (1, "a", True, 3), (2, "a", False, 3), (2, "a", True, 4),
                   (2, "b", True, 1)]


def test_top_per_window_ties_by_word(spark):
    counts = spark.createDataFrame([("h", "b", 3), ("h", "a", 3), ("h", "c", 1)], "w string, word string, count long")
    out = [(r.rank, r.word) for r in words.top_per_window(counts, "w", 2).orderBy("rank").collect()]
    assert out == [(1, "a"), (2, "b")]


def test_heavy_hitters_exact(spark):
    lines = [(i, "x") for i in range(50)] + [(100 + i, f"u{i}") for i in range(950)]
    out = {r.word: r.est_count for r in words.heavy_hitters(words.tokens(_records(spark, lines)), 0.01).collect()}
    assert out == {"x": 50}


def test_word_changes_need_partitions_by_input_size(spark, tmp_path, monkeypatch):
    lines = [(0, i, T0, None, f"a b{i}") for i in range(300)]
    path = tmp_path / "word_msgs.parquet"
    spark.createDataFrame(lines, SCHEMAS["word_msgs"]).coalesce(1).write.parquet(str(path))
    size = sum(f.stat().st_size for f in path.glob("*.parquet"))
    monkeypatch.setattr(scan, "TARGET_PARTITION_BYTES", size // 20)
    assert word_records(spark, str(tmp_path)).rdd.getNumPartitions() >= 20
    assert running_count_changelog(spark, str(tmp_path)).where("word = 'a' AND is_add").agg({"total": "max"}).first()[0] == 300
