import os
import tempfile

from rillet.sinks import files, kv, topic


def test_topic_messages_round_trip(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="run-topic-"), "t")
    values = ["a,1", "ключ,2", "", "x,-5"]
    topic.write_topic_files(spark.createDataFrame([(v,) for v in values], "value string"), out)
    raw = spark.read.parquet(out)
    assert raw.where("key IS NOT NULL").count() == 0
    assert sorted(r.value for r in topic.read_topic_files(spark, out).collect()) == sorted(values)


def test_file_hash_replay_is_idempotent(spark):
    store = kv.FileHash(tempfile.mkdtemp(prefix="run-hash-"), "h")
    b0 = spark.createDataFrame([("a", 2), ("b", 1)], "word string, total long")
    b1 = spark.createDataFrame([("a", 3)], "word string, total long")
    store.upsert(b0, 0, "word", "total")
    store.upsert(b1, 1, "word", "total")
    store.upsert(b1, 1, "word", "total")
    assert dict(map(tuple, store.read(spark).collect())) == {"a": "3", "b": "1"}


def test_lines_keep_carriage_returns(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="run-lines-"), "l")
    lines = ["a\tb", "c\r", "", " d "]
    files.write_lines(spark.createDataFrame([(v,) for v in lines], "line string"), out)
    assert sorted(r.line for r in files.read_lines(spark, out).collect()) == sorted(lines)


def test_key_routed_keys_stay_text(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="run-routed-"), "k")
    rows = [("007", "1"), ("a/b", "2"), (None, "3"), ("007", "4")]
    files.write_key_routed(spark.createDataFrame(rows, "key string, line string"), out)
    back = sorted((tuple(r) for r in files.read_key_routed(spark, out).select("key", "line").collect()), key=repr)
    assert back == sorted(rows, key=repr)
