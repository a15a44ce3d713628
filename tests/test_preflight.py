import os

from rillet.plans import preflight


def test_unreadable_records_are_set_aside_once(spark, odd_dir, tmp_path):
    counts = preflight.feed_preflight(spark, odd_dir, str(tmp_path)).collect()
    bad = spark.read.parquet(os.path.join(tmp_path, "bad_records"))
    assert bad.columns == ["feed", "position", "ingest_ts", "line"]
    assert bad.count() == bad.select("feed", "position").distinct().count() == sum(r.bad_records for r in counts) > 0
