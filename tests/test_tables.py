"""Stream-kept tables and offset intervals: merging, replays, restarts and bounded size."""

import random

from pyspark.sql import functions as F

from rillet.sinks.tables import MergedTable
from rillet.sources.seen import SeenOffsets, intervals, joined


def _sums(spark, root, fanout=3):
    return MergedTable(spark, str(root), "word string, n long", ["word"], lambda df: df.groupBy("word").agg(F.sum("n").alias("n")), fanout)


def test_merged_table_stays_small_and_takes_replays(spark, tmp_path):
    table, total = _sums(spark, tmp_path), 0
    for batch in range(11):
        rows = spark.createDataFrame([("a", batch), ("b", 1)], "word string, n long")
        table.add(rows, batch, {"last": batch})
        if batch % 4 == 3:  # the same batch once more, after a restart
            table = _sums(spark, tmp_path)
            table.add(rows, batch, {"last": batch})
        total += batch
        assert len(table.versions.live()) <= 6
    assert dict(table.read().collect()) == {"a": total, "b": 11}
    assert dict(table.read(before=2).collect()) == {"a": 1, "b": 2}
    assert table.versions.facts() == {"last": 10}
    assert _sums(spark, tmp_path / "new").read().collect() == []


def test_intervals_join_across_blocks(spark):
    offsets = [(0, k) for k in range(65_530, 65_545) if k != 65_540] + [(1, 5), (2, 0), (2, 1)]
    rows = spark.createDataFrame(offsets, "kpart int, koffset long")
    assert sorted(map(tuple, joined(intervals(rows, "kpart", "koffset")).collect())) == [
        (0, 65_530, 65_539), (0, 65_541, 65_544), (1, 5, 5), (2, 0, 1)]


def test_seen_offsets_pass_each_record_once(spark, tmp_path):
    rng = random.Random(4)
    names = [(part, offset) for part in range(3) for offset in range(400)]
    rng.shuffle(names)
    passed = []
    for batch in range(6):
        here = names[batch * 200 : batch * 200 + 200] + rng.choices(names[: batch * 200 + 200], k=60)
        rows = spark.createDataFrame([(p, o, f"{p}/{o}") for p, o in here], "kpart int, koffset long, line string")
        for _ in range(1 + batch % 2):  # every second batch runs twice
            seen = SeenOffsets(spark, str(tmp_path))
            fresh = seen.fresh(rows, batch)
            new = [tuple(r) for r in fresh.collect()]
            fresh.unpersist()
        passed += new
    assert sorted(passed) == sorted((p, o, f"{p}/{o}") for p, o in names)
    assert sorted(map(tuple, seen.read().collect())) == [(p, 0, 399) for p in range(3)]
