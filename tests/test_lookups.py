import pytest
from pyspark.sql import functions as F

from rillet.operators import lookups


def _salary(spark, facts, lookup_rows):
    staff = spark.createDataFrame(facts, "name string, salary double")
    lookup = spark.createDataFrame(lookup_rows, "ord int, name string, months int")
    reduced = lookups.first_match_lookup(lookup, "name", "months", "ord")
    out = lookups.multiply_by_lookup(staff, "name", "salary", reduced, "months", miss_value=F.lit(0.0))
    return {r.name: r.salary for r in out.collect()}


def test_broadcast_lookup(spark):
    out = _salary(spark, [("kiln", 210.5), ("press", 99.25), ("loom", 40.0)], [(1, "press", 3), (2, "kiln", 6)])
    assert out == pytest.approx({"kiln": 1263.0, "press": 297.75, "loom": 0.0})


def test_first_case_insensitive_match_wins_and_keeps_row_count(spark):
    out = _salary(spark, [("a", 10.0)], [(1, "A", 2), (2, "a", 5)])
    assert out == {"a": 20.0}


# Side-file lines, including malformed ones, made up for the test.
@pytest.mark.parametrize(
    "lines, expected",
    [
        (["junk", "a:1:2", "A : 3", "a:9"], 30.0),
        (["a:0", "a:4"], 40.0),
        (["a:-1", "a:-2"], -20.0),
        (["a:5:"], 50.0),
        (["b:7"], 0.0),
        (["a:x", "a:2"], 20.0),
        (["", "# comment", ":4", "a:3.5", "a:99999999999", "a\t:\t6"], 60.0),
    ],
)
def test_side_file_lookup(spark, lines, expected):
    file_rows = spark.createDataFrame([(i + 1, s) for i, s in enumerate(lines)], "line_no long, line string")
    settled = lookups.settle_side_file(lookups.parse_side_file(file_rows))
    staff = spark.createDataFrame([("a", 10.0)], "name string, salary double")
    out = lookups.multiply_by_lookup(staff, "name", "salary", settled, "months").first()
    assert out.salary == expected


def test_lookup_over_the_broadcast_limit_gives_the_same_rows(spark):
    limits = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    for key in limits:
        spark.conf.set(key, "-1")
    try:
        out = _salary(spark, [("a", 10.0), ("b", 1.0), ("c", 2.0)], [(1, "a", 2), (2, "b", 3), (3, "A", 9)])
    finally:
        for key in limits:
            spark.conf.unset(key)
    assert out == {"a": 20.0, "b": 3.0, "c": 0.0}
