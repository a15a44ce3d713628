import pytest
from pyspark.sql import functions as F

from rillet.functions import LENIENT_DEFAULT_MS, long_or_default, long_or_fail, space_tokens, split_fields, trim_control


@pytest.mark.parametrize(
    "line, expected",
    [
        ("a  b  ", ["a", "", "b"]),
        (" a", ["", "a"]),
        ("", [""]),
        ("  ", []),
        ("a\tb c\r\n", ["a\tb", "c\r\n"]),
        ("a \n", ["a", "\n"]),
        ("Who's there?", ["Who's", "there?"]),
        (None, None),
    ],
)
def test_space_tokens(spark, line, expected):
    row = spark.createDataFrame([(line,)], "line string").select(space_tokens(F.col("line")).alias("t")).first()
    assert row.t == expected


@pytest.mark.parametrize(
    "line, expected",
    [("a,1000", ["a", "1000"]), ("a,", ["a"]), (",5", ["", "5"]), (",,", []), ("k,1,", ["k", "1"]), ("", [""])],
)
def test_split_fields_commas(spark, line, expected):
    row = spark.createDataFrame([(line,)], "line string").select(split_fields("line", ",").alias("f")).first()
    assert row.f == expected


# The malformed numbers below are made up for the test.
@pytest.mark.parametrize(
    "text, lenient",
    [
        ("1000", 1000),
        ("+7", 7),
        ("0042", 42),
        ("-12", -12),
        ("abc", LENIENT_DEFAULT_MS),
        (" 12", LENIENT_DEFAULT_MS),
        ("12 ", LENIENT_DEFAULT_MS),
        ("1.5", LENIENT_DEFAULT_MS),
        ("0x1f", LENIENT_DEFAULT_MS),
        ("-", LENIENT_DEFAULT_MS),
        ("12\r", LENIENT_DEFAULT_MS),
        ("9223372036854775807", 9223372036854775807),
        ("9223372036854775808", LENIENT_DEFAULT_MS),
        (None, LENIENT_DEFAULT_MS),
    ],
)
def test_lenient_long(spark, text, lenient):
    row = spark.createDataFrame([(text,)], "s string").select(long_or_default(F.col("s")).alias("v")).first()
    assert row.v == lenient


def test_strict_long_fails_on_bad_number(spark):
    df = spark.createDataFrame([("12",), ("1.5",)], "s string").select(long_or_fail(F.col("s")).alias("v"))
    with pytest.raises(Exception, match="malformed"):
        df.collect()


def test_strict_long_passes_good_numbers(spark):
    df = spark.createDataFrame([("12",), ("-3",)], "s string").select(long_or_fail(F.col("s")).alias("v"))
    assert sorted(r.v for r in df.collect()) == [-3, 12]


def test_trim_control(spark):
    row = spark.createDataFrame([("\t a b \x01\n",)], "s string").select(trim_control(F.col("s")).alias("v")).first()
    assert row.v == "a b"


def _split_model(s, sep):
    """The splitting rule in plain Python: drop trailing separators, split at each one."""
    if s is None:
        return None
    if s == "":
        return [""]
    stripped = s.rstrip(sep)
    return [] if stripped == "" else stripped.split(sep)


def test_split_fields_matches_model_on_random_text(spark):
    import random

    rnd = random.Random(5)
    alphabet = [" ", " ", ",", ":", "a", "B", "\t", "\n", "\r", "é", "ж", "😀", "0", "-"]
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 12))) for _ in range(3000)]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select("s", split_fields("s", " ").alias("sp"), split_fields("s", ",").alias("co"),
                    split_fields("s", ":").alias("cl")).collect()
    for r in got:
        assert r.sp == _split_model(r.s, " ")
        assert r.co == _split_model(r.s, ",")
        assert r.cl == _split_model(r.s, ":")


def test_number_guard_matches_model_on_random_text(spark):
    import random
    import re

    rnd = random.Random(9)
    alphabet = ["0", "1", "9", "+", "-", " ", ".", "x", "\r"]
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 21))) for _ in range(3000)]
    texts += ["9223372036854775807", "-9223372036854775808", "9223372036854775808", "-9223372036854775809"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    from rillet.functions import long_or_null

    for r in df.select("s", long_or_null(F.col("s")).alias("v")).collect():
        ok = re.fullmatch(r"[+-]?[0-9]+", r.s) is not None and -(2**63) <= int(r.s) < 2**63
        assert r.v == (int(r.s) if ok else None)
