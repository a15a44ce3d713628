import os
import tempfile

from rillet import run


def test_parse_param_reads_numbers_and_text():
    assert run._parse_param("amount=250.0") == ("amount", 250.0)
    assert run._parse_param("min_len=12") == ("min_len", 12)
    assert run._parse_param("name=abc") == ("name", "abc")


def test_runner_writes_a_job_result(spark, sf_small):
    out = os.path.join(tempfile.mkdtemp(prefix="run-cli-"), "out")
    run.main(["staff.salary_times_factor", sf_small, out, "--param", "factor=2"])
    back = spark.read.parquet(out)
    src = spark.read.parquet(os.path.join(sf_small, "staff.parquet"))
    assert back.count() == src.count()
    joined = back.alias("b").join(src.alias("s"), "staff_id")
    assert joined.where("NOT (b.salary <=> s.salary * 2)").count() == 0
