"""Command-line runner for spark-submit: run one batch job and write its result as Parquet, or run a stream job.

    spark-submit --py-files rillet.zip rillet/run.py timed.lateness_audit /data/feeds /data/out/lateness

The job is ``<module>.<function>`` from ``rillet.plans``; it reads the
landed tables under the data folder.  Job parameters are given as
``--param name=value`` (numbers are read as numbers), for example
``--param amount=250.0`` for ``staff.salary_plus_bonus``.

A stream job is named ``streaming.<module>.<function>``; all it needs are its
parameters.  It stops at the end of the available input, or runs until it is
stopped when ``--every`` gives the time between micro-batches:

    spark-submit --py-files rillet.zip rillet/run.py streaming.wordcount.running_counts_to_hash --every "10 seconds" \\
        --param source=/data/words --param store=/data/counts --param checkpoint=/data/checkpoints/words
"""

from __future__ import annotations

import argparse
import ast
import importlib

from pyspark.sql import SparkSession

from rillet.streaming.runs import INTERVAL_KEY


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rillet.run", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> in rillet.plans, e.g. words.top_words_per_hour, or streaming.<module>.<function>")
    parser.add_argument("data_dir", nargs="?", help="folder holding the landed tables")
    parser.add_argument("out_dir", nargs="?", help="output folder for the result (Parquet)")
    parser.add_argument("--mode", default="errorifexists", help="write mode for the result")
    parser.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    parser.add_argument("--every", help="keep a stream job running, with a micro-batch at this interval")
    args = parser.parse_args(argv)
    module_name, func_name = args.job.rsplit(".", 1)
    streaming = module_name.startswith("streaming.")
    if not streaming and args.out_dir is None:
        parser.error("a batch job needs data_dir and out_dir")
    job = getattr(importlib.import_module(f"rillet.{module_name}" if streaming else f"rillet.plans.{module_name}"), func_name)
    params = dict(_parse_param(p) for p in args.param)
    spark = SparkSession.builder.appName(f"rillet {args.job}").getOrCreate()
    if streaming:
        if args.every:
            spark.conf.set(INTERVAL_KEY, args.every)
        job(spark, **params)
        return
    job(spark, args.data_dir, **params).write.mode(args.mode).parquet(args.out_dir)


def _parse_param(text: str) -> tuple[str, object]:
    name, _, raw = text.partition("=")
    try:
        value = ast.literal_eval(raw)
    except (ValueError, SyntaxError):
        value = raw
    return name.strip(), value


if __name__ == "__main__":
    main()
