"""Text-overlap scoring over text pairs: the longest shared contiguous substring.

The search is one native expression per pair.  It folds over end positions
in the second text; at each one it tests whether the substring one longer
than the best so far, ending there, occurs in the first text.  A shared
substring can grow by at most one character per position, so the fold
finds the longest, and the first end position reaching that length is the
leftmost occurrence in the second text.  Characters are code points,
compared exactly.

To search a whole collection without comparing every pair, each text is looked
up by anchors: of every few consecutive short substrings the one with the
least hash.  Equal passages choose equal anchors, so texts that share a long
enough passage share an anchor, and only those are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.sources.tables import read_table


def longest_common_substring(a: Column, b: Column) -> Column:
    """The longest substring of both ``a`` and ``b``; ties go to the leftmost in ``b``.

    Null if either is null; empty if either is empty or they share no character.
    """
    init = F.struct(F.lit(0).alias("len"), F.lit(0).alias("end"))

    def step(acc: Column, j: Column) -> Column:
        grown = acc["len"] + 1
        candidate = F.substring(b, j - acc["len"], grown)
        return F.when(a.contains(candidate), F.struct(grown.alias("len"), j.alias("end"))).otherwise(acc)

    best = F.aggregate(F.sequence(F.lit(1), F.greatest(F.length(b), F.lit(1))), init, step)
    # Bound as an array's element, the search runs once, however often its result is used.
    found = F.transform(F.array(best), lambda m: F.substring(b, m["end"] - m["len"] + 1, m["len"]))[0]
    return (
        F.when(a.isNull() | b.isNull(), F.lit(None).cast("string"))
        .when((F.length(a) == 0) | (F.length(b) == 0), F.lit(""))
        .otherwise(found)
    )


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_pairs")


def longest_common_substring_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every text pair, the longest contiguous substring both texts share."""
    pairs = _pairs(spark, data_dir)
    return pairs.select("pair_id", longest_common_substring(F.col("left_text"), F.col("right_text")).alias("lcs"))


def common_substring_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text pair scored by the code-point length of its longest shared substring."""
    pairs = _pairs(spark, data_dir)
    lcs = longest_common_substring(F.col("left_text"), F.col("right_text"))
    return pairs.select("pair_id", F.length(lcs).cast("int").alias("len"))


def long_overlap_pairs(spark: SparkSession, data_dir: str, min_len: int = 10) -> DataFrame:
    """Pairs sharing a contiguous run of at least ``min_len`` characters, with that run."""
    pairs = _pairs(spark, data_dir).where(F.col("left_text").isNotNull() & F.col("right_text").isNotNull())
    lcs = longest_common_substring(F.col("left_text"), F.col("right_text"))
    scored = F.transform(F.array(lcs), lambda s: F.struct(s.alias("lcs"), F.length(s).cast("int").alias("len")))
    return pairs.select("pair_id", F.inline(F.filter(scored, lambda s: s["len"] >= min_len)))


def anchors(text: Column, min_len: int) -> Column:
    """Hashes of some substrings of ``text``, one at least from every passage of ``min_len`` characters and the same in equal passages."""
    step = max(1, min_len // 5)  # substrings to choose from
    size = min_len - step + 1
    hashes = F.transform(F.sequence(F.lit(1), F.length(text) - size + 1), lambda at: F.xxhash64(F.substring(text, at, size)))
    chosen = F.transform(F.array(hashes), lambda h: F.transform(F.sequence(F.lit(1), F.size(h) - step + 1), lambda at: F.array_min(F.slice(h, at, step))))
    return F.when(F.length(text) >= min_len, F.array_distinct(chosen[0]))


def shared_passages(spark: SparkSession, data_dir: str, min_len: int = 25) -> DataFrame:
    """Every left text and right text of the collection that share a passage of at least ``min_len`` characters, with the longest one.

    Finds copied passages anywhere, not only within the given pairs.  Equal
    texts are compared once and then listed for each of their rows; null texts match nothing.
    """
    pairs = _pairs(spark, data_dir)
    found, texts = {}, {}
    for side in ("left", "right"):
        rows = pairs.select(F.col("pair_id").alias(f"{side}_id"), f"{side}_text").where(F.length(f"{side}_text") >= min_len)
        texts[side] = rows.groupBy(f"{side}_text").agg(F.min(f"{side}_id").alias(side))
        found[side] = rows.join(texts[side], f"{side}_text").select(side, f"{side}_id")
    listed = [t.select(side, F.explode(anchors(F.col(f"{side}_text"), min_len)).alias("anchor")) for side, t in texts.items()]
    close = listed[0].join(listed[1], "anchor").select("left", "right").distinct()
    passage = longest_common_substring(F.col("left_text"), F.col("right_text"))
    scored = F.transform(F.array(passage), lambda s: F.struct(s.alias("passage"), F.length(s).cast("int").alias("len")))
    compared = close.join(texts["left"], "left").join(texts["right"], "right")
    shared = compared.select("left", "right", F.inline(F.filter(scored, lambda s: s["len"] >= min_len)))
    return shared.join(found["left"], "left").join(found["right"], "right").select("left_id", "right_id", "passage", "len")
