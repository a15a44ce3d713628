"""Jobs over the word topic: free-text lines in queue records.

Each record counts once (replayed copies share a record name).  Tokens come
from the shared splitting rule: trailing spaces dropped, then a split at
every single space, so empty tokens appear for leading or doubled spaces and
an empty line; everything else stays inside tokens.  Time is the broker
append time (``ingest_ts``), the arrival time of each record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import words
from rillet.operators.scan import scan_partitions
from rillet.plans import utc_wall_clock
from rillet.sources.queue import RECORD_NAME, text_records_once
from rillet.sources.tables import read_table

ARRIVAL = ["ingest_ts", "kpart", "koffset"]


def word_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record once, dealt out by its name, so counts within a record need no further shuffle."""
    landed = read_table(spark, data_dir, "word_msgs")
    return text_records_once(landed.repartition(scan_partitions(landed), *RECORD_NAME))


def word_tokens(spark: SparkSession, data_dir: str, drop_empty: bool = False) -> DataFrame:
    return words.tokens(word_records(spark, data_dir), drop_empty=drop_empty)


WORD_RECORDS_SQL = "SELECT DISTINCT kpart, koffset, ingest_ts, line FROM word_msgs"
WORD_TOKENS_SQL = f"""
WITH t AS (
  SELECT kpart, koffset, ingest_ts,
         CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS f
  FROM ({WORD_RECORDS_SQL}) WHERE line IS NOT NULL)
SELECT kpart, koffset, ingest_ts, CAST(i AS INTEGER) AS pos, f[i] AS word FROM t, range(1, len(f) + 1) AS g(i)
"""


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token with its record and 1-based position."""
    return word_tokens(spark, data_dir).select("kpart", "koffset", "pos", "word")


TOKENIZE_LINES_SQL = f"SELECT kpart, koffset, pos, word FROM ({WORD_TOKENS_SQL})"


def word_count_nonempty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch word count without empty tokens."""
    return words.word_counts(word_tokens(spark, data_dir, drop_empty=True))


WORD_COUNT_NONEMPTY_SQL = f"SELECT word, COUNT(*) AS count FROM ({WORD_TOKENS_SQL}) WHERE word <> '' GROUP BY word"


def word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total occurrences per token, empty tokens included (the final state of the running count)."""
    return words.word_counts(word_tokens(spark, data_dir), "total")


WORD_TOTALS_SQL = f"SELECT word, COUNT(*) AS total FROM ({WORD_TOKENS_SQL}) GROUP BY word"


def tumbling_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens per 5-second tumbling window of arrival time (batch form)."""
    return words.windowed_counts(word_tokens(spark, data_dir), "ingest_ts", "5 seconds")


_T = "epoch_us(ingest_ts)"
TUMBLING_WORD_COUNT_SQL = utc_wall_clock(
    f"""
SELECT make_timestamptz({_T} - {_T} % 5000000) AS window_start, make_timestamptz({_T} - {_T} % 5000000 + 5000000) AS window_end,
       word, COUNT(*) AS count
FROM ({WORD_TOKENS_SQL}) GROUP BY 1, 2, word
""",
    ['window_start', 'window_end'],
)


def sliding_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens per 5-second window sliding by 1 second over arrival time (batch form)."""
    return words.sliding_counts(word_tokens(spark, data_dir), "ingest_ts", 5, 1)


SLIDING_WORD_COUNT_SQL = utc_wall_clock(
    f"""
SELECT make_timestamptz(s) AS window_start, make_timestamptz(s + 5000000) AS window_end, word, COUNT(*) AS count
FROM (SELECT word, {_T} - {_T} % 1000000 - i * 1000000 AS s FROM ({WORD_TOKENS_SQL}), range(0, 5) AS g(i))
GROUP BY s, word
""",
    ['window_start', 'window_end'],
)


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each token occurrence with the running total of its word in arrival order."""
    toks = word_tokens(spark, data_dir)
    out = words.running_totals(toks, [*ARRIVAL, "pos"])
    return out.select("kpart", "koffset", "pos", "word", "running_total")


RUNNING_WORD_COUNT_SQL = f"""
SELECT kpart, koffset, pos, word,
       COUNT(*) OVER (PARTITION BY word ORDER BY ingest_ts, kpart, koffset, pos ROWS UNBOUNDED PRECEDING) AS running_total
FROM ({WORD_TOKENS_SQL})
"""


def running_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running word-count table's changes as retract and add rows, record by record."""
    toks = word_tokens(spark, data_dir)
    return words.count_changelog(toks, ["kpart", "koffset"], ARRIVAL)


RUNNING_COUNT_CHANGELOG_SQL = f"""
WITH c AS (SELECT kpart, koffset, ingest_ts, word, COUNT(*) AS c FROM ({WORD_TOKENS_SQL}) GROUP BY ALL),
r AS (SELECT *, SUM(c) OVER (PARTITION BY word ORDER BY ingest_ts, kpart, koffset ROWS UNBOUNDED PRECEDING) AS t FROM c)
SELECT kpart, koffset, word, false AS is_add, CAST(t - c AS BIGINT) AS total FROM r WHERE t - c > 0
UNION ALL SELECT kpart, koffset, word, true AS is_add, CAST(t AS BIGINT) AS total FROM r
"""


def top_words_per_hour(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-empty tokens per hour of arrival."""
    toks = word_tokens(spark, data_dir, drop_empty=True)
    counts = toks.groupBy(words.hour_of(F.col("ingest_ts")).alias("window_start"), "word").agg(
        F.count(F.lit(1)).alias("count")
    )
    return words.top_per_window(counts, "window_start", k).select("window_start", "rank", "word", "count")


TOP_WORDS_PER_HOUR_SQL = utc_wall_clock(
    f"""
SELECT window_start, CAST(rank AS INTEGER) AS rank, word, count FROM (
  SELECT window_start, word, count, row_number() OVER (PARTITION BY window_start ORDER BY count DESC, word) AS rank
  FROM (SELECT date_trunc('hour', ingest_ts) AS window_start, word, COUNT(*) AS count
        FROM ({WORD_TOKENS_SQL}) WHERE word <> '' GROUP BY 1, 2))
WHERE rank <= 10
""",
    ['window_start'],
)


def heavy_hitter_words(spark: SparkSession, data_dir: str, share: float = 0.001) -> DataFrame:
    """Tokens making up at least ``share`` of all non-empty tokens, with their counts."""
    return words.heavy_hitters(word_tokens(spark, data_dir, drop_empty=True), share)


HEAVY_HITTER_WORDS_SQL = f"""
WITH c AS (SELECT word, COUNT(*) AS est_count FROM ({WORD_TOKENS_SQL}) WHERE word <> '' GROUP BY word)
SELECT word, est_count FROM c WHERE est_count >= 0.001 * (SELECT SUM(est_count) FROM c)
"""


def approx_distinct_words_per_hour(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-empty tokens per hour of arrival (copies cannot change it)."""
    raw = read_table(spark, data_dir, "word_msgs").select("ingest_ts", "line")
    toks = words.tokens(raw, keep=("ingest_ts",), drop_empty=True)
    return toks.groupBy(words.hour_of(F.col("ingest_ts")).alias("window_start")).agg(
        F.approx_count_distinct("word", rsd).alias("est_distinct")
    )


def word_skew_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of arrival: non-empty tokens, the most frequent one, its count and share of the hour.

    Ties go to the smaller token.  Shows how hot the hottest word gets, which
    the map-side combining of the word counts absorbs.
    """
    toks = word_tokens(spark, data_dir, drop_empty=True).withColumn("window_start", words.hour_of(F.col("ingest_ts")))
    counts = toks.groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("count"))
    hottest = words.top_per_window(counts, "window_start", 1).drop("rank")
    totals = counts.groupBy("window_start").agg(F.sum("count").alias("tokens"))
    return totals.join(hottest, "window_start").select(
        "window_start", "tokens", F.col("word").alias("top_word"), F.col("count").alias("word_count"),
        (F.col("count") / F.col("tokens")).alias("share"),
    )


WORD_SKEW_PER_HOUR_SQL = utc_wall_clock(
    f"""
WITH c AS (SELECT date_trunc('hour', ingest_ts) AS window_start, word, COUNT(*) AS n
           FROM ({WORD_TOKENS_SQL}) WHERE word <> '' GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, word) AS rk FROM c),
t AS (SELECT window_start, SUM(n) AS tokens FROM c GROUP BY window_start)
SELECT t.window_start, CAST(t.tokens AS BIGINT) AS tokens, r.word AS top_word, r.n AS word_count,
       r.n / t.tokens AS share
FROM t JOIN r ON t.window_start = r.window_start AND r.rk = 1
""",
    ['window_start'],
)
