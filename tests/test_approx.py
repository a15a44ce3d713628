"""Approximate jobs against exact answers computed with DuckDB."""

import os

import duckdb
import pytest

from rillet.plans import timed, words

_VALID = """
WITH r AS (SELECT DISTINCT kpart, koffset, ingest_ts, line FROM '{path}' WHERE line IS NOT NULL),
f AS (SELECT *, CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
                     ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM r)
SELECT ingest_ts, f[1] AS key, CAST(f[2] AS BIGINT) AS ms FROM f
WHERE regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
"""


@pytest.fixture(scope="module")
def con():
    c = duckdb.connect()
    c.sql("SET TimeZone = 'UTC'")
    return c


def test_delay_quantiles_within_rank_tolerance(spark, sf_small, con):
    path = os.path.join(sf_small, "timed_msgs.parquet")
    delays = con.sql(f"SELECT date_trunc('hour', ingest_ts) AS h, epoch_ms(ingest_ts) - ms AS d FROM ({_VALID.format(path=path)})").fetchall()
    by_hour = {}
    for h, d in delays:
        by_hour.setdefault(h.timestamp(), []).append(d)
    got = timed.event_delay_quantiles(spark, sf_small).collect()
    assert len(got) == len(by_hour)
    for r in got:
        vals = sorted(by_hour[r.window_start.timestamp() if r.window_start.tzinfo else
                             r.window_start.replace(tzinfo=__import__("datetime").timezone.utc).timestamp()])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            assert v in vals
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_distinct_keys_per_minute_within_five_percent(spark, sf_small, con):
    path = os.path.join(sf_small, "timed_msgs.parquet")
    exact = dict(con.sql(f"SELECT ms - (ms % 60000 + 60000) % 60000 AS m, COUNT(DISTINCT key) FROM ({_VALID.format(path=path)}) GROUP BY 1").fetchall())
    got = {int(r.window_start.timestamp() * 1000) if r.window_start.tzinfo else
           int(r.window_start.replace(tzinfo=__import__("datetime").timezone.utc).timestamp() * 1000): r.est_keys
           for r in timed.approx_distinct_keys_per_minute(spark, sf_small).collect()}
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.05 * n


def test_distinct_words_per_hour_within_five_percent(spark, sf_small, con):
    exact = {}
    for r in words.word_tokens(spark, sf_small, drop_empty=True).selectExpr("date_trunc('hour', ingest_ts) h", "word").distinct().groupBy("h").count().collect():
        exact[r.h] = r["count"]
    got = {r.window_start: r.est_distinct for r in words.approx_distinct_words_per_hour(spark, sf_small).collect()}
    assert set(got) == set(exact)
    for h, n in exact.items():
        assert abs(got[h] - n) <= 0.05 * n
