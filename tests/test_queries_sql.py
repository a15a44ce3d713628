"""Each batch job against its DuckDB statement, on the sf0.01 tables and the odd tables."""

import math
import os

import duckdb
import pytest

from rillet.plans import control, preflight, sessions, staff, timed, words

TABLES = ["timed_msgs", "word_msgs", "left_msgs", "right_lines", "keyed_msgs", "control_msgs", "staff",
          "month_lookup", "month_file", "text_pairs"]

CASES = [(m, name) for m in (staff, timed, words, sessions, control, preflight)
         for name in dir(m) if name.endswith("_SQL") and hasattr(m, name[:-4].lower())]


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and hasattr(v, "timestamp"):
        return round(v.timestamp() if v.tzinfo else v.replace(tzinfo=__import__("datetime").timezone.utc).timestamp(), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _bag(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(folder):
    c = duckdb.connect()
    c.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        c.sql(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(folder, t + '.parquet')}'")
    return c


# Jobs that must fail on a malformed line, with the DuckDB count of such lines.
_SHORT = "line IS NULL OR len(string_split(regexp_replace(line, ' +$', ''), ' ')) < 2"
MUST_FAIL_WHEN = {
    "parse_key_value_lines": f"SELECT COUNT(*) FROM left_msgs WHERE {_SHORT}",
    "merged_stream_keys": f"SELECT COUNT(*) FROM left_msgs WHERE {_SHORT}",
    "session_join_pairs": f"SELECT (SELECT COUNT(*) FROM left_msgs WHERE {_SHORT}) + (SELECT COUNT(*) FROM right_lines WHERE {_SHORT})",
    "session_cogroup_report": f"SELECT (SELECT COUNT(*) FROM left_msgs WHERE {_SHORT}) + (SELECT COUNT(*) FROM right_lines WHERE {_SHORT})",
    "session_per_arrival": f"SELECT (SELECT COUNT(*) FROM left_msgs WHERE {_SHORT}) + (SELECT COUNT(*) FROM right_lines WHERE {_SHORT})",
    "control_stream_enrichment": "SELECT COUNT(*) FROM keyed_msgs WHERE line IS NULL OR NOT regexp_full_match("
    "string_split(regexp_replace(line, ' +$', ''), ' ')[2], '[+-]?[0-9]+')",
}


@pytest.mark.parametrize("module, const", CASES, ids=[c for _, c in CASES])
def test_job_matches_sql(spark, folder, con, module, const):
    name = const[:-4].lower()
    job = getattr(module, name)
    if name in MUST_FAIL_WHEN and con.sql(MUST_FAIL_WHEN[name]).fetchall()[0][0] > 0:
        with pytest.raises(Exception):
            job(spark, folder).collect()
        return
    got = job(spark, folder)
    cols = got.columns
    picked = ", ".join(f'"{c}"' for c in cols)
    expected = con.sql(f"SELECT {picked} FROM ({getattr(module, const)})").fetchall()
    assert _bag(got.collect()) == _bag(expected)
