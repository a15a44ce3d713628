"""Jobs over worker records (``staff``) and the month lookups.

Reductions, relational table steps, parameterised maps, broadcast lookups
and key-routed file output.  Every job reads whole tables; the lookups are
reduced to one row per name before they are joined.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import lookups, params, reduce, relational, spelling
from rillet.session import work_dir
from rillet.sources.tables import SCHEMAS, read_table
from rillet.sinks.files import read_key_routed, write_key_routed


def _staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staff")


# -- whole-table reductions --------------------------------------------------

def global_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of every worker's age as one 64-bit total."""
    return reduce.global_sum(_staff(spark, data_dir), "age", "total")


GLOBAL_SUM_SQL = "SELECT CAST(SUM(age) AS BIGINT) AS total FROM staff"


def ordered_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The side file's lines concatenated in file order, without separator."""
    return reduce.ordered_concat(read_table(spark, data_dir, "month_file"), "line", "line_no", "text")


ORDERED_CONCAT_SQL = "SELECT COALESCE(string_agg(line, '' ORDER BY line_no), '') AS text FROM month_file"


def column_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sums of two fields picked by name, in one pass."""
    return reduce.column_sums(
        _staff(spark, data_dir), {"age_sum": ("age", "bigint"), "height_sum": ("height", "double")}
    )


COLUMN_SUMS_SQL = "SELECT CAST(SUM(age) AS BIGINT) AS age_sum, SUM(height) AS height_sum FROM staff"


# -- keyed reductions --------------------------------------------------------

def keyed_sum_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay per name exactly as written (case and spaces distinguish names)."""
    return reduce.keyed_sum(_staff(spark, data_dir), "name", "salary", "salary_sum")


KEYED_SUM_BY_NAME_SQL = "SELECT name, SUM(salary) AS salary_sum FROM staff GROUP BY name"


def name_key(col):
    """Worker-name key: surrounding spaces removed, then lower-cased."""
    return F.lower(F.trim(col))


def keyed_sum_by_selector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay per name key computed from the record (trimmed, lower-cased name)."""
    staff = _staff(spark, data_dir)
    return reduce.keyed_sum(staff, name_key(F.col("name")), "salary", "salary_sum", key_name="name_key",
                            count_rows="rows")


KEYED_SUM_BY_SELECTOR_SQL = (
    "SELECT lower(trim(name, ' ')) AS name_key, COUNT(*) AS rows, SUM(salary) AS salary_sum "
    "FROM staff GROUP BY 1"
)


def composite_key_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce by (name, addr), joining each key string once per record with '-'."""
    return reduce.composite_key_reduce(_staff(spark, data_dir), ["name", "addr"], "salary")


COMPOSITE_KEY_REDUCE_SQL = """
SELECT name, addr, COUNT(*) AS rows,
       array_to_string(list_transform(range(COUNT(*)), lambda x: name), '-') AS name_joined,
       array_to_string(list_transform(range(COUNT(*)), lambda x: addr), '-') AS addr_joined,
       SUM(salary) AS salary_sum
FROM staff GROUP BY name, addr
"""


def distinct_rows_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct (age, name) record once."""
    return reduce.distinct_pairs(_staff(spark, data_dir), ["age", "name"])


DISTINCT_ROWS_PER_GROUP_SQL = "SELECT DISTINCT age, name FROM staff"


def sorted_distinct_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct names per age, sorted by code point and numbered from 1."""
    return reduce.sorted_distinct_positions(_staff(spark, data_dir), "age", "name", "pos")


SORTED_DISTINCT_PER_GROUP_SQL = """
SELECT age, name, CAST(row_number() OVER (PARTITION BY age ORDER BY name ASC NULLS FIRST) AS INTEGER) AS pos
FROM (SELECT DISTINCT age, name FROM staff)
"""


# -- relational table steps --------------------------------------------------

STAFF_VIEW = "rillet_staff"


def table_grouped_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the records as a table and total pay per place with SQL."""
    relational.register(_staff(spark, data_dir), STAFF_VIEW)
    return spark.sql(f"SELECT addr, SUM(salary) AS salary_sum FROM {STAFF_VIEW} GROUP BY addr")


TABLE_GROUPED_SUM_SQL = "SELECT addr, SUM(salary) AS salary_sum FROM staff GROUP BY addr"


def table_projection_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three columns, salary renamed to pay."""
    return relational.project_with_alias(_staff(spark, data_dir), ["staff_id", "name", "salary"], {"salary": "pay"})


TABLE_PROJECTION_ALIAS_SQL = "SELECT staff_id, name, salary AS pay FROM staff"


def table_rename_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename all columns by position to a1..a6, then keep a2 and a3."""
    staff = _staff(spark, data_dir)
    names = [f"a{i + 1}" for i in range(len(staff.columns))]
    return relational.rename_by_position(staff, names).select("a2", "a3")


TABLE_RENAME_PROJECT_SQL = "SELECT name AS a2, addr AS a3 FROM staff"


def table_filter_chain(spark: SparkSession, data_dir: str, salary: float = 0.0, min_age: int = 30) -> DataFrame:
    """Rows with salary equal to ``salary`` and age at least ``min_age``."""
    return relational.filter_chain(_staff(spark, data_dir), F.col("salary") == salary, F.col("age") >= min_age)


TABLE_FILTER_CHAIN_SQL = "SELECT * FROM staff WHERE salary = 0.0 AND age >= 30"


def table_scan_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register, scan back by name, and read into the declared record schema."""
    staff = _staff(spark, data_dir)
    named = relational.rename_by_position(staff, SCHEMAS["staff"].fieldNames())
    relational.register(named, STAFF_VIEW)
    return relational.as_schema(relational.scan(spark, STAFF_VIEW), SCHEMAS["staff"])


TABLE_SCAN_ROUNDTRIP_SQL = "SELECT staff_id, name, addr, age, height, salary FROM staff"


# -- parameterised maps ------------------------------------------------------

def salary_plus_bonus(spark: SparkSession, data_dir: str, amount: float = 1000.0) -> DataFrame:
    """Every worker's pay plus ``amount``."""
    return params.add_amount(_staff(spark, data_dir).select("staff_id", "salary"), "salary", amount)


SALARY_PLUS_BONUS_SQL = "SELECT staff_id, salary + 1000.0 AS salary FROM staff"


def salary_times_factor(spark: SparkSession, data_dir: str, factor: float = 4) -> DataFrame:
    """Every worker record with pay multiplied by ``factor``."""
    return params.scale_field(_staff(spark, data_dir), "salary", factor)


SALARY_TIMES_FACTOR_SQL = "SELECT staff_id, name, addr, age, height, salary * 4 AS salary FROM staff"


# -- lookups -----------------------------------------------------------------

def lookup_first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """The months lookup reduced to its first entry per lower-cased name."""
    return lookups.first_match_lookup(read_table(spark, data_dir, "month_lookup"), "name", "months", "ord")


LOOKUP_FIRST_MATCH_SQL = """
SELECT lower(name) AS name_key, arg_min(months, ord) AS months, MIN(ord) AS ord
FROM month_lookup WHERE name IS NOT NULL AND months IS NOT NULL GROUP BY 1
"""


def salary_by_lookup_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay times the months of the first case-insensitive lookup match; no match gives 0.0."""
    staff = _staff(spark, data_dir).select("staff_id", "name", "salary")
    months = lookup_first_match(spark, data_dir)
    return lookups.multiply_by_lookup(staff, "name", "salary", months, "months", miss_value=F.lit(0.0))


SALARY_BY_LOOKUP_MONTHS_SQL = f"""
WITH m AS ({LOOKUP_FIRST_MATCH_SQL})
SELECT s.staff_id, s.name, CASE WHEN m.name_key IS NULL THEN 0.0 ELSE s.salary * m.months END AS salary
FROM staff s LEFT JOIN m ON lower(s.name) = m.name_key
"""


def side_file_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``name:months`` side file settled to one months value per lower-cased name."""
    parsed = lookups.parse_side_file(read_table(spark, data_dir, "month_file"))
    return lookups.settle_side_file(parsed)


SIDE_FILE_MONTHS_SQL = r"""
WITH f AS (
  SELECT line_no, string_split(regexp_replace(line, ':+$', ''), ':') AS parts, line FROM month_file
), p AS (
  SELECT line_no,
         regexp_replace(parts[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name,
         regexp_replace(parts[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS mtext
  FROM f WHERE line <> '' AND regexp_replace(line, ':+$', '') <> '' AND len(parts) = 2
), v AS (
  SELECT line_no, name, TRY_CAST(mtext AS INTEGER) AS months FROM p
  WHERE name <> '' AND regexp_full_match(mtext, '[+-]?[0-9]+')
)
SELECT lower(name) AS name_key,
       COALESCE(arg_min(months, line_no) FILTER (WHERE months > 0), arg_max(months, line_no)) AS months
FROM v WHERE months IS NOT NULL GROUP BY 1
"""


def salary_by_side_file_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay times months from the side file: first positive match, else last match, else 0."""
    staff = _staff(spark, data_dir).select("staff_id", "name", "salary")
    months = side_file_months(spark, data_dir)
    return lookups.multiply_by_lookup(staff, "name", "salary", months, "months")


SALARY_BY_SIDE_FILE_MONTHS_SQL = f"""
WITH m AS ({SIDE_FILE_MONTHS_SQL})
SELECT s.staff_id, s.name, s.salary * COALESCE(m.months, 0) AS salary
FROM staff s LEFT JOIN m ON lower(s.name) = m.name_key
"""


def payroll_reconciliation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Total pay per place by the months of the lookup and by those of the side file, and how many workers they disagree on.

    The differing workers, with both values, go to the side table ``differing``
    under ``out_dir``.  A name that a source lacks has 0 months there.
    """
    staff, out = _staff(spark, data_dir), out_dir or work_dir(spark, "payroll")
    sources = {"lookup_months": lookup_first_match(spark, data_dir), "side_file_months": side_file_months(spark, data_dir)}
    for column, months in sources.items():
        known = months.select(F.col("name_key").alias("_key"), F.col("months").alias(column))
        staff = staff.join(known, lookups.fold_name(F.col("name")) == F.col("_key"), "left").drop("_key").fillna(0, [column])
    differs = F.col("lookup_months") != F.col("side_file_months")
    staff.where(differs).select("staff_id", "name", "addr", *sources).write.parquet(os.path.join(out, "differing"))
    pay = [F.sum(F.coalesce("salary", F.lit(0.0)) * F.col(c)).alias(name) for c, name in zip(sources, ("lookup_pay", "side_file_pay"), strict=True)]
    return staff.groupBy("addr").agg(F.count("*").alias("workers"), *pay, F.count_if(differs).alias("differing"))


PAYROLL_RECONCILIATION_SQL = f"""
WITH a AS ({LOOKUP_FIRST_MATCH_SQL}), b AS ({SIDE_FILE_MONTHS_SQL}),
r AS (SELECT s.addr, COALESCE(s.salary, 0) AS salary, COALESCE(a.months, 0) AS x, COALESCE(b.months, 0) AS y
      FROM staff s LEFT JOIN a ON lower(s.name) = a.name_key LEFT JOIN b ON lower(s.name) = b.name_key)
SELECT addr, COUNT(*) AS workers, SUM(salary * x) AS lookup_pay, SUM(salary * y) AS side_file_pay, COUNT(*) FILTER (WHERE x <> y) AS differing
FROM r GROUP BY addr
"""


def unmatched_worker_names(spark: SparkSession, data_dir: str, max_edits: int = 2) -> DataFrame:
    """Names of workers that get no pay because the months lookup lacks them, with the lookup name spelled most like each.

    Names are compared in lower case, spaces included.  ``suggestion`` and
    ``edits`` are null where no lookup name is within ``max_edits``.
    """
    workers = _staff(spark, data_dir).groupBy(F.lower("name").alias("name")).agg(F.count("*").alias("workers")).where("name is not null")
    lookup = read_table(spark, data_dir, "month_lookup").where("name is not null and months is not null")
    known = lookup.select(F.lower("name").alias("known")).distinct()
    unmatched = workers.join(known, workers["name"] == known["known"], "left_anti")
    return unmatched.join(spelling.nearest_names(unmatched, "name", known, "known", max_edits), "name", "left")


# -- key-routed files --------------------------------------------------------

def key_routed_value_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each worker id into the folder of its place, then read the folders back."""
    out = out_dir or os.path.join(work_dir(spark, "key-routed"), "out")
    staff = _staff(spark, data_dir)
    write_key_routed(staff.select(F.col("addr").alias("key"), F.col("staff_id").cast("string").alias("line")), out)
    return read_key_routed(spark, out).select(F.col("key").alias("addr"), F.col("line").alias("value"))


KEY_ROUTED_VALUE_FILES_SQL = "SELECT addr, CAST(staff_id AS VARCHAR) AS value FROM staff"


DEFAULT_RUN_MS = 1772409600000


def stamped_key_routed_files(spark: SparkSession, data_dir: str, run_ms: int = DEFAULT_RUN_MS,
                             out_dir: str | None = None) -> DataFrame:
    """Write ``addr<TAB>id`` lines into one folder per place and run stamp, then read them back."""
    out = out_dir or os.path.join(work_dir(spark, "stamped-key-routed"), "out")
    staff = _staff(spark, data_dir)
    lines = staff.select(
        F.col("addr").alias("key"),
        F.concat_ws("\t", F.coalesce(F.col("addr"), F.lit("")), F.col("staff_id").cast("string")).alias("line"),
    )
    write_key_routed(lines, out, run_ms=run_ms)
    back = read_key_routed(spark, out, stamped=True)
    return back.select(F.col("key").alias("addr"), "run_ms", "line")


STAMPED_KEY_ROUTED_FILES_SQL = (
    "SELECT addr, CAST(1772409600000 AS BIGINT) AS run_ms, COALESCE(addr, '') || chr(9) || CAST(staff_id AS VARCHAR) "
    "AS line FROM staff"
)
