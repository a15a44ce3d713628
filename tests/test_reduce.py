from pyspark.sql import functions as F

from rillet.operators import params, reduce, relational


def test_global_sum(spark):
    df = spark.createDataFrame([(n,) for n in [14, -3, 40, 0, 6]], "n int")
    assert reduce.global_sum(df, "n").first().total == 57


def test_global_sum_of_nulls_is_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "n int")
    assert reduce.global_sum(df, "n").first().total is None


def test_ordered_concat_follows_order_column(spark):
    df = spark.createDataFrame([(7, "-fern"), (3, "moss"), (9, "")], "ord int, s string").repartition(3)
    assert reduce.ordered_concat(df, "s", "ord").first().text == "moss-fern"


def test_column_sums(spark):
    rows = [("north", 4, 1.25), ("south", 11, 0.5), ("east", 7, 2.75)]
    df = spark.createDataFrame(rows, "quay string, crates int, depth double")
    out = reduce.column_sums(df, {"crates_sum": ("crates", "bigint"), "depth_sum": ("depth", "double")}).first()
    assert (out.crates_sum, out.depth_sum) == (22, 4.5)


def test_keyed_sum(spark):
    df = spark.createDataFrame([("oak", 3), ("elm", -8), ("oak", 12), ("oak", 0)], "word string, count long")
    out = {r.word: r.total for r in reduce.keyed_sum(df, "word", "count", "total").collect()}
    assert out == {"oak": 15, "elm": -8}


def test_composite_key_reduce(spark):
    rows = [("kiln", "day", 12.5), ("press", "night", 9.0), ("kiln", "day", 7.5), ("press", "day", 4.0),
            ("kiln", "day", 1.0), (None, "day", 1.0), (None, "day", 2.0)]
    df = spark.createDataFrame(rows, "name string, addr string, salary double")
    out = {(r.name, r.addr): (r.name_joined, r.addr_joined, r.salary_sum, r.rows)
           for r in reduce.composite_key_reduce(df, ["name", "addr"], "salary").collect()}
    assert out[("kiln", "day")] == ("kiln-kiln-kiln", "day-day-day", 21.0, 3)
    assert out[("press", "night")] == ("press", "night", 9.0, 1)
    assert out[("press", "day")] == ("press", "day", 4.0, 1)
    assert out[(None, "day")] == (None, "day-day", 3.0, 2)


def test_distinct_pairs(spark):
    df = spark.createDataFrame([(1, "pear"), (1, "pear"), (1, "fig"), (5, "fig"), (None, None), (None, None)],
                               "n int, name string")
    assert sorted(reduce.distinct_pairs(df, ["n", "name"]).collect(), key=str) == sorted(
        [(1, "pear"), (1, "fig"), (5, "fig"), (None, None)], key=str)


def test_sorted_distinct_positions(spark):
    rows = [(7, "plum"), (7, "Plum"), (7, None), (7, "plum"), (7, "fig"), (3, "fig"), (3, "fig"), (4, "date")]
    df = spark.createDataFrame(rows, "n int, name string").repartition(3)
    out = {(r.n, r.name): r.pos for r in reduce.sorted_distinct_positions(df, "n", "name").collect()}
    assert out == {(3, "fig"): 1, (4, "date"): 1, (7, None): 1, (7, "Plum"): 2, (7, "fig"): 3, (7, "plum"): 4}


def test_table_steps(spark):
    df = spark.createDataFrame([("rye", 6, 31), ("oat", 2, 17), ("rye", 1, 8)], "a string, b int, c int")
    alias = relational.project_with_alias(df, ["a", "b"], {"b": "dd"})
    assert alias.columns == ["a", "dd"]
    renamed = relational.rename_by_position(df, ["a1", "a2", "a3"]).select("a2", "a3")
    assert sorted(tuple(r) for r in renamed.collect()) == [(1, 8), (2, 17), (6, 31)]
    kept = relational.filter_chain(df, F.col("a") == "rye", F.col("b") >= 3).collect()
    assert [tuple(r) for r in kept] == [("rye", 6, 31)]


def test_register_scan_roundtrip(spark):
    df = spark.createDataFrame([(i * i,) for i in range(40)], "num int")
    relational.register(df, "rillet_numbers")
    back = relational.scan(spark, "rillet_numbers")
    assert sorted(r.num for r in back.collect()) == [i * i for i in range(40)]


def test_params(spark):
    df = spark.createDataFrame([(812.5,), (90.25,), (None,)], "salary double")
    out = sorted((r.salary for r in params.add_amount(df, "salary", 250).collect()), key=lambda v: (v is None, v))
    assert out[:2] == [340.25, 1062.5] and out[2] is None
    df2 = spark.createDataFrame([("p", 11.5), ("q", 20.25)], "name string, salary double")
    scaled = {r.name: round(r.salary, 2) for r in params.scale_field(df2, "salary", 3).collect()}
    assert scaled == {"p": 34.5, "q": 60.75}


def test_ordered_concat_across_many_ranges(spark):
    rows = [(i, f"<{i}>") for i in range(500)]
    df = spark.createDataFrame(rows, "ord int, s string").repartition(7)
    out = reduce.ordered_concat(df, "s", "ord", num_ranges=9).first().text
    assert out == "".join(f"<{i}>" for i in range(500))


def test_reductions_do_not_depend_on_partitioning(spark):
    import random

    rnd = random.Random(4)
    rows = [(rnd.choice(["a", "b", None, "hot", "hot", "hot"]), rnd.choice(["x", "y", None]), float(rnd.randint(-5, 50)))
            for _ in range(2000)]
    base = spark.createDataFrame(rows, "name string, addr string, salary double")
    results = []
    for parts in (1, 5, 13):
        df = base.repartition(parts)
        results.append((
            sorted(map(tuple, reduce.keyed_sum(df, "name", "salary").collect()), key=repr),
            sorted(map(tuple, reduce.composite_key_reduce(df, ["name", "addr"], "salary").collect()), key=repr),
            sorted(map(tuple, reduce.sorted_distinct_positions(df, "addr", "name").collect()), key=repr),
        ))
    assert results[0] == results[1] == results[2]
