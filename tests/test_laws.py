"""Laws that tie jobs to each other on the sf0.01 tables."""

from pyspark.sql import functions as F

from rillet.plans import sessions, staff, timed, words


def test_changelog_applies_to_final_totals(spark, sf_small):
    log = words.running_count_changelog(spark, sf_small)
    final = log.where("is_add").groupBy("word").agg(F.max("total").alias("total"))
    assert sorted(map(tuple, final.collect())) == sorted(map(tuple, words.word_totals(spark, sf_small).collect()))
    retracts = log.where(~F.col("is_add")).count()
    adds = log.where("is_add").count()
    distinct_words = words.word_totals(spark, sf_small).count()
    assert adds - retracts == distinct_words


def test_sliding_counts_five_times_tokens(spark, sf_small):
    total = words.sliding_word_count(spark, sf_small).agg(F.sum("count")).first()[0]
    assert total == 5 * words.tokenize_lines(spark, sf_small).count()


def test_tumbling_counts_sum_to_tokens(spark, sf_small):
    total = words.tumbling_word_count(spark, sf_small).agg(F.sum("count")).first()[0]
    assert total == words.tokenize_lines(spark, sf_small).count()


def test_running_total_max_is_word_total(spark, sf_small):
    runs = words.running_word_count(spark, sf_small).groupBy("word").agg(F.max("running_total").alias("total"))
    assert sorted(map(tuple, runs.collect())) == sorted(map(tuple, words.word_totals(spark, sf_small).collect()))


def test_lookups_keep_row_count(spark, sf_small):
    n = spark.read.parquet(f"{sf_small}/staff.parquet").count()
    assert staff.salary_by_lookup_months(spark, sf_small).count() == n
    assert staff.salary_by_side_file_months(spark, sf_small).count() == n


def test_session_pairs_sum_to_join_rows(spark, sf_small):
    pairs = sessions.session_summary(spark, sf_small).agg(F.sum("pairs")).first()[0]
    assert pairs == sessions.session_join_pairs(spark, sf_small).count()


def test_records_once_count_is_distinct_names(spark, sf_small):
    raw = spark.read.parquet(f"{sf_small}/timed_msgs.parquet")
    assert timed.queue_records_once(spark, sf_small).count() == raw.select("kpart", "koffset").distinct().count()


def test_key_routed_folders_hold_only_their_values(spark, sf_small):
    back = staff.key_routed_value_files(spark, sf_small)
    src = spark.read.parquet(f"{sf_small}/staff.parquet").select("addr", F.col("staff_id").cast("string").alias("value"))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, src.collect()), key=repr)
    assert back.where(F.col("value") == F.col("addr")).count() == 0


def test_stamped_run_uses_one_stamp(spark, sf_small):
    back = staff.stamped_key_routed_files(spark, sf_small, run_ms=1234)
    assert [r.run_ms for r in back.select("run_ms").distinct().collect()] == [1234]


def test_lcs_length_symmetric_on_tables(spark, sf_small):
    from rillet.plans import overlap

    pairs = spark.read.parquet(f"{sf_small}/text_pairs.parquet")
    f = overlap.longest_common_substring
    both = pairs.select(F.length(f(F.col("left_text"), F.col("right_text"))).alias("x"),
                        F.length(f(F.col("right_text"), F.col("left_text"))).alias("y"))
    assert both.where(~F.col("x").eqNullSafe(F.col("y"))).count() == 0


def test_sessions_do_not_depend_on_scan_partitions(spark, sf_small):
    from rillet.operators.scan import sessionize

    rows = sessions.both_sides(spark, sf_small, strict=False)
    seen = []
    for parts in (1, 6):
        out = sessionize(rows, "key", "ingest_ts", 30, ["side", "src"], num_partitions=parts)
        seen.append(sorted(map(tuple, out.select("side", "src", "session_start").collect())))
    assert seen[0] == seen[1]


def test_tokens_rejoin_to_line_without_trailing_spaces(spark, sf_small):
    toks = words.word_tokens(spark, sf_small)
    rejoined = toks.groupBy("kpart", "koffset").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "word"))), lambda s: s["word"]), " ")
        .alias("joined")
    )
    lines = words.word_records(spark, sf_small).select(
        "kpart", "koffset", F.regexp_replace("line", r" +\z", "").alias("line"))
    bad = rejoined.join(lines, ["kpart", "koffset"]).where(F.col("joined") != F.col("line"))
    assert bad.count() == 0
    # records with tokens are exactly those whose line is not null and not all spaces
    with_tokens = rejoined.count()
    expected = words.word_records(spark, sf_small).where(
        F.col("line").isNotNull() & ((F.col("line") == "") | ~F.col("line").rlike(r"^ +\z"))).count()
    assert with_tokens == expected


def test_word_count_totals_sum_to_tokens(spark, sf_small):
    total = words.word_totals(spark, sf_small).agg(F.sum("total")).first()[0]
    assert total == words.tokenize_lines(spark, sf_small).count()
    nonempty = words.word_count_nonempty(spark, sf_small)
    assert nonempty.where(F.col("word") == "").count() == 0
    assert nonempty.agg(F.sum("count")).first()[0] == words.tokenize_lines(spark, sf_small).where("word <> ''").count()
