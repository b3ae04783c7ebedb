"""Split properties and the shape of the physical plans."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import data_dir
from intentional.operators import prepare
from intentional.operators.naive_bayes import fit_naive_bayes
from intentional.plans import corpus_jobs, holdout
from intentional.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_holdout_split_is_stable_and_keeps_copies_together(spark):
    u = spark.read.parquet(f"{data_dir('odd')}/utterances.parquet")
    a = {r[0]: r[1] for r in holdout.split_utterances(u).prepared.select("utterance_id", "is_test").collect()}
    b = {r[0]: r[1] for r in holdout.split_utterances(u.repartition(7).orderBy(F.rand(3))).prepared.select(
        "utterance_id", "is_test").collect()}
    assert a == b
    sides = holdout.split_utterances(u).prepared.groupBy("message").agg(
        F.countDistinct("is_test").alias("k")).where("k > 1").count()
    assert sides == 0
    share = sum(a.values()) / len(a)
    assert 0.17 < share < 0.23


def test_seeded_split_repeatable_under_any_partitioning(spark):
    u = prepare.prepare_corpus(spark.read.parquet(f"{data_dir('sf0.01')}/utterances.parquet"))
    one = {r[0]: r[1] for r in prepare.seeded_random_split(u, 7).select("utterance_id", "is_test").collect()}
    two = {r[0]: r[1] for r in prepare.seeded_random_split(u.repartition(5), 7).select(
        "utterance_id", "is_test").collect()}
    other = {r[0]: r[1] for r in prepare.seeded_random_split(u, 8).select("utterance_id", "is_test").collect()}
    assert one == two and one != other
    n = len(one)
    assert abs(sum(one.values()) / n - 0.2) < 3 * (0.16 / n) ** 0.5


def test_counts_sum_to_bigrams(spark):
    base = data_dir("sf0.001")
    counts = corpus_jobs.hashed_bigram_counts(spark, base).groupBy("utterance_id").agg(F.sum("count").alias("c"))
    bigrams = corpus_jobs.message_bigrams(spark, base).groupBy("utterance_id").agg(F.count(F.lit(1)).alias("c"))
    assert sorted(counts.collect()) == sorted(bigrams.collect())


def test_scoring_plan_is_jvm_side_and_broadcast(spark):
    u = spark.read.parquet(f"{data_dir('sf0.001')}/utterances.parquet")
    split = holdout.split_utterances(u)
    model = fit_naive_bayes(split.train)
    plan = _plan(model.predict(split.test, ["utterance_id"], "message"))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    scan = _plan(split.test.select("utterance_id"))
    assert "PushedFilters: [IsNotNull(message)" in scan


def test_top_k_uses_group_limit(spark):
    plan = _plan(corpus_jobs.top_bigrams_per_intent(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan


def test_spread_only_single_split_tables(spark):
    big = read_table(spark, data_dir("sf0.1"), "utterances")
    small = read_table(spark, data_dir("sf0.01"), "intents")
    assert "RoundRobinPartitioning" in _plan(big)
    assert "Exchange" not in _plan(small)


def test_rank_within_a_hot_group_matches_a_window(spark):
    from pyspark.sql import Window

    from intentional.sources.requests import ranked_within

    # Made-up rows: session 7 holds a third of all rows, times repeat across ids.
    df = spark.range(9000).select(
        F.col("id").alias("request_id"),
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 300).alias("session_id"),
        (F.lit("2026-01-01 00:00:00").cast("timestamp_ntz")
         + F.make_dt_interval(secs=(F.col("id") * 7919) % 3600)).alias("received_at"),
    )
    got = ranked_within(df, "session_id", ["received_at", "request_id"], num_partitions=8)
    want = df.withColumn("want", F.row_number().over(
        Window.partitionBy("session_id").orderBy("received_at", "request_id")))
    assert got.count() == 9000
    assert got.join(want, "request_id").where(F.col("position") != F.col("want")).count() == 0
    hot_tasks = got.where("session_id = 7").select("request_id").join(
        got.select("request_id", F.spark_partition_id().alias("p")), "request_id").select("p").distinct().count()
    assert hot_tasks > 1


def test_seeded_split_rows_are_test_in_about_a_fifth_of_seeds(spark):
    u = prepare.prepare_corpus(spark.read.parquet(f"{data_dir('sf0.001')}/utterances.parquet"))
    seeds = 40
    keyed = u.select("utterance_id")
    for s in range(seeds):
        keyed = keyed.join(prepare.seeded_random_split(u, s).select(
            "utterance_id", F.col("is_test").cast("int").alias(f"t{s}")), "utterance_id")
    share = keyed.select(sum(F.col(f"t{s}") for s in range(seeds)).alias("k")).groupBy().avg("k").first()[0] / seeds
    assert abs(share - 0.2) < 0.02
    per_row = [r["k"] for r in keyed.select(sum(F.col(f"t{s}") for s in range(seeds)).alias("k")).collect()]
    mean = sum(per_row) / len(per_row)
    var = sum((k - mean) ** 2 for k in per_row) / len(per_row)
    assert abs(var - seeds * 0.2 * 0.8) < 0.25 * seeds * 0.2 * 0.8


def test_stage_counts_and_preparation_agree_on_nan(spark):
    # Made-up corpus with a NaN in a column that rides along.
    rows = [(1, "book a room", "1", 0.5), (2, "move it", "2", float("nan"))]
    corpus = spark.createDataFrame(rows, "utterance_id long, message string, label string, weight double")
    assert prepare.preparation_flags(corpus).where("_prepared").count() == prepare.prepare_corpus(corpus).count() == 1


def test_preparation_trims_labels_without_regular_expressions(spark):
    rows = [(1, "a b", " 2 "), (2, "a b", "NaN"), (3, "a b", "-1"), (4, "a b", "2.5"), (5, None, "1"), (None, "a b", "1"),
            (6, "a b", None), (7, "a b", "-0"), (8, "a b", "x")]
    got = prepare.prepare_corpus(spark.createDataFrame(rows, "utterance_id long, message string, label string"))
    assert sorted((r["utterance_id"], str(r["label"])) for r in got.collect()) == [(1, "2.0"), (7, "0.0")]
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(") == 0
    assert "try_cast(trim(" not in plan and "RLIKE(trim(" not in plan
