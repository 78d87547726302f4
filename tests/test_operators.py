"""Operators on small hand-built rows, including odd ones (nulls, ties, copies)."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from staylens.functions.geo import haversine_km, hex_cell, parse_coordinate, point_in_rings
from staylens.ml.metrics import regression_metrics
from staylens.operators import profiling, splits
from staylens.operators.cleaning import distinct_rows, fill_zero, radius_filter
from staylens.operators.text import compound_histogram, detect_language, polarity_buckets, score_reviews, sentiment_scores


def test_parse_coordinate_accepts_only_plain_dot_decimals(spark):
    texts = [" 41.15 ", "41,15", "NaN", "", None, "-8.61", "41", "4e1", "1.2.3"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_coordinate("t")).collect()]
    assert got == [41.15, None, None, None, None, -8.61, 41.0, None, None]


def test_haversine_examples(spark):
    df = spark.createDataFrame([(41.2496, -8.6109), (41.1496, -8.5109), (41.1496, -8.6109)], "lat double, lon double")
    got = [r[0] for r in df.select(haversine_km("lat", "lon")).collect()]
    assert got[0] == pytest.approx(11.119493, abs=1e-6)
    assert got[1] == pytest.approx(8.372911, abs=1e-6)
    assert got[2] == 0.0


def test_radius_is_strict_and_monotone(spark):
    rows = [(1, "41.2496", "-8.6109"), (2, "41.1496", "-8.5109"), (3, None, "-8.6")]
    df = spark.createDataFrame(rows, "id long, latitude string, longitude string")
    exact = radius_filter(df, 100).where("id = 1").first().distance_km
    assert {r.id for r in radius_filter(df, exact).collect()} == {2}
    assert {r.id for r in radius_filter(df, 12).collect()} == {1, 2}
    assert {r.id for r in radius_filter(df, 1).collect()} == set()


def test_fill_zero_fills_numbers_and_text_only(spark):
    df = spark.createDataFrame([(None, None, None, "")], "a long, b double, c string, d string")
    assert fill_zero(df).first() == (0, 0.0, "0", "")


def test_correlation_example_and_constant_column(spark):
    rows = [(1.0, 2.0, 7.0), (2.0, 1.0, 7.0), (3.0, 5.0, 7.0), (None, 9.0, 7.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    r = {(x.col_a, x.col_b): x.r for x in profiling.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert r[("a", "b")] == pytest.approx(0.720577, abs=1e-6)
    assert r[("b", "a")] == r[("a", "b")]
    assert r[("a", "a")] == pytest.approx(1.0)
    assert r[("a", "c")] is None and r[("c", "c")] is None


def test_missing_profile_counts_nan_not_empty(spark):
    df = spark.createDataFrame([(None, float("nan"), ""), (1, 1.0, None)], "a long, b double, c string")
    got = {r.column_name: (r.missing, r.percent) for r in profiling.missing_profile(df).collect()}
    assert got == {"a": (1, 50.0), "b": (1, 50.0), "c": (1, 50.0)}


def test_split_sizes_and_partitioning_independence(spark):
    df = spark.range(11).withColumnRenamed("id", "id")
    s = splits.train_test_split(df, "id", 0.2, 357)
    test = {r.id for r in s.where("split = 'test'").collect()}
    assert len(test) == 3
    again = {r.id for r in splits.train_test_split(df.repartition(5), "id", 0.2, 357).where("split = 'test'").collect()}
    assert test == again


def test_global_rank_is_a_permutation(spark):
    df = spark.range(5000).repartition(7)
    ranks = [r._r for r in splits.global_rank(df, "id", 3, out="_r").collect()]
    assert sorted(ranks) == list(range(5000))
    folds = splits.kfold_assign(df, "id", 7, 42).groupBy("fold").count().collect()
    sizes = [r["count"] for r in folds]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == 5000


def test_split_rows_are_spread_over_tasks(spark):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        sizes = [r["count"] for r in splits.train_test_split(spark.range(80_000), "id", 0.3, 42).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set(setting, before)
    assert sum(sizes) == 80_000 and max(sizes) < 40_000


def test_regression_metrics_example(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 5.0)], "actual double, prediction double")
    m = regression_metrics(df).first()
    assert (m.n, m.mse, m.mae, m.r2) == (3, pytest.approx(4 / 3), pytest.approx(2 / 3), pytest.approx(-1.0))
    same = spark.createDataFrame([(2.0, 1.0), (2.0, 3.0)], "actual double, prediction double")
    assert regression_metrics(same).first().r2 is None


def test_hex_cells_match_cube_rounding(spark):
    pts = [(41.1496 + i * 0.0007, -8.6109 + j * 0.0011) for i in range(-6, 7) for j in range(-6, 7)]
    df = spark.createDataFrame(pts, "lat double, lon double")
    q, r = hex_cell(F.col("lat"), F.col("lon"), 100.0)
    got = df.select("lat", "lon", q.alias("q"), r.alias("r")).collect()
    for row in got:
        x = math.radians(row.lon + 8.6109) * 6371000 * math.cos(math.radians(41.1496))
        y = math.radians(row.lat - 41.1496) * 6371000
        fq, fr = (x * math.sqrt(3) / 3 - y / 3) / 100, 2 * y / 300
        fs = -fq - fr
        rq, rr, rs = (math.floor(v + 0.5) for v in (fq, fr, fs))
        dq, dr, ds = abs(rq - fq), abs(rr - fr), abs(rs - fs)
        if dq > dr and dq > ds:
            rq = -rr - rs
        elif dr > ds:
            rr = -rq - rs
        assert (row.q, row.r) == (rq, rr)


def test_point_in_rings_even_odd_and_edges(spark):
    square = [[0.0, 0.0], [4.0, 0.0], [4.0, 4.0], [0.0, 4.0], [0.0, 0.0]]
    hole = [[1.0, 1.0], [3.0, 1.0], [3.0, 3.0], [1.0, 3.0], [1.0, 1.0]]
    pts = [(0.5, 0.5, True), (2.0, 2.0, False), (4.0, 2.0, True), (1.0, 2.0, True), (5.0, 5.0, False)]
    df = spark.createDataFrame([(x, y, [square, hole]) for x, y, _ in pts], "x double, y double, rings array<array<array<double>>>")
    got = [r[0] for r in df.select(point_in_rings(F.col("x"), F.col("y"), F.col("rings"))).collect()]
    assert got == [e for _, _, e in pts]


def test_language_detection_ties_and_blanks(spark):
    # Made-up word profiles and texts for the test.
    profiles = spark.createDataFrame(
        [("en", "good", 5), ("pt", "bom", 5), ("es", "good", 5), ("pt", "casa", 2), ("en", "good", 5)],
        "language string, word string, weight long",
    )
    reviews = spark.createDataFrame(
        [(1, "GOOD stay!"), (2, "Casa bom"), (3, None), (4, "  "), (5, "zzz")], "review_id long, comments string"
    )
    got = {r.review_id: (r.language, r.score) for r in detect_language(reviews, profiles).collect()}
    assert got == {1: ("en", 5), 2: ("pt", 7), 3: ("und", 0), 4: ("und", 0), 5: ("und", 0)}


def test_sentiment_negation_and_shares(spark):
    # Made-up lexicon and review texts for the test.
    lexicon = spark.createDataFrame([("good", 2.0), ("bad", -2.0)], "word string, valence double")
    reviews = spark.createDataFrame(
        [(1, "good room"), (2, "not very nice, bad"), (3, "It was not good"), (4, None)], "review_id long, comments string"
    )
    got = {r.review_id: r for r in sentiment_scores(reviews, lexicon).collect()}
    s = 2.0
    assert got[1].compound == pytest.approx(s / math.sqrt(s * s + 15))
    assert (got[1].pos, got[1].neu, got[1].neg) == (0.75, 0.25, 0.0)
    v = -2.0 * -0.74  # 'not' is three tokens before 'bad'
    assert got[2].compound == pytest.approx(v / math.sqrt(v * v + 15))
    negated = 2.0 * -0.74
    assert got[3].compound == pytest.approx(negated / math.sqrt(negated * negated + 15))
    assert (got[4].pos, got[4].neu, got[4].neg, got[4].compound) == (0.0, 0.0, 0.0, 0.0)


def test_one_pass_scoring_matches_the_separate_operators(spark):
    # Made-up profiles, lexicon and texts for the test: 'good' is a word of
    # two languages and in the lexicon, so its valence must count once.
    profiles = spark.createDataFrame(
        [("en", "good", 3), ("es", "good", 1), ("en", "room", 1), ("pt", "quarto", 4), ("pt", "bom", 2)],
        "language string, word string, weight long",
    )
    lexicon = spark.createDataFrame([("good", 2.0), ("bad", -2.0), ("bom", 1.5)], "word string, valence double")
    reviews = spark.createDataFrame(
        [
            (1, 10, "Good room, good view"),
            (2, 10, "not good, bad quarto"),
            (3, 11, None),
            (4, 11, ""),
            (5, 12, "!!! :)"),
            (6, 12, "bom quarto"),
            (7, 13, "bad"),
        ],
        "review_id long, listing_id long, comments string",
    )
    both = {r.review_id: r for r in score_reviews(reviews, profiles, lexicon, keep=("listing_id",)).collect()}
    langs = {r.review_id: (r.language, r.score, r.listing_id) for r in detect_language(reviews, profiles, keep=("listing_id",)).collect()}
    moods = {r.review_id: (r.neg, r.neu, r.pos, r.compound) for r in sentiment_scores(reviews, lexicon).collect()}
    assert set(both) == set(langs) == set(moods) == set(range(1, 8))
    for rid, r in both.items():
        assert (r.language, r.score, r.listing_id) == langs[rid]
        assert (r.neg, r.neu, r.pos) == moods[rid][:3]
        assert r.compound == pytest.approx(moods[rid][3])
    assert langs[1] == ("en", 7, 10) and langs[2] == ("pt", 4, 10) and langs[7] == ("und", 0, 13)
    s = 4.0  # two 'good', each counted once although 'good' belongs to two languages
    assert both[1].compound == pytest.approx(s / math.sqrt(s * s + 15))
    assert (both[1].pos, both[1].neu, both[1].neg) == (0.75, 0.25, 0.0)  # P = 3 + 3, U = 2
    for rid in (3, 4, 5):
        assert (both[rid].language, both[rid].score, both[rid].compound, both[rid].neu) == ("und", 0, 0.0, 0.0)


def test_polarity_bucket_edges(spark):
    scores = spark.createDataFrame([(0.1, 0.101, 1.0), (0.0, 0.5, 0.05)], "pos double, neu double, neg double")
    got = {(r.Sentiment, r.RANGE): r.count_of_Comments for r in polarity_buckets(scores).collect()}
    assert got == {("positive", 0.0): 1, ("neutral", 0.1): 1, ("negative", 0.9): 1, ("neutral", 0.4): 1, ("negative", 0.0): 1}


def test_compound_histogram_edges(spark):
    scores = spark.createDataFrame([(-1.0,), (0.0,), (0.99999,), (1.0,)], "compound double")
    got = {r.bin: (r.bin_lo, r.reviews) for r in compound_histogram(scores).collect()}
    assert got == {0: (-1.0, 1), 50: (0.0, 1), 99: (-1 + 99 / 50, 2)}


def test_distinct_rows_by_key_keep_tasks_small(spark):
    """Made-up rows in one piece, each twice: no task gets many more than it should hold."""
    twice = spark.range(0, 4000, 1, 1).select((F.col("id") % 1000).alias("listing_id"), (F.col("id") % 2000).alias("day"))
    kept = distinct_rows(twice, "listing_id", task_rows=200)
    sizes = kept.groupBy(F.spark_partition_id()).count().collect()
    assert sum(x["count"] for x in sizes) == 2000 and max(x["count"] for x in sizes) < 300


def test_distinct_rows_by_key_are_written_without_sorting(spark):
    """Made-up rows, each twice: more than 200 parts would make the tasks that read them hold all their rows."""
    twice = spark.range(4000).select((F.col("id") % 1000).alias("listing_id"), (F.col("id") % 2000).alias("day"))
    kept = distinct_rows(twice, "listing_id", task_rows=2)
    assert kept.rdd.getNumPartitions() == 200 and kept.count() == 2000
