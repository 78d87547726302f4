"""Review text reports: languages, sentiment, polarity bars, word cloud counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.text import tokens
from staylens.operators import text
from staylens.operators.lookup import lookup_join
from staylens.plans.review_reports import distinct_reviews
from staylens.session import reliable_checkpoint, run_folder
from staylens.sources import tables

ENGLISH = "en"


def review_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct reviews with their detected language (review_id, language, score)."""
    rev = distinct_reviews(tables.reviews(spark, base_dir).select("review_id", "comments"))
    return text.detect_language(rev, tables.language_profiles(spark, base_dir))


def _distinct_review_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct reviews (review_id, listing_id, comments), copies dropped map-side."""
    return distinct_reviews(tables.reviews(spark, base_dir).select("review_id", "listing_id", "comments"))


def english_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sentiment of distinct English reviews: (review_id, listing_id, neg, neu, pos, compound).

    Language and sentiment come from one pass over each review's tokens, so
    the reviews are read, de-duplicated and tokenised once.
    """
    scored = text.score_reviews(
        _distinct_review_text(spark, base_dir),
        profiles=tables.language_profiles(spark, base_dir),
        lexicon=tables.lexicon(spark, base_dir),
        keep=("listing_id",),
    )
    return scored.where(F.col("language") == ENGLISH).select("review_id", "listing_id", "neg", "neu", "pos", "compound")


def english_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct reviews detected as English: (review_id, listing_id, comments).

    The language branch and the text branch start from the same
    de-duplication exchange, which Spark computes once and reads twice.  The
    semi-join builds its hash table from the English review ids (one long
    per review), so the text side is only hash-partitioned, never sorted.
    """
    rev = _distinct_review_text(spark, base_dir)
    en = (
        text.detect_language(rev.select("review_id", "comments"), tables.language_profiles(spark, base_dir))
        .where(F.col("language") == ENGLISH)
        .select("review_id")
    )
    return rev.join(en.hint("shuffle_hash"), "review_id", "left_semi")


def detect_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct review labelled with its best-matching language."""
    return review_languages(spark, base_dir)


def language_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews per detected language, 'und' included."""
    return review_languages(spark, base_dir).groupBy("language").agg(F.count(F.lit(1)).alias("reviews"))


def sentiment_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Negative, neutral, positive and compound sentiment of English reviews."""
    return english_sentiment(spark, base_dir).select("review_id", "neg", "neu", "pos", "compound")


def polarity_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews per tenth of each sentiment component (the sentiment bars)."""
    return text.polarity_buckets(sentiment_scores(spark, base_dir))


def polarity_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Polarity buckets side by side: one column per component, all ten ranges."""
    buckets = polarity_buckets(spark, base_dir)
    wide = buckets.groupBy("RANGE").pivot("Sentiment", ["negative", "neutral", "positive"]).sum("count_of_Comments")
    ranges = spark.range(10).select((F.col("id").cast("int") / F.lit(10.0)).alias("RANGE"))
    out = ranges.join(wide, "RANGE", "left")
    return out.select(
        "RANGE", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["negative", "neutral", "positive"]]
    )


def compound_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """English reviews per 1/50-wide bin of the compound score over [-1, 1]."""
    return text.compound_histogram(sentiment_scores(spark, base_dir))


def word_frequencies(spark: SparkSession, base_dir: str, top: int = 200) -> DataFrame:
    """The most frequent non-stop words of English reviews (the word cloud)."""
    return text.word_frequencies(english_reviews(spark, base_dir), tables.stopwords(spark, base_dir), ENGLISH, top)


def complaint_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of English reviews with how much more often bad reviews hold them than good ones.

    Stop words and words that are themselves a verdict (those of the lexicon)
    are left out.  A review is bad below a compound score of -0.05 and good
    above 0.05, and holds each word once.
    """
    scored = text.score_reviews(
        _distinct_review_text(spark, base_dir),
        profiles=tables.language_profiles(spark, base_dir),
        lexicon=tables.lexicon(spark, base_dir),
        keep=("comments",),
    )
    graded = scored.where((F.col("language") == ENGLISH) & (F.abs("compound") > 0.05))
    # The words and the share of bad reviews both start from here.
    graded = reliable_checkpoint(graded.select("review_id", (F.col("compound") < 0).alias("bad"), F.array_distinct(tokens("comments")).alias("words")))
    words = graded.select("review_id", "bad", F.explode("words").alias("word")).where(F.char_length("word") > 1)
    known = tables.stopwords(spark, base_dir).where(F.col("language") == ENGLISH).select("word").union(tables.lexicon(spark, base_dir).select("word")).distinct()
    counts = lookup_join(words, known, "word", "left_anti").groupBy("word").agg(F.count_if("bad").alias("bad_reviews"), F.count_if(~F.col("bad")).alias("good_reviews"))
    overall = graded.agg(F.avg(F.col("bad").cast("int"))).scalar()
    share = F.col("bad_reviews") / (F.col("bad_reviews") + F.col("good_reviews"))
    return counts.withColumn("bad_share", share).withColumn("lift", F.try_divide("bad_share", overall))


def area_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean compound score and share of negative English reviews per area."""
    per_listing = (
        english_sentiment(spark, base_dir)
        .groupBy("listing_id")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.sum("compound").alias("compound_sum"),
            F.count(F.when(F.col("compound") < -0.05, 1)).alias("negative"),
        )
    )
    areas = tables.listings(spark, base_dir).select(F.col("id").alias("listing_id"), "neighbourhood")
    return (
        per_listing.join(areas, "listing_id", "inner")
        .groupBy("neighbourhood")
        .agg(
            F.sum("reviews").alias("reviews"),
            (F.sum("compound_sum") / F.sum("reviews")).alias("mean_compound"),
            (F.sum("negative") / F.sum("reviews")).alias("negative_share"),
        )
    )


def review_sentiment_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Batch job: label languages, score English reviews, write the panel tables.

    One pass over the distinct reviews yields each review's language and
    sentiment; that per-review table is written first (sentiment kept for
    English reviews only), and the language counts, polarity buckets and
    compound histogram are then computed from the written file.  Returns one
    row per written table.
    """
    out = out_dir or run_folder(spark, "review_sentiment_report")
    scored = text.score_reviews(
        distinct_reviews(tables.reviews(spark, base_dir).select("review_id", "comments")),
        profiles=tables.language_profiles(spark, base_dir),
        lexicon=tables.lexicon(spark, base_dir),
    )
    english = F.col("language") == ENGLISH
    scored.select(
        "review_id", "language", "score", *[F.when(english, F.col(c)).alias(c) for c in ["neg", "neu", "pos", "compound"]]
    ).write.mode("overwrite").parquet(f"{out}/review_scores")
    labelled = spark.read.parquet(f"{out}/review_scores")
    scores = labelled.where(english)
    reports = {
        "language_counts": labelled.groupBy("language").agg(F.count(F.lit(1)).alias("reviews")),
        "polarity_buckets": text.polarity_buckets(scores),
        "compound_histogram": text.compound_histogram(scores),
    }
    for name, df in reports.items():
        df.repartition(1).write.mode("overwrite").parquet(f"{out}/{name}")
    names = ["review_scores", *reports]
    parts = [spark.read.parquet(f"{out}/{n}").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(n).alias("table_name"), F.lit(f"{out}/{n}").alias("path"), "rows") for n in names]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
