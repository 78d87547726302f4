"""Review text operators: language detection, lexicon sentiment, word counts.

Text is tokenised with built-in regular expressions into lower-cased letter
runs.  The reference tables (word profiles, lexicon, stop words) are broadcast
up to a size in bytes, so the exploded token stream is not shuffled; beyond it,
common words are spread over many tasks (:mod:`staylens.operators.lookup`).
Per-review sums combine map-side, so only partial sums cross the network.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from staylens.functions.text import tokens
from staylens.operators.lookup import lookup_join

UNDETERMINED = "und"
# Languages are packed below this power of two next to their score.
_RANK_SPAN = 1 << 20
# Words that flip the valence of a lexicon word within the next three tokens.
NEGATORS = ["not", "no", "never"]
NEGATION_FACTOR = -0.74
# Normalisation constant of the compound score s / sqrt(s² + alpha).
COMPOUND_ALPHA = 15.0


# Name of an optional column holding a review's tokens, computed once upstream.
TOKENS = "tokens"


def _token_array(reviews: DataFrame, text_col: str):
    return F.col(TOKENS) if TOKENS in reviews.columns else tokens(text_col)


def _language_weights(profiles: DataFrame) -> tuple[list, DataFrame]:
    """Language codes in code order and a word table with one weight column per language.

    The codes are read to the driver like pivot values: one entry per
    language code, a bounded list (ISO 639-3 lists under 8,000 codes).
    Column ``_w<i>`` holds the word's weight for code ``i`` (null when the
    word is not in that language's profile).
    """
    distinct_profiles = profiles.dropDuplicates(["language", "word"])
    codes = [r[0] for r in distinct_profiles.select("language").distinct().orderBy("language").collect()]
    weights = distinct_profiles.groupBy("word").agg(
        *[F.max(F.when(F.col("language").eqNullSafe(F.lit(c)), F.col("weight"))).alias(f"_w{i}") for i, c in enumerate(codes)]
    )
    return codes, weights


def score_reviews(
    reviews: DataFrame,
    profiles: DataFrame | None = None,
    lexicon: DataFrame | None = None,
    text_col: str = "comments",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Language and/or lexicon sentiment of every review in one pass over its tokens.

    Returns (review_id, *keep, [language, score], [neg, neu, pos, compound]):
    the language columns when ``profiles`` is given, the sentiment columns
    when ``lexicon`` is given.  Columns named in ``keep`` must hold one value
    per review (such as its listing); they are carried through the grouping.

    Language: a language scores the sum of its profile weights over the
    review's token occurrences; the highest positive score wins, ties to the
    smaller code; 'und' with score 0 when no token matches.

    Sentiment: a lexicon word's valence is multiplied by -0.74 when a negator
    is among the three tokens before it.  compound = s/sqrt(s² + 15) for the
    sum s; pos/neg/neu are the shares of Σ(v+1) over positive words, Σ(1-v)
    over negative words and the count of other tokens, rounded to 3 places;
    all 0 for a review without tokens.

    Each review is tokenised once and its tokens exploded with
    ``explode_outer``, so a review without tokens keeps one (null) row and no
    join back to the input is needed.  Tokens are looked up in one
    table (word → one weight per language, valence),
    and a single aggregation per review sums the per-language weights and
    the sentiment terms.  It combines map-side, so one partial row per review
    and task is shuffled, never the tokens; no review is hot, since a review
    is one bounded text.  The winner is the largest of one packed number per
    language, score · 2^20 minus the language's rank.
    """
    if profiles is None and lexicon is None:
        raise ValueError("score_reviews needs word profiles, a lexicon, or both")
    keep = tuple(keep)
    key = ["review_id", *keep]
    toks = reviews.select(*key, _token_array(reviews, text_col).alias("_toks"))
    if lexicon is not None:
        items = F.arrays_zip(F.col("_toks").alias("word"), negation_flags(F.col("_toks")).alias("negated"))
        rows = toks.select(*key, F.explode_outer(items).alias("_t")).select(*key, "_t.word", "_t.negated")
    else:
        rows = toks.select(*key, F.explode_outer("_toks").alias("word"))

    lookup = None
    codes: list = []
    if profiles is not None:
        codes, lookup = _language_weights(profiles)
    if lexicon is not None:
        valences = lexicon.select("word", "valence").distinct()
        lookup = valences if lookup is None else lookup.join(valences, "word", "full")
    joined = lookup_join(rows, lookup, "word")

    sums = [F.sum(f"_w{i}").alias(f"_s{i}") for i in range(len(codes))]
    if lexicon is not None:
        v = F.when(F.col("negated"), F.col("valence") * F.lit(NEGATION_FACTOR)).otherwise(F.col("valence"))
        sums += [
            F.sum(v).alias("_s"),
            F.sum(F.when(v > 0, v + 1)).alias("_p"),
            F.sum(F.when(v < 0, F.lit(1.0) - v)).alias("_n"),
            F.count(F.when(F.col("word").isNotNull() & (v.isNull() | (v == 0)), 1)).alias("_u"),
        ]
    if not sums:
        sums = [F.count(F.lit(1)).alias("_rows")]
    per_review = joined.groupBy(*key).agg(*sums)

    out = [F.col(c) for c in key]
    if profiles is not None:
        packed_each = [
            F.when(F.col(f"_s{i}") > 0, F.col(f"_s{i}") * F.lit(_RANK_SPAN) + F.lit(_RANK_SPAN - 1 - i))
            for i in range(len(codes))
        ]
        if not packed_each:
            packed = F.lit(None).cast("long")
        elif len(packed_each) == 1:
            packed = packed_each[0]
        else:
            packed = F.greatest(*packed_each)
        per_review = per_review.withColumn("_packed", packed)
        rank = F.lit(_RANK_SPAN - 1) - F.pmod(F.col("_packed"), F.lit(_RANK_SPAN))
        code_list = F.array(*[F.lit(c).cast("string") for c in codes]) if codes else F.array().cast("array<string>")
        # The lookup runs only for a winner: element_at with a null index is not reliably null.
        winner = F.when(F.col("_packed").isNotNull(), F.element_at(code_list, (rank + 1).cast("int")))
        out += [
            F.coalesce(winner, F.lit(UNDETERMINED)).alias("language"),
            F.coalesce(F.floor(F.col("_packed") / F.lit(_RANK_SPAN)), F.lit(0)).cast("long").alias("score"),
        ]
    if lexicon is not None:
        s = F.coalesce(F.col("_s"), F.lit(0.0))
        p = F.coalesce(F.col("_p"), F.lit(0.0))
        n = F.coalesce(F.col("_n"), F.lit(0.0))
        u = F.col("_u").cast("double")
        total = p + n + u

        def share(c):
            return F.coalesce(F.round(F.try_divide(c, F.nullif(total, F.lit(0.0))), 3), F.lit(0.0))

        out += [
            share(n).alias("neg"),
            share(u).alias("neu"),
            share(p).alias("pos"),
            (s / F.sqrt(s * s + F.lit(COMPOUND_ALPHA))).alias("compound"),
        ]
    return per_review.select(*out)


def detect_language(
    reviews: DataFrame, profiles: DataFrame, text_col: str = "comments", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Best-matching language per review: (review_id, language, score, *keep).

    A language scores the sum of its profile weights over the review's token
    occurrences; the highest positive score wins, ties to the smaller code.
    Reviews with no matching token get 'und' and score 0.  Columns named in
    ``keep`` hold one value per review and are carried along.

    The winner per review is the maximum of one packed number,
    score · 2^20 minus the language's rank, so every aggregate is a hash
    aggregate; see :func:`score_reviews`.
    """
    scored = score_reviews(reviews, profiles=profiles, text_col=text_col, keep=keep)
    return scored.select("review_id", "language", "score", *keep)


def negation_flags(toks):
    """For each token position, whether a negator is among the three tokens before it."""
    negators = F.array(*[F.lit(w) for w in NEGATORS])
    return F.transform(
        toks,
        lambda t, i: F.exists(
            F.slice(toks, F.greatest(i - 2, F.lit(1)), F.least(i, F.lit(3))),
            lambda x: F.array_contains(negators, x),
        ),
    )


def sentiment_scores(
    reviews: DataFrame, lexicon: DataFrame, text_col: str = "comments", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Lexicon sentiment per review: (review_id, neg, neu, pos, compound, *keep).

    See :func:`score_reviews` for the scoring rules; ``keep`` columns hold
    one value per review.
    """
    scored = score_reviews(reviews, lexicon=lexicon, text_col=text_col, keep=keep)
    return scored.select("review_id", "neg", "neu", "pos", "compound", *keep)


# Components of a sentiment score and their display names.
POLARITY_COMPONENTS = [("pos", "positive"), ("neu", "neutral"), ("neg", "negative")]


def polarity_buckets(scores: DataFrame) -> DataFrame:
    """Reviews per tenth of each component; zero scores are left out.

    A three-place score x lands in range k/10 when k/10 < x ≤ (k+1)/10,
    computed on integer thousandths so no binary rounding moves an edge.
    """
    long = scores.select(
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("Sentiment"), F.col(c).alias("x")) for c, name in POLARITY_COMPONENTS])
        ).alias("c")
    ).select("c.Sentiment", "c.x")
    thousandths = F.round(F.col("x") * 1000).cast("long")
    k = F.floor((thousandths - 1) / 100).cast("int")
    return (
        long.where(F.col("x") > 0)
        .groupBy("Sentiment", (k / F.lit(10.0)).alias("RANGE"))
        .agg(F.count(F.lit(1)).alias("count_of_Comments"))
    )


def compound_histogram(scores: DataFrame, bins: int = 100) -> DataFrame:
    """Reviews per equal bin of the compound score over [-1, 1]."""
    raw = F.floor((F.col("compound") + 1) * F.lit(float(bins)) / F.lit(2.0)).cast("int")
    b = F.when(raw > bins - 1, F.lit(bins - 1)).otherwise(raw)
    return (
        scores.groupBy(b.alias("bin"))
        .agg(F.count(F.lit(1)).alias("reviews"))
        .select("bin", (F.lit(-1.0) + F.col("bin") / F.lit(bins / 2.0)).alias("bin_lo"), "reviews")
    )


def word_frequencies(reviews: DataFrame, stopwords: DataFrame, language: str = "en", top: int = 200, text_col: str = "comments") -> DataFrame:
    """The ``top`` most frequent words (2+ letters, not stop words), ranked.

    Word counts aggregate map-side before the shuffle, so frequent words are
    cheap; the final ``orderBy().limit()`` is a distributed top-k.
    """
    stops = stopwords.where(F.col("language") == language).select("word").distinct()
    words = reviews.select(F.explode(_token_array(reviews, text_col)).alias("word")).where(F.char_length("word") > 1)
    counts = lookup_join(words, stops, "word", "left_anti").groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
    best = counts.orderBy(F.desc("occurrences"), "word").limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc("occurrences"), "word"))
    return best.select(rank.cast("int").alias("rank"), "word", "occurrences")
