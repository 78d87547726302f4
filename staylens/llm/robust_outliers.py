"""Rule-based text quality with robust outlier tests, in DataFrame functions only.

Fixed rules reject very short and very repetitive texts.  For the rest, each
language and source gets its own picture of normal text: the centre and
covariance of a few transformed statistics, estimated from the three quarters
of its documents that lie closest together (minimum covariance determinant,
by concentration steps).  Junk can't pull that estimate towards itself, and
stands out by its Mahalanobis distance.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.tables import read_table, saved

#: Statistics per text: size, word length, symbols, repeats.
FEATURES = ("f0", "f1", "f2", "f3")
#: Share of a group's texts that its estimate is made from, and the factor that
#: makes their covariance that of all (four normal variables, this share).
CORE, CONSISTENCY = 0.75, 1.485
#: Concentration steps after the start from medians.
STEPS = 3
#: Least variance of a statistic, so that one that never varies doesn't reject its first exception.
FLOOR = 0.1
#: Squared distance beyond which a text is rejected; a normal one exceeds it once in some ten million cases.
LIMIT = 40.0
#: Texts that an estimate needs, ten per statistic: with fewer, ordinary texts stand out by chance.
LEAST_GROUP = 10 * len(FEATURES)

_SPACE = r"[ \t-\r]+"


def text_statistics(docs: DataFrame) -> DataFrame:
    """Word, symbol and repeat counts of every whole text; null counts as empty."""
    text = F.coalesce("text", F.lit(""))
    words = docs.withColumn("text", text).withColumn("words", F.array_remove(F.split("text", _SPACE, -1), ""))
    lines = F.filter(F.split("text", "\n", -1), lambda x: x.rlike(r"[^ \t-\r]"))
    counted = (
        words.withColumn("n_words", F.size("words").cast("long"))
        .withColumn("word_chars", F.length(F.regexp_replace("text", _SPACE, "")).cast("long"))
        .withColumn("n_symbols", (F.length("text") - F.length(F.translate("text", "#*$%&|<>", ""))).cast("long"))
        .withColumn("lines", lines)
        .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
        .drop("lines", "text")
    )
    window = F.transform("words", lambda x, i: F.xxhash64(x, *(F.get("words", i + k) for k in range(1, 5))))
    counted = counted.withColumn("windows", F.when(F.col("n_words") >= 5, F.slice(window, 1, F.col("n_words").cast("int") - 4))).drop("words")
    # Only texts with a repeated window are looked at in detail: sort windows, keep those equal to a neighbour.
    again = F.size(F.array_distinct("windows")) < F.size("windows")
    counted = counted.withColumn("sorted", F.when(again, F.sort_array(F.transform("windows", lambda x, i: F.struct(x.alias("h"), i.alias("i")))))).drop("windows")
    before = lambda i: F.when(i > 0, F.get("sorted", i - 1)["h"])
    twins = F.filter("sorted", lambda x, i: x["h"].eqNullSafe(F.get("sorted", i + 1)["h"]) | x["h"].eqNullSafe(before(i)))
    counted = counted.withColumn("places", F.sort_array(F.transform(twins, lambda x: x["i"]))).drop("sorted")
    covered = F.aggregate(F.transform("places", lambda x, i: F.least(F.coalesce(F.get("places", i + 1) - x, F.lit(5)), F.lit(5))), F.lit(0), lambda a, x: a + x)
    return counted.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("places")


def _features(stats: DataFrame) -> DataFrame:
    words = F.greatest("n_words", F.lit(1))
    return stats.withColumns(
        {
            "f0": F.log1p("n_words"),
            "f1": F.col("word_chars") / words,
            "f2": 20 * F.sqrt(F.col("n_symbols") / F.greatest("word_chars", F.lit(1))),
            "f3": 10 * F.col("n_repeat_words") / words,
        }
    )


def _distance(rows: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``distance``: squared Mahalanobis distance to the group's centre, by forward substitution."""
    out = rows.join(model, "group")
    total: Column = F.lit(0.0)
    for i, f in enumerate(FEATURES):
        rest = F.col(f) - F.col(f"m{i}")
        for j in range(i):
            rest = rest - F.col(f"l{i}{j}") * F.col(f"y{j}")
        out = out.withColumn(f"y{i}", rest / F.col(f"l{i}{i}"))
        total = total + F.col(f"y{i}") * F.col(f"y{i}")
    return out.withColumn("distance", total).select(*rows.columns, "distance")


def _model(core: DataFrame) -> DataFrame:
    """Mean and Cholesky factor of the covariance of each group."""
    n = len(FEATURES)
    pairs = list(combinations_with_replacement(range(n), 2))
    means = [F.avg(f).alias(f"m{i}") for i, f in enumerate(FEATURES)]
    model = core.groupBy("group").agg(*means, *(F.covar_pop(FEATURES[i], FEATURES[j]).alias(f"c{j}{i}") for i, j in pairs))
    for i in range(n):
        for j in range(i + 1):
            value = CONSISTENCY * F.col(f"c{i}{j}") + (FLOOR if i == j else 0)
            for k in range(j):
                value = value - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            # Rounding may leave a little less than the floor.
            model = model.withColumn(f"l{i}{j}", F.sqrt(F.greatest(value, F.lit(FLOOR / 10))) if i == j else value / F.col(f"l{j}{j}"))
    return model.select("group", *(f"m{i}" for i in range(n)), *(f"l{j}{i}" for i, j in pairs))


def fit_groups(rows: DataFrame) -> DataFrame:
    """Centre and covariance of the densest three quarters of each group (group, f0 to f3).

    What is known per group is saved before it is joined: Spark then knows its
    size and broadcasts it while small, so a large group stays spread out.
    """
    middle = rows.groupBy("group").agg(*(F.percentile_approx(f, 0.5, 1000).alias(f"m{i}") for i, f in enumerate(FEATURES)))
    middle = saved(middle, "text-groups")
    # Start: distance from the medians, each statistic by itself.
    unit = {f"l{i}{j}": F.lit(1.0 if i == j else 0.0) for i in range(len(FEATURES)) for j in range(i + 1)}
    model = middle.withColumns(unit)
    for _ in range(STEPS):
        far = saved(_distance(rows, model), "text-distances")
        edge = saved(far.groupBy("group").agg(F.percentile_approx("distance", CORE, 1000).alias("edge")), "text-groups")
        model = saved(_model(far.join(edge, "group").where("distance <= edge")), "text-groups")
    return model


def text_groups(passed: DataFrame) -> DataFrame:
    """For each language and source (named): the group whose estimate judges its texts, and all groups they are part of.

    Where a source has too few texts in a language, all texts of the language
    tell what is normal, and where these are too few, all texts.
    """
    sizes = saved(passed.groupBy("named").count().withColumn("lang", F.col("named.lang")), "text-groups")
    languages = saved(sizes.groupBy("lang").agg(F.sum("count").alias("spoken"), F.min("count").alias("least")), "text-groups")
    enough = F.col("spoken") >= LEAST_GROUP
    own = F.when(F.col("count") >= LEAST_GROUP, F.to_json("named"))
    language = F.when(enough, F.to_json(F.struct("lang")))
    rare = not languages.where(~enough).isEmpty()
    parts = F.array(own, F.when(F.col("least") < LEAST_GROUP, language), F.lit("all" if rare else None).cast("string"))
    return sizes.join(languages, "lang").select("named", F.coalesce(own, language, F.lit("all")).alias("group"), F.array_compact(parts).alias("parts"))


def quality_rules(docs: DataFrame) -> DataFrame:
    """Judge every document by fixed rules and by what is normal for its language and source.

    ``docs`` has doc_id, text, lang and source; other columns are not read.
    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, distance and kept.  Null and empty texts have
    no words and fail the rules.  A null language or source counts as a value
    of its own.  Repeated rows are judged each; an empty table gives an empty
    result.
    """
    stats = text_statistics(docs.select("doc_id", "text", "lang", "source"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    stats = saved(_features(stats.withColumn("base_failed", failed)), "text-statistics")
    named = F.struct(F.coalesce("lang", F.lit("?")).alias("lang"), F.coalesce("source", F.lit("?")).alias("source"))
    passed = stats.where("not base_failed").withColumn("named", named)
    grouped = saved(passed.join(saved(text_groups(passed), "text-groups"), "named").drop("named"), "text-groups")
    model = fit_groups(grouped.select(F.explode("parts").alias("group"), *FEATURES))
    judged = _distance(grouped.drop("parts"), model).drop("group")
    judged = judged.unionByName(stats.where("base_failed").withColumn("distance", F.lit(None).cast("double")))
    kept = ~F.col("base_failed") & (F.col("distance") <= LIMIT)
    return judged.withColumn("kept", F.coalesce(kept, F.lit(False))).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance", "kept")


def document_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rules and robust outlier tests over all documents."""
    return quality_rules(read_table(spark, base_dir, "documents"))
