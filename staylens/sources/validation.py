"""Checks of a new delivery across its tables, before any report is refreshed.

Rows that pass are written as clean tables, which the reports can read; rows
that fail go to a quarantine with the names of all rules they break.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.cleaning import distinct_rows
from staylens.operators.lookup import lookup_join
from staylens.session import run_folder
from staylens.sources import tables
from staylens.sources.ingest import split_listing_coordinates

#: Distinct rows that one task holds, about; some tables have long texts.
TASK_ROWS = 500_000


def _known(rows: DataFrame, keys: DataFrame, key: str, flag: str) -> DataFrame:
    """Add ``flag``: whether ``key`` is among ``keys``, a one-column table of distinct values."""
    return lookup_join(rows, keys.where(F.col(key).isNotNull()).withColumn(flag, F.lit(True)), key)


def _with_broken_rules(rows: DataFrame, rules: dict[str, Column], columns: list[str]) -> DataFrame:
    broken = F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in rules.items()]))
    return rows.select(*columns, broken.alias("broken_rules"))


def checked_tables(spark: SparkSession, base_dir: str) -> dict[str, tuple[list[str], DataFrame]]:
    """Per table the names of its rules and its distinct rows with ``broken_rules``.

    Apart from unusable coordinates, a missing value breaks no rule.  Rows that
    fail still count as known to other tables.
    """
    keys = {"listings": "id", "calendar": "listing_id", "reviews": "review_id", "stays": "stay_id"}
    listings, calendar, reviews, stays = (distinct_rows(tables.read_table(spark, base_dir, t), key, TASK_ROWS) for t, key in keys.items())
    areas = tables.neighbourhoods(spark, base_dir).select("neighbourhood").distinct()
    ids = tables.listings(spark, base_dir).select(F.col("id").alias("listing_id")).distinct()
    first_dates = tables.reviews(spark, base_dir).groupBy("review_id").agg(F.min("date").alias("_reviewed"))
    unknown = lambda key, flag: F.col(key).isNotNull() & F.col(flag).isNull()
    price, order = F.col("price") <= 0, F.col("minimum_nights") > F.col("maximum_nights")
    no_listing = unknown("listing_id", "_listing")
    placed = split_listing_coordinates(_known(listings, areas, "neighbourhood", "_area"))
    stays_known = _known(_known(stays, ids, "listing_id", "_listing"), first_dates, "review_id", "_review")
    found = {
        "listings": (listings, placed, {"area_unknown": unknown("neighbourhood", "_area"), "place_unusable": F.col("quarantine_reason").isNotNull(), "price_not_positive": price, "nights_order": order}),
        "calendar": (calendar, _known(calendar, ids, "listing_id", "_listing"), {"listing_unknown": no_listing, "price_not_positive": price, "nights_order": order}),
        "reviews": (reviews, _known(reviews, ids, "listing_id", "_listing"), {"listing_unknown": no_listing}),
        "stays": (stays, stays_known, {"listing_unknown": no_listing, "review_unknown": unknown("review_id", "_review"), "dates_order": F.col("check_in") >= F.col("check_out"), "review_early": F.col("_reviewed") < F.col("check_out")}),
    }
    return {name: (list(rules), _with_broken_rules(joined, rules, rows.columns)) for name, (rows, joined, rules) in found.items()}


def delivery_validation(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Checked and failed rows per table and rule; 'any' counts rows that break at least one.

    Writes ``<out_dir>/clean/<table>.parquet`` and ``<out_dir>/quarantine/<table>.parquet``.
    """
    out = out_dir or run_folder(spark, "delivery_validation")
    report = None
    for name, (rules, rows) in checked_tables(spark, base_dir).items():
        clean, quarantine = f"{out}/clean/{name}.parquet", f"{out}/quarantine/{name}.parquet"
        rows.persist()
        rows.where(F.size("broken_rules") == 0).drop("broken_rules").write.mode("overwrite").parquet(clean)
        rows.where(F.size("broken_rules") > 0).write.mode("overwrite").parquet(quarantine)
        rows.unpersist()
        failures = spark.read.parquet(quarantine)
        broken = failures.select(F.explode(F.array_append("broken_rules", F.lit("any"))).alias("rule")).groupBy("rule").agg(F.count("*").alias("failed"))
        every = spark.range(1).select(F.explode(F.array(*[F.lit(r) for r in (*rules, "any")])).alias("rule"))
        checked = spark.read.parquet(clean).count() + failures.count()
        counts = every.join(F.broadcast(broken), "rule", "left").select(F.lit(name).alias("table_name"), "rule", F.lit(checked).cast("long").alias("checked"), F.coalesce("failed", F.lit(0)).alias("failed"))
        report = counts if report is None else report.unionByName(counts)
    return report
