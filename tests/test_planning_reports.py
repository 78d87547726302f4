"""Reports for planning ahead and checks of deliveries: small cases worked out by hand, and brute force."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from staylens.plans import demand_reports, license_reports
from staylens.sources import tables, validation

D = datetime.date


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_bookable_stays(spark, tmp_path):
    # Made-up calendars: listing 1 has a missing night, listing 2 a closed one, listing 3 takes four guests.
    write(spark, tmp_path, "listings", [(1, "Port", 2), (2, "Port", 2), (3, "Port", 4)], "id long, neighbourhood string, accommodates long")
    days = [(1, D(2023, 5, d), "t", 10.0, 1, 2) for d in (1, 2, 4)]
    days += [(2, D(2023, 5, d), "f" if d == 3 else "t", 20.0 + d, 2, None) for d in (1, 2, 3, 4)]
    days += [(3, D(2023, 5, 1), "t", 1.0, 1, 9)]
    write(spark, tmp_path, "calendar", days + days[:3], "listing_id long, date date, available string, price double, minimum_nights long, maximum_nights long")
    got = sorted(map(tuple, demand_reports.bookable_stays(spark, str(tmp_path)).collect()))
    assert got == [
        ("Port", D(2023, 5, 1), 1, 1, 10.0, 10.0),
        ("Port", D(2023, 5, 1), 2, 2, 20.0, 31.5),
        ("Port", D(2023, 5, 2), 1, 1, 10.0, 10.0),
        ("Port", D(2023, 5, 4), 1, 1, 10.0, 10.0),
    ]


def test_forecast_of_a_steady_market(spark, tmp_path):
    # Made-up reviews: three a month for three years in one area, none since long ago in another.
    write(spark, tmp_path, "listings", [(1, "Port"), (2, "Hill")], "id long, neighbourhood string")
    months = [D(2020 + m // 12, m % 12 + 1, 15) for m in range(37)]
    reviews = [(i * 3 + j, 1, day) for i, day in enumerate(months) for j in range(3)] + [(900, 2, D(2015, 1, 1))]
    write(spark, tmp_path, "reviews", reviews + reviews[:5], "review_id long, listing_id long, date date")
    rows = demand_reports.review_forecast(spark, str(tmp_path)).collect()
    assert len(rows) == 48
    assert {r.month for r in rows if r.kind == "test"} == {D(2022, m, 1) for m in range(1, 13)}
    assert {r.month for r in rows if r.kind == "future"} == {D(2023, m, 1) for m in range(1, 13)}
    for r in rows:
        assert r.actual == (None if r.kind == "future" else 3 if r.neighbourhood == "Port" else 0)
        assert r.forecast == (0 if r.neighbourhood == "Hill" else pytest.approx(3, rel=0.05))


def test_forecast_beats_repeating_last_year(spark, sf001):
    got = demand_reports.review_forecast(spark, sf001).where("kind = 'test'").toPandas()
    reviews = tables.reviews(spark, sf001).select("review_id", "listing_id", F.trunc(F.add_months("date", 12), "month").alias("month")).distinct()
    areas = tables.listings(spark, sf001).select(F.col("id").alias("listing_id"), "neighbourhood")
    before = reviews.join(areas, "listing_id").groupBy("neighbourhood", "month").count().toPandas()
    both = got.merge(before, on=["neighbourhood", "month"], how="left").fillna({"count": 0})
    assert (both["actual"] - both["forecast"]).abs().sum() < (both["actual"] - both["count"]).abs().sum()


@pytest.mark.parametrize("spread", [0.5, 30.0, 170.0])
def test_greatest_distance_equals_all_pairs(spread):
    rng = np.random.default_rng(7)
    for size in (1, 2, 3, 40, 300):
        lat = np.clip(41 + rng.uniform(-spread, spread, size), -90, 90).round(3)
        lon = (-8 + rng.uniform(-spread, spread, size)).round(3)
        lat[size // 2 :: 2], lon[size // 2 :: 2] = lat[0], lon[0]  # repeated points
        phi, lam = np.radians(lat), np.radians(lon)
        a = np.sin((phi[:, None] - phi) / 2) ** 2 + np.cos(phi[:, None]) * np.cos(phi) * np.sin((lam[:, None] - lam) / 2) ** 2
        assert license_reports.greatest_distance(lat, lon) == pytest.approx(2 * 6371 * math.asin(math.sqrt(min(a.max(), 1))), rel=1e-9, abs=1e-9)


def test_licenses_spread_over_parts(spark, sf001, monkeypatch):
    whole = spark_rows(license_reports.reused_licenses(spark, sf001))
    monkeypatch.setattr(license_reports, "PART", 2)
    assert_same_rows(spark_rows(license_reports.reused_licenses(spark, sf001)), whole)


def test_failed_rows_are_set_aside_with_all_their_rules(spark, odd, tmp_path):
    report = {(r.table_name, r.rule): r for r in validation.delivery_validation(spark, odd, str(tmp_path)).collect()}
    for name in ("listings", "calendar", "reviews", "stays"):
        clean = tables.read_table(spark, f"{tmp_path}/clean", name)
        failed = spark.read.parquet(f"{tmp_path}/quarantine/{name}.parquet")
        assert clean.count() + failed.count() == report[name, "any"].checked == tables.read_table(spark, odd, name).distinct().count()
        assert failed.where(F.size("broken_rules") == 0).isEmpty()
        for rule in {r for t, r in report if t == name} - {"any"}:
            assert failed.where(F.array_contains("broken_rules", rule)).count() == report[name, rule].failed
