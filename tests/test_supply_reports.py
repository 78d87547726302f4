"""Small cases worked out by hand."""

from __future__ import annotations

import datetime
import re

import pytest

from staylens.plans import stay_reports, supply_reports, text_reports

D = datetime.date


@pytest.fixture
def market(spark, tmp_path):
    """Made-up tables: two listings of one area and one that has left the platform."""

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")

    write("listings", [(1, 7, "Old town", "Private room", 2, 50.0), (2, 7, "Old town", "Private room", 2, 70.0), (3, 8, "Old town", "Private room", 2, 70.0), (4, 8, "Port", "Private room", 2, None)], "id long, host_id long, neighbourhood string, room_type string, accommodates long, price double")
    days = [D(2023, 1, 1), D(2023, 2, 1), D(2023, 3, 1)]
    history = [(1, days[0], D(2023, 3, 5), "t"), (1, days[1], D(2023, 3, 5), "f"), (1, days[2], D(2023, 3, 5), "t"), (2, days[0], D(2023, 3, 5), "t"), (2, days[2], D(2023, 3, 5), "t"), (9, days[1], D(2023, 3, 5), "f")]
    write("calendar_history", history + history[:1], "listing_id long, scraped_on date, date date, available string")
    write("calendar", [(1, D(2023, 5, i), a, 1.0, 3) for i, a in enumerate("fttfttttft", 1)], "listing_id long, date date, available string, price double, minimum_nights long")
    note = "The reservation was cancelled by the host {} days before arrival. This is an automated posting."
    reviews = [(1, 1, note.format(12)), (2, 1, "lovely"), (2, 1, "lovely"), (3, 2, None), (4, 3, "THE reservation  was cancelled by the host 1 day before arrival"), (5, 3, "The reservation was cancelled")]
    write("reviews", reviews, "review_id long, listing_id long, comments string")
    return str(tmp_path)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_pickup_and_supply(spark, market):
    march = D(2023, 3, 1)
    assert rows(supply_reports.booking_pickup(spark, market)) == [("Old town", march, D(2023, 2, 1), 1, 1, 1, 0, 1.0), ("Old town", march, march, 1, 0, 0, 1, None)]
    assert rows(supply_reports.supply_changes(spark, market)) == [("Old town", D(2023, 2, 1), 2, 0, 0, 1, 1), ("Old town", march, 1, 0, 1, 0, 2), (None, D(2023, 2, 1), 0, 1, 0, 0, 1), (None, march, 1, 0, 0, 1, 0)]


def test_gaps_cancellations_and_position(spark, market):
    assert rows(supply_reports.unbookable_gaps(spark, market)) == [(1, D(2023, 5, 2), 2, 3, 2.0)]
    assert rows(supply_reports.host_cancellations(spark, market)) == [(7, 3, 1, 1 / 3, 12.0, 12), (8, 2, 1, 0.5, 1.0, 1)]
    assert rows(supply_reports.listing_price_position(spark, market)) == [(1, 50.0, 2, 0, 2, 70.0, 5 / 7), (2, 70.0, 2, 1, 0, 70.0, 1.0), (3, 70.0, 2, 1, 0, 70.0, 1.0)]


def test_complaint_words(spark, tmp_path):
    # Made-up reviews of two bad and two good stays, one of them delivered twice, and one in no known language.
    texts = ["the shower was awful, Shower!", "awful noise in the shower", "great view and the shower", "the view is great", "the view is great", "xyz view"]
    reviews = [(min(i, 3) if i < 5 else i, 1, t) for i, t in enumerate(texts)]
    for name, data, schema in [
        ("reviews", reviews, "review_id long, listing_id long, comments string"),
        ("lexicon", [("awful", -3.0), ("great", 3.0)], "word string, valence double"),
        ("language_profiles", [("en", "the", 9)], "language string, word string, weight long"),
        ("stopwords", [(w, "en") for w in ("the", "was", "in", "and", "is")], "word string, language string"),
    ]:
        spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    got = {r.word: tuple(r)[1:] for r in text_reports.complaint_words(spark, str(tmp_path)).collect()}
    assert got == {"shower": (2, 1, 2 / 3, pytest.approx(4 / 3)), "noise": (1, 0, 1.0, 2.0), "view": (0, 2, 0.0, 0.0)}


def test_nights_are_compared_without_a_join(spark, market):
    """A join would send one scrape's nights to every task, as their compact files look small."""
    spark.read.parquet(f"{market}/calendar_history.parquet").selectExpr("*", "10.0D * listing_id AS price").write.parquet(f"{market}/priced/calendar_history.parquet")
    spark.read.parquet(f"{market}/listings.parquet").write.parquet(f"{market}/priced/listings.parquet")
    for report, folder in ((supply_reports.booking_pickup, market), (stay_reports.listing_price_trend, f"{market}/priced")):
        plan = report(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert "Join [" in plan and not re.search(r"Join \[[^\]]*\bdate#", plan)


def test_prices_of_the_same_night_in_successive_scrapes(spark, tmp_path):
    """Made-up offers: one night twice in all scrapes, one that misses a scrape, and exact copies."""
    first, second, third = D(2023, 1, 1), D(2023, 2, 1), D(2023, 3, 1)
    night, other = D(2023, 3, 5), D(2023, 3, 6)
    offers = [(1, night, first, "t", 10.0), (1, night, second, "t", 15.0), (1, night, third, "t", 30.0), (1, other, first, "t", 7.0), (1, other, third, "t", 9.0), (2, night, first, "t", 30.0), (2, night, second, "t", 25.0), (2, night, third, "f", 25.0)]
    spark.createDataFrame(offers + offers[:2], "listing_id long, date date, scraped_on date, available string, price double").write.parquet(f"{tmp_path}/calendar_history.parquet")
    spark.createDataFrame([(1, "Port"), (2, "Port")], "id long, neighbourhood string").write.parquet(f"{tmp_path}/listings.parquet")
    assert rows(stay_reports.listing_price_trend(spark, str(tmp_path))) == [("Port", third, second, first, 2, 20.0, 20.0, 0.0), ("Port", third, third, second, 1, 15.0, 30.0, 100.0)]
