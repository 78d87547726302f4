"""Declared schemas of the rental market tables.

Reading with a declared schema skips inference, fails fast on a changed
delivery, and lets the parquet reader prune columns from the start.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _D, _DT, _TS = T.StringType(), T.LongType(), T.DoubleType(), T.DateType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


REVIEW_SCORE_COLUMNS = [
    "review_scores_rating",
    "review_scores_accuracy",
    "review_scores_cleanliness",
    "review_scores_checkin",
    "review_scores_communication",
    "review_scores_location",
    "review_scores_value",
]

LISTINGS = _struct(
    ("id", _L),
    ("name", _S),
    ("description", _S),
    ("host_id", _L),
    ("host_name", _S),
    ("host_since", _DT),
    ("host_response_time", _S),
    ("host_response_rate", _D),
    ("host_is_superhost", _S),
    ("host_listings_count", _L),
    ("neighbourhood", _S),
    ("neighbourhood_group", _S),
    ("latitude", _S),
    ("longitude", _S),
    ("property_type", _S),
    ("room_type", _S),
    ("accommodates", _L),
    ("bedrooms", _D),
    ("amenities", T.ArrayType(_S)),
    ("price", _D),
    ("minimum_nights", _L),
    ("maximum_nights", _L),
    ("number_of_reviews", _L),
    *[(c, _D) for c in REVIEW_SCORE_COLUMNS],
    ("license", _S),
    ("last_scraped", _DT),
)

CALENDAR = _struct(
    ("listing_id", _L),
    ("date", _DT),
    ("available", _S),
    ("price", _D),
    ("adjusted_price", _D),
    ("minimum_nights", _L),
    ("maximum_nights", _L),
)

REVIEWS = _struct(
    ("review_id", _L),
    ("listing_id", _L),
    ("date", _DT),
    ("reviewer_id", _L),
    ("reviewer_name", _S),
    ("comments", _S),
)

QUOTE_REQUESTS = _struct(
    ("request_id", _L),
    ("requested_at", _TS),
    ("neighbourhood", _S),
    ("property_type", _S),
    ("room_type", _S),
    ("minimum_nights", _L),
    ("accommodates", _L),
    ("review_scores_cleanliness", _D),
    ("review_scores_location", _D),
    ("host_is_superhost", _S),
)

NEIGHBOURHOODS = _struct(
    ("neighbourhood", _S),
    ("neighbourhood_group", _S),
    ("geometry", T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(_D))))),
)

LEXICON = _struct(("word", _S), ("valence", _D))

LANGUAGE_PROFILES = _struct(("language", _S), ("word", _S), ("weight", _L))

STOPWORDS = _struct(("word", _S), ("language", _S))

SCHEMAS: dict[str, T.StructType] = {
    "listings": LISTINGS,
    "calendar": CALENDAR,
    "reviews": REVIEWS,
    "quote_requests": QUOTE_REQUESTS,
    "neighbourhoods": NEIGHBOURHOODS,
    "lexicon": LEXICON,
    "language_profiles": LANGUAGE_PROFILES,
    "stopwords": STOPWORDS,
}
