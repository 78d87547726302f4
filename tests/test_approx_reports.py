"""Sketch-based reports against exact counts of the same rows."""

from __future__ import annotations

import pytest

from compare import duck, spark_rows
from staylens.plans import review_reports

EXACT_AREA_REVIEWERS = """
SELECT l.neighbourhood, count(DISTINCT r.review_id) AS reviews, count(DISTINCT r.reviewer_id) AS reviewers
FROM reviews r JOIN listings l ON l.id = r.listing_id
GROUP BY l.neighbourhood
"""


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_area_reviewers_within_five_percent(spark, request, data):
    base = request.getfixturevalue(data)
    exact = {row[0]: (row[1], row[2]) for row in duck(base).execute(EXACT_AREA_REVIEWERS).fetchall()}
    approx = review_reports.area_reviewers_approx(spark, base)
    assert approx.columns == ["neighbourhood", "reviews", "reviewers"]
    got = {row[0]: (row[1], row[2]) for row in spark_rows(approx)[1]}
    assert set(got) == set(exact)
    for area, (reviews, reviewers) in exact.items():
        assert got[area][0] == reviews
        assert abs(got[area][1] - reviewers) <= 0.05 * reviewers
