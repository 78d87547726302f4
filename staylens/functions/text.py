"""Text column expressions for guest reviews."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters.
LETTER_RUN = r"\p{L}+"
# Markup line breaks as delivered in comments: <br/> or <br /> in any case.
BR_TAG = r"(?i)<br ?/>"
# White space collapsed in comments: spaces, tabs, carriage returns, line feeds.
SPACE_RUN = r"[ \t\r\n]+"


def tokens(text: Column | str) -> Column:
    """Array of lower-cased letter runs of ``text`` (empty for null)."""
    c = F.col(text) if isinstance(text, str) else text
    runs = F.regexp_extract_all(c, F.lit(LETTER_RUN), 0)
    return F.coalesce(F.transform(runs, lambda t: F.lower(t)), F.array().cast("array<string>"))


def clean_comment(text: Column | str) -> Column:
    """Replace <br/> tags by spaces, collapse white space, trim; blank → null."""
    c = F.col(text) if isinstance(text, str) else text
    no_tags = F.regexp_replace(c, BR_TAG, " ")
    collapsed = F.regexp_replace(no_tags, SPACE_RUN, " ")
    trimmed = F.regexp_replace(collapsed, r"^ | $", "")
    return F.when(trimmed != "", trimmed)
