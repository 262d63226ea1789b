"""Customer segment labels for RFM (recency, frequency, monetary) scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat

from tillhouse.functions.logic import first_matching_label

# Customer segments, each with a regex over the score digits (recency, frequency, monetary).
# The first match wins.
SEGMENTS = (
    ("Champions", "[45][45][45]"),
    ("Loyal Customers", "[3-5][45][3-5]"),
    ("Potential Loyalists", "[45][23][3-5]"),
    ("New Customers", "[45][12][1-5]"),
    ("Promising", "[45][1-3][1-3]"),
    ("Cannot Lose Them", "[12][45][45]"),
    ("At Risk", "[12][3-5][3-5]"),
    ("Big Spenders", "[1-5][12][45]"),
    ("Need Attention", "333"),
    ("About to Sleep", "[1-3][12][1-3]"),
    ("Others", "..."),
)


def segment(recency: str, frequency: str, monetary: str) -> Column:
    """Return the segment for three RFM score columns (1 to 5), or null if any score is null."""
    rfm_code = concat(
        *(col(score).cast("string") for score in (recency, frequency, monetary))
    )
    return first_matching_label(
        {name: rfm_code.rlike(pattern) for name, pattern in SEGMENTS}
    )
