"""Default parameters for the named queries."""

from datetime import UTC, date, datetime

HOME_AIRPORT = "ZQV"

# The last pull date in the stored history, and the days that follow it.
RUN_DATE = date(2024, 2, 28)
NEXT_PULL = date(2024, 2, 29)
LAST_LANDED_PULL = date(2024, 3, 1)
REFRESH_DATE = date(2024, 3, 2)

LOOKUP_DATE = date(2024, 2, 15)
NEWSLETTER_WEEK = date(2024, 2, 19)
TOTALS_BUILT_AT = datetime(2024, 2, 26, tzinfo=UTC)
LEAVE_AT = datetime(2024, 3, 1, 12, tzinfo=UTC)

# Train/test cutoffs: models train on data before the cutoff and predict on data at or after it.
FARE_CUTOFF = date(2024, 2, 22)
PRICE_DROP_CUTOFF = date(2024, 2, 15)
RATING_CUTOFF = datetime(2024, 1, 1, tzinfo=UTC)
