"""Default dates for the built-in jobs.

They correspond to the nightly run of 4 April 2017 and are fixed to keep job results reproducible.
The underlying functions take every date as an argument.
"""

from datetime import UTC, date, datetime

RUN_TIME = datetime(2017, 4, 4, 2, tzinfo=UTC)
RUN_DATE = RUN_TIME.date()

# Exclusive cutoff for the historical data used in the first incremental load and model training.
HISTORY_END = datetime(2017, 1, 1, tzinfo=UTC)

# First day of the demand forecast's test period.
FORECAST_START = date(2017, 3, 4)

# Last pickup date before the run, and the most likely to have late-arriving trips.
RELOAD_DATE = date(2017, 3, 31)

# Incremental run dates: the historical load, followed by two batches of revisions.
INCREMENTAL_RUN_DATES = (date(2017, 4, 1), date(2017, 4, 6), date(2017, 4, 10))
