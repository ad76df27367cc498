"""Default parameters for the predefined queries."""

from datetime import UTC, date, datetime

from tailrace.functions.dates import DateRange

RUN_DATE = date(2026, 1, 1)
LOAD_TIME = datetime(2026, 1, 1, 12, tzinfo=UTC)

HISTORY = DateRange(date(2015, 1, 1), RUN_DATE)
PLANNED_BACKFILL = DateRange(date(2015, 6, 15), RUN_DATE)
RELOAD = DateRange(date(2024, 12, 23), date(2025, 1, 6))
INTERRUPTED_RELOAD = DateRange(date(2023, 12, 25), date(2024, 1, 8))

# Maximum number of attempts per request, including the first.
FETCH_RUNS = 3

RELOADED_AREAS = "no1,No3"
LISTED_AREAS = "no3,NO4"

REPORT_AREA_NAME = "Øvre Bræmark"
REPORT_FROM_YEAR = 2019
REPORT_TO_YEAR = 2024

# Models are trained on data before this date and applied to data on or after it.
TRAINING_CUTOFF = date(2025, 1, 1)
