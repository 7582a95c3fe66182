"""Default dates for the named queries.

The library never reads the system clock, so any past run is reproducible. The scheduled jobs always
require a run date; these defaults only make the named queries callable with a location alone.
"""

from datetime import date

RUN_DATE = date(2024, 1, 31)
FIRST_RUN_DATE = date(2023, 10, 10)
LAST_RUN_DATE = date(2024, 2, 1)
FIRST_ALERT_DATE = date(2023, 10, 23)
