"""Default date range for the jobs."""

from datetime import date

from tablewood.operators.calendar import DateRange

# Date range covered by the incident records and used to build the daily lookups.
STUDY_PERIOD = DateRange(date(2003, 1, 1), date(2015, 5, 14))
