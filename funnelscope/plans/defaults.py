"""Default reporting dates for jobs.

They are fixed rather than read from the clock so that runs are reproducible. On the command
line, the anchor date and the range report date default to the run date instead.
"""

from datetime import date

ANCHOR = date(2016, 9, 1)
BACKFILL_WEEKS = 53
FISCAL_YEARS = (2014, 2015, 2016)

# Exclusive end date of the edit log; open stage intervals are measured up to this date.
AS_OF = date(2016, 10, 1)

# Reference date for the month offsets of range reports.
RANGE_REPORT_DAY = date(2016, 7, 13)

# One fiscal year of cohorts, plus a further six months of conversion window.
RANGE_START = date(2014, 10, 1)
RANGE_COHORT_END = date(2015, 9, 30)
RANGE_CONVERSION_END = date(2016, 3, 31)

# Models are trained on edits before this date and evaluated on those after it.
MODEL_CUTOFF = date(2015, 10, 1)
