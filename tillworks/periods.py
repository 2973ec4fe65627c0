"""The default reporting date. The command line overrides it with today's date."""

from datetime import date

# The last day of the latest closed quarter.
AS_OF_DATE = date(2026, 3, 31)
