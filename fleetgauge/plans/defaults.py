"""Parameters used when a report runs as a scheduled job over a folder of tables."""

from datetime import date, datetime

# Reporting period, inclusive, and the as-of date for look-back reports.
PERIOD_START = date(2024, 1, 1)
PERIOD_END = date(2024, 12, 31)
AS_OF = date(2025, 12, 31)
AS_OF_TS = datetime(2025, 12, 31, 0, 0, 0)
DOWNTIME_AS_OF = datetime(2026, 1, 1, 0, 0, 0)
# Unit-code range of the fleet reports, inclusive, in text order.
CODE_FROM = "0900"
CODE_TO = "9999"
# Unit-code range of the location history reports.
LOCATION_CODE_FROM = "1400"
LOCATION_CODE_TO = "9552"
LOCATION_CUTOFF = date(2025, 6, 30)
# Stock location of the parts accounting report.
STOCK_LOCATION = "MAIN"
