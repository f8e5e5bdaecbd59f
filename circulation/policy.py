"""Constants for the library's lending policy, catalogue statuses and item types."""

from datetime import date, datetime
from decimal import Decimal

# Snapshot time of the sample tables, and the end of the following accounting period.
# Jobs that are called from Python default to these; the command line uses the current time.
CLOSING_TIME = datetime(2023, 4, 19, 12)
PERIOD_END = datetime(2023, 6, 19, 12)

# Models are trained on data available before this date and evaluated on subsequent data.
TRAINING_CUTOFF = date(2022, 10, 1)

DAILY_FEE = Decimal("0.1")
DUE_SOON_DAYS = 5

# Catalogue item statuses and types. Stored values may differ in case and trailing spaces.
AVAILABLE = "Available"
ON_LOAN = "On Loan"
OVERDUE = "Overdue"
LOST_OR_REMOVED = "Lost/Removed"

BOOK = "Book"
ITEM_TYPES = (BOOK, "Journal", "DVD", "Other Media")
